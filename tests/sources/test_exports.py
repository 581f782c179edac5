import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import EDGE_CASE_TABLES
from tests.landed import write_export
from tests.support import assert_rows
from tractwise.plans.loads.files import (
    census_files_load,
    electricity_use_load,
    section_indicators_load,
)
from tractwise.plans.quality.files import export_file_check
from tractwise.sources.exports import UnfitExportError
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table
from tractwise.sources.text_files import TableBackedFiles


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    for export_id in (7, 8):
        lines = (f"Índice;{export_id};{line_no};0801901 Ñ" for line_no in range(2, 500))
        write_export(
            tmp_path / "rent_rows" / f"{export_id}.tsv",
            "Tipo de dato;Periodo;Total;Distritos",
            *lines,
        )
    df = read_table(spark, str(tmp_path), "rent_rows").select(
        "export_id", "line_no", "periodo", "total"
    )
    assert df.rdd.getNumPartitions() > 10
    assert_rows(
        df,
        [
            (export, line_no, str(export), str(line_no))
            for export in (7, 8)
            for line_no in range(2, 500)
        ],
    )


def test_large_landed_file_is_parsed_in_parallel(table, many_partitions):
    contents = [(1, "\r\n".join(map(str, range(1, 502)))), (2, "1"), (3, ""), (4, None)]
    files = TableBackedFiles(
        table("export_id bigint, content string", contents), block_lines=10
    )
    lines_df = files.lines(files.heads).select("export_id", "line_no", "line")
    assert_rows(
        lines_df,
        [*((1, n, str(n)) for n in range(1, 502)), (2, 1, "1"), (3, 1, ""), (4, 1, "")],
    )
    assert (
        max(
            count
            for _, count in lines_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200
    )


def test_files_with_same_name_get_distinct_export_ids(spark, tmp_path):
    for name in (
        "table_no=1/7.tsv",
        "table_no=2/7.tsv",
        "table_no=2/8.tsv",
        "table_no=2/latest.tsv",
    ):
        write_export(
            tmp_path / "census_rows" / "edition=2" / name,
            "Secciones;Total",
            "0801901001;5",
        )
    df = read_table(spark, str(tmp_path), "census_rows")
    assert_rows(df.groupBy("export_id").count().select("count"), [[1]] * 4)
    assert_rows(df.filter("export_id = 8").select("edition", "table_no"), [(2, 2)])


@pytest.mark.parametrize(
    ("name", "header", "problem"),
    [
        ("rent_rows", "Distritos;Tipo de dato;Periodo;Total;Nueva", "unknown_header"),
        ("census_rows", "Secciones;Periodo;Total", "unknown_header"),
        ("cpi_rows", "Clases;Periodo;Total", "missing_header"),
        ("atlas_rows", "Municipalities;Periodo;Total;Total", "repeated_header"),
        ("house_price_rows", "", "empty"),
    ],
)
def test_rejects_invalid_exports(spark, tmp_path, name, header, problem):
    write_export(tmp_path / name / "1.tsv", header)
    with pytest.raises(UnfitExportError, match=f"1.tsv: {problem}"):
        read_table(spark, str(tmp_path), name)


@pytest.mark.parametrize(
    "job", [census_files_load, section_indicators_load, electricity_use_load]
)
def test_load_matches_for_folder_and_table_inputs(
    spark, awkward_dir, folder_of_files, tmp_path, job
):
    assert_rows(
        job(spark, folder_of_files, tmp_path / "a"),
        job(spark, awkward_dir, tmp_path / "b").collect(),
    )
    for name in ("refused_files", "broken_lines"):
        actual_df, expected_df = (
            JobFolder(spark, job.__name__, tmp_path / run).quarantine(name).read()
            for run in "ab"
        )
        assert_rows(actual_df, expected_df.collect())


def test_file_check_matches_for_folder_and_table_inputs(
    spark, awkward_dir, folder_of_files
):
    assert_rows(
        export_file_check(spark, folder_of_files),
        export_file_check(spark, awkward_dir).collect(),
    )


def test_quarantine_records_rejection_reasons(spark, awkward_dir, tmp_path):
    census_files_load(spark, awkward_dir, tmp_path)
    rejected_df = (
        JobFolder(spark, "census_files_load", tmp_path)
        .quarantine("refused_files")
        .read()
    )
    reasons = [
        "unknown_header",
        "repeated_header",
        "missing_header",
        "unknown_header",
        "empty",
        "empty",
    ]
    assert_rows(rejected_df.select("export_id", "reason"), zip(range(13, 19), reasons))

    export_file_check(spark, awkward_dir, tmp_path)
    job_output = JobFolder(spark, "export_file_check", tmp_path)
    field_count_errors = [
        (*line_key, "wrong_field_count")
        for line_key in ((11, 7), (11, 8), (21, 6), (41, 3))
    ]
    assert_rows(
        job_output.quarantine("broken_lines").read().drop("line"),
        [*field_count_errors, (21, 5, "unclosed_quote")],
    )
    invalid_ids = {file["export_id"] for file in EDGE_CASE_TABLES["export_files"]} - {
        12,
        19,
        31,
    }
    assert_rows(
        job_output.quarantine("unfit_files").read().select("export_id"),
        [[export_id] for export_id in invalid_ids],
    )
