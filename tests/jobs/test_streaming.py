import os
import random

import pytest

from tests.awkward_tables import EDGE_CASE_TABLES
from tests.landed import (
    make_atlas_row,
    make_fetch_row,
    record,
    make_records_response,
    make_rent_row,
    write_export,
    write_parquet_file,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows, connect_duckdb
from tractwise.duckdb_sql import build_statement
from tractwise.jobs import JOBS
from tractwise.operators.joins import HOT_KEY_SETTING
from tractwise.sources.outputs import JobFolder
from tractwise.streaming.atlas import stream_atlas_income
from tractwise.streaming.feeds import (
    BATCH_BYTES_SETTING,
    ChangedInputError,
    table_stream,
    upsert_into,
)
from tractwise.streaming.register import stream_register_totals
from tractwise.streaming.rents import (
    start_rent_means_stream,
    read_rent_means,
    stream_rent_means,
)

STREAM_INPUT_TABLES = {
    "stream_atlas_income": ["atlas_rows"],
    "stream_rent_means": ["rent_rows"],
    "stream_register_totals": ["resource_docs"],
    "stream_landing_windows": ["atlas_rows", "census_rows"],
}


@pytest.mark.parametrize("job", STREAM_INPUT_TABLES)
def test_interrupted_stream_processes_rows_exactly_once(
    spark, awkward_dir, tmp_path, stop_at_commit, configure, job
):
    configure(BATCH_BYTES_SETTING, 1)

    def write_input_part(part: int) -> None:
        for name in STREAM_INPUT_TABLES[job]:
            shuffled_rows = random.Random(7).sample(
                EDGE_CASE_TABLES[name], len(EDGE_CASE_TABLES[name])
            )
            write_parquet_file(
                tmp_path / "in" / f"{name}.parquet" / f"{part}.parquet",
                name,
                shuffled_rows[part::3],
            )

    write_input_part(0)
    write_input_part(1)
    with stop_at_commit(JobFolder(spark, job, tmp_path).table, 2):
        JOBS[job](spark, str(tmp_path / "in"), tmp_path)
    write_input_part(2)
    assert_matches_sql(
        JOBS[job](spark, str(tmp_path / "in"), tmp_path),
        connect_duckdb(awkward_dir),
        build_statement(job),
    )


@pytest.mark.parametrize("job", STREAM_INPUT_TABLES)
def test_single_batch_matches_reference_sql(spark, awkward_dir, tmp_path, job):
    for name in STREAM_INPUT_TABLES[job]:
        write_parquet_file(
            tmp_path / f"{name}.parquet" / "all.parquet", name, EDGE_CASE_TABLES[name]
        )
    assert_matches_sql(
        JOBS[job](spark, str(tmp_path)),
        connect_duckdb(awkward_dir),
        build_statement(job),
    )


@pytest.mark.parametrize("job", STREAM_INPUT_TABLES)
def test_resumed_stream_ingests_rows_appended_to_single_file(
    spark, awkward_dir, tmp_path, job
):
    for row_slice in (slice(1), slice(None)):
        input_dir = write_tables(
            tmp_path / "in",
            **{
                name: EDGE_CASE_TABLES[name][row_slice]
                for name in STREAM_INPUT_TABLES[job]
            },
        )
        result_df = JOBS[job](spark, input_dir, tmp_path)
    assert_matches_sql(result_df, connect_duckdb(awkward_dir), build_statement(job))


def test_file_missing_already_processed_rows_raises(spark, tmp_path):
    stream_rent_means(
        spark,
        write_tables(tmp_path / "in", rent_rows=[make_rent_row("0801901", "100")]),
        tmp_path,
    )
    with pytest.raises(ChangedInputError, match="rent_rows.parquet"):
        stream_rent_means(
            spark,
            write_tables(tmp_path / "in", rent_rows=[make_rent_row("0801902", "200")]),
            tmp_path,
        )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        ("stream_rent_means", ["districts", "rental_index"], (2, 150.0)),
        ("stream_atlas_income", ["count(*)", "sum(per_person)"], (2, 300.0)),
        ("stream_landing_windows", ["sum(deliveries)", "sum(lines)"], (4, 4)),
    ],
)
def test_resumed_stream_ingests_new_tsv_files(spark, tmp_path, job, columns, expected):
    export_templates = {
        "rent_rows": (
            "Distritos;Tipo de dato;Periodo;Total",
            "080190{0} D;Índice;2022;{0}00",
        ),
        "atlas_rows/table_no=1": (
            "Municipalities;What;Periodo;Total",
            "0801{0} T;Net income per person;2022;{0}00",
        ),
        "census_rows/edition=0/table_no=1": ("Secciones;Total", "0801901001;{0}00"),
    }
    for export_id in (1, 2):
        for subdir, (header, line) in export_templates.items():
            write_export(
                tmp_path / "in" / subdir / f"{export_id}.tsv",
                header,
                line.format(export_id),
                "A footnote",
            )
        result_df = JOBS[job](spark, str(tmp_path / "in"), tmp_path)
    assert_rows(result_df.selectExpr(*columns), [expected])
    malformed_df = (
        JobFolder(spark, job, tmp_path)
        .quarantine(f"broken_{STREAM_INPUT_TABLES[job][0]}")
        .read()
    )
    assert_rows(
        malformed_df.select("export_id", "line"), [(1, "A footnote"), (2, "A footnote")]
    )

    for subdir, (header, _) in export_templates.items():
        write_export(tmp_path / "in" / subdir / "1.tsv", header)
    with pytest.raises(ChangedInputError, match="1.tsv"):
        JOBS[job](spark, str(tmp_path / "in"), tmp_path)


def test_files_are_read_regardless_of_modification_time(spark, tmp_path):
    for file_no, mtime in ((1, 1_700_000_000), (2, 1_000_000_000)):
        path = tmp_path / "rent_rows.parquet" / f"{file_no}.parquet"
        write_parquet_file(
            path, "rent_rows", [make_rent_row(f"080190{file_no}", f"{file_no}00")]
        )
        os.utime(path, (mtime, mtime))
        means_df = stream_rent_means(spark, str(tmp_path), tmp_path / "out")
    assert_rows(means_df, [("08019", 2022, 2, 2, 150.0)])


def test_income_batch_rewrites_only_affected_partition(spark, tmp_path):
    def ingest_and_list_files(file_no: int, rows: list[dict]) -> set[str]:
        write_parquet_file(
            tmp_path / "atlas_rows.parquet" / f"{file_no}.parquet", "atlas_rows", rows
        )
        return set(
            stream_atlas_income(spark, str(tmp_path), tmp_path / "out").inputFiles()
        )

    files_before = ingest_and_list_files(
        1,
        [
            make_atlas_row(municipality, "2", year)
            for municipality in ("08019", "28079")
            for year in (2020, 2021)
        ],
    )
    files_after = ingest_and_list_files(2, [make_atlas_row("08019", "1", 2021)])
    assert {file.split("/")[-2] for file in files_before ^ files_after} == {
        "province_year=08_2021"
    } and len(files_before & files_after) == 3


def test_district_revision_rewrites_only_affected_partition(spark, tmp_path):
    def ingest_and_list_files(file_no: int, rows: list[dict]) -> set:
        write_parquet_file(
            tmp_path / "rent_rows.parquet" / f"{file_no}.parquet", "rent_rows", rows
        )
        stream_rent_means(spark, str(tmp_path), tmp_path / "out")
        return set((tmp_path / "out").rglob("*.parquet"))

    districts = ("0801901", "0801902", "0810101", "2807901")
    files_before = ingest_and_list_files(
        1,
        [
            make_rent_row(district, "100", year)
            for district in districts
            for year in (2021, 2022)
        ],
    )
    assert [
        file.parent.name
        for file in ingest_and_list_files(2, [make_rent_row("0801902", "120")])
        - files_before
    ] == ["province_year=08_2022"]
    means_df = read_rent_means(
        JobFolder(spark, "stream_rent_means", tmp_path / "out")
    ).filter("year = 2022")
    assert_rows(
        means_df.drop("year"),
        [("08019", 2, 2, 110.0), ("08101", 1, 1, 100.0), ("28079", 1, 1, 100.0)],
    )


def test_upsert_distributes_small_partitions_and_splits_skewed_partition(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 6)
    configure(HOT_KEY_SETTING, 50)
    table = JobFolder(spark, "figures", tmp_path).table
    batch_df = spark.range(1_200).selectExpr(
        "id", "string(IF(id < 600, 0, id % 30)) AS part"
    )
    upsert_into(table, batch_df, ["id"], "part")
    assert_rows(table.read(), batch_df.collect())
    partition_tasks = [
        (partition, name.split("-")[1])
        for *_, partition, name in (f.split("/") for f in table.read().inputFiles())
    ]
    assert (
        len({task for partition, task in partition_tasks if partition == "part=0"}) >= 3
    )
    assert (
        len({task for partition, task in partition_tasks if partition != "part=0"}) >= 3
        and len(partition_tasks) < 30 + 6
    )


def test_total_is_deleted_when_its_last_record_is_removed(spark, tmp_path):
    def ingest_and_get_totals(doc_id: int, *records: dict):
        path = tmp_path / "resource_docs.parquet" / f"{doc_id}.parquet"
        write_parquet_file(
            path,
            "resource_docs",
            [make_fetch_row(doc_id, make_records_response(*records))],
        )
        return stream_register_totals(spark, str(tmp_path), tmp_path / "out").select(
            "district_code", "people"
        )

    assert_rows(
        ingest_and_get_totals(1, record("5", "1"), record("7", "2")),
        [("01", 5), ("02", 7)],
    )
    assert_rows(ingest_and_get_totals(2, record("6", "1")), [("01", 6)])
    assert_rows(ingest_and_get_totals(3), [])


def test_running_stream_picks_up_new_files(spark, tmp_path):
    landing_dir = tmp_path / "rent_rows.parquet"
    write_parquet_file(
        landing_dir / "1.parquet", "rent_rows", [make_rent_row("0801901", "100")]
    )
    output = JobFolder(spark, "rents", tmp_path / "out")
    query = start_rent_means_stream(
        table_stream(output, str(tmp_path), "rent_rows"),
        output,
        trigger="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_parquet_file(
            landing_dir / "_arriving", "rent_rows", [make_rent_row("0801902", "110")]
        )
        (landing_dir / "_arriving").rename(landing_dir / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(read_rent_means(output), [("08019", 2022, 2, 2, 105.0)])
