import csv
import gzip
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.awkward_tables import BOM
from tests.landed import write_export
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    get_physical_plan,
    count_rows_per_partition,
)
from tractwise.duckdb_sql import build_statement
from tractwise.operators.joins import HOT_KEY_SETTING
from tractwise.operators.reshape import MAX_COLUMNS
from tractwise.plans.steps.scanning import (
    export_header_profile,
    raw_census_files,
    raw_indicator_files,
)
from tractwise.sources.scans import PART_BYTES_SETTING, scan_csv, scan_records, scan_tsv
from tractwise.sources.text_files import FolderFiles, list_files


def test_aligns_columns_by_header_across_file_layouts(spark, tmp_path, every_route):
    write_export(tmp_path / "a file.tsv", "Code;Total", '008;"12.340', "", "009;")
    write_export(
        tmp_path / "deeper" / "b%41.tsv",
        f"{BOM}Total;Sex;Code\r",
        " 1,5 ;Mujer;010\r",
        "A footnote",
    )
    (tmp_path / "c.tsv.gz").write_bytes(gzip.compress(b"Code\n011\n"))
    df = scan_tsv(spark, str(tmp_path)).select("Code", "Total", "Sex")
    expected = [
        ("008", '"12.340', None),
        ("009", None, None),
        ("010", " 1,5 ", "Mujer"),
        (None, "A footnote", None),
    ]
    assert_rows(df, [*expected, ("011", None, None)])


def test_scan_reads_source_files_without_shuffle(spark, tmp_path):
    write_export(tmp_path / "a.tsv", "Code;Total", "008;1")
    df = scan_tsv(spark, str(tmp_path))
    assert df.inputFiles() == [
        (tmp_path / "a.tsv").as_uri()
    ] and "Exchange hashpartitioning" not in get_physical_plan(df)


def test_parses_quoted_csv_fields(spark, tmp_path):
    write_export(
        tmp_path / "a.csv", 'code,"a.name",line', '01,"Town, ""Old""",', '02,"",x'
    )
    df = scan_csv(spark, [str(tmp_path / "a.csv")])
    assert df.columns == ["code", "a.name", "line"]
    assert_rows(df, [("01", 'Town, "Old"', None), ("02", None, "x")])


@pytest.mark.parametrize("line", ["1,2,3", '"1,2'])
def test_scan_fails_on_malformed_line(spark, tmp_path, line):
    write_export(tmp_path / "a.csv", "a,b", "1,2", line)
    with pytest.raises(PySparkException, match=f"'{line}' of .*a.csv"):
        scan_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(("scan", "separator"), [(scan_tsv, "\t"), (scan_csv, ",")])
@pytest.mark.parametrize("kind", ["distinct lines", "one line repeated", "compressed"])
def test_large_file_is_parsed_in_parallel_without_broadcast(
    spark, tmp_path, configure, many_partitions, no_broadcasts, scan, separator, kind
):
    configure(PART_BYTES_SETTING, 200)
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    rows = [
        ("0042" if kind == "one line repeated" else f"{i:04}", "Ñ")
        for i in range(3_000)
    ]
    content = "\r\n".join(map(separator.join, [("Code", "Name"), *rows])).encode()
    name, content = (
        ("large.txt.gz", gzip.compress(content))
        if kind == "compressed"
        else ("large.txt", content)
    )
    (tmp_path / name).write_bytes(content)
    (tmp_path / "small.txt").write_text(f"Name{separator}Code\nx{separator}1")

    df = scan(spark, str(tmp_path))
    assert_rows(df, [*rows, ("1", "x")])
    assert (
        "Broadcast" not in get_physical_plan(df)
        and max(count_rows_per_partition(df)) < len(rows) / 2.5
    )


def test_large_file_is_parsed_without_shuffle_when_headers_are_broadcast(
    spark, tmp_path, configure
):
    configure(PART_BYTES_SETTING, 200)
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    write_export(tmp_path / "large.tsv", "Code", *(f"{i:04}" for i in range(2_000)))
    df = scan_tsv(spark, str(tmp_path))
    assert "Exchange hashpartitioning" not in get_physical_plan(df)
    assert (
        sum(count_rows_per_partition(df)) == 2_000
        and max(count_rows_per_partition(df)) < 250
    )


def test_large_file_selected_from_folder_stays_distributed(
    spark, tmp_path, configure, many_partitions, no_broadcasts
):
    configure(HOT_KEY_SETTING, 20)
    for export_id in (1, 2):
        write_export(tmp_path / f"{export_id}.tsv", *map(str, range(1, 1_001)))
    files = FolderFiles(
        spark,
        str(tmp_path),
        only=list_files(spark, str(tmp_path)).filter("path LIKE '%/2.tsv'"),
    )
    lines_df = files.lines(files.heads).select("export_id", "line_no", "line")
    assert_rows(lines_df, [(2, line_no, str(line_no)) for line_no in range(1, 1_001)])
    assert len(lines_df.inputFiles()) > 4


def test_scan_supports_column_selection_renaming_and_source_file_column(
    spark, tmp_path
):
    write_export(
        tmp_path / "a.tsv",
        "Code;Total;total;file",
        "1;2;3;4",
        "Code;Total;total;file",
        "5",
    )
    path = f"file:{tmp_path}/a.tsv"
    df = scan_tsv(spark, str(tmp_path), file_column="file")
    assert df.columns == ["file", "Code", "Total", "total (2)", "file (2)"]
    assert_rows(df, [(path, "1", "2", "3", "4"), (path, "5", None, None, None)])
    selected_df = scan_tsv(spark, str(tmp_path), {"total": "value", "Absent": "absent"})
    assert selected_df.columns == ["value", "absent"]
    assert_rows(selected_df, [("3", None), (None, None)])


def test_broken_column_captures_malformed_lines_with_reason(
    spark, tmp_path, every_route
):
    write_export(tmp_path / "1.csv", "a,b", "1,2", "1,2,3", '"1,2')
    write_export(tmp_path / "2.csv", "a,a", "3,4")
    write_export(tmp_path / "3.csv", "", "5")
    write_export(tmp_path / "4.csv")
    reason_by_line = {
        "1,2,3": "too_many_fields",
        '"1,2': "unclosed_quote",
        "3,4": "repeated_header",
        "5": "empty",
    }
    df = scan_csv(spark, str(tmp_path), broken_column="broken").select(
        "a", "b", "broken.*"
    )
    assert_rows(
        df,
        [
            ("1", "2", None, None),
            *((None, None, *case) for case in reason_by_line.items()),
        ],
    )


def test_headers_beyond_column_limit_require_scan_records_or_column_selection(
    spark, tmp_path
):
    column_ids = range(MAX_COLUMNS + 1)
    for file_no in range(20):
        file_column_ids = column_ids[file_no::20]
        write_export(
            tmp_path / f"{file_no}.tsv",
            ";".join(f"h{n}" for n in file_column_ids),
            ";".join(map(str, file_column_ids)),
        )
    cells_df = scan_records(spark, str(tmp_path), "\t").select(F.explode("record"))
    assert_rows(cells_df, [(f"h{n}", str(n)) for n in column_ids])
    assert_rows(scan_tsv(spark, str(tmp_path), ["h7", "h27"]).dropna(), [("7", "27")])
    with pytest.raises(
        ValueError, match="name the columns to read, or use scan_records"
    ):
        scan_tsv(spark, str(tmp_path))


_CELL_STRATEGY = st.text(' ,"\\;\t0.é語', max_size=5)
_TABLE_STRATEGY = st.tuples(
    st.permutations("abc"),
    st.lists(
        st.tuples(_CELL_STRATEGY, _CELL_STRATEGY, _CELL_STRATEGY),
        min_size=5,
        max_size=30,
    ),
)


@given(tables=st.lists(_TABLE_STRATEGY, min_size=2, max_size=4))
def test_csv_writer_output_round_trips(spark, table, tables):
    def to_csv_text(header: list[str], rows: list[tuple]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerows([header, *rows])
        return buffer.getvalue()

    landed_df = table(
        "export_id bigint, content string",
        [(n, to_csv_text(*data)) for n, data in enumerate(tables)],
    )
    expected = [
        [row[header.index(name)] or None for name in "abc"]
        for header, rows in tables
        for row in rows
    ]
    assert_rows(scan_csv(spark, landed_df, list("abc")), expected)


@pytest.mark.parametrize(
    "job", [raw_census_files, raw_indicator_files, export_header_profile]
)
def test_scan_matches_for_folder_and_table_inputs(
    spark, awkward_dir, folder_of_files, every_route, job
):
    assert (
        assert_matches_sql(
            job(spark, folder_of_files),
            connect_duckdb(awkward_dir),
            build_statement(job.__name__),
        )
        > 0
    )


def test_header_profile_reports_unknown_headers(spark, awkward_dir):
    unknown_df = (
        export_header_profile(spark, awkward_dir)
        .filter("NOT known AND dataset != 'indicators'")
        .drop("known")
    )
    expected = [
        ("census", "Periodo", 1, 1, 1, "2024"),
        ("census", "Other", 1, 1, 1, "2"),
    ]
    assert_rows(unknown_df, [*expected, ("electricity", "Periodo", 1, 2, 1, "2021")])
