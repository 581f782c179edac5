"""Tests for scans with custom separators, encodings and line breaks. All data, valid or malformed, is synthetic."""

import csv
import io
import random

import pytest

from tests.awkward_tables import BOM
from tests.support import assert_rows, get_physical_plan, count_rows_per_partition
from tractwise.operators.joins import HOT_KEY_SETTING
from tractwise.sources.scans import Dialect, scan_delimited, scan_records

LANDED_SCHEMA = "export_id bigint, content string"
HEADER = ["code", "long\nname", "note"]


def to_delimited_text(rows: list[list[str]], separator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows([HEADER, *rows])
    return buffer.getvalue()


def make_random_rows(count: int, alphabet: str) -> list[list[str]]:
    rng = random.Random(count)
    return [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in HEADER]
        for _ in range(count)
    ]


def empty_to_null(rows: list[list[str]]) -> list[list[str | None]]:
    return [[cell or None for cell in row] for row in rows]


@pytest.mark.parametrize("separator", [";", "|", "\t", "^", "\\"])
def test_quoted_fields_can_contain_separator(spark, table, separator):
    content = 'a,b\n"1,2","say ""x"""\n3,'.replace(",", separator)
    df = scan_delimited(
        spark,
        table(LANDED_SCHEMA, [(1, content)]),
        Dialect(separator, quoted=True),
        ["a", "b"],
    )
    assert_rows(df, [(f"1{separator}2", 'say "x"'), ("3", None)])


def test_decodes_legacy_encoding_and_reads_suppressed_values_as_null(
    spark, tmp_path, every_route
):
    (tmp_path / "a.csv").write_bytes(
        'Sección;..\r\nCoruña;12 €\r\n"..";...\r\n'.encode("iso-8859-15")
    )
    df = scan_delimited(
        spark,
        str(tmp_path),
        Dialect(";", encoding="iso-8859-15", null_values=[".", ".."]),
    )
    assert df.columns == ["Sección", ".."]
    assert_rows(df, [("Coruña", "12 €"), (None, "...")])


def test_large_multiline_file_is_read_in_parallel(
    spark, tmp_path, configure, many_partitions, no_broadcasts
):
    configure("spark.sql.files.maxPartitionBytes", 5_000)
    configure(HOT_KEY_SETTING, 50)
    rows = make_random_rows(2_000, '";\n\na€’')
    (tmp_path / "large.csv").write_bytes(to_delimited_text(rows, ";").encode("cp1252"))
    (tmp_path / "empty.csv").touch()
    df = scan_delimited(
        spark, str(tmp_path), Dialect(";", encoding="cp1252", record_lines=16)
    )
    assert df.columns == HEADER
    assert_rows(df, empty_to_null(rows))
    assert (
        "Broadcast" not in get_physical_plan(df)
        and max(count_rows_per_partition(df)) < len(rows) / 2.5
    )


def test_landed_files_with_duplicate_or_null_ids_are_parsed_separately(spark, table):
    first = make_random_rows(200, '",\nx')
    second = [["\n", "", ""], ["", "", "\n"], ["\n"] * 3] * 20
    files = [
        (1, BOM + to_delimited_text(first, ",")),
        (1, to_delimited_text(second, ",")),
        (None, to_delimited_text(first, ",")),
        (2, None),
    ]
    df = scan_delimited(
        spark,
        table(LANDED_SCHEMA, files),
        Dialect(",", record_lines=16),
        file_column="file",
    )
    expected = [
        *(["1", *row] for row in empty_to_null(first + second)),
        *([None, *row] for row in empty_to_null(first)),
    ]
    assert_rows(df, expected)


def test_unclosed_quote_invalidates_only_its_own_line(spark, table):
    lines = [
        "a,b",
        '1,5" pipe',
        '2,"cut off',
        '3,"three',
        "",
        'lines"',
        '4,"too',
        "",
        "",
        'long"',
        '5,"at the end',
    ]
    files_df = table(LANDED_SCHEMA, [(1, "\n".join(lines))])
    records_df = scan_records(spark, files_df, Dialect(",", record_lines=3), "broken")
    malformed_lines = ['1,5" pipe', '2,"cut off', '4,"too', 'long"', '5,"at the end']
    expected = [
        ("3", "three\n\nlines", None, None),
        *((None, None, line, "unclosed_quote") for line in malformed_lines),
    ]
    assert_rows(records_df.select("record.a", "record.b", "broken.*"), expected)


def test_empty_input_returns_no_records(spark, table):
    assert_rows(
        scan_delimited(
            spark, table(LANDED_SCHEMA, []), Dialect(",", record_lines=2), ["a"]
        ),
        [],
    )


@pytest.mark.parametrize(
    "options",
    [
        {"separator": ";;"},
        {"separator": '"'},
        {"separator": "\t", "record_lines": 2},
        {"null_values": "NA"},
    ],
    ids=str,
)
def test_rejects_invalid_dialect(options):
    with pytest.raises(ValueError):
        Dialect(**{"separator": ",", **options})


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp500"])
def test_rejects_encoding_that_cannot_be_decoded_bytewise(spark, tmp_path, encoding):
    with pytest.raises(ValueError, match="one byte per character"):
        scan_delimited(spark, str(tmp_path), Dialect(",", encoding=encoding))
