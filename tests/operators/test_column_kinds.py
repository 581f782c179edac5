from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import assert_rows, get_physical_plan
from tractwise.operators.column_kinds import apply_kinds, infer_kinds, profile_kinds

# Each case is (column values, expected kind with "." as the default decimal separator, expected kind with ",").
COLUMN_CASES = [
    (["1", " -20 ", "0", None, "  "], "integer", "integer"),
    (["28079", "08019"], "text", "text"),
    (["12.7", "01.1"], "text", "text"),
    (["1", "1234567890123456"], "text", "text"),
    (["12.340", "7"], "decimal_point", "integer"),
    (["12,340", "7"], "integer", "decimal_comma"),
    (["12.340", "12,340"], "integer", "integer"),
    (["12.340", "1.234.567"], "integer", "integer"),
    (["12.340", "1,234,567"], "decimal_point", "integer"),
    (["12.340", "0.125"], "decimal_point", "decimal_point"),
    (["12.340", "1.234,5"], "decimal_comma", "decimal_comma"),
    (["1e5", "2"], "decimal_point", "decimal_comma"),
    (["1.5", "2,5"], "text", "text"),
    (["1.5", "NaN"], "text", "text"),
    (["2024-02-29"], "date", "date"),
    (["2023-02-29"], "text", "text"),
    (["2024-02-29", "2024-03-10T02:30:00"], "timestamp", "timestamp"),
    (["true", "FALSE"], "boolean", "boolean"),
    ([None, " "], "text", "text"),
]


@pytest.mark.parametrize("decimal", [".", ","])
def test_kind_is_inferred_from_all_column_values(table, decimal):
    df = table(
        "shape int, count string",
        [(n, value) for n, (values, *_) in enumerate(COLUMN_CASES) for value in values],
    )
    profile_df = profile_kinds(df, ["shape"], "count", decimal).select("shape", "kind")
    assert_rows(
        profile_df,
        [(n, kinds[decimal == ","]) for n, (_, *kinds) in enumerate(COLUMN_CASES)],
    )


def test_tolerance_allows_invalid_values_but_not_zero_padded_codes(table):
    trailing_values = {
        "some junk": ["1,500", "n.d."],
        "much junk": ["..", "n.d."],
        "a code": ["5", "05"],
    }
    rows = [
        (name, value)
        for name, values in trailing_values.items()
        for value in ["1"] * 8 + values + [None]
    ]
    profile_df = profile_kinds(
        table("name string, cell string", rows), ["name"], tolerance=0.1
    )
    expected = [
        ("some junk", "integer", 10, 1, 1),
        ("much junk", "text", 10, 0, 0),
        ("a code", "text", 10, 0, 0),
    ]
    assert_rows(profile_df, expected)


def test_infer_kinds_scans_all_rows(spark):
    df = spark.range(1, 50_001, numPartitions=4).selectExpr(
        "id",
        "string(id) AS `a.b`",
        "if(id < 50000, string(id), '0.5') AS cell",
        "if(id < 50000, '1', '01') AS place",
    )
    assert infer_kinds(df) == {
        "a.b": "integer",
        "cell": "decimal_point",
        "place": "text",
    }
    assert (
        infer_kinds(df.limit(0), ["cell"]) == {"cell": "text"}
        and infer_kinds(df.select("id")) == {}
    )


@given(figures=st.lists(st.integers(-(10**14), 10**14), min_size=20, max_size=60))
def test_formatted_numbers_round_trip(table, figures):
    def format_variants(n: int) -> list[str]:
        english_formats = [f"{n:,}", f"{n / 1000:,.3f}", f"{n / 8:.6e}"]
        return [
            *english_formats,
            *(text.translate(str.maketrans(".,", ",.")) for text in english_formats),
        ]

    kinds = dict(
        zip(
            "abcdef",
            ["integer", *["decimal_point"] * 2, "integer", *["decimal_comma"] * 2],
        )
    )
    formatted_df = table(
        ", ".join(f"{name} string" for name in kinds), map(format_variants, figures)
    )
    expected = [
        (n, float(f"{n / 1000:.3f}"), float(f"{n / 8:.6e}")) * 2 for n in figures
    ]
    assert list(map(tuple, apply_kinds(formatted_df, kinds).collect())) == expected


def test_unparseable_values_are_captured_verbatim_or_raise(table):
    rows = [
        ("2024-02-29", "2024-03-10 02:30", "TRUE", " 07", 1),
        (" 2023-02-29", " ", "yes", None, None),
    ]
    raw_df = table(
        "`a.day` string, values string, cells string, code string, other int", rows
    )
    kinds = {"a.day": "date", "values": "timestamp", "cells": "boolean", "code": "text"}
    typed_df = apply_kinds(raw_df, kinds, "misfits")
    assert typed_df.columns == [
        *raw_df.columns,
        "misfits",
    ] and "Exchange" not in get_physical_plan(typed_df)
    assert list(map(tuple, typed_df.collect())) == [
        (date(2024, 2, 29), datetime(2024, 3, 10, 2, 30), True, " 07", 1, None),
        (None, None, None, None, None, {"a.day": " 2023-02-29", "cells": "yes"}),
    ]
    assert_rows(apply_kinds(raw_df, {}, "misfits"), [(*row, None) for row in rows])
    with pytest.raises(
        PySparkException, match="'yes' of cells cannot be read as boolean"
    ):
        apply_kinds(raw_df, {"cells": "boolean"}).collect()


def test_rejects_invalid_arguments(table):
    df = table("cell string", [])
    for message, call in {
        "Unknown kind": lambda: apply_kinds(df, {"cell": "float"}),
        "no columns": lambda: apply_kinds(df, {"absent": "text"}),
        "already": lambda: apply_kinds(df, {}, "Cell"),
        "decimal mark": lambda: infer_kinds(df, decimal="'"),
        "tolerance": lambda: infer_kinds(df, tolerance=5),
    }.items():
        with pytest.raises(ValueError, match=message):
            call()
