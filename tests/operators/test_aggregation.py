import pytest

from tests.support import assert_rows
from tractwise.operators import aggregation
from tractwise.operators.aggregation import Aggregate


def test_dedupe_observations_keeps_minimum_value(table):
    df = table(
        "value int, val string",
        [(3, "a"), (None, "a"), (2, "a"), (None, None), (None, None)],
    )
    assert_rows(aggregation.dedupe_observations(df, "value"), [(2, "a"), (None, None)])


def test_repeated_figures_ignores_redelivered_lines(table):
    rows = [("copy", 1, 1, 5)] * 2 + [
        ("same", 1, 2, 5),
        ("same", 2, 2, None),
        ("two", 1, 3, 5),
        ("two", 1, 4, 6),
    ]
    duplicates_df = aggregation.repeated_figures(
        table("k string, export_id int, line_no int, v int", rows), ["k"], "v"
    )
    assert_rows(duplicates_df, [("same", 2, 5, 5, False), ("two", 2, 5, 6, True)])


def test_rollup_sum_appends_only_missing_parent_rows(table):
    rows = [
        ("a", "1", 1),
        ("a", "2", 2),
        ("b", "1", None),
        ("c", "1", 3),
        ("c", None, 9),
        (None, "1", 4),
    ]
    df = table("parent string, child string, `people ~ a.b` bigint", rows)
    rollup_df = aggregation.rollup_sum(df, ["parent"], "child", ["people ~ a.b"])
    assert_rows(rollup_df, [*rows, ("a", None, 3), ("b", None, 0)])


def test_rollup_mean_ignores_nulls(table):
    rows = [
        ("a", "1", 110.5),
        ("a", "2", 120.5),
        ("a", "3", None),
        ("b", "1", None),
        (None, None, 115.0),
    ]
    rollup_df = aggregation.rollup_mean(
        table("parent string, child string, v double", rows), ["parent"], "child", ["v"]
    )
    assert_rows(rollup_df, [*rows, ("a", None, 115.5), ("b", None, None)])


def test_append_aggregates_does_not_double_count_totals(table):
    df = table("k string, v bigint", [("a", 1), ("a", 2), (None, 4)])
    specs = [
        Aggregate(["k"], {"v": "sum"}, {"kind": "per key"}),
        Aggregate([], {"v": "sum"}, {"kind": "all"}),
    ]
    totals_df = aggregation.append_aggregates(df, specs).filter("kind IS NOT NULL")
    assert_rows(
        totals_df, [("a", 3, "per key"), (None, 4, "per key"), (None, 7, "all")]
    )
    with pytest.raises(ValueError, match="nope"):
        aggregation.append_aggregates(df, [Aggregate(["nope"], {"v": "sum"})])


def test_fingerprint_ignores_only_row_order(table):
    def fingerprint_rows(*rows):
        return aggregation.fingerprint(table("a string, b string", rows))

    assert fingerprint_rows(("x", None), ("y", "z")) == fingerprint_rows(
        ("y", "z"), ("x", None)
    )
    assert fingerprint_rows(("x", None)) != fingerprint_rows((None, "x"))
    assert fingerprint_rows(("x", "y"), ("x", "y")) != fingerprint_rows(
        ("y", "z"), ("y", "z")
    )
