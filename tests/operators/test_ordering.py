import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan
from tractwise.operators import ordering

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_sort_nulls_last(table):
    df = table("v int, tie int", [(None, 1), (2, 2), (2, 1), (-1, 9)])
    assert ordering.sort_nulls_last(df, "v", ["tie"]).collect() == [
        (-1, 9),
        (2, 1),
        (2, 2),
        (None, 1),
    ]


def test_pick_row_per_group(table):
    df = table(
        "position int, k string, v string",
        [(2, "a", None), (1, "a", "x"), (5, None, "y")],
    )
    assert_rows(
        ordering.pick_row_per_group(df, ["k"], ["position"]),
        [(1, "a", "x"), (5, None, "y")],
    )
    assert_rows(
        ordering.pick_row_per_group(df, ["k"], ["position"], last=True),
        [(2, "a", None), (5, None, "y")],
    )
    assert_rows(ordering.pick_row_per_group(df, [], ["position"]), [(1, "a", "x")])
    assert_rows(ordering.pick_row_per_group(df.limit(0), [], ["position"]), [])


def test_assigns_years_to_rows_after_first_marker(table):
    links = [
        ("p", 0, "a"),
        ("p", 1, "marker"),
        ("p", 4, "b"),
        ("p", 6, "marker"),
        ("no marker", 0, "c"),
    ]
    df = table("page string, position int, href string", links)
    after_marker_df = ordering.rows_after_marker(
        df, ["page"], "position", F.col("href") == "marker"
    )
    assert_rows(
        ordering.assign_years(after_marker_df, ["page"], "position"),
        [("p", 4, "b", 2021), ("p", 6, "marker", 2022)],
    )


def test_number_rows_is_consecutive_across_partitions(table):
    rng = random.Random(1)
    values = [rng.choice([None, 5, rng.randrange(100)]) for _ in range(900)]
    numbered_df = ordering.number_rows(
        table("v int", [[value] for value in values]), ["v"], "position"
    )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert_rows(
        numbered_df,
        [(value, position) for position, value in enumerate(sorted_values, 1)],
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_number_rows_spreads_identical_rows_across_partitions(spark):
    constant_df = spark.range(0, 7000, numPartitions=14).select(
        (F.col("id") * 0).alias("v")
    )
    numbered_df = ordering.number_rows(constant_df, ["v"], "position")
    assert len(numbered_df.inputFiles()) == 7
    assert_rows(numbered_df, [(0, position) for position in range(1, 7001)])


def test_prefix_sum_carries_across_partitions_of_hot_group(table):
    rng = random.Random(2)
    rows = [
        ("hot" if key % 2 else f"group {key % 40}", key, rng.randrange(-5, 50))
        for key in range(600)
    ]
    expected = []
    for group, key, weight in rows:
        weights = {k: w for g, k, w in rows if g == group}
        expected.append(
            (
                group,
                key,
                weight,
                sum(w for k, w in weights.items() if k < key),
                sum(weights.values()),
            )
        )
    assert_rows(
        ordering.with_prefix_sum(
            table("g string, k int, w bigint", rows), ["g"], "k", "w"
        ),
        expected,
    )
