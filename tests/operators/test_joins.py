import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from tractwise.operators import joins
from tractwise.runtime import BROADCAST_LIMIT_SETTING


@pytest.mark.parametrize(
    ("how", "tasks"),
    [("inner", 1), ("inner", 40), ("left", 40), ("semi", 40), ("anti", 40)],
)
def test_hot_keys_are_spread_across_partitions_when_lookup_exceeds_broadcast_limit(
    spark, configure, many_partitions, how, tasks
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure(joins.HOT_KEY_SETTING, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    key_expr = "CASE WHEN id % 3 = 0 THEN 6 WHEN id % 3 = 1 THEN 7 WHEN id > 9 THEN id END AS key"
    skewed_df = spark.range(6000, numPartitions=tasks).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    partition_counts_df = (
        joined_df.filter("key IN (6, 7)")
        .withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 700


def test_merge_indicators_matches_null_keys_and_keeps_nulls_from_first_table(table):
    first_df = table(
        "k string, shared int", [(None, None), ("a", 1), ("only first", 2)]
    )
    second_df = table("k string, shared int, extra int", [(None, 7, 3), ("a", 8, 4)])
    assert_rows(
        joins.merge_indicators([first_df, second_df], ["k"]),
        [(None, None, 3), ("a", 1, 4)],
    )


def test_merge_indicators_returns_no_rows_when_intermediate_join_is_empty(table):
    first_df = table("k int, a int", [(1, 1)])
    empty_df = table("k int, b int", [])
    last_df = table("k int, c int", [(1, 1)])
    assert_rows(joins.merge_indicators([first_df, empty_df, last_df], ["k"]), [])


def test_upsert_matches_null_keys(table):
    target_df = table("k string, v int", [(None, 1), ("a", 2)])
    updates_df = table("v int, k string", [(3, None), (4, "b")])
    assert_rows(
        joins.upsert(target_df, updates_df, ["k"]), [(None, 3), ("a", 2), ("b", 4)]
    )


def test_expand_to_provinces_keeps_unmatched_rows_from_both_sides(table):
    observations_df = table(
        "community_code string, v int", [("09", 1), (None, 2), ("77", 3)]
    )
    provinces_df = table(
        "community_code string, province string",
        [("09", "08"), ("09", "17"), ("13", "28")],
    )
    expected = [
        ("09", 1, "08"),
        ("09", 1, "17"),
        (None, 2, None),
        ("77", 3, None),
        ("13", None, "28"),
    ]
    assert_rows(joins.expand_to_provinces(observations_df, provinces_df), expected)


def test_decode_dimensions_does_not_duplicate_or_drop_rows(table):
    entries = [("sex", "1", "Woman"), ("sex", "1", "Female")]
    entries += [("age", "1", "1 year"), ("age", "9", None), ("age", None, "?")]
    dictionary_df = table("field string, code string, label string", entries)
    coded_df = table("sex string, age string", [("1", "1"), ("2", "9"), (None, None)])
    decoded_df = joins.decode_dimensions(
        coded_df, dictionary_df, ["sex", "age"], "field", "code", "label"
    )
    assert_rows(decoded_df, [("Female", "1 year"), ("2", "9"), (None, None)])


def test_translate_by_position_keeps_original_value_when_label_is_missing(table):
    df = table(
        "word string, line int",
        [("dos", 5), ("uno", 2), (None, 1), ("uno", 9), ("tres", 7)],
    )
    labels_df = table("position int, label string", [(0, "one"), (1, "two")])
    translated_df = joins.translate_by_position(df, "word", labels_df, ["line"]).select(
        "line", "label"
    )
    assert_rows(
        translated_df, [(1, None), (2, "one"), (5, "two"), (7, "tres"), (9, "one")]
    )
