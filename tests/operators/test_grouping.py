import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, count_rows_per_partition
from tractwise.operators.grouping import (
    TASK_ROWS_SETTING,
    reduce_groups,
    compute_task_count,
)


@pytest.mark.parametrize("rows", [5_000, 20_000])
def test_partition_size_stays_bounded_as_input_grows(spark, configure, rows):
    configure(TASK_ROWS_SETTING, 1_000)
    partition_sizes = count_rows_per_partition(
        reduce_groups(spark.range(rows), ["id"], lambda df: df.groupBy("id").count())
    )
    assert sum(partition_sizes) == rows and max(partition_sizes) < 1_300


def test_task_size_grows_fourfold_before_task_count_requires_shuffle_buffering(spark):
    row_counts_in_millions = [0, 50, 100, 300, 400, 1_000]
    assert [
        compute_task_count(spark, millions * 10**6)
        for millions in row_counts_in_millions
    ] == [2, 100, 200, 200, 200, 500]


def test_hot_key_is_partially_aggregated_map_side(spark, configure):
    configure(TASK_ROWS_SETTING, 1_000)
    skewed_df = spark.range(6_000, numPartitions=5).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("a.key")
    )

    def count_rows_and_tasks(df):
        tagged_df = df.withColumn("task", F.spark_partition_id())
        return tagged_df.groupBy("`a.key`").agg(
            F.count("*"), F.size(F.collect_set("task"))
        )

    expected = [(None, 4_000, 5), *((key, 1, 1) for key in range(0, 6_000, 3))]
    assert_rows(reduce_groups(skewed_df, ["a.key"], count_rows_and_tasks), expected)
