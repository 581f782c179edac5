"""Order-dependent operators. DataFrames are unordered, so each operator takes explicit sort columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.columns import constant_array, quoted
from tractwise.runtime import materialize_to_parquet
from tractwise.vocabulary import FIRST_CENSUS_YEAR


def _nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(quoted(name)) for name in columns]


def sort_nulls_last(
    df: DataFrame, value_col: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``value_col`` ascending with nulls last, then by the ``tie_break`` columns."""
    return df.orderBy(*_nulls_last([value_col, *tie_break]))


def pick_row_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    last: bool = False,
) -> DataFrame:
    """Keep the first (or last) row of each group. Map-side partial aggregation makes this safe for skewed groups."""
    non_key_cols = [quoted(name) for name in df.columns if name not in partition_by]
    agg_func = F.max_by if last else F.min_by
    selected_row = agg_func(
        F.struct(*non_key_cols), F.struct(*map(quoted, order_by))
    ).alias("_chosen")
    aggregated = df.groupBy(*map(quoted, partition_by)).agg(selected_row)
    if not partition_by:
        aggregated = aggregated.filter(F.isnotnull("_chosen"))
    return aggregated.select(*map(quoted, partition_by), "_chosen.*").selectExpr(
        *map(quoted, df.columns)
    )


def rows_after_marker(
    df: DataFrame, partition_by: Sequence[str], order_by: str, marker: Column
) -> DataFrame:
    """Keep the rows after the first row matching ``marker`` in each group. Groups with no match are dropped.

    Intended for groups that come from a single document, such as the links on a page.
    """
    position = F.col(quoted(order_by))
    marker_position = F.min(F.when(marker, position)).over(
        Window.partitionBy(*map(quoted, partition_by))
    )
    return (
        df.withColumn("_marker", marker_position)
        .filter(position > F.col("_marker"))
        .drop("_marker")
    )


def assign_years(
    manifest: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    start: int = FIRST_CENSUS_YEAR,
) -> DataFrame:
    """Add a ``year`` column that counts up from ``start`` by the dense rank of ``order_by`` within each group."""
    window = Window.partitionBy(*map(quoted, partition_by)).orderBy(quoted(order_by))
    return manifest.withColumn("year", F.dense_rank().over(window) + (start - 1))


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition ID as ``_slice`` and an ``_id`` consecutive within it.

    The result is materialized because Spark resamples the range boundaries on every evaluation. Ties are broken by
    input partition ID, so that even a large number of equal rows is spread across many partitions.
    """
    sort_cols = _nulls_last([*order_by, "_origin"])
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    indexed_df = sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    return materialize_to_parquet(indexed_df.drop("_origin"))


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers, ascending by ``order_by`` with nulls last.

    An unpartitioned window would run in a single task. Instead, each range partition is numbered independently and
    offset by the row counts of the preceding partitions. Only one summary row per shuffle partition is collected.
    """
    partitioned = _range_partition(df, order_by)
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    start_rows = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    offsets = {
        partition_id: start_row - min_id
        for (partition_id, min_id, _), start_row in zip(partition_stats, start_rows)
    }
    offset_array = constant_array(
        map(offsets.get, range(max(offsets, default=0) + 1)), "bigint"
    )
    return partitioned.select(
        *map(quoted, df.columns),
        (F.col("_id") + F.get(offset_array, "_slice")).alias(output_col),
    )


def distinct_in_order(
    df: DataFrame, col: str, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Return the distinct values of ``col``, numbered from 0 in order of first appearance."""
    first_occurrences = df.groupBy(quoted(col)).agg(
        F.min(F.struct(*map(quoted, order_by))).alias("_first")
    )
    return number_rows(first_occurrences, ["_first", col], output_col, start=0).drop(
        "_first"
    )


def with_prefix_sum(
    df: DataFrame, partition_by: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` within each group as ``before``, and the group sum as ``total``.

    ``order_by`` must be unique within a group, and the group keys must be non-null. A skewed group is split across
    range partitions, each of which combines its local running sum with the subtotals of the others. At most two groups
    per partition cross its boundaries, so the broadcast table of subtotals is bounded by the shuffle partition count.
    """
    partitioned = _range_partition(df, [*partition_by, order_by])
    subtotal_keys = [*partition_by, "_slice"]
    group_window = Window.partitionBy(*partition_by)
    subtotals = partitioned.groupBy(*subtotal_keys).agg(F.sum(value_col).alias("_sum"))
    cross_partition_sums = subtotals.select(
        *subtotal_keys,
        F.sum("_sum")
        .over(group_window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier"),
        F.sum("_sum").over(group_window).alias("_total"),
        F.count("*").over(group_window).alias("_pieces"),
    ).filter(F.col("_pieces") > 1)

    local_window = Window.partitionBy(*subtotal_keys)
    running_sum = F.sum(value_col).over(
        local_window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned.join(
        F.broadcast(cross_partition_sums), subtotal_keys, "left"
    ).select(
        *map(quoted, df.columns),
        (F.zeroifnull(running_sum) + F.zeroifnull("_earlier")).alias("before"),
        F.coalesce("_total", F.sum(value_col).over(local_window)).alias("total"),
    )
