"""Aggregation over high-cardinality keys, with a bounded number of rows per task.

Spark sizes scan tasks by compressed bytes, and each task partially aggregates its input before the shuffle. Export
lines are about 50 times larger in memory than in Parquet and are rarely duplicated, so map-side aggregation uses a lot
of memory for no benefit. This module repartitions first, choosing the partition count from the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import column

TASK_ROWS_SETTING = "spark.tractwise.taskRows"
_DEFAULT_TASK_ROWS = 500_000
# A task may get up to this multiple of its target row count, if that lets map tasks avoid buffering shuffle output.
_STRETCH = 4
# A key is hot if it exceeds this fraction of a task's rows. Sampling is sized to expect the minimum hits for such a key.
_HOT_KEY_SHARE = 0.25
_HOT_KEY_MIN_HITS = 100


def task_rows(spark: SparkSession) -> int:
    """Return the session's ``spark.tractwise.taskRows``, the target number of rows per aggregation task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def compute_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks to use for ``row_count`` rows, at least one per core."""
    target_tasks = row_count / task_rows(spark)
    # Up to this many reduce partitions, map tasks write shuffle output directly. Above it, they sort it in memory.
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return math.ceil(
        max(
            min(target_tasks, bypass_threshold),
            target_tasks / _STRETCH,
            spark.sparkContext.defaultParallelism,
        )
    )


def reduce_groups(
    df: DataFrame, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``reduce(df)`` with skew handling. ``reduce`` must group by ``keys`` and may group by more columns.

    A sampling pass estimates the row count and detects hot keys, of which there are at most a few per task. Hot keys
    are pre-aggregated on the map side, so that none overloads a single task. The estimates only affect partitioning;
    every row is aggregated. ``df`` is scanned twice, or three times if it has hot keys.
    """
    if df.isStreaming or not keys:
        return reduce(df)
    key_columns = list(map(column, keys))
    key_hash = F.xxhash64(*key_columns)
    hot_key_threshold = _HOT_KEY_SHARE * task_rows(df.sparkSession)
    fraction = min(1.0, _HOT_KEY_MIN_HITS / hot_key_threshold)
    group_sizes = (
        df.sample(fraction, seed=0)
        .groupBy(key_hash.alias("hash"))
        .agg((F.count("*") / fraction).alias("rows"))
    )
    hot_hash = F.when(F.col("rows") > hot_key_threshold, F.col("hash"))
    estimated_rows, hot_hashes = group_sizes.agg(
        F.zeroifnull(F.sum("rows")), F.collect_list(hot_hash)
    ).first()
    num_partitions = compute_task_count(df.sparkSession, estimated_rows)
    if not hot_hashes:
        return reduce(df.repartition(num_partitions, *key_columns))
    is_hot = key_hash.isin(hot_hashes)
    return reduce(df.filter(~is_hot).repartition(num_partitions, *key_columns)).union(
        reduce(df.filter(is_hot))
    )
