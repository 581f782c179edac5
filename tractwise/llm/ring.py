"""Circular ordering of documents by descending id, for comparing each with the next. The last wraps to the first.

Crawlers assign ids in fetch order, so mirrors and revisions tend to have adjacent ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.columns import constant_array, count_at_most, evaluate_once
from tractwise.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    get_shuffle_partitions,
)

# Helper columns that define a row's position in the ring.
RING_COLUMNS = ("slice", "visiting", "key")

_SLICES_PER_TASK = 8
_KEY_TYPE = "array<bigint>"


def build_ring(docs: DataFrame) -> DataFrame:
    """Prepare each row's ``doc_id`` and ``text`` for :func:`lead_in_ring`, followed by :func:`drop_ring_padding`.

    Null texts become empty strings. Rows are range-partitioned into slices using a bounded sample of keys. The last
    document of each slice is copied into the following slice as padding, with wraparound, so that one window per slice
    finds every neighbour and the texts are shuffled only once.
    """
    keyed_df = with_document_key(docs).select(
        "row.doc_id", "text", F.array(*DOCUMENT_KEY).alias("key")
    )
    keys_df = keyed_df.select("key")
    sample_df = keys_df.orderBy(F.xxhash64("key")).limit(
        _SLICES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    )
    upper_bounds = sorted(
        {
            tuple(key)
            for (key,) in sample_df.union(keys_df.agg(F.max("key"))).dropna().collect()
        }
    )

    bucketed_df = keyed_df.withColumn(
        "passed", evaluate_once(count_at_most(upper_bounds, _KEY_TYPE, F.col("key")))
    )
    bounds_passed = F.col("passed")
    is_boundary = F.get(
        constant_array(upper_bounds, _KEY_TYPE), bounds_passed - 1
    ) == F.col("key")
    slice_ids = F.when(
        is_boundary,
        F.array(bounds_passed - 1, bounds_passed % max(len(upper_bounds), 1)),
    ).otherwise(F.array(bounds_passed))
    return bucketed_df.select(
        "doc_id", "text", "key", F.posexplode(slice_ids).alias("visiting", "slice")
    )


def lead_in_ring(value: Column) -> Column:
    """Return ``value`` for the next document. A single document wraps to itself, and duplicate rows are consecutive."""
    return F.lag(value).over(
        Window.partitionBy("slice").orderBy(F.desc("visiting"), "key")
    )


def drop_ring_padding(ring_df: DataFrame) -> DataFrame:
    """Drop the padding rows and helper columns, leaving one row per input row."""
    return ring_df.filter(F.col("visiting") == 0).drop(*RING_COLUMNS)
