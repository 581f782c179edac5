"""Size-balanced sharding by minimax contiguous partitioning, using only built-in Spark functions.

Identical texts form a group that must not be split. Groups are ordered by digest, which also randomizes the corpus
order. A binary search finds the minimum capacity at which greedily filling the shards in that order fits every group.
Shard boundaries are then spaced as evenly as that capacity allows.

Groups are never collected to the driver. The search runs on ranges of groups that share a digest prefix and assumes
that a multi-group range can be split anywhere, which gives a lower bound on the capacity. Spark then refines the ranges
near each boundary by one more prefix digit, and the search is repeated. Once all boundaries fall between ranges they
are feasible, so the capacity is the true minimum. Each pass collects at most a few hundred rows per shard.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import column, constant_array, count_at_most
from tractwise.llm.documents import stored, text_digest, text_or_empty
from tractwise.operators.ordering import number_rows
from tractwise.operators.reshape import column_names

# Refinement shifts boundaries slightly, so also split this many ranges on each side of the one containing a boundary.
_NEIGHBOURS = 16
_PLACEMENT = ("size", "shard", "slot")


class _PrefixRange(NamedTuple):
    prefix: str
    size: int
    rows: int
    atomic: bool


class ShardPlan(NamedTuple):
    """The starting digest prefix and row offset of each non-empty shard."""

    first_digests: list[str]
    first_rows: list[int]


def _split_ranges(
    df: DataFrame, prefixes: Sequence[str], digits: int = 1
) -> list[_PrefixRange]:
    """Split the given prefix ranges into subranges by extending each prefix by ``digits`` digits."""
    prefix_exprs = []
    for length, prefix_group in groupby(sorted(prefixes, key=len), len):
        has_prefix = F.expr(
            f"left(digest, {length}) IN ({', '.join(map(repr, prefix_group))})"
        )
        prefix_exprs.append(
            F.when(has_prefix, F.substring("digest", 1, length + digits))
        )
    matched_df = df.select(
        "digest", "size", F.coalesce(*prefix_exprs).alias("prefix")
    ).filter(F.isnotnull("prefix"))
    ranges_df = matched_df.groupBy("prefix").agg(
        F.sum("size"), F.count("*"), F.min("digest") == F.max("digest")
    )
    return [_PrefixRange(*row) for row in ranges_df.collect()]


def _greedy_fill(
    ranges: Sequence[_PrefixRange],
    offsets: Sequence[int],
    capacity: int,
    num_shards: int,
) -> list[int]:
    """Return each shard's end byte offset when filled greedily. A group larger than ``capacity`` gets its own shard."""
    stops, start = [], 0
    for _ in range(num_shards):
        stop = min(start + capacity, offsets[-1])
        idx = bisect_right(offsets, stop) - 1
        if idx < len(ranges) and ranges[idx].atomic:
            stop = offsets[idx] if offsets[idx] > start else offsets[idx + 1]
        stops.append(start := stop)
    return stops


def _find_min_capacity(
    ranges: Sequence[_PrefixRange], offsets: Sequence[int], num_shards: int
) -> int:
    capacities = range(1, offsets[-1] + 1)
    return 1 + bisect_left(
        capacities,
        True,
        key=lambda size: _greedy_fill(ranges, offsets, size, num_shards)[-1]
        == offsets[-1],
    )


def _balanced_boundaries(
    offsets: Sequence[int], capacity: int, num_shards: int
) -> list[int]:
    """Return the index of each shard's first range, avoiding the underfilled trailing shards of greedy filling.

    Each shard takes an even share of the remaining bytes, exceeding it only as far as needed for the rest to fit.
    """
    num_ranges = len(offsets) - 1
    min_starts = [num_ranges]
    for _ in range(min(num_shards, num_ranges) - 1):
        min_starts.append(
            max(
                0,
                min(
                    bisect_left(offsets, offsets[min_starts[-1]] - capacity),
                    min_starts[-1] - 1,
                ),
            )
        )
    shard_starts = [0]
    for remaining_shards in reversed(range(1, len(min_starts))):
        start_offset = offsets[shard_starts[-1]]
        max_start = max(
            bisect_right(offsets, start_offset + capacity) - 1, shard_starts[-1] + 1
        )
        target_start = bisect_left(
            offsets,
            start_offset - (start_offset - offsets[-1]) // (remaining_shards + 1),
        )
        shard_starts.append(
            min(
                max(target_start, min_starts[remaining_shards]),
                max_start,
                num_ranges - remaining_shards,
            )
        )
    return shard_starts


def plan_shards(df: DataFrame, num_shards: int) -> ShardPlan:
    """Compute the shard boundaries that minimize the size of the largest shard.

    ``df`` must be materialized, with a hexadecimal ``digest`` and a positive ``size`` in every row. If a single group
    exceeds an even share, the largest of the other shards is minimized as well.
    """
    ranges = sorted(_split_ranges(df, [""], digits=3))
    if not ranges:
        return ShardPlan([], [])
    while True:
        offsets = list(accumulate((rng.size for rng in ranges), initial=0))
        capacity = _find_min_capacity(ranges, offsets, num_shards)
        stops = _greedy_fill(ranges, offsets, capacity, num_shards)
        boundaries = [bisect_right(offsets, stop) - 1 for stop in stops]
        if all(offsets[idx] == stop for idx, stop in zip(boundaries, stops)):
            break
        nearby_ranges = {
            rng
            for idx in boundaries
            for rng in ranges[max(0, idx - _NEIGHBOURS) : idx + _NEIGHBOURS + 1]
        }
        ranges_to_split = {rng for rng in nearby_ranges if not rng.atomic}
        ranges = sorted(
            [
                *set(ranges) - ranges_to_split,
                *_split_ranges(df, [rng.prefix for rng in ranges_to_split]),
            ]
        )

    shard_starts = _balanced_boundaries(offsets, capacity, num_shards)
    row_offsets = list(accumulate((rng.rows for rng in ranges), initial=0))
    return ShardPlan(
        [ranges[idx].prefix for idx in shard_starts],
        [row_offsets[idx] for idx in shard_starts],
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    row_bytes: int = 8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row to one of ``num_shards`` shards of nearly equal byte size, co-locating identical texts.

    Null and empty texts form one group. Duplicate rows and rows with a null id each get their own slot. If there are
    fewer groups than shards, the trailing shards are empty.

    Returns:
        The ``keep`` columns, plus ``size`` (the text's UTF-8 bytes plus ``row_bytes``), ``shard`` and ``slot`` (the
        row's position in its shard, ordered by digest and ``doc_id``). These replace any ``keep`` columns of the same
        name. ``shard`` and ``slot`` are zero-based.
    """
    if num_shards < 1 or row_bytes < 1:
        raise ValueError(
            "There must be at least one shard, and a row must take at least one byte."
        )
    passthrough = F.struct(
        *(column(name) for name in keep if name.lower() not in _PLACEMENT)
    )
    size = F.octet_length(text_or_empty()).cast("bigint") + row_bytes
    digests_df = stored(
        docs.select(
            text_digest().alias("digest"),
            "doc_id",
            size.alias("size"),
            passthrough.alias("row"),
        )
    )
    plan = plan_shards(digests_df, num_shards)
    shard = count_at_most(plan.first_digests, "string", F.col("digest")) - 1
    sharded_df = number_rows(
        digests_df, ["digest", "doc_id"], "position", start=0
    ).withColumn("shard", shard)
    slot = F.col("position") - F.get(constant_array(plan.first_rows, "bigint"), "shard")
    return sharded_df.select("row.*", "size", "shard", slot.alias("slot"))


def write_shards(
    docs: DataFrame, path: str, num_shards: int, row_bytes: int = 8
) -> DataFrame:
    """Write all rows and columns as Parquet to ``<path>/shard=<n>``, partitioned by :func:`assign_shards`.

    Multiple tasks write each shard, and reading its files in name order yields rows in ``slot`` order. The path must
    not already exist. Input columns named ``size``, ``shard`` or ``slot`` are renamed to ``size (2)`` and so on.

    Returns:
        One row per non-empty ``shard``, with its ``rows`` and ``size`` as read back from the written files.
    """
    docs = docs.toDF(*column_names(docs.columns, _PLACEMENT).values())
    sharded_df = assign_shards(
        docs, num_shards, row_bytes, docs.columns
    ).repartitionByRange("shard", "slot")
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
