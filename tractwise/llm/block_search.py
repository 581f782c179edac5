"""Exact top-k search by inner product, with block-at-a-time pruning (Mallia, Suel and Tonellotto, 2024).

Each shard's documents are ordered so that similar vectors are adjacent, then split into small blocks. A block stores
its vectors as a forward index, along with the maximum of every term. Entries may be negative, so each dimension yields
two terms: the value and its negation. The query-weighted sum of these maxima is an upper bound on the block's scores.
Each query scores blocks in descending order of upper bound and stops once a bound falls below its k-th best score.

Spark pairs every shard with every query group to form tiles. Both sides are bounded in size, and a tile yields at most
k hits per query. Shards are searched in batches of growing size, each using the k-th best scores from earlier batches
as initial thresholds. Later shards can therefore prune from their first block, and the number of shuffled hits grows
only logarithmically with the shard count. Pruning is less effective on poorly clustered vectors, but the result is
always exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.blocks import list_array, run_start_mask
from tractwise.llm.documents import get_shuffle_partitions, stored, materialise_result
from tractwise.llm.vectors import (
    compute_vector_stats,
    vectors_to_matrix,
    packed,
    unpacked,
    filter_valid_integer_vectors,
)
from tractwise.runtime import create_literal_table

_BLOCKS_SCHEMA = "shard bigint, ids array<bigint>, forward binary, maxima binary"
_LAYOUT_SCHEMA = "shards bigint, width bigint, block_size bigint, magnitude bigint"
_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"
# Shards are not split below this size just to increase parallelism.
_MIN_SHARD_VECTORS = 1_024
# Limits the size of a task's intermediate arrays.
_MAX_BATCH_CELLS = 1 << 21
# Each batch multiplies the number of shards searched by this factor. Rows are sharded at random, so a batch adds
# roughly this many times k hits per query.
_SHARD_BATCH_GROWTH = 8
_NO_THRESHOLD = -(2**63)


@dataclass(frozen=True)
class BlockIndex:
    """A materialised index with one row per block: ``shard``, ``ids``, ``forward`` index and term ``maxima``.

    The last two are packed in the smallest integer type that fits ``magnitude``, the largest absolute entry.
    """

    blocks: DataFrame
    shards: int
    width: int
    block_size: int
    magnitude: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to ``path``, which must not exist yet. A partially written index cannot be loaded."""
        self.blocks.write.parquet(f"{path}/blocks", compression="zstd")
        layout = self.shards, self.width, self.block_size, self.magnitude
        create_literal_table(spark, [layout], _LAYOUT_SCHEMA).write.parquet(
            f"{path}/layout"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BlockIndex:
        layout = spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{path}/layout").first()
        return cls(spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks"), *layout)


class Shard(NamedTuple):
    """One task's in-memory blocks, as the arrays ``forward[block, slot, dimension]`` and ``maxima[block, term]``.

    ``ranks`` holds each slot's position in id order. Padding slots have a rank of at least ``size``.
    """

    forward: np.ndarray
    maxima: np.ndarray
    ranks: np.ndarray
    size: int


class Hits(NamedTuple):
    """Search hits as parallel arrays of query index, document rank and score."""

    queries: np.ndarray
    ranks: np.ndarray
    scores: np.ndarray


class ScoreThresholds(NamedTuple):
    """Per-query top-k thresholds. A new hit needs a higher score, or an equal score and a smaller rank."""

    scores: np.ndarray
    ranks: np.ndarray


def _entry_dtype(magnitude: int) -> np.dtype:
    return np.min_scalar_type(-magnitude - 1)


def _score_dtype(max_score: int) -> type:
    """Return the fastest dtype that represents all sums up to ``max_score`` exactly."""
    for bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64)):
        if max_score < 1 << bits:
            return dtype
    raise ValueError(
        "Inner products of these vectors may not fit 64 bits; quantise them more coarsely."
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, int]:
    """Return the vector count, the maximum vector length and the largest absolute entry."""
    count, width, min_value, max_value = compute_vector_stats(df)
    return count, width, max(max_value, -min_value)


def _hash_partition(
    df: DataFrame, num_partitions: int, partition_col: str
) -> DataFrame:
    """Materialise rows with a unique ``serial`` and assign partitions by its hash, so duplicates cause no skew."""
    numbered_df = stored(df.withColumn("serial", F.monotonically_increasing_id()))
    return numbered_df.withColumn(
        partition_col, F.pmod(F.xxhash64("serial"), num_partitions)
    )


def _order_by_kd_split(
    matrix: np.ndarray, indices: np.ndarray, block_size: int
) -> np.ndarray:
    """Order vectors by recursively splitting on the highest-variance dimension until each part fits in a block."""
    if len(indices) <= block_size or not matrix.size:
        return indices
    subset = matrix[indices]
    indices = indices[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    halves = np.split(indices, [-(-len(indices) // (2 * block_size)) * block_size])
    return np.concatenate(
        [_order_by_kd_split(matrix, half, block_size) for half in halves]
    )


def build_blocks(
    rows: pa.Table, width: int, block_size: int, dtype: np.dtype
) -> pa.Table:
    """Split one shard into blocks. The last block is padded with its last vector, leaving its maxima unchanged."""
    rows = rows.sort_by("vec_id")
    matrix = vectors_to_matrix(rows["embedding"].combine_chunks(), width).astype(dtype)
    order = _order_by_kd_split(matrix, np.arange(len(rows)), block_size)
    block_starts = np.arange(0, len(rows), block_size)
    forward = matrix[
        order.take(block_starts[:, None] + np.arange(block_size), mode="clip")
    ]
    return pa.table(
        {
            "shard": rows["shard"].take(block_starts),
            "ids": list_array(
                np.append(block_starts, len(rows)),
                rows["vec_id"].combine_chunks().take(order),
            ),
            "forward": packed(forward),
            "maxima": packed(np.hstack([forward.max(axis=1), -forward.min(axis=1)])),
        }
    )


def load_shard(
    blocks: pa.Table, width: int, block_size: int, dtype: np.dtype
) -> tuple[Shard, pa.Array]:
    """Load :func:`build_blocks` output. Return the blocks ordered by minimum id, and the sorted ids, nulls last."""
    id_lists = blocks["ids"].combine_chunks()
    ids = id_lists.flatten()
    id_order = pc.sort_indices(id_lists.flatten()).to_numpy()
    ranks = np.full((len(blocks), block_size), len(ids))
    ranks[np.arange(block_size) < id_lists.value_lengths().to_numpy()[:, None]] = (
        np.argsort(id_order)
    )
    order = np.argsort(ranks.min(axis=1))
    forward, maxima = (
        unpacked(blocks[name].combine_chunks(), dtype)[order]
        for name in ("forward", "maxima")
    )
    return Shard(
        forward.reshape(len(blocks), block_size, width), maxima, ranks[order], len(ids)
    ), ids.take(id_order)


class _TopKTracker:
    """Tracks each query's current top ``k`` hits and the score and rank thresholds that a new hit must beat."""

    def __init__(self, thresholds: ScoreThresholds, k: int, dtype: np.dtype):
        self.hits = Hits(np.zeros(0, int), np.zeros(0, int), np.zeros(0, dtype))
        self._k = k
        self.floors = thresholds.scores.astype(dtype)
        self._floor_ranks = thresholds.ranks.astype(int)

    def admits(
        self, queries: np.ndarray, ranks: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        thresholds = self.floors[queries]
        return (scores > thresholds) | (
            (scores == thresholds) & (ranks < self._floor_ranks[queries])
        )

    def add(self, hits: Hits) -> None:
        queries, ranks, scores = map(np.concatenate, zip(self.hits, hits))
        order = np.lexsort((ranks, -scores, queries))
        positions = np.arange(len(order)) - np.searchsorted(
            queries[order], queries[order]
        )
        top_k = order[positions < self._k]
        kth = order[positions == self._k - 1]
        self.hits = Hits(queries[top_k], ranks[top_k], scores[top_k])
        self.floors[queries[kth]], self._floor_ranks[queries[kth]] = (
            scores[kth],
            ranks[kth],
        )


def _score_blocks(
    shard: Shard,
    vectors: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[Hits]:
    """Score each block against its paired queries in one matrix product, dropping scores below the threshold."""
    order = np.argsort(blocks, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(blocks[order]))
    for block, block_queries in zip(
        blocks[order[run_starts]], np.split(queries[order], run_starts[1:])
    ):
        scores = vectors.take(block_queries, axis=0) @ shard.forward[block].T.astype(
            vectors.dtype
        )
        rows, slots = np.divmod(
            np.flatnonzero(scores >= thresholds[block_queries, None]), scores.shape[1]
        )
        yield Hits(block_queries[rows], shard.ranks[block, slots], scores[rows, slots])


def search_shard(
    shard: Shard,
    vectors: np.ndarray,
    k: int,
    excluded_ranks: np.ndarray,
    thresholds: ScoreThresholds | None = None,
) -> tuple[Hits, int]:
    """Return each query's top ``k`` hits that beat the optional ``thresholds``, and the number of blocks scored.

    All queries advance together through batches of blocks that double in size. ``excluded_ranks`` gives each query a
    half-open range ``[start, stop)`` of document ranks to skip.
    """
    bounds = np.maximum(np.hstack([vectors, -vectors]), 0) @ shard.maxima.T.astype(
        vectors.dtype
    )
    block_order = np.argsort(-bounds, axis=1, kind="stable")
    min_ranks = shard.ranks.min(axis=1)
    thresholds = thresholds or ScoreThresholds(
        np.full(len(vectors), _NO_THRESHOLD), np.zeros(len(vectors))
    )
    tracker = _TopKTracker(thresholds, k, vectors.dtype)
    active = np.arange(len(vectors))
    offset, batch_size, num_scored = 0, 1, 0
    while True:
        blocks = block_order[active, offset : offset + batch_size]
        unpruned = tracker.admits(
            active[:, None], min_ranks[blocks], bounds[active[:, None], blocks]
        )
        queries = active[np.nonzero(unpruned)[0]]
        if not len(queries):
            return tracker.hits, num_scored
        hits = Hits(
            *map(
                np.concatenate,
                zip(
                    *_score_blocks(
                        shard, vectors, queries, blocks[unpruned], tracker.floors
                    )
                ),
            )
        )
        start, stop = excluded_ranks[hits.queries].T
        is_valid = (
            tracker.admits(*hits)
            & (hits.ranks < shard.size)
            & ((hits.ranks < start) | (hits.ranks >= stop))
        )
        tracker.add(Hits(*(values[is_valid] for values in hits)))
        active = active[unpruned[:, -1]]
        offset = offset + batch_size
        num_scored = num_scored + len(queries)
        batch_size = max(
            1,
            min(
                2 * batch_size,
                _MAX_BATCH_CELLS // (shard.ranks.shape[1] * len(vectors)),
            ),
        )


def _get_thresholds(queries: pa.RecordBatch, sorted_ids: np.ndarray) -> ScoreThresholds:
    """Build thresholds from each query's k-th hit in other shards, ranking its id within ``sorted_ids``."""
    ranks = np.searchsorted(sorted_ids, queries["floor_id"].fill_null(0).to_numpy())
    ranks[queries["floor_id"].is_null().to_numpy(zero_copy_only=False)] = len(
        sorted_ids
    )
    return ScoreThresholds(queries["floor"].fill_null(_NO_THRESHOLD).to_numpy(), ranks)


def _search_tile(
    shard: Shard, ids: pa.Array, queries: pa.Table, k: int, skip_own: bool, dtype: type
) -> pa.Table:
    sorted_ids = ids.drop_null().to_numpy()
    batch_size = max(1, _MAX_BATCH_CELLS // max(len(shard.ranks), 16 * k))
    results = []
    for batch in queries.combine_chunks().to_batches(batch_size):
        query_ids = batch["vec_id"].fill_null(0).to_numpy()
        excluded_ranks = np.column_stack(
            [np.searchsorted(sorted_ids, query_ids, side) for side in ("left", "right")]
        )
        excluded_ranks[
            batch["vec_id"].is_null().to_numpy(zero_copy_only=False) | (not skip_own)
        ] = 0
        vectors = vectors_to_matrix(batch["embedding"], shard.forward.shape[2]).astype(
            dtype
        )
        hits, _ = search_shard(
            shard, vectors, k, excluded_ranks, _get_thresholds(batch, sorted_ids)
        )
        query_cols = {
            "query": batch["serial"].take(hits.queries),
            "query_id": batch["vec_id"].take(hits.queries),
        }
        results.append(
            pa.table(
                {
                    **query_cols,
                    "vec_id": ids.take(hits.ranks),
                    "score": hits.scores.astype(np.int64),
                }
            )
        )
    return pa.concat_tables(results)


def iter_shard_batches(num_shards: int, initial_size: int) -> Iterator[range]:
    """Yield all shard numbers in ranges that grow geometrically from ``initial_size``."""
    start, stop = 0, initial_size
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * _SHARD_BATCH_GROWTH


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def build_index(
    vectors: DataFrame, block_size: int = 32, shard_entries: int = 1 << 22
) -> BlockIndex:
    """Index all valid integer vectors. See :mod:`vectors` for how malformed rows are handled.

    Args:
        vectors: The document vectors.
        block_size: Number of vectors per block. Smaller blocks give tighter bounds, but more bounds to compute.
        shard_entries: Approximate maximum number of entries (vectors times width) per task.
    """
    if block_size < 1:
        raise ValueError("A block must hold at least one vector.")
    spark = vectors.sparkSession
    valid_df = filter_valid_integer_vectors(vectors)
    count, width, magnitude = _compute_vector_stats(valid_df)
    parallelism = min(get_shuffle_partitions(spark), count // _MIN_SHARD_VECTORS)
    num_shards = max(1, parallelism, -(-count * max(width, 1) // shard_entries))

    def index_shard(shard: pa.Table) -> pa.Table:
        return build_blocks(shard, width, block_size, _entry_dtype(magnitude))

    def build_blocks_df() -> DataFrame:
        return (
            _hash_partition(valid_df, num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(index_shard, _BLOCKS_SCHEMA)
        )

    return BlockIndex(
        materialise_result(spark, build_blocks_df),
        num_shards,
        width,
        block_size,
        magnitude,
    )


def search(
    index: BlockIndex,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    group_entries: int = 1 << 22,
) -> DataFrame:
    """Return the top ``k`` documents by inner product for each valid query, or all of them if there are fewer.

    Args:
        index: The document index.
        queries: Integer query vectors. Each row is searched independently, even if it is a duplicate or has a null id.
        k: Number of hits per query.
        skip_own: Exclude documents with the same id as the query. A null id never matches.
        group_entries: Approximate maximum number of entries (queries times the greater of width and ``k``) per task.

    Returns:
        ``query_id``, ``rank`` (1-based; ties go to the smaller id, nulls last), ``vec_id`` and the exact ``score``.
        Vectors whose scores could overflow 64 bits raise ``ValueError``.
    """
    if k < 1:
        raise ValueError("Ask for at least one hit.")
    spark = queries.sparkSession
    valid_df = filter_valid_integer_vectors(queries)
    count, width, magnitude = _compute_vector_stats(valid_df)
    num_groups = max(1, -(-count * max(width, k) // group_entries))
    layout = index.width, index.block_size, _entry_dtype(index.magnitude)
    dtype = _score_dtype(index.width * index.magnitude * magnitude)

    def search_tile(blocks: pa.Table, query_group: pa.Table) -> pa.Table:
        if not len(blocks) or not len(query_group):
            return pa.table(
                dict.fromkeys(
                    ["query", "query_id", "vec_id", "score"], pa.array([], pa.int64())
                )
            )
        return _search_tile(
            *load_shard(blocks, *layout), query_group, k, skip_own, dtype
        )

    def replicate_to_tiles(df: DataFrame, col_name: str, partitions: range):
        return df.withColumn(
            col_name, F.expr(f"explode(sequence({partitions[0]}L, {partitions[-1]}L))")
        ).groupBy("shard", "group")

    def search_shards(shards: range, queries_df: DataFrame) -> DataFrame:
        blocks = replicate_to_tiles(
            index.blocks.filter(F.col("shard").between(shards[0], shards[-1])),
            "group",
            range(num_groups),
        )
        return blocks.cogroup(
            replicate_to_tiles(queries_df, "shard", shards)
        ).applyInArrow(search_tile, _HITS_SCHEMA)

    # The first shard batch has just enough tiles to reach full parallelism.
    first_batch, *later_batches = iter_shard_batches(
        index.shards, -(-get_shuffle_partitions(spark) // num_groups)
    )
    queries_df = _hash_partition(valid_df, num_groups, "group")
    top_k_df = _top_k_hits(
        search_shards(
            first_batch,
            queries_df.selectExpr(
                "*", "bigint(NULL) AS floor", "bigint(NULL) AS floor_id"
            ),
        ),
        k,
    )
    for shards in later_batches:
        top_k_df = stored(top_k_df)
        thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
            "query AS serial", "score AS floor", "vec_id AS floor_id"
        )
        top_k_df = _top_k_hits(
            top_k_df.drop("rank").unionByName(
                search_shards(
                    shards, stored(queries_df.join(thresholds_df, "serial", "left"))
                )
            ),
            k,
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
