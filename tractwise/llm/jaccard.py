"""Exact Jaccard similarity join of documents on word shingles, using R-trees of count vectors.

A single tree over the corpus would not fit in one task, so a blocking step first ensures that every similar pair shares
a block. It uses prefix and length filtering: two similar sets share one of their rarest shingles (Chaudhuri et al.,
2006) and have similar sizes. A block thus holds the texts of one size class that share prefix shingles with one leader
text. Within a block, :mod:`count_tree` finds and verifies matches, returning a spanning forest rather than all pairs.

In a large corpus, most long texts share a rare shingle by chance. Each prefix is therefore extended by a margin, and a
similar pair must share at least that many prefix shingles (Wang et al., 2012). A text that shares fewer with the entire
corpus cannot have a match and is pruned before blocking.

Identical texts are deduplicated first. A block larger than a task's fair share is split into partitions, each of which
is joined together with the block's representative text. Texts connected to the representative already form one
component, so only the remaining texts must be compared with all the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.blocks import (
    TextBlock,
    list_array,
    map_texts,
    lengths_to_offsets,
    iter_text_blocks,
)
from tractwise.llm.count_tree import cluster_similar_sets
from tractwise.llm.documents import (
    DOCUMENT_KEY,
    deduplicate_by_key,
    key_columns,
    get_shuffle_partitions,
    stored,
    materialise_result,
    text_digest,
    text_or_empty,
)
from tractwise.llm.shingles import Shingles, build_frequency_table, rarity_keys
from tractwise.operators.graphs import connected_components
from tractwise.operators.joins import join_salted
from tractwise.runtime import broadcast_if_small

_BLOCK_KEY = ["leader", "size_class"]
# Fixed overhead added to each text's byte size, so that partitions of tiny texts also have a bounded row count.
_TEXT_OVERHEAD = 1_000
# Below these thresholds, splitting a key costs more than it saves.
_MIN_PARTITION_BYTES = 64 << 10
_MIN_TASK_ROWS = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the similarity must be 1 to 100 percent."
            )

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum number of shingles that a similar set may be missing."""
        return sizes * (100 - self.percent) // 100

    def listed(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the prefix length: the number of rarest shingles to index."""
        return np.minimum(sizes, self.spare(sizes) + _prefix_margin(sizes))

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the prefix overlap guaranteed with any similar set, even the smallest possible one."""
        min_match_sizes = sizes - self.spare(sizes)
        return np.minimum(min_match_sizes, _prefix_margin(min_match_sizes))


def _prefix_margin(sizes: np.ndarray) -> np.ndarray:
    return sizes // 64 + 2


def _build_shingle_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's identifiers, sizes, ordered shingle prefix (``rarest``) and minimum overlap (``needed``)."""
    frequency_table = docs.sparkSession.sparkContext.broadcast(
        build_frequency_table(docs, similarity.words)
    )

    def profile_texts(texts: TextBlock) -> dict:
        shingles = Shingles.of(texts, similarity.words)
        sizes = np.array(list(map(len, shingles.distinct(shingles.hashes))))
        sorted_keys = shingles.distinct(rarity_keys(shingles, frequency_table.value))
        prefixes = [
            keys[:prefix_length]
            for keys, prefix_length in zip(sorted_keys, similarity.listed(sizes))
        ]
        prefix_array = list_array(
            lengths_to_offsets(list(map(len, prefixes))), np.concatenate(prefixes)
        )
        counts = {
            "n_bytes": np.diff(texts.bounds),
            "n_shingles": sizes,
            "needed": similarity.needed(sizes),
        }
        return {**counts, "rarest": prefix_array}

    keyed_docs = docs.select(
        *key_columns(), "doc_id", text_digest().alias("digest"), "text"
    )
    schema = "n_bytes bigint, n_shingles bigint, needed bigint, rarest array<bigint>"
    return stored(
        map_texts(
            keyed_docs, profile_texts, schema, [*DOCUMENT_KEY, "doc_id", "digest"]
        )
    )


def _assign_blocks(profiles: DataFrame, percent: int) -> DataFrame:
    """Return one row per block and ``digest``, with its ``weight`` and first shared shingle position (``place``).

    Applies positional filtering (Xiao et al., 2008): shingles before the first shared position cannot overlap, which
    bounds the size of a matching text. This bound rules out most shingles that are shared by chance.
    """
    digest_hash = F.xxhash64("digest").alias("handle")
    size = F.col("n_shingles")
    postings = profiles.select(
        digest_hash, size, F.posexplode("rarest").alias("place", "shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("handle").alias("leader"),
        F.max("handle").alias("last"),
        F.min(size).alias("smallest"),
        F.count("*").alias("count"),
    )
    shared_shingles = stored(
        shingle_stats.filter(F.col("leader") != F.col("last")).drop("last")
    )

    def size_class(n_shingles: Column) -> Column:
        return F.floor(F.log(n_shingles) / math.log(max((100 / percent) ** 2, 1.2)))

    max_match_size = (
        F.expr(f"{100 + percent} * (n_shingles - place) DIV {percent}") - size
    )
    can_be_first_match = (100 * F.col("place") <= (100 - percent) * size) & (
        max_match_size >= F.col("smallest")
    )
    grouped_postings = join_salted(
        postings, shared_shingles.drop("count"), ["shingle"], shared_shingles
    ).groupBy("handle", "n_shingles", "leader")
    overlaps = stored(
        grouped_postings.agg(
            F.count("*").alias("found"),
            F.min(F.when(can_be_first_match, F.col("place"))).alias("place"),
        )
    )

    # Duplicate texts contribute once per row to both the required overlap and the observed overlap.
    weight = (F.col("n_bytes") + _TEXT_OVERHEAD).alias("weight")
    distinct_texts = profiles.groupBy(digest_hash, "digest", weight).agg(
        F.sum("needed").alias("needed")
    )
    overlap_totals = overlaps.groupBy("handle").agg(F.sum("found").alias("total"))
    candidates = distinct_texts.join(overlap_totals, "handle").filter(
        F.col("total") >= F.col("needed")
    )
    members = overlaps.filter(F.isnotnull("place")).join(candidates, "handle")
    size_classes = F.explode(
        F.sequence(size_class(size), size_class(F.greatest(size, max_match_size)))
    )
    return stored(
        members.select(
            "leader", size_classes.alias("size_class"), "digest", "weight", "place"
        )
    )


def _required_partitions(weight: Column, fair_share: float, part_bytes: int) -> Column:
    target_bytes = min(part_bytes, max(fair_share, _MIN_PARTITION_BYTES))
    return F.least(F.ceil(F.sum(weight) / target_bytes), F.count(weight))


def _home_partition(num_partitions_column: str) -> Column:
    return F.pmod(F.xxhash64("digest"), num_partitions_column)


def _all_partitions(num_partitions: Column) -> Column:
    return F.sequence(F.lit(0), num_partitions - 1)


def _materialise_candidate_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Materialise the ``text`` of each ``digest`` in a block, so that later steps do not shuffle the rest of the corpus."""
    candidate_digests = broadcast_if_small(stored(members.select("digest").distinct()))
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    return stored(
        texts.groupBy("digest")
        .agg(F.first("text").alias("text"))
        .join(candidate_digests, "digest", "left_semi")
    )


def _join_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the similarity join within each tile, which is identified by block key, ``part`` and ``visit``.

    Returns:
        Each row's block key, ``digest`` and ``weight``, the ``target`` digest that identifies its component in that
        tile, and ``settled`` (whether the component contains the block's representative text).
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("digest")
        shingle_batches = (
            Shingles.of(text_block, similarity.words)
            for _, text_block in iter_text_blocks(tile.to_batches())
        )
        roots = cluster_similar_sets(
            [
                hashes
                for batch in shingle_batches
                for hashes in batch.distinct(batch.hashes)
            ],
            similarity.percent,
        )
        is_settled = np.isin(roots, roots[tile["is_typical"].to_numpy()])
        edges = tile.select([*_BLOCK_KEY, "digest", "weight"]).append_column(
            "target", tile["digest"].take(roots)
        )
        return edges.append_column("settled", pa.array(is_settled))

    tiles_with_text = tiles.select(
        *_BLOCK_KEY, "part", "visit", "digest", "weight", "is_typical"
    ).join(texts, "digest")
    schema = "leader bigint, size_class bigint, digest string, weight bigint, target string, settled boolean"
    return stored(
        tiles_with_text.groupBy(*_BLOCK_KEY, "part", "visit").applyInArrow(
            join_tile, schema
        )
    )


def _build_remaining_tiles(
    edges: DataFrame, blocks: DataFrame, part_bytes: int
) -> DataFrame | None:
    """Build tiles that compare the unsettled texts of split blocks with each other and with the settled texts.

    Unsettled texts are hashed into a block's first partitions, each of which forms a tile with every later partition.
    Returns None if there are no unsettled texts.
    """
    split_block_edges = join_salted(
        edges, blocks.filter(F.col("parts") > 1).select(_BLOCK_KEY), _BLOCK_KEY, blocks
    )
    texts = stored(split_block_edges.drop("target").distinct())
    unsettled_weight, settled_weight = (
        F.when(F.col("settled") == is_settled, F.col("weight"))
        for is_settled in (False, True)
    )
    block_weights = texts.groupBy(_BLOCK_KEY).agg(
        F.sum(unsettled_weight).cast("double").alias("loose"),
        F.sum("weight").alias("whole"),
    )
    total_weight, pairwise_cost = (
        block_weights.dropna()
        .agg(F.sum("whole"), F.sum(F.col("loose") * F.col("whole")))
        .first()
    )
    if total_weight is None:
        return None
    num_tasks = get_shuffle_partitions(edges.sparkSession)
    count_partitions = partial(
        _required_partitions,
        fair_share=max(total_weight / num_tasks, math.sqrt(pairwise_cost / num_tasks)),
        part_bytes=part_bytes,
    )
    partition_counts = texts.groupBy(_BLOCK_KEY).agg(
        count_partitions(unsettled_weight).alias("loose_parts"),
        count_partitions(settled_weight).alias("settled_parts"),
    )
    texts_with_counts = join_salted(
        texts,
        stored(partition_counts.filter(F.col("loose_parts") > 0)),
        _BLOCK_KEY,
        blocks,
    )

    own_partition = F.when(
        F.col("settled"), F.col("loose_parts") + _home_partition("settled_parts")
    ).otherwise(_home_partition("loose_parts"))
    other_partitions = _all_partitions(
        F.col("loose_parts")
        + F.when(F.col("settled"), 0).otherwise(F.col("settled_parts"))
    )
    paired = texts_with_counts.select(
        "*", own_partition.alias("own"), F.explode(other_partitions).alias("other")
    ).filter("own != other")
    tile_columns = {
        "part": F.greatest("own", "other"),
        "visit": F.least("own", "other"),
        "is_typical": F.lit(False),
    }
    return paired.withColumns(tile_columns)


def _build_similarity_edges(
    docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig, part_bytes: int
) -> DataFrame:
    """Build edges between digests that yield the same connected components as the full set of similar pairs."""
    members = _assign_blocks(profiles, similarity.percent)
    fair_share = members.agg(F.zeroifnull(F.sum("weight"))).first()[
        0
    ] / get_shuffle_partitions(docs.sparkSession)
    blocks = members.groupBy(_BLOCK_KEY).agg(
        F.count("*").alias("count"),
        _required_partitions(F.col("weight"), fair_share, part_bytes).alias("parts"),
        F.min(F.struct("place", "digest"))["digest"].alias("typical"),
    )
    blocks = stored(blocks.filter(F.col("count") > 1))
    members = join_salted(members, blocks, _BLOCK_KEY, blocks).withColumn(
        "is_typical", F.col("digest") == F.col("typical")
    )
    partition_ids = F.when(
        F.col("is_typical"), _all_partitions(F.col("parts"))
    ).otherwise(F.array(_home_partition("parts")))
    texts = _materialise_candidate_texts(docs, members)
    edges = _join_tiles(
        members.select(
            "*", F.explode(partition_ids).alias("part"), F.lit(0).alias("visit")
        ),
        texts,
        similarity,
    )

    if not blocks.filter(F.col("parts") > 1).isEmpty():
        if (tiles := _build_remaining_tiles(edges, blocks, part_bytes)) is not None:
            edges = edges.union(_join_tiles(tiles, texts, similarity))
    return edges.select(F.col("digest").alias("source"), "target")


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, part_bytes: int
) -> DataFrame:
    profiles = _build_shingle_profiles(docs, similarity)
    components = connected_components(
        _build_similarity_edges(docs, profiles, similarity, part_bytes)
    ).toDF("digest", "component")

    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    texts = (
        profiles.groupBy("digest")
        .agg(first_doc, F.count("*").alias("count"))
        .join(components, "digest", "left")
    )
    texts = stored(texts.withColumn("component", F.coalesce("component", "digest")))
    component_stats = stored(
        texts.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("count")
        )
    )
    fair_share = max(
        profiles.count() // get_shuffle_partitions(docs.sparkSession), _MIN_TASK_ROWS
    )
    skew_join = partial(join_salted, fair_share=fair_share)
    first_doc_by_digest = skew_join(
        texts.select("digest", "component"),
        component_stats.drop("count"),
        ["component"],
        component_stats,
    )
    assignments = skew_join(
        profiles.drop("rarest"), first_doc_by_digest, ["digest"], texts
    )

    first_doc = F.when(
        F.col("n_shingles") == 0, F.struct(*DOCUMENT_KEY, "doc_id")
    ).otherwise(F.col("first"))
    is_first = (first_doc["id"] == F.col("id")) & (first_doc["tie"] == F.col("tie"))
    return assignments.select(
        *DOCUMENT_KEY,
        "doc_id",
        "n_shingles",
        first_doc["doc_id"].alias("component_id"),
        is_first.alias("is_first"),
    )


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Group documents into connected components of similar pairs. No pair is missed, and similarity is computed exactly.

    Text is tokenised on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit hash. A text that
    is shorter than one shingle uses all its words as a single shingle. A text that is null or has no words never matches.

    Args:
        docs: The corpus.
        similarity: The shingle size and Jaccard threshold.
        part_bytes: Approximate maximum bytes of text per block partition. A task joins at most two partitions at a time.

    Returns:
        For every input row, including duplicates: its key, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
        ``doc_id`` in the component; null only if all are null) and ``is_first`` (whether this document has the smallest
        key in the component).
    """
    return materialise_result(
        docs.sparkSession, partial(_assign_components, docs, similarity, part_bytes)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component of :func:`near_duplicates`: its first document, with all columns."""
    first_doc_keys = (
        near_duplicates(docs, similarity)
        .filter("is_first")
        .select(DOCUMENT_KEY)
        .distinct()
    )
    return deduplicate_by_key(docs).join(first_doc_keys, DOCUMENT_KEY).select("row.*")
