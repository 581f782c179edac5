"""Set similarity self-join within a single task, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set becomes a point whose coordinates are its token counts per bucket. The sum
of the element-wise minima is an upper bound on the overlap of two sets. The same bound holds between a point and the
upper corner of a bounding box, so a whole subtree can be pruned in one step (Zhang et al., "An Efficient Framework for
Exact Set Similarity Search Using Tree Structure Indexes", 2017). The remaining candidate pairs are verified against
their tokens.

Pages generated from one template would all fill the same coordinates and defeat pruning. Tokens that occur in most sets
are therefore added to the bound separately, and a point counts the common tokens that are *missing* from its set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tractwise.llm.blocks import lengths_to_offsets, concat_ranges
from tractwise.operators.kernels import union_components

_FANOUT = 8
_GROUP_LIMITS = 16, 4_096
# Limits the size of the intermediate arrays used for search and verification.
_MAX_BATCH_CELLS = 1 << 20


def _overlap_thresholds(
    sizes: np.ndarray, credits: np.ndarray | float, percent: int
) -> np.ndarray:
    """Return per-set thresholds. A pair is similar if ``100 + percent`` times its counted overlap reaches their sum."""
    return percent * np.maximum(sizes, 1.0) - (100 + percent) * credits


def _encode_unary(points: np.ndarray) -> np.ndarray:
    """Encode counts in unary, packed into 64-bit words, so that bitwise AND gives minima and OR gives maxima."""
    widths = points.max(axis=0).astype(np.int64)
    buckets = np.repeat(np.arange(len(widths)), widths)
    bit_positions = concat_ranges(0, widths)
    packed = np.zeros((len(points), len(bit_positions) // 64 * 8 + 8), np.uint8)
    batch_size = max(1, _MAX_BATCH_CELLS // (len(bit_positions) + 1))
    for start in range(0, len(points), batch_size):
        bits = np.packbits(
            points[start : start + batch_size, buckets] > bit_positions, axis=1
        )
        packed[start : start + batch_size, : bits.shape[1]] = bits
    return packed.view(np.uint64)


def _build_levels(values: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
    """Aggregate leaf values bottom-up and return one array per tree level, from the leaves to the root."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(
            combine.reduceat(levels[-1], np.arange(0, len(levels[-1]), _FANOUT))
        )
    return levels


def _summed_minima(points: np.ndarray, corners: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", np.bitwise_count(points & corners), dtype=np.int64)


class CountTree:
    """An R-tree bulk-loaded in coordinate order. Each node has an upper corner and a minimum overlap threshold.

    The overlap of two sets is the overlap counted by their points plus the sum of their ``credits``, which are per-set
    corrections for common tokens.
    """

    def __init__(
        self, points: np.ndarray, sizes: np.ndarray, credits: np.ndarray | float = 0.0
    ):
        codes = _encode_unary(points)
        order = np.argsort(codes.view(f"S{codes[0].nbytes}").ravel(), kind="stable")
        pivot = np.argmax(credits / np.maximum(sizes, 1))
        self._order = np.append(pivot, order[order != pivot])
        self._corners = _build_levels(codes[self._order], np.bitwise_or)
        self._sizes = sizes
        self._credits = credits

    def surviving_pairs(
        self, percent: int, component_ids: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield two-row arrays of the pairs whose bound meets the threshold, once each, every point's best pair first.

        Pairs with the pivot, the point with the highest credit relative to its size, come before all others. Points
        with the same entry in ``component_ids`` are not paired. The caller may update that array between batches, so
        that a connected component is not searched again.
        """
        points = self._corners[0]
        thresholds = _overlap_thresholds(self._sizes, self._credits, percent)[
            self._order
        ]
        matches_pivot = (100 + percent) * _summed_minima(
            points[1:], points[0]
        ) >= thresholds[1:] + thresholds[0]
        yield self._order[
            np.stack(
                [1 + np.flatnonzero(matches_pivot), np.zeros(matches_pivot.sum(), int)]
            )
        ]

        thresholds[0] = np.inf
        min_thresholds = _build_levels(thresholds, np.minimum)
        batch_size = max(1, _MAX_BATCH_CELLS // max(points.size, 4 * len(points)))
        for start in range(2, len(points), batch_size):
            labels = (
                self._order if component_ids is None else component_ids[self._order]
            )
            min_labels = _build_levels(labels, np.minimum)
            max_labels = _build_levels(labels, np.maximum)
            queries = np.arange(start, min(start + batch_size, len(points)))
            nodes = bounds = np.zeros_like(queries)
            for height in reversed(range(len(self._corners) - 1)):
                queries = np.repeat(queries, _FANOUT)
                nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                node_labels = np.where(
                    min_labels[height] == max_labels[height], min_labels[height], -1
                ).take(nodes, mode="clip")
                should_visit = (nodes * _FANOUT**height < queries) & (
                    node_labels != labels[queries]
                )
                queries = queries[should_visit]
                nodes = nodes[should_visit]
                bounds = _summed_minima(
                    points.take(queries, axis=0),
                    self._corners[height].take(nodes, axis=0),
                )
                is_candidate = (100 + percent) * bounds >= thresholds[
                    queries
                ] + min_thresholds[height][nodes]
                queries = queries[is_candidate]
                nodes = nodes[is_candidate]
                bounds = bounds[is_candidate]
            best_first = np.lexsort(
                (thresholds[nodes] - (100 + percent) * bounds, queries)
            )
            candidate_ranks = np.arange(len(queries)) - np.searchsorted(
                queries, queries
            )
            round_robin_order = best_first[np.argsort(candidate_ranks, kind="stable")]
            yield self._order[
                np.stack([queries[round_robin_order], nodes[round_robin_order]])
            ]


def _count_overlaps(
    entries: np.ndarray, offsets: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by each pair. ``entries`` is sorted and packed as ``set_id << 32 | token_id``."""
    counts = np.diff(offsets)[pairs[0]]
    pair_ids = np.repeat(np.arange(len(counts)), counts)
    lookup_keys = (
        entries[concat_ranges(offsets[pairs[0]], counts)]
        + (pairs[1] - pairs[0] << 32)[pair_ids]
    )
    is_match = (
        entries.take(np.searchsorted(entries, lookup_keys), mode="clip") == lookup_keys
    )
    return np.bincount(pair_ids[is_match], minlength=len(counts))


def _diff_from_common_tokens(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted entries for each set's missing common tokens and its uncommon tokens, and the per-set credits.

    The overlap of two sets is the number of common tokens, minus those missing from each, plus their shared entries.
    A token that occurs in only one set cannot be shared, so it needs no entry.
    """
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    is_common = 2 * counts > len(sets)
    common_tokens = np.flatnonzero(is_common)
    common_mask = is_common[token_ids]
    is_missing = np.ones((len(sets), len(common_tokens)), bool)
    is_missing[
        set_ids[common_mask], (np.cumsum(is_common) - 1)[token_ids[common_mask]]
    ] = False
    (missing_rows, missing_cols), uncommon_mask = (
        np.nonzero(is_missing),
        (~is_common & (counts > 1))[token_ids],
    )
    entries = np.concatenate(
        [
            missing_rows << 32 | common_tokens[missing_cols],
            set_ids[uncommon_mask] << 32 | token_ids[uncommon_mask],
        ]
    )
    return np.sort(entries), len(common_tokens) / 2 - is_missing.sum(axis=1)


def cluster_similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each sorted set of hashes with the smallest index in its connected component of the similarity graph.

    Candidate pairs that are already connected skip verification, which keeps large groups of near-duplicates cheap.
    """
    sizes = np.array(list(map(len, sets)))
    entries, credits = _diff_from_common_tokens(sets, sizes)
    set_ids, (tokens, token_ids) = entries >> 32, np.unique(
        entries & 0xFFFFFFFF, return_inverse=True
    )
    offsets = lengths_to_offsets(np.bincount(set_ids, minlength=len(sets)))
    thresholds = _overlap_thresholds(sizes, credits, percent)

    num_buckets = int(np.clip(min(sizes.mean(), len(tokens)), *_GROUP_LIMITS))
    points = np.bincount(
        set_ids * num_buckets + token_ids % num_buckets,
        minlength=len(sets) * num_buckets,
    ).reshape(len(sets), num_buckets)
    tree = CountTree(points.astype(np.min_scalar_type(points.max())), sizes, credits)

    component_ids = np.arange(len(sets))
    max_batch_size = max(1, _MAX_BATCH_CELLS // max(np.diff(offsets).max(), 1))
    for pairs in tree.surviving_pairs(percent, component_ids):
        batch_size = len(np.unique(pairs[0]))
        while (
            pairs := pairs[:, component_ids[pairs[0]] != component_ids[pairs[1]]]
        ).size:
            batch, pairs = np.hsplit(pairs, [min(batch_size, max_batch_size)])
            is_similar = (100 + percent) * _count_overlaps(
                entries, offsets, batch
            ) >= thresholds[batch].sum(axis=0)
            component_ids[:] = union_components(component_ids, batch[:, is_similar])
            batch_size = min(2 * batch_size, max_batch_size)
    return component_ids
