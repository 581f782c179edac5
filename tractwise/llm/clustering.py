"""Exact k-means clustering of integer vectors using a vector-approximation file (Weber, Schek and Blott, 1998).

Each dimension is quantised into cells, and a vector is approximated by its cell indices, a few bits each. For a given
set of centroids, lookup tables hold every cell's minimum and maximum contribution to the distance from each centroid.
Summing a vector's table entries gives a distance interval per centroid. If one interval lies entirely below the others,
that centroid is the nearest; the full vector is fetched only when intervals overlap.

Each iteration is a single pass with no shuffle. Only the deltas of the cluster sums are sent to the driver, so a vector
whose bounds prove that it stays in its cluster is not fetched for the update either. All arithmetic uses integers, so
the result is independent of partitioning, and cluster sizes may be arbitrarily skewed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.documents import stored
from tractwise.llm.passes import TreeAggregator
from tractwise.llm.vectors import (
    iter_matrices,
    packed,
    unpacked,
    filter_valid_integer_vectors,
)

# Cells have equal width within this many standard deviations of the mean. The outermost cells also cover the tails.
_GRID_STDDEVS = 3.5
_MAX_BATCH_CELLS = 1 << 16


@dataclass(frozen=True)
class QuantisationGrid:
    """Per-dimension cell boundaries. Cell ``j`` of dimension ``d`` covers ``[marks[d, j], marks[d, j + 1])``.

    Both ``marks`` and the stored vectors are relative to ``origin``, the minimum value of each dimension.
    """

    origin: np.ndarray
    marks: np.ndarray
    bits: int

    @property
    def entry_type(self) -> np.dtype:
        return np.min_scalar_type(self.marks.max(initial=0))

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise vectors to cell indices, packed into bytes at ``bits`` bits per dimension."""
        cells = np.zeros(vectors.shape, np.uint8)
        for dimension, boundaries in enumerate(self.marks):
            cells[:, dimension] = np.searchsorted(
                boundaries[1:-1], vectors[:, dimension], "right"
            )
        return np.hstack(
            [np.packbits(cells >> bit & 1, axis=1) for bit in range(self.bits)]
        )

    def cells(self, approximations: np.ndarray) -> np.ndarray:
        planes = (
            np.unpackbits(plane, axis=1, count=len(self.marks))
            for plane in np.hsplit(approximations, self.bits)
        )
        return sum(plane << bit for bit, plane in enumerate(planes))


class CentroidAssigner:
    """Assigns vectors to the nearest of ``centroids``, which are relative to the grid's origin."""

    def __init__(self, grid: QuantisationGrid, centroids: np.ndarray):
        # Subtracting the distance to a fixed reference point does not change which centroid is nearest. Using the
        # median of the centroids as that point gives the tightest bounds.
        median = np.sort(centroids, axis=0)[len(centroids) // 2]
        endpoints = np.stack([grid.marks[:, :-1], grid.marks[:, 1:] - 1])[..., None]
        terms = (endpoints - centroids.T[:, None]) ** 2 - (
            endpoints - median[:, None, None]
        ) ** 2
        self._tables = np.concatenate([terms.min(axis=0), terms.max(axis=0)], axis=2)
        self.centroids = centroids

    def intervals(self, cells: np.ndarray) -> list[np.ndarray]:
        """Return lower and upper bounds on the squared distance to each centroid minus that to the centroid median."""
        bounds = np.zeros((len(cells), 2 * len(self.centroids)), np.int64)
        for table, cell_indices in zip(self._tables, cells.T):
            bounds += table.take(cell_indices, axis=0)
        return np.hsplit(bounds, 2)

    def certain(self, cells: np.ndarray) -> np.ndarray:
        """Return each vector's nearest centroid if the bounds alone determine it, otherwise -1."""
        batch_size = max(1, _MAX_BATCH_CELLS // len(self.centroids))
        assignments = []
        for start in range(0, len(cells), batch_size):
            lower, upper = self.intervals(cells[start : start + batch_size])
            num_candidates = (lower <= upper.min(axis=1, keepdims=True)).sum(axis=1)
            assignments.append(np.where(num_candidates == 1, upper.argmin(axis=1), -1))
        return np.concatenate(assignments)

    def exact(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest centroid of each full vector. Ties go to the smaller index."""
        return (
            np.square(self.centroids).sum(axis=1) - 2 * (vectors @ self.centroids.T)
        ).argmin(axis=1)


def _fetch_vectors(
    grid: QuantisationGrid, batch: pa.RecordBatch, row_indices: np.ndarray
) -> np.ndarray:
    if not len(row_indices):
        return np.zeros((0, len(grid.origin)), np.int64)
    return unpacked(batch["vector"].take(row_indices), grid.entry_type).astype(np.int64)


def _assign_clusters(
    grid: QuantisationGrid, assigner: CentroidAssigner, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centroid and a mask of the rows that needed their full vector."""
    nearest = assigner.certain(grid.cells(unpacked(batch["approximation"], np.uint8)))
    is_ambiguous = nearest < 0
    nearest[is_ambiguous] = assigner.exact(
        _fetch_vectors(grid, batch, np.flatnonzero(is_ambiguous))
    )
    return nearest, is_ambiguous


def _compute_cluster_deltas(
    grid: QuantisationGrid,
    before: CentroidAssigner | None,
    now: CentroidAssigner,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Return the change in each cluster's vector sum due to reassigned rows, with the change in count last."""
    new_clusters = _assign_clusters(grid, now, batch)[0]
    old_clusters = (
        _assign_clusters(grid, before, batch)[0]
        if before
        else np.full(len(batch), len(now.centroids))
    )
    reassigned = np.flatnonzero(new_clusters != old_clusters)
    contributions = np.column_stack(
        [_fetch_vectors(grid, batch, reassigned), np.ones(len(reassigned), np.int64)]
    )
    deltas = np.zeros((len(now.centroids) + 1, contributions.shape[1]), np.int64)
    np.add.at(deltas, new_clusters[reassigned], contributions)
    np.subtract.at(deltas, old_clusters[reassigned], contributions)
    return deltas[:-1]


def _check_distance_overflow(origin: np.ndarray, *points: np.ndarray) -> None:
    spans = np.ptp(np.vstack([origin, *points]).astype(object), axis=0)
    if np.square(spans + 1).sum() >= 1 << 62:
        raise ValueError(
            "Distances between these vectors may not fit 64 bits; quantise them more coarsely."
        )


def _fit_grid(df: DataFrame, bits: int) -> QuantisationGrid:
    """Fit a grid to all vectors. Each dimension's range is exact; the inner boundaries affect only performance."""
    by_dimension = df.select(
        F.posexplode("embedding").alias("dimension", "entry")
    ).groupBy("dimension")
    stats_df = by_dimension.agg(
        *(agg_fn("entry") for agg_fn in (F.count, F.min, F.max, F.avg, F.stddev_pop))
    )
    _, counts, mins, maxs, means, stddevs = map(
        np.asarray, stats_df.toArrow().sort_by("dimension").columns
    )
    padding = np.where(counts < df.count(), 0, mins)
    mins = np.minimum(mins, padding)
    maxs = np.maximum(maxs, padding)
    _check_distance_overflow(mins, maxs)
    boundaries = (means - mins)[:, None] + stddevs[:, None] * np.linspace(
        -_GRID_STDDEVS, _GRID_STDDEVS, (1 << bits) + 1
    )
    boundaries[:, 0], boundaries[:, -1] = 0, np.inf
    return QuantisationGrid(
        mins, np.clip(boundaries, 0, (maxs - mins + 1)[:, None]).astype(np.int64), bits
    )


class ApproximationFile:
    """All valid integer vectors, materialised with approximations of ``bits`` bits per dimension.

    See :mod:`vectors` for how malformed rows are handled. Raises ``ValueError`` if distances could overflow 64 bits.
    """

    def __init__(self, vectors: DataFrame, bits: int = 6):
        if not 1 <= bits <= 8:
            raise ValueError("An approximation has 1 to 8 bits per dimension.")
        valid_df = filter_valid_integer_vectors(vectors)
        self._grid = grid = _fit_grid(valid_df, bits)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, matrix in iter_matrices(batches, len(grid.origin)):
                shifted = (matrix - grid.origin).astype(grid.entry_type)
                approximations = packed(grid.approximate(shifted))
                yield pa.record_batch(
                    {
                        "vec_id": ids,
                        "approximation": approximations,
                        "vector": packed(shifted),
                    }
                )

        self._passes = TreeAggregator(
            stored(
                valid_df.mapInArrow(
                    encode, "vec_id bigint, approximation binary, vector binary"
                )
            )
        )

    def seeds(self, count: int, seed: int = 0) -> np.ndarray:
        """Return up to ``count`` initial centroids: the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``."""
        digest = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
        )
        sampled_rows = (
            self._passes.rows.orderBy(digest.asc_nulls_last(), "vector")
            .limit(count)
            .collect()
        )
        batch = pa.record_batch({"vector": [row.vector for row in sampled_rows]})
        return (
            _fetch_vectors(self._grid, batch, np.arange(len(sampled_rows)))
            + self._grid.origin
        )

    def refine(self, centroids: np.ndarray, rounds: int) -> np.ndarray:
        """Run Lloyd's algorithm. Each centroid moves to its cluster's floored mean, unless the cluster is empty."""
        totals = np.zeros((len(centroids), len(self._grid.origin) + 1), np.int64)
        previous = None
        for _ in range(rounds if len(centroids) else 0):
            current = self._assigner(centroids)
            deltas = self._passes.sum(
                partial(_compute_cluster_deltas, self._grid, previous, current),
                totals.shape,
                np.int64,
            )
            if not deltas.any():
                break
            totals, previous = totals + deltas, current
            sums, counts = np.hsplit(totals, [-1])
            centroids = (
                np.where(counts > 0, sums // np.maximum(counts, 1), current.centroids)
                + self._grid.origin
            )
        return centroids

    def assign(self, centroids: np.ndarray) -> DataFrame:
        """Return ``vec_id``, the nearest centroid's index as ``cluster``, and the squared ``distance`` to it.

        Ties go to the smaller index. ``overlapped`` is true if the approximation alone could not determine the cluster.
        """
        grid = self._grid
        assigner = self._assigner(centroids) if len(centroids) else None

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                nearest, is_ambiguous = _assign_clusters(grid, assigner, batch)
                residuals = (
                    _fetch_vectors(grid, batch, np.arange(len(batch)))
                    - assigner.centroids[nearest]
                )
                assignments = {
                    "cluster": nearest.astype(np.int32),
                    "distance": np.square(residuals).sum(axis=1),
                }
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        **assignments,
                        "overlapped": is_ambiguous,
                    }
                )

        return self._passes.rows.mapInArrow(
            assign_batches,
            "vec_id bigint, cluster int, distance bigint, overlapped boolean",
        )

    def _assigner(self, centroids: np.ndarray) -> CentroidAssigner:
        _check_distance_overflow(
            self._grid.origin,
            self._grid.origin + self._grid.marks[:, -1] - 1,
            centroids,
        )
        return CentroidAssigner(self._grid, centroids - self._grid.origin)


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, seed: int = 0, bits: int = 6
) -> tuple[np.ndarray, DataFrame]:
    """Run k-means and return the final centroids and the assignments from :meth:`ApproximationFile.assign`.

    If there are fewer vectors than ``clusters``, each seeds its own cluster. If several initial centroids are
    identical, all but the first start with an empty cluster.
    """
    if clusters < 1:
        raise ValueError("Ask for at least one cluster.")
    va_file = ApproximationFile(vectors, bits)
    centroids = va_file.refine(va_file.seeds(clusters, seed), rounds)
    return centroids, va_file.assign(centroids)
