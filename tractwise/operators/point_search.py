"""In-memory spatial search used within each task of the nearest-peer join. All distances and radii are squared.

This module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of pairwise distances to compute at once.
_PAIR_BATCH_SIZE = 1 << 15


class Points(NamedTuple):
    """A set of points, each with a row of coordinates and an integer group ID."""

    coordinates: np.ndarray
    groups: np.ndarray


def extract_coordinates(
    table: pa.Table | pa.RecordBatch, dimensions: int
) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["point"])).reshape(len(table), dimensions)


def encode_point_groups(
    queries: pa.Table, candidates: pa.Table, dimensions: int
) -> tuple[Points, Points]:
    """Convert both tables to ``Points`` with a shared group encoding. Groups found only in ``candidates`` get -1."""
    query_groups = pc.unique(queries["group"])
    return tuple(
        Points(
            extract_coordinates(table, dimensions),
            np.asarray(pc.index_in(table["group"], query_groups).fill_null(-1)),
        )
        for table in (queries, candidates)
    )


def _squared_distance_to_box(
    points: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    return np.square(np.maximum(np.maximum(lower - points, points - upper), 0)).sum(
        axis=-1
    )


def _search_radius(
    max_distances: np.ndarray,
    candidate_groups: np.ndarray,
    query_groups: np.ndarray,
    k: int,
) -> float:
    """Return a radius that contains ``k`` candidates after excluding any one of ``query_groups``, or inf if none does."""
    order = np.argsort(max_distances)
    eligible_indices = [
        order,
        *(
            order[candidate_groups[order] != group]
            for group in np.intersect1d(candidate_groups[order[:k]], query_groups)
        ),
    ]
    return max(
        max_distances[indices[k - 1]] if len(indices) >= k else np.inf
        for indices in eligible_indices
    )


def find_nearest_neighbours(
    queries: Points, candidates: Points, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest candidates in other groups.

    Missing neighbours have distance inf, and ties are broken by the lower candidate index. The queries are recursively
    bisected, and each half prunes the candidates that cannot be a nearest neighbour anywhere in its bounding box.
    """
    indices = np.zeros((len(queries.groups), k), int)
    distances = np.full((len(queries.groups), k), np.inf)
    stack = [(np.arange(len(queries.groups)), np.arange(len(candidates.groups)))]
    while stack:
        query_idx, candidate_idx = stack.pop()
        query_coords = queries.coordinates[query_idx]
        candidate_coords = candidates.coordinates[candidate_idx]
        if (
            len(query_idx) == 1
            or len(query_idx) * len(candidate_idx) <= _PAIR_BATCH_SIZE
        ):
            distance_matrix = np.square(query_coords[:, None] - candidate_coords).sum(
                axis=-1
            )
            distance_matrix[
                queries.groups[query_idx, None] == candidates.groups[candidate_idx]
            ] = np.inf
            top_k = np.argsort(distance_matrix, axis=1, kind="stable")[:, :k]
            indices[query_idx, : top_k.shape[1]] = candidate_idx[top_k]
            distances[query_idx, : top_k.shape[1]] = np.take_along_axis(
                distance_matrix, top_k, axis=1
            )
            continue
        for half in np.array_split(
            np.argsort(query_coords[:, np.ptp(query_coords, axis=0).argmax()]), 2
        ):
            lower = query_coords[half].min(axis=0)
            upper = query_coords[half].max(axis=0)
            max_distances = np.square(
                np.maximum(upper - candidate_coords, candidate_coords - lower)
            ).sum(axis=-1)
            radius = _search_radius(
                max_distances,
                candidates.groups[candidate_idx],
                queries.groups[query_idx[half]],
                k,
            )
            stack.append(
                (
                    query_idx[half],
                    candidate_idx[
                        _squared_distance_to_box(candidate_coords, lower, upper)
                        <= radius
                    ],
                )
            )
    return indices, distances


class KDTreePartitioner:
    """Partitions space into ``2 ** depth`` cells by median splits of a ``sample`` with at least that many points.

    The splits form a k-d tree in which node ``n`` has children ``2 * n`` and ``2 * n + 1``. Cell IDs start at 0.
    """

    def __init__(self, sample: np.ndarray, depth: int):
        self.count, self._depth = 1 << depth, depth
        self._axes, self._cuts = np.zeros(self.count, int), np.zeros(self.count)
        self._upper = np.full((2 * self.count, sample.shape[1]), np.inf)
        self._lower = -self._upper
        points_by_node = {1: sample}
        for node in range(1, self.count):
            node_points = points_by_node.pop(node)
            children = [2 * node, 2 * node + 1]
            axis = self._axes[node] = node_points.var(axis=0).argmax()
            points_by_node.update(
                zip(
                    children,
                    np.array_split(node_points[np.argsort(node_points[:, axis])], 2),
                )
            )
            self._cuts[node] = points_by_node[2 * node][-1, axis]
            self._lower[children], self._upper[children] = (
                self._lower[node],
                self._upper[node],
            )
            self._upper[2 * node, axis] = self._lower[2 * node + 1, axis] = self._cuts[
                node
            ]

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell that contains each point."""
        nodes = np.ones(len(points), int)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] > self._cuts[nodes]
            )
        return nodes - self.count

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cell IDs for all cells within each point's search radius."""
        point_indices = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self._depth):
            point_indices = np.repeat(point_indices, 2)
            nodes = (2 * nodes[:, None] + (0, 1)).ravel()
            in_range = (
                _squared_distance_to_box(
                    points[point_indices], self._lower[nodes], self._upper[nodes]
                )
                <= radii[point_indices]
            )
            point_indices = point_indices[in_range]
            nodes = nodes[in_range]
        return point_indices, nodes - self.count
