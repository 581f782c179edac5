"""An exact k-nearest-neighbour join that excludes neighbours from a point's own group.

A k-d tree built from a bounded sample partitions space into cells with similar point counts. Each point first searches
its home cell, which gives an upper bound on the distance to its k-th peer, and then probes only the cells within that
radius. The sample affects performance, never the result.

Duplicates and skew are handled without changing the result: queries are deduplicated by group and coordinates, and
candidates with identical coordinates are capped at the number that could appear in any result. Queries skip cells that
contain only their own group, and the queries for a hot cell are salted across several tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.operators.joins import join_lookup
from tractwise.operators.point_search import (
    KDTreePartitioner,
    extract_coordinates,
    find_nearest_neighbours,
    encode_point_groups,
)
from tractwise.runtime import materialize_to_parquet

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCATION_COLUMNS = ["group", "point"]
_SAMPLES_PER_CELL = 8
_MAX_DEPTH = 15
# Maximum number of (point, cell) pairs that a task evaluates at once.
_VISIT_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class _CellRouter:
    """Routes query points to the other cells that may contain their peers.

    ``sample`` holds the points used to build ``cells``. ``sole_groups`` holds each cell's only group, or null if the
    cell is empty or contains several groups.
    """

    cells: KDTreePartitioner
    sample: pa.Table
    sole_groups: pa.Array
    dimensions: int
    k: int

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a row for each point and each other cell to probe within its search radius, ``reach``.

        If the home cell gave no finite radius, the radius is computed from the sample instead.
        """
        chunk_size = _VISIT_BATCH_SIZE // self.cells.count
        for batch in batches:
            points = extract_coordinates(batch, self.dimensions)
            radii = np.array(batch["reach"].to_numpy())
            if (is_unbounded := np.isinf(radii)).any():
                encoded_points = encode_point_groups(
                    batch.filter(is_unbounded), self.sample, self.dimensions
                )
                radii[is_unbounded] = find_nearest_neighbours(*encoded_points, self.k)[
                    1
                ][:, -1]
            for start in range(0, len(batch), chunk_size):
                point_indices, cell_ids = self.cells.within(
                    points[start : start + chunk_size],
                    radii[start : start + chunk_size],
                )
                queries = batch.take(start + point_indices)
                may_have_peers = pc.not_equal(
                    self.sole_groups.take(cell_ids), queries["group"]
                ).fill_null(True)
                should_probe = pc.and_(
                    may_have_peers, pc.not_equal(queries["cell"], cell_ids)
                )
                yield queries.select(_LOCATION_COLUMNS).append_column(
                    "cell", pa.array(cell_ids)
                ).filter(should_probe)


def _first(
    df: DataFrame, count: int, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the top ``count`` rows per key with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= count)


def _assign_home_cells(
    points: DataFrame, cells: KDTreePartitioner, dimensions: int
) -> DataFrame:
    def add_cell_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(cells.homes(extract_coordinates(batch, dimensions)))
            )

    return materialize_to_parquet(
        points.mapInArrow(
            add_cell_column, StructType([*points.schema]).add("cell", "long")
        )
    )


def _search_cells(
    visits: DataFrame, candidates: DataFrame, dimensions: int, k: int, task_visits: int
) -> DataFrame:
    """Add each query's nearest ``peers`` in the probed cell and their squared ``distances``, inf for missing peers."""
    salt_counts = materialize_to_parquet(
        visits.groupBy("cell").agg(F.ceil(F.count("*") / task_visits).alias("parts"))
    )
    salted_queries = join_lookup(visits, salt_counts, ["cell"]).withColumn(
        "part", F.pmod(F.xxhash64(*_LOCATION_COLUMNS), "parts")
    )
    replicated_candidates = candidates.join(salt_counts.toDF("cell", "copies"), "cell")
    replicated_candidates = replicated_candidates.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )

    def search_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        cell_candidates = cell_candidates.sort_by("id")
        indices, distances = find_nearest_neighbours(
            *encode_point_groups(cell_queries, cell_candidates, dimensions), k
        )
        peers = (
            cell_candidates["id"]
            .combine_chunks()
            .take(pa.array(indices.ravel(), mask=np.isinf(distances).ravel()))
        )
        offsets = pa.array(k * np.arange(len(cell_queries) + 1), pa.int32())
        result = cell_queries.select([*_LOCATION_COLUMNS, "cell"]).append_column(
            "peers", pa.ListArray.from_arrays(offsets, peers)
        )
        return result.append_column(
            "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
        )

    peer_schema = StructType.fromDDL(
        f"peers array<{dict(candidates.dtypes)['id']}>, distances array<double>"
    )
    cogrouped = salted_queries.groupBy("cell", "part").cogroup(
        replicated_candidates.groupBy("cell", "part")
    )
    return materialize_to_parquet(
        cogrouped.applyInArrow(search_cell, StructType([*visits.schema, *peer_schema]))
    )


def find_nearest_peers(
    points: DataFrame, k: int, cell_points: int = 4_096
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in other groups by Euclidean distance, or all if there are fewer.

    Args:
        points: Rows with a unique ``id``, a ``group`` and a ``point``, all non-null. ``point`` is a low-dimensional
            array of finite numbers with the same length in every row.
        k: Number of peers to return per point.
        cell_points: Target number of points per cell. Cells grow larger once the ``2 ** 15`` cell limit is reached.

    Returns:
        ``id``, ``rank`` (starting at 1, with ties broken by the smaller peer id), ``peer`` and ``distance``.
    """
    if k < 1:
        raise ValueError("Ask for at least one peer.")
    points = materialize_to_parquet(
        points.select("id", "group", F.col("point").cast("array<double>"))
    )
    # Keep up to 2 * k identical points, at most k per group, so that k remain after excluding any query's own group.
    pruned_points = materialize_to_parquet(
        _first(
            _first(points, k, _LOCATION_COLUMNS, ["id"]), 2 * k, ["point"], ["id"]
        ).drop("rank")
    )
    num_candidates, dimensions = pruned_points.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("point")))
    ).first()
    depth = min(_MAX_DEPTH, (num_candidates // max(cell_points, 2)).bit_length())
    sample = (
        pruned_points.orderBy(F.xxhash64("id"))
        .select(_LOCATION_COLUMNS)
        .limit(_SAMPLES_PER_CELL << depth)
        .toArrow()
    )
    partitioner = KDTreePartitioner(extract_coordinates(sample, dimensions), depth)

    candidates, queries = (
        _assign_home_cells(df, partitioner, dimensions)
        for df in (pruned_points, points.select(_LOCATION_COLUMNS).distinct())
    )
    matches = _search_cells(queries, candidates, dimensions, k, 4 * cell_points)
    sole_group_expr = F.when(F.min("group") == F.max("group"), F.min("group")).alias(
        "group"
    )
    cell_groups = candidates.groupBy("cell").agg(sole_group_expr).toArrow()
    sole_groups = (
        cell_groups["group"]
        .take(pc.index_in(pa.array(range(partitioner.count)), cell_groups["cell"]))
        .combine_chunks()
    )
    router = _CellRouter(partitioner, sample, sole_groups, dimensions, k)
    search_radii = matches.select(
        *_LOCATION_COLUMNS, "cell", F.col("distances")[k - 1].alias("reach")
    )
    routed_queries = materialize_to_parquet(
        search_radii.mapInArrow(router.visits, queries.schema)
    )

    matches = matches.union(
        _search_cells(routed_queries, candidates, dimensions, k, 4 * cell_points)
    )
    pairs = matches.select(
        *_LOCATION_COLUMNS, F.inline(F.arrays_zip("peers", "distances"))
    ).filter(F.isnotnull("peers"))
    top_k = materialize_to_parquet(
        _first(pairs, k, _LOCATION_COLUMNS, ["distances", "peers"])
    )
    return join_lookup(points, top_k, _LOCATION_COLUMNS).selectExpr(
        "id", "rank", "peers AS peer", "sqrt(distances) AS distance"
    )
