"""Overlay polygons on a regular grid and compute exact intersection areas.

By Green's theorem, a polygon's area within a cell is a sum over its edge segments in that cell's grid row: each segment
contributes its signed height times the mean width of the cell to its left. Edges are therefore clipped to grid rows,
and each row of each polygon is processed independently. This distributes a large polygon across many tasks and avoids
a spatial join between polygons and cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import evaluate_once, quoted


def _clamp(value: Column, cell_size: float) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(cell_size))


def _explode_grid_indices(low: Column, high: Column, cell_size: float) -> Column:
    return F.explode(F.sequence(F.floor(low / cell_size), F.floor(high / cell_size)))


def _clip_edge_to_row(cell_size: float) -> Column:
    """Clip the edge from ``_from`` to ``_to`` to its grid row, returning its ``rise``, ``left`` and ``right``.

    ``left`` and ``right`` are x offsets from ``origin``, which avoids losing precision on coordinates in the millions.
    """
    (x, next_x), (y, next_y) = (
        (F.col("_from")[axis], F.col("_to")[axis]) for axis in (0, 1)
    )
    local_y, next_local_y = (
        value - F.col("grid_y") * cell_size for value in (y, next_y)
    )
    x_offsets = [
        (_clamp(end_y, cell_size) - local_y) / (next_y - y) * (next_x - x)
        for end_y in (local_y, next_local_y)
    ]
    rise = _clamp(next_local_y, cell_size) - _clamp(local_y, cell_size)
    fields = {
        "origin": x,
        "rise": rise,
        "left": F.least(*x_offsets),
        "right": F.greatest(*x_offsets),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _area_left_of_edge(segment: Column, cell_size: float) -> Column:
    left, right = (
        segment["origin"] - F.col("grid_x") * cell_size + segment[bound]
        for bound in ("left", "right")
    )
    low = _clamp(left, cell_size)
    high = _clamp(right, cell_size)
    integral = (high - low) * (high + low) / 2 + cell_size * (right - high)
    return segment["rise"] * F.when(high > low, integral / (right - left)).otherwise(
        low
    )


def compute_grid_overlaps(
    polygons: DataFrame, ring_col: str, cell_size: float
) -> DataFrame:
    """Explode each polygon into the cells it may intersect, with ``grid_x``, ``grid_y`` and the ``overlap`` area.

    Args:
        polygons: One row per polygon. The columns other than ``ring_col`` must form a unique key, and are preserved.
        ring_col: The column with a closed, non-self-intersecting ring of ``[x, y]`` points, in either winding order.
        cell_size: The side length of the square cells. Cell 0 starts at 0. A cell that a polygon only touches or wraps
            around has an overlap of 0, up to rounding error.
    """
    if cell_size <= 0:
        raise ValueError("The squares need a positive side.")
    cell_size, key_cols = float(cell_size), [
        quoted(name) for name in polygons.columns if name != ring_col
    ]
    vertices = polygons.select(
        "*", F.posexplode(quoted(ring_col)).alias("_corner", "_from")
    )
    edges = vertices.select(
        *key_cols, "_from", F.get(quoted(ring_col), F.col("_corner") + 1).alias("_to")
    )
    y_coords = F.col("_from")[1], F.col("_to")[1]
    row_indices = _explode_grid_indices(
        F.least(*y_coords), F.greatest(*y_coords), cell_size
    )
    segments = edges.filter(y_coords[0] != y_coords[1]).withColumn(
        "grid_y", row_indices
    )

    # A few segments can explode into many cells, so fix the partition count to stop AQE from coalescing by size.
    num_partitions = int(polygons.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = segments.select(
        *key_cols, "grid_y", _clip_edge_to_row(cell_size).alias("_piece")
    ).repartition(num_partitions, *key_cols, "grid_y")
    grid_rows = partitioned.groupBy(*key_cols, "grid_y").agg(
        F.collect_list("_piece").alias("_pieces"),
        F.expr("min(_piece.origin + _piece.left) AS _left"),
        F.expr("max(_piece.origin + _piece.right) AS _right"),
    )
    cells = grid_rows.withColumn(
        "grid_x", _explode_grid_indices(F.col("_left"), F.col("_right"), cell_size)
    )
    signed_area = F.aggregate(
        "_pieces",
        F.lit(0.0),
        lambda acc, segment: acc + _area_left_of_edge(segment, cell_size),
    )
    return cells.select(
        *key_cols,
        "grid_x",
        "grid_y",
        evaluate_once(F.abs(signed_area)).alias("overlap"),
    )
