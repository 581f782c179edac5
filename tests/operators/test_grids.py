import math
import random
from fractions import Fraction
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tractwise.operators.grids import compute_grid_overlaps

SCHEMA = "name string, ring array<array<double>>"
SHAPES = {
    "on the grid": [(0, 0), (20, 0), (20, 10), (0, 10)],
    "within a square": [(1, 1), (1, 4), (3, 1)],
    "horseshoe": [
        (-25, -15),
        (25, -15),
        (25, 28),
        (14, 28),
        (14, -3),
        (-12, -3),
        (-12, 28),
        (-25, 28),
    ],
    "sliver": [(0, 0), (55, 31), (55, 31), (55, 31.01)],
}


def make_star_polygon(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    angle_step = (-1) ** seed * math.tau / 14
    radii = (rng.uniform(2, 35) for _ in range(14))
    return [
        (
            431_000 + r * math.cos(n * angle_step),
            4_582_000 + r * math.sin(n * angle_step),
        )
        for n, r in enumerate(radii)
    ]


def clipped_area(vertices: list[tuple], grid_x: int, grid_y: int) -> float:
    """Return the polygon's area within a 10x10 grid cell, using Sutherland-Hodgman clipping with exact fractions."""
    points = [tuple(map(Fraction, vertex)) for vertex in vertices]
    for (axis, cell_index), (sign, offset) in product(
        enumerate((grid_x, grid_y)), ((1, 0), (-1, 10))
    ):
        clipped = []
        for start, end in pairwise(points + points[:1]):
            start_dist, end_dist = (
                sign * (point[axis] - 10 * cell_index - offset)
                for point in (start, end)
            )
            clipped += [start] * (start_dist >= 0)
            if start_dist * end_dist < 0:
                clipped.append(
                    tuple(
                        a + (b - a) * start_dist / (start_dist - end_dist)
                        for a, b in zip(start, end)
                    )
                )
        points = clipped
    return float(
        abs(sum(a[0] * b[1] - a[1] * b[0] for a, b in pairwise(points + points[:1])))
        / 2
    )


def test_overlaps_match_exact_clipping(table):
    shapes = SHAPES | {f"star {seed}": make_star_polygon(seed) for seed in range(8)}
    expected = {}
    for name, vertices in shapes.items():
        cell_ranges = (
            range(int(min(values) // 10), int(max(values) // 10) + 1)
            for values in zip(*vertices)
        )
        expected |= {
            (name, *cell): area
            for cell in product(*cell_ranges)
            if (area := clipped_area(vertices, *cell))
        }
    overlaps_df = compute_grid_overlaps(
        table(SCHEMA, [(name, ring + ring[:1]) for name, ring in shapes.items()]),
        "ring",
        10,
    )
    assert {
        row[:3]: row.overlap for row in overlaps_df.collect() if row.overlap > 1e-11
    } == pytest.approx(expected, 1e-9)
    assert "Join" not in get_physical_plan(
        overlaps_df
    ) and "Python" not in get_physical_plan(overlaps_df)


def test_large_polygon_is_split_across_partitions(table, many_partitions):
    overlaps_df = compute_grid_overlaps(
        table(SCHEMA, [("large", [(0, 0), (999, 0), (999, 999), (0, 999), (0, 0)])]),
        "ring",
        10,
    )
    partition_areas = [
        area
        for _, area in overlaps_df.groupBy(F.spark_partition_id())
        .sum("overlap")
        .collect()
    ]
    assert (
        sum(partition_areas) == pytest.approx(999**2)
        and max(partition_areas) < 999**2 / 4
    )
