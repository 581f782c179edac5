"""Geometry functions for section boundaries in WKT format: ``POLYGON ((x y, x y, ...))``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions.columns import bind

_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
# A small multiple of the relative floating-point error of a parsed coordinate.
_ROUNDING_TOLERANCE = 1e-15


def polygon_vertices(wkt: Column) -> Column:
    """Return the distinct vertices of the polygon as strings."""
    points = F.split(F.regexp_extract(wkt, r"(?s)\(\((.*?)\)\)", 1), ",")
    return F.array_remove(
        F.array_distinct(F.transform(points, lambda point: F.trim(point))), ""
    )


def _parse_coordinates(point: Column) -> Column:
    return F.when(
        point.rlike(rf"\A *{_DECIMAL_PATTERN} +{_DECIMAL_PATTERN} *\z"),
        F.split(F.trim(point), " +").cast("array<double>"),
    )


def _ring_area(ring: Column) -> Column:
    def sum_over_edges(edge_term) -> Column:
        terms = F.zip_with(
            F.slice(ring, 1, F.size(ring) - 1),
            F.slice(ring, 2, F.size(ring) - 1),
            edge_term,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    # Offsetting by the first vertex keeps the products small when coordinates are in the millions.
    twice_area = F.abs(
        sum_over_edges(lambda a, b: (a[0] + b[0] - 2 * ring[0][0]) * (b[1] - a[1]))
    )
    error_bound = _ROUNDING_TOLERANCE * sum_over_edges(
        lambda a, b: F.abs(a[0] * (b[1] - a[1])) + F.abs(a[1] * (b[0] - a[0]))
    )
    is_valid_ring = (
        (F.size(ring) >= 4)
        & (ring == F.array_compact(ring))
        & (ring[0] == F.element_at(ring, -1))
    )
    return F.when(
        is_valid_ring,
        bind(
            twice_area,
            lambda value: F.when(value > error_bound, value / 2).otherwise(0.0),
        ),
    )


def parse_polygon_ring(wkt: Column) -> Column:
    """Parse the ring into an ordered array of ``[x, y]`` points. A point that is not two plain decimals is null."""
    return F.transform(
        F.split(F.regexp_extract(wkt, r"(?s)\APOLYGON \(\((.*)\)\)\z", 1), ","),
        _parse_coordinates,
    )


def polygon_area(wkt: Column) -> Column:
    """Compute the planar area with the shoelace formula; null unless the polygon is one closed ring of 4+ points.

    An area within rounding error of zero, such as that of collinear points, is returned as exactly 0.
    """
    return bind(parse_polygon_ring(wkt), _ring_area)
