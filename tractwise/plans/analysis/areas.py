"""Spatial analyses of section polygons: contiguous low-income areas, population density and a population grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.columns import all_not_null, evaluate_once
from tractwise.functions.outlines import (
    polygon_area,
    polygon_vertices,
    parse_polygon_ring,
)
from tractwise.functions.places import (
    PLACE_KEY,
    is_municipality,
    is_section,
    section_id,
)
from tractwise.operators.graphs import connected_components
from tractwise.operators.grids import compute_grid_overlaps
from tractwise.operators.joins import join_lookup
from tractwise.plans.analysis.figures import net_incomes, section_counts
from tractwise.plans.datasets.geography import read_geography
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources.tables import read_table

# In square metres. Smaller overlaps are slivers where a boundary barely touches a grid cell.
_MIN_OVERLAP = 0.01
# Relative tolerance for comparing areas. Smaller differences are caused by coordinate rounding.
_AREA_TOLERANCE = 1e-10


def low_income_sections(atlas_df: DataFrame) -> DataFrame:
    """Return the section-years whose income is below that of their municipality."""
    incomes_df = materialize(net_incomes(atlas_df))
    join_keys = ["municipality_code", "year"]
    municipalities_df = incomes_df.filter(is_municipality()).select(
        *join_keys, F.col("net_income").alias("town_income")
    )
    joined_df = join_lookup(
        incomes_df.filter(is_section()), municipalities_df, join_keys
    )
    return joined_df.filter(F.col("net_income") < F.col("town_income")).select(
        *join_keys, section_id()
    )


def contiguous_areas(sections_df: DataFrame, geography_df: DataFrame) -> DataFrame:
    """Group each year's sections found in ``geography_df`` into areas connected by shared polygon vertices.

    The graph is bipartite, with nodes for both sections and vertices, so a shared vertex needs one edge per section
    rather than one per pair of sections.
    """

    def build_node_id(node_type: str, id_col: str) -> Column:
        return F.concat_ws(
            "/",
            F.col("year").cast("string"),
            "municipality_code",
            F.lit(node_type),
            id_col,
        )

    vertices_df = geography_df.select(
        section_id(), polygon_vertices(F.col("geometry_etrs89")).alias("points")
    ).distinct()
    nodes_df = materialize(
        sections_df.join(vertices_df, "section_id").withColumn(
            "node", build_node_id("section", "section_id")
        )
    )
    edges_df = nodes_df.withColumn("point", F.explode("points")).select(
        "node", build_node_id("point", "point")
    )
    components_df = connected_components(edges_df.toDF("source", "target"))

    labelled_df = (
        nodes_df.select("node", "section_id", "year")
        .distinct()
        .join(components_df, "node", "left")
    )
    members_df = materialize(
        labelled_df.withColumn("component", F.coalesce("component", "node"))
    )
    areas_df = members_df.groupBy("component").agg(
        F.min("section_id").alias("area_id"), F.count("*").alias("area_sections")
    )
    joined_df = join_lookup(members_df, materialize(areas_df), ["component"])
    return joined_df.select("section_id", "year", "area_id", "area_sections")


def low_income_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group adjacent sections with income below their municipality's into areas, keyed by minimum section ID."""
    sections_df, geography_df = run_concurrently(
        spark,
        [
            lambda: low_income_sections(read_table(spark, input_dir, "atlas_rows")),
            lambda: read_geography(spark, input_dir),
        ],
    )
    return contiguous_areas(sections_df, geography_df)


def section_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each city section's polygon area and its population per square kilometre for every census year.

    If a section has several polygons, the largest is used. If none has a computable area, area and density are null.
    """
    max_area_km2 = F.max(polygon_area(F.col("geometry_etrs89"))) / 1e6
    areas_df = (
        read_geography(spark, input_dir)
        .groupBy(*PLACE_KEY)
        .agg(max_area_km2.alias("area_km2"))
    )
    population_df = section_counts(
        read_table(spark, input_dir, "census_rows"), "population"
    ).filter(F.isnotnull("population"))
    density = F.try_divide("population", "area_km2").alias("density")
    return population_df.join(areas_df, list(PLACE_KEY)).select(
        section_id(), "year", "population", "area_km2", density
    )


def largest_outlines(geography_df: DataFrame) -> DataFrame:
    """Return each section's polygon with the largest positive ``area``, as a ``ring``. Ties break lexicographically."""
    polygons_df = (
        geography_df.filter(all_not_null(PLACE_KEY))
        .select(*PLACE_KEY, F.col("geometry_etrs89").alias("outline"))
        .distinct()
    )
    areas_df = polygons_df.withColumn(
        "area", evaluate_once(polygon_area(F.col("outline")))
    ).filter(F.col("area") > 0)
    with_max_df = areas_df.withColumn(
        "greatest", F.max("area").over(Window.partitionBy(*PLACE_KEY))
    )
    largest_by_section = with_max_df.filter(
        F.col("area") >= (1 - _AREA_TOLERANCE) * F.col("greatest")
    ).groupBy(*PLACE_KEY)
    return largest_by_section.agg(
        parse_polygon_ring(F.min("outline")).alias("ring"), F.max("area").alias("area")
    )


def population_grid(spark: SparkSession, input_dir: str, side: int = 100) -> DataFrame:
    """Allocate each city section's census population to square grid cells of ``side`` metres, weighted by overlap area.

    All municipalities share one grid. Per year and cell, ``sections`` counts the sections that overlap the cell by at
    least 0.01 square metres, and ``covered_m2`` sums those overlaps, double-counting where sections overlap each other.
    """
    population_df = section_counts(
        read_table(spark, input_dir, "census_rows"), "population"
    ).filter(F.isnotnull("population"))
    series_df = population_df.groupBy(*PLACE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("year", "population"))).alias("years")
    )
    sections_df = largest_outlines(read_geography(spark, input_dir)).join(
        series_df, list(PLACE_KEY)
    )
    overlaps_df = compute_grid_overlaps(sections_df, "ring", side).filter(
        F.col("overlap") >= _MIN_OVERLAP
    )
    grouped_by_cell = overlaps_df.select("*", F.inline("years")).groupBy(
        "year", "grid_x", "grid_y"
    )
    return grouped_by_cell.agg(
        F.count("*").alias("sections"),
        F.sum("overlap").alias("covered_m2"),
        F.sum(F.col("population") * F.col("overlap") / F.col("area")).alias(
            "population"
        ),
    )
