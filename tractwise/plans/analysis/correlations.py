"""Pairwise correlations between atlas indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.places import is_section
from tractwise.plans.datasets.atlas import NAMED_PLACE_YEAR, build_atlas_tables
from tractwise.sources.tables import read_table


def _pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, clamped to [-1, 1] against rounding error, or null if an input is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))


def indicator_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the yearly correlation of every pair of atlas indicators over the sections that have both values.

    The exploded value pairs are partially aggregated map-side, so the pairs themselves are never shuffled.
    """
    sections_df = (
        build_atlas_tables(read_table(spark, input_dir, "atlas_rows"))
        .entries(NAMED_PLACE_YEAR)
        .filter(is_section())
    )
    exploded_df = sections_df.select(
        "year", "entries", F.posexplode("entries").alias("earlier", "b")
    )
    pairs_df = exploded_df.select(
        "year", "b", F.explode(F.slice("entries", 1, F.col("earlier"))).alias("a")
    )
    return pairs_df.groupBy(
        "year", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")
    ).agg(
        F.count("*").alias("sections"),
        _pearson(F.col("a.value"), F.col("b.value")).alias("correlation"),
    )
