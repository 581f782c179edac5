"""Income distribution across census sections and its change over time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.numbers import weighted_mean
from tractwise.functions.places import (
    DISTRICT_KEY,
    PLACE_KEY,
    PLACE_YEAR_KEY,
    is_district,
    is_municipality,
    is_section,
    previous_year_value,
    province_code,
    section_id,
)
from tractwise.operators.joins import join_lookup
from tractwise.operators.ordering import with_prefix_sum
from tractwise.plans.analysis.figures import (
    pivot_atlas_indicators,
    indicator_aggregates,
    section_incomes,
)
from tractwise.plans.datasets.atlas import NET_INCOME, parse_valid_lines
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources.tables import read_table


def rank_incomes(sections_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """For each distinct income in a group, count how many of its ``total`` sections are ``lower`` and ``higher``.

    Using prefix sums over distinct incomes avoids a window over a whole year or city, however many sections tie.
    """
    counts_df = sections_df.groupBy(*group_cols, "net_income").agg(
        F.count("*").alias("tied")
    )
    cumulative_df = with_prefix_sum(counts_df, group_cols, "net_income", "tied")
    higher_count = F.col("total") - F.col("before") - F.col("tied")
    return cumulative_df.select(
        *group_cols,
        "net_income",
        F.col("before").alias("lower"),
        higher_count.alias("higher"),
        "total",
    )


def _quantile_band(num_buckets: int) -> Column:
    """Return the quantile bucket of a ranked income, from 1 for the lowest. Equal incomes share a bucket."""
    return F.expr(f"CAST(1 + {num_buckets} * lower DIV total AS int)")


def section_income_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank sections by income per year, nationally and within their municipality. Rank 1 is the highest income."""
    sections_df = materialize(
        section_incomes(read_table(spark, input_dir, "atlas_rows"))
    )

    def compute_ranks(group_cols: list[str], *rank_cols: Column) -> DataFrame:
        return materialize(
            rank_incomes(sections_df, group_cols).select(
                *group_cols, "net_income", *rank_cols
            )
        )

    rank = F.col("higher") + 1
    national_keys = ["year"]
    municipal_keys = ["municipality_code", "year"]
    national_df, municipal_df = run_concurrently(
        spark,
        [
            partial(
                compute_ranks,
                national_keys,
                rank.alias("national_rank"),
                _quantile_band(10).alias("national_decile"),
            ),
            partial(compute_ranks, municipal_keys, rank.alias("municipal_rank")),
        ],
    )
    ranked_df = join_lookup(
        join_lookup(sections_df, national_df, [*national_keys, "net_income"]),
        municipal_df,
        [*municipal_keys, "net_income"],
    )
    return ranked_df.select(
        section_id(),
        "year",
        "net_income",
        "national_rank",
        "municipal_rank",
        "national_decile",
    )


def income_quintile_moves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count sections' year-over-year transitions between national income quintiles, per province."""
    sections_df = materialize(
        section_incomes(read_table(spark, input_dir, "atlas_rows"))
    )
    quintiles_df = rank_incomes(sections_df, ["year"]).select(
        "year", "net_income", _quantile_band(5).alias("to_quintile")
    )
    bucketed_df = join_lookup(
        sections_df, materialize(quintiles_df), ["year", "net_income"]
    )
    transitions_df = bucketed_df.withColumn(
        "from_quintile", previous_year_value("to_quintile")
    ).filter(F.isnotnull("from_quintile"))
    counts_df = transitions_df.groupBy(
        province_code(), "year", "from_quintile", "to_quintile"
    ).agg(F.count("*").alias("sections"))
    origin_window = Window.partitionBy("province_code", "year", "from_quintile")
    return counts_df.withColumn(
        "share", F.col("sections") / F.sum("sections").over(origin_window)
    )


def income_inequality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the population-weighted Gini index across the sections of each municipality.

    The index is defined over all pairs of sections. Once sorted, each income is weighted by the population below it
    minus the population above it, so prefix sums give the same result without a self-join.
    """
    indicators_df = pivot_atlas_indicators(
        read_table(spark, input_dir, "atlas_rows"),
        {"income": NET_INCOME, "people": "Residents"},
    )
    income = F.col("income")
    population = F.col("people")
    group_cols = ["municipality_code", "year"]
    income_levels_df = (
        indicators_df.filter(is_section() & (income > 0) & (population > 0))
        .groupBy(*group_cols, "income")
        .agg(F.count("*").alias("sections"), F.sum(population).alias("people"))
    )
    pop_below = F.col("before")
    pop_above = F.col("total") - F.col("before") - population
    municipalities_df = (
        with_prefix_sum(income_levels_df, group_cols, "income", "people")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("incomes"),
            F.sum("sections").alias("sections"),
            F.sum(population).alias("residents"),
            weighted_mean(income, population).alias("mean_income"),
            (
                F.sum(population * income * (pop_below - pop_above))
                / (F.sum(population) * F.sum(population * income))
            ).alias("gini"),
            (F.max(income) / F.min(income)).alias("top_bottom_ratio"),
        )
    )
    return municipalities_df.filter(F.col("incomes") > 1).drop("incomes")


def _interpolated_series(sections_df: DataFrame) -> DataFrame:
    """Fill in each section's missing years, returning its ``published`` and linearly ``interpolated`` incomes."""
    year_window = Window.partitionBy(*PLACE_KEY).orderBy("year")
    observation = F.when(F.isnotnull("income"), F.struct("year", "income"))
    intervals_df = sections_df.select(
        *PLACE_KEY,
        F.sequence(
            "year", F.coalesce(F.lead("year").over(year_window) - 1, "year")
        ).alias("years"),
        F.last(observation, ignorenulls=True)
        .over(year_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("earlier"),
        F.first(observation, ignorenulls=True)
        .over(year_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("later"),
    )
    fraction_expr = "(year - earlier.year) / (later.year - earlier.year)"
    return intervals_df.withColumn("year", F.explode("years")).selectExpr(
        *PLACE_YEAR_KEY,
        "CASE WHEN earlier.year = year THEN earlier.income END AS published",
        f"earlier.income + (later.income - earlier.income) * {fraction_expr} AS interpolated",
    )


def income_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a gap-filled yearly income series for every section, recording the source of each value.

    Suppressed values are interpolated from the section's own series, falling back to its district, then municipality.
    """
    valid_df = parse_valid_lines(read_table(spark, input_dir, "atlas_rows"))
    places_df = materialize(
        valid_df.groupBy(*PLACE_YEAR_KEY).agg(
            *indicator_aggregates({"income": NET_INCOME})
        )
    )
    series_df = _interpolated_series(places_df.filter(is_section()))
    for source, level_filter, join_keys in (
        ("district", is_district(), [*DISTRICT_KEY, "year"]),
        ("municipality", is_municipality(), ["municipality_code", "year"]),
    ):
        fallback_df = places_df.filter(level_filter & F.isnotnull("income")).select(
            *join_keys, F.col("income").alias(source)
        )
        series_df = join_lookup(series_df, fallback_df, join_keys, "left")
    source_cols = ("published", "interpolated", "district", "municipality")
    source = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in source_cols), F.lit("none")
    )
    return series_df.select(
        section_id(),
        "year",
        F.coalesce(*source_cols).alias("net_income"),
        source.alias("source"),
    )
