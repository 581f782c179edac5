"""Place dimension and profile tables, and rollups of their metrics to larger areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.numbers import weighted_mean
from tractwise.functions.places import (
    DISTRICT_KEY,
    PLACE_KEY,
    PLACE_YEAR_KEY,
    is_district,
    is_section,
    geographic_level,
    province_code,
    section_id,
)
from tractwise.operators.joins import join_lookup
from tractwise.plans.analysis.figures import (
    district_rents,
    net_incomes,
    inhabited_sections,
    section_counts,
)
from tractwise.plans.datasets.atlas import parse_valid_lines
from tractwise.plans.datasets.geography import read_geography
from tractwise.runtime import materialize
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table
from tractwise.vocabulary import COUNTRY_CODE


def _with_province(places_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    return join_lookup(
        places_df.select("*", province_code()), provinces_df, ["province_code"], "left"
    )


def _read_inhabited_sections(spark: SparkSession, input_dir: str) -> DataFrame:
    return inhabited_sections(
        read_table(spark, input_dir, "census_rows"),
        read_table(spark, input_dir, "atlas_rows"),
    )


def _area_size_aggregates() -> list[Column]:
    return [F.count("*").alias("sections"), F.sum("population").alias("population")]


def _area_mean_income() -> Column:
    return weighted_mean(F.col("net_income"), F.col("population")).alias("net_income")


def _most_common_names(name_counts_df: DataFrame) -> DataFrame:
    """Return each municipality's most frequent name (ties break lexicographically) and its number of ``spellings``."""
    named_df = name_counts_df.filter(F.isnotnull("municipality_name"))
    spellings_df = named_df.groupBy("municipality_code", "municipality_name").agg(
        F.sum("count").alias("lines")
    )
    most_common_name = F.min_by(
        "municipality_name", F.struct(-F.col("lines"), "municipality_name")
    )
    return spellings_df.groupBy("municipality_code").agg(
        most_common_name.alias("municipality_name"),
        F.count("*").cast("int").alias("spellings"),
    )


def place_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all atlas municipalities, districts and sections with their parents, canonical name and year coverage."""
    valid_df = parse_valid_lines(read_table(spark, input_dir, "atlas_rows"))
    name_counts_df = materialize(
        valid_df.groupBy(*PLACE_YEAR_KEY, "municipality_name").count()
    )
    places_df = name_counts_df.groupBy(*PLACE_KEY).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("years"),
    )
    names_df = materialize(_most_common_names(name_counts_df))
    named_df = join_lookup(places_df, names_df, ["municipality_code"], "left").fillna(
        0, ["spellings"]
    )
    return _with_province(named_df, read_table(spark, input_dir, "provinces")).select(
        geographic_level(),
        *PLACE_KEY,
        "municipality_name",
        "spellings",
        "province_code",
        "province_name",
        "community_code",
        "community_name",
        "first_year",
        "last_year",
        "years",
    )


def section_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join population, nationality, income and rents into one row per section-year, and write partitioned by year."""
    counts_df = section_counts(
        read_table(spark, input_dir, "census_rows"), "population", "foreign_nationals"
    )
    incomes_df = materialize(net_incomes(read_table(spark, input_dir, "atlas_rows")))
    district_keys = [*DISTRICT_KEY, "year"]
    district_incomes_df = incomes_df.filter(is_district()).selectExpr(
        *district_keys, "net_income AS district_income"
    )
    districts_df = district_incomes_df.join(
        district_rents(read_table(spark, input_dir, "rent_rows")), district_keys, "full"
    )
    sections_df = counts_df.filter(F.isnotnull("population")).join(
        incomes_df.filter(is_section()), list(PLACE_YEAR_KEY), "left"
    )
    joined_df = join_lookup(
        sections_df, materialize(districts_df), district_keys, "left"
    )
    profile_df = _with_province(
        joined_df, read_table(spark, input_dir, "provinces")
    ).select(
        section_id(),
        "year",
        "community_code",
        "population",
        "foreign_nationals",
        "net_income",
        "district_income",
        "rental_index",
    )
    return JobFolder(spark, "section_profile", output_dir).publish(
        profile_df, partition_by=["year"], rebalance=False
    )


def neighborhood_income(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate income per neighbourhood and year as the population-weighted mean of its sections' incomes.

    ``covered_population`` is the number of residents in sections with a published income.
    """
    geography_df = read_geography(spark, input_dir).filter(
        F.isnotnull("neighborhood_code")
    )
    neighborhoods_df = geography_df.groupBy(*PLACE_KEY).agg(
        F.min("neighborhood_code").alias("neighborhood_code")
    )
    covered_population = F.zeroifnull(
        F.sum(F.when(F.isnotnull("net_income"), F.col("population")))
    )
    return (
        _read_inhabited_sections(spark, input_dir)
        .join(neighborhoods_df, list(PLACE_KEY))
        .groupBy(*DISTRICT_KEY, "neighborhood_code", "year")
        .agg(
            *_area_size_aggregates(),
            covered_population.alias("covered_population"),
            _area_mean_income(),
        )
    )


def population_income_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up section population and population-weighted income to five levels, from district to national."""
    sections_df = _with_province(
        _read_inhabited_sections(spark, input_dir),
        read_table(spark, input_dir, "provinces"),
    )
    area_code_by_level = {
        "Districts": F.concat(*DISTRICT_KEY),
        "Municipality": F.col("municipality_code"),
        "Province": F.col("province_code"),
        "Community": F.col("community_code"),
        "National": F.lit(COUNTRY_CODE),
    }
    id_cols = ["year", "population", "net_income"]
    unpivoted_df = sections_df.withColumns(area_code_by_level).unpivot(
        id_cols, list(area_code_by_level), "level", "area_code"
    )
    return unpivoted_df.groupBy("level", "area_code", "year").agg(
        *_area_size_aggregates(), _area_mean_income()
    )
