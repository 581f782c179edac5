"""Jobs that join or union tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.numbers import parse_digits
from tractwise.functions.places import PLACE_YEAR_KEY, province_code
from tractwise.operators import joins
from tractwise.operators.stacking import union_aligned, union_all_columns
from tractwise.plans.analysis.figures import (
    pivot_atlas_indicators,
    district_rents,
    net_incomes,
    section_counts,
)
from tractwise.plans.datasets.atlas import NET_INCOME
from tractwise.plans.datasets.geography import read_geography
from tractwise.plans.loads.files import load_dataset_files
from tractwise.plans.loads.records import current_records
from tractwise.runtime import create_literal_table, materialize
from tractwise.sources.documents import parse_datastore_fetches
from tractwise.sources.tables import read_table
from tractwise.vocabulary import FIRST_CENSUS_YEAR, TOTAL


def incomes_with_households(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inner join income with household size and mean age on place and year, at every geographic level."""
    atlas_rows = read_table(spark, input_dir, "atlas_rows")
    incomes = pivot_atlas_indicators(atlas_rows, {"net_income": NET_INCOME})
    households = pivot_atlas_indicators(
        atlas_rows, {"household_size": "Tamaño medio del hogar", "mean_age": "Mean age"}
    )
    return joins.merge_indicators([incomes, households], PLACE_YEAR_KEY)


def community_populations_by_province(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the yearly population of each province's autonomous community, the level at which house prices are reported."""
    provinces = read_table(spark, input_dir, "provinces").select(
        "community_code", "province_code"
    )
    sections = section_counts(
        read_table(spark, input_dir, "census_rows"), "population"
    ).select("*", province_code())
    with_community = joins.join_lookup(
        sections.filter(F.isnotnull("population")), provinces, ["province_code"], "left"
    )
    community_totals = with_community.groupBy("community_code", "year").agg(
        F.sum("population").alias("community_population")
    )
    return joins.expand_to_provinces(materialize(community_totals), provinces)


def section_populations_with_neighborhoods(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Enrich census section populations with district and neighbourhood names."""
    populations = section_counts(
        read_table(spark, input_dir, "census_rows"), "population"
    )
    joined = joins.attach_neighborhoods(
        populations.filter(F.isnotnull("population")), read_geography(spark, input_dir)
    )
    return joined.select(
        *PLACE_YEAR_KEY, "population", "district_name", "neighborhood_name"
    )


def register_labels_in_use(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each city's current register records and people by decoded sex and age; unknown codes are left unchanged."""
    docs = read_table(spark, input_dir, "resource_docs")
    records = current_records(
        parse_datastore_fetches(docs, ["SEXE", "EDAT_1", "Valor"])
    )
    decoded = joins.decode_dimensions(
        records, read_table(spark, input_dir, "register_dictionary"), ["SEXE", "EDAT_1"]
    )
    return decoded.groupBy(
        "municipality_code", F.col("SEXE").alias("sex"), F.col("EDAT_1").alias("age")
    ).agg(
        F.count("*").alias("records"),
        F.sum(parse_digits(F.col("Valor"))).alias("people"),
    )


def positional_age_glossary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map census age labels to English age bands by order of appearance, to check whether that order is reliable."""
    age_bands = [TOTAL, *(f"{age}-{age + 4}" for age in range(0, 100, 5)), ">99"]
    labels = create_literal_table(
        spark, enumerate(age_bands), "position bigint, label string"
    )
    lines = read_table(spark, input_dir, "census_rows").filter(F.isnotnull("edad"))
    translated = joins.translate_by_position(
        lines, "edad", labels, ["export_id", "line_no"]
    )
    return translated.groupBy("edad", "label").agg(F.count("*").alias("lines"))


def incomes_and_rents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the incomes of all places with the district rents, for a single export."""
    incomes = net_incomes(read_table(spark, input_dir, "atlas_rows"))
    return union_all_columns(
        [incomes, district_rents(read_table(spark, input_dir, "rent_rows"))]
    )


def all_census_lines(
    spark: SparkSession, input_dir: str, year: int = 2024
) -> DataFrame:
    """Union the newly landed census files with the previous editions, adding a year column to each."""
    new_lines = load_dataset_files(spark, input_dir, "census").rows.withColumn(
        "year", F.lit(year)
    )
    historical_lines = read_table(spark, input_dir, "census_rows").withColumn(
        "year", F.col("edition") + FIRST_CENSUS_YEAR
    )
    return union_aligned([new_lines, historical_lines])
