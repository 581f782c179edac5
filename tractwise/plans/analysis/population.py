"""Demographic analyses based on the census."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.columns import all_not_null
from tractwise.functions.labels import extract_first_match, recode
from tractwise.functions.places import (
    PLACE_KEY,
    is_municipality,
    is_section,
    section_id,
)
from tractwise.operators.aggregation import dedupe_observations
from tractwise.operators.joins import join_lookup
from tractwise.operators.raking import rake
from tractwise.plans.analysis.figures import BOTH_SEXES, section_counts
from tractwise.plans.datasets.census import parse_census_lines, parse_municipal_lines
from tractwise.runtime import materialize
from tractwise.sources.tables import read_table
from tractwise.vocabulary import CENSUS_SEXES, TOTAL

_WORKING_AGE = 15
_RETIREMENT_AGE = 65


def age_band_start(age_band: Column) -> Column:
    """Return the lower bound of a census age band, or null for totals and unknown labels."""
    lower_bound = extract_first_match(
        age_band, r"\ADe ([0-9]{1,3}) a [0-9]{1,3} años\z"
    ).cast("int")
    return F.when(age_band == "100 y más años", 100).otherwise(lower_bound)


def census_age_structure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count young, working-age and elderly residents per section, year and sex, with dependency and ageing ratios."""
    age_rows = read_table(spark, input_dir, "census_rows").filter(F.isnotnull("edad"))
    sex = recode(F.col("sexo"), CENSUS_SEXES).alias("sex")
    lines = (
        parse_census_lines(age_rows)
        .filter(is_section())
        .select(section_id(), "year", sex, "edad", "value")
    )
    age_bands = dedupe_observations(lines, "value").withColumn(
        "age", age_band_start(F.col("edad"))
    )
    age = F.col("age")

    def sum_population(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("value"))))

    age_groups = (
        age_bands.filter(age.isNotNull() & F.col("sex").isin(*CENSUS_SEXES.values()))
        .groupBy("section_id", "year", "sex")
        .agg(
            sum_population(age < _WORKING_AGE).alias("young"),
            sum_population((age >= _WORKING_AGE) & (age < _RETIREMENT_AGE)).alias(
                "working_age"
            ),
            sum_population(age >= _RETIREMENT_AGE).alias("elderly"),
        )
    )
    return age_groups.withColumns(
        {
            "dependency_ratio": F.try_divide(
                F.col("young") + F.col("elderly"), "working_age"
            ),
            "ageing_ratio": F.try_divide("elderly", "young"),
        }
    )


def census_population_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the year-over-year population change per section, including added and removed sections."""
    counts = section_counts(read_table(spark, input_dir, "census_rows"), "population")
    current = materialize(
        counts.filter(F.isnotnull("population")).select(
            section_id(), "year", "population"
        )
    )
    previous = current.withColumn("year", F.col("year") + 1).withColumnRenamed(
        "population", "previous_population"
    )
    joined = previous.join(current, ["section_id", "year"], "full")
    change = F.col("population") - F.col("previous_population")
    status = (
        F.when(F.isnull("previous_population"), "appeared")
        .when(F.isnull("population"), "vanished")
        .when(change > 0, "grew")
        .when(change < 0, "shrank")
        .otherwise("unchanged")
    )
    comparable_years = materialize(
        current.select("year").distinct().intersect(previous.select("year").distinct())
    )
    comparable = join_lookup(joined, comparable_years, ["year"], "semi").select(
        joined.columns
    )
    return comparable.withColumns({"change": change, "status": status})


def foreign_segregation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how unevenly foreign and Spanish nationals are distributed across each municipality's sections.

    The ``dissimilarity`` index is the share of either group that would have to move to reach an even distribution.
    """
    foreign = F.col("foreign_nationals")
    spanish = F.col("spanish_nationals")
    counts = section_counts(
        read_table(spark, input_dir, "census_rows"),
        "foreign_nationals",
        "spanish_nationals",
    )
    sections = materialize(counts.filter((foreign >= 0) & (spanish >= 0)))
    group_keys = ["municipality_code", "year"]
    totals = sections.groupBy(group_keys).agg(
        F.sum(foreign).alias("all_foreign"), F.sum(spanish).alias("all_spanish")
    )
    share_diff = F.abs(
        F.try_divide(foreign, "all_foreign") - F.try_divide(spanish, "all_spanish")
    )
    return (
        join_lookup(sections, materialize(totals), group_keys)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("sections"),
            F.sum(foreign).alias("foreign_nationals"),
            F.sum(spanish).alias("spanish_nationals"),
            (F.sum(share_diff) / 2).alias("dissimilarity"),
        )
    )


def _first_and_last_counts(census_rows: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` edition's both-sexes counts per place and ``edad``; null unless positive."""
    editions = (
        census_rows.agg(F.min("edition").alias("first"), F.max("edition").alias("last"))
        .first()
        .asDict()
    )
    condition = (
        (F.col("sexo") == BOTH_SEXES)
        & F.isnotnull("edad")
        & F.col("edition").isin(*editions.values())
    )

    def positive_count(edition: int | None) -> Column:
        min_count = F.min(F.when(F.col("edition") == edition, F.col("value")))
        return F.when(min_count > 0, min_count)

    grouped = parse_municipal_lines(census_rows.filter(condition)).groupBy(
        *PLACE_KEY, "edad"
    )
    return grouped.agg(
        *(positive_count(edition).alias(name) for name, edition in editions.items())
    )


def census_age_raking(
    spark: SparkSession, input_dir: str, sweeps: int = 20
) -> DataFrame:
    """Rake each section's first-year age distribution to the last year's section totals and municipal age totals."""
    counts = materialize(
        _first_and_last_counts(read_table(spark, input_dir, "census_rows"))
    )
    is_total = F.col("edad") == TOTAL
    section_total = F.max(F.when(is_total, F.col("last"))).over(
        Window.partitionBy(*PLACE_KEY)
    )
    band_totals = counts.filter(is_municipality() & ~is_total).select(
        F.col("municipality_code").alias("table"),
        F.col("edad").alias("column"),
        F.col("last").alias("column_target"),
    )
    seeds = counts.filter(is_section()).select(
        F.col("municipality_code").alias("table"),
        section_id().alias("row"),
        F.col("edad").alias("column"),
        F.col("first").alias("seed"),
        section_total.alias("row_target"),
    )
    cells = join_lookup(seeds, band_totals, ["table", "column"])
    fitted = rake(
        cells.filter(all_not_null(["seed", "row_target", "column_target"])), sweeps
    )
    return fitted.drop("table").toDF("section_id", "edad", "base_count", "estimate")
