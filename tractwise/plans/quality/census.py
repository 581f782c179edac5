"""Consistency checks within and across census editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.places import PLACE_KEY, is_municipality, is_section
from tractwise.operators.aggregation import dedupe_observations
from tractwise.plans.datasets import census
from tractwise.plans.datasets.census import SUBGROUPS, parse_municipal_lines
from tractwise.runtime import materialize
from tractwise.sources.tables import read_table


def census_duplicate_cells(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Find census counts reported on more than one line. With ``strict``, raise an error if any are found."""
    duplicates = census.find_duplicate_counts(
        parse_municipal_lines(read_table(spark, input_dir, "census_rows"))
    )
    if strict:
        census.refuse_repeated_counts(duplicates)
    return duplicates.withColumnsRenamed(
        {"min_value": "min_count", "max_value": "max_count"}
    )


def census_column_drift(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Report columns added or missing in each census edition relative to the first, with the number of places for each.

    With ``strict``, raise an error if a column is missing.
    """
    tables = census.build_census_tables(
        parse_municipal_lines(read_table(spark, input_dir, "census_rows"))
    )
    expected = census.get_first_year_names(tables)
    # Count places in the edition's own year for added columns and the first year for missing ones. No other rows are shuffled.
    changes = census.name_changes(tables, expected).join(
        expected.toDF("first_year", "name"), "name", "left"
    )
    drift = materialize(
        changes.withColumn("measured_year", F.coalesce("first_year", "year"))
    )
    if strict:
        census.refuse_missing_names(drift)
    drift_lines = tables.named_lines(drift.selectExpr("measured_year AS year", "name"))
    place_counts = drift_lines.groupBy(
        F.col("year").alias("measured_year"), "name"
    ).agg(
        F.min("table_no").alias("table_no"),
        F.count_distinct(F.struct(*PLACE_KEY)).alias("places"),
    )
    return drift.join(place_counts, ["measured_year", "name"]).select(
        "year", "name", "change", "table_no", "places"
    )


def census_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each published municipal census count with the sum of its sections."""
    lines = parse_municipal_lines(read_table(spark, input_dir, "census_rows")).filter(
        is_municipality() | is_section()
    )
    observations = dedupe_observations(
        lines.select(*PLACE_KEY, "year", "table_no", *SUBGROUPS, "value"), "value"
    )
    section_value = F.when(is_section(), F.col("value"))
    comparison = (
        observations.filter(F.isnotnull("value"))
        .groupBy("municipality_code", "year", "table_no", *SUBGROUPS)
        .agg(
            F.min(F.when(~is_section(), F.col("value"))).alias("published"),
            F.count(section_value).alias("sections"),
            F.zeroifnull(F.sum(section_value)).alias("section_sum"),
        )
        .withColumn("difference", F.col("published") - F.col("section_sum"))
    )
    status = (
        F.when(F.isnull("published"), "unpublished")
        .when(F.col("difference") == 0, "equal")
        .otherwise("differs")
    )
    return comparison.withColumn("status", status)
