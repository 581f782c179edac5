"""Analyses of the cities' population registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.numbers import weighted_mean
from tractwise.functions.periods import to_local_time
from tractwise.functions.places import DISTRICT_KEY
from tractwise.operators.cleaning import with_columns_no_pushdown
from tractwise.plans.analysis.figures import section_counts
from tractwise.plans.datasets.register import MAX_AGE, load_neighborhood_rows
from tractwise.sources.tables import read_table


def register_census_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each district's city register population on 1 January with the sum of its census sections."""
    join_keys = [*DISTRICT_KEY, "year"]
    local_date = to_local_time(F.col("date_start")).cast("date")
    year_start_rows = load_neighborhood_rows(spark, input_dir).filter(
        F.dayofyear(local_date) == 1
    )
    register = year_start_rows.groupBy(
        *DISTRICT_KEY, F.year(local_date).alias("year")
    ).agg(F.sum("people").alias("register_people"))
    sections = section_counts(read_table(spark, input_dir, "census_rows"), "population")
    census = sections.groupBy(join_keys).agg(F.sum("population").alias("census_people"))
    return register.join(census, join_keys, "left").withColumns(
        {
            "gap": F.col("register_people") - F.col("census_people"),
            "ratio": F.try_divide("register_people", "census_people"),
        }
    )


def register_median_age(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact median and mean age of each neighbourhood's residents at every register date.

    Counts are pre-aggregated by age, so each window partition holds at most one row per year of age.
    """
    snapshot_keys = [*DISTRICT_KEY, "neighborhood_code", "date_start"]
    age, population = F.col("years"), F.col("people")
    rows = load_neighborhood_rows(spark, input_dir)
    parsed = with_columns_no_pushdown(
        rows, {"years": F.regexp_extract("age", r"\A[0-9]*", 0).try_cast("int")}
    )
    grouped = parsed.filter((population > 0) & (age <= MAX_AGE)).groupBy(
        *snapshot_keys, "years"
    )
    age_counts = grouped.agg(F.sum(population).alias("people"))
    window = Window.partitionBy(snapshot_keys)
    at_or_above_median = 2 * F.sum(population).over(window.orderBy(age)) >= F.sum(
        population
    ).over(window)
    return (
        age_counts.withColumn("reaches_half", at_or_above_median)
        .groupBy(snapshot_keys)
        .agg(
            F.sum(population).alias("people"),
            F.min(F.when(F.col("reaches_half"), age)).alias("median_age"),
            weighted_mean(age, population).alias("mean_age"),
            weighted_mean((age >= 65).cast("int"), population).alias("share_65_plus"),
        )
    )
