"""Jobs that deduplicate, aggregate, name and pivot observations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.places import DISTRICT_KEY, PLACE_YEAR_KEY
from tractwise.operators import aggregation, reshape
from tractwise.operators.aggregation import Aggregate
from tractwise.plans.analysis.figures import section_counts, section_incomes
from tractwise.plans.datasets.atlas import DIMENSIONS, parse_valid_lines
from tractwise.plans.datasets.register import POPULATION_SPEC, register_custom_spec
from tractwise.plans.datasets.rents import parse_rent_lines
from tractwise.runtime import materialize
from tractwise.sources.tables import read_table

_SUBGROUP_COLUMNS = {"Sex": "sex", "Nationality": "nationality", "Age": "age_ranges"}


def _load_populations(spark: SparkSession, input_dir: str) -> DataFrame:
    counts = section_counts(read_table(spark, input_dir, "census_rows"), "population")
    return materialize(counts.filter(F.isnotnull("population")))


def single_rent_figures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the rent lines, keeping the minimum value per district and year."""
    lines = parse_rent_lines(read_table(spark, input_dir, "rent_rows"))
    return aggregation.dedupe_observations(
        lines.select(*DISTRICT_KEY, "year", "rental_index"), "rental_index"
    )


def populations_with_district_sums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return section populations with the sum of each district's sections appended."""
    return aggregation.rollup_sum(
        _load_populations(spark, input_dir),
        [*DISTRICT_KEY, "year"],
        "section_code",
        ["population"],
    )


def incomes_with_district_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return section incomes with the unweighted mean of each district's sections appended."""
    incomes = materialize(section_incomes(read_table(spark, input_dir, "atlas_rows")))
    return aggregation.rollup_mean(
        incomes, [*DISTRICT_KEY, "year"], "section_code", ["net_income"]
    )


def populations_with_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return section populations with each year's municipal sums, municipal maximums and national sum appended."""
    aggregates = [
        Aggregate(
            ["municipality_code", "year"],
            {"population": "sum"},
            {"total": "municipal_sum"},
        ),
        Aggregate(
            ["municipality_code", "year"],
            {"population": "max"},
            {"total": "largest_section"},
        ),
        Aggregate(["year"], {"population": "sum"}, {"total": "national_sum"}),
    ]
    return aggregation.append_aggregates(
        _load_populations(spark, input_dir), aggregates
    )


def all_landed_registers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardise and aggregate every landed register page, including resources no longer listed in any catalogue."""
    return register_custom_spec(spark, input_dir, replace(POPULATION_SPEC, title=None))


def indicators_side_by_side(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot to one column per indicator and subgroup combination, keeping place-years missing from some tables."""
    lines = parse_valid_lines(read_table(spark, input_dir, "atlas_rows")).select(
        *PLACE_YEAR_KEY, *DIMENSIONS, "value"
    )
    return reshape.pivot_indicators(
        lines, PLACE_YEAR_KEY, "value", _SUBGROUP_COLUMNS, strict=False
    )


def rents_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each district's rent index to one column per year in the data, keeping the minimum of any duplicates."""
    lines = parse_rent_lines(read_table(spark, input_dir, "rent_rows"))
    return reshape.pivot_series(
        lines, DISTRICT_KEY, "periodo", "rental_index", prefix="index_"
    )


def atlas_line_full_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the full name of each valid atlas line from its indicator and all its untranslated subgroups."""
    lines = parse_valid_lines(read_table(spark, input_dir, "atlas_rows"))
    return reshape.name_indicators(lines, ["indicator"], _SUBGROUP_COLUMNS).select(
        "export_id", "line_no", "name"
    )


def atlas_short_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each full atlas name to its short name with all total subgroups removed, to reveal name collisions."""
    name_counts = (
        atlas_line_full_names(spark, input_dir)
        .groupBy("name")
        .agg(F.count("*").alias("lines"))
    )
    return reshape.strip_total_subgroups(
        name_counts.withColumn("short_name", F.col("name")),
        "short_name",
        _SUBGROUP_COLUMNS,
    )
