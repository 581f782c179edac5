"""Data quality checks for conflicts hidden or data dropped when building the income atlas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import string_array
from tractwise.functions.numbers import parse_number
from tractwise.functions.places import PLACE_YEAR_KEY, geographic_level
from tractwise.operators.joins import join_lookup
from tractwise.operators.ordering import number_rows
from tractwise.plans.datasets.atlas import (
    CELL,
    NAMED_PLACE_YEAR,
    build_atlas_tables,
    hash_cell_key,
    parse_valid_lines,
)
from tractwise.plans.datasets.dataset import LEVEL_KEYS
from tractwise.runtime import materialize
from tractwise.sources.tables import read_table


def atlas_cell_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the atlas cells with conflicting values, which deduplicating to the minimum would hide.

    A mix of null and non-null values also counts as a conflict. Duplicate deliveries of a line are counted once.
    """
    lines = parse_valid_lines(read_table(spark, input_dir, "atlas_rows")).select(
        *CELL, "export_id", "line_no", "value"
    )
    value_aggs = [
        F.count_if(F.isnull("value")).alias("missing_lines"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    has_conflict = (F.col("min_value") < F.col("max_value")) | (
        (F.col("missing_lines") > 0) & F.isnotnull("min_value")
    )
    # Counting distinct lines and exports takes three shuffles, so first filter out most cells with one small shuffle.
    candidates = (
        lines.groupBy(hash_cell_key())
        .agg(*value_aggs)
        .filter(has_conflict)
        .select("cell_hash")
    )
    candidate_lines = join_lookup(
        lines.select("*", hash_cell_key()),
        materialize(candidates),
        ["cell_hash"],
        "semi",
    ).distinct()
    count_aggs = [
        F.count("*").alias("lines"),
        F.count_distinct("export_id").alias("exports"),
    ]
    return (
        candidate_lines.groupBy(*CELL)
        .agg(*count_aggs, *value_aggs)
        .filter(has_conflict)
    )


def atlas_join_losses(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the place-years dropped when joining their province's tables, and the tables they are missing from.

    The ``cause`` is ``name_differs`` if the codes are in every table and the only mismatch is the spelling of the
    municipality name, and ``absent`` otherwise.
    """
    joined = build_atlas_tables(read_table(spark, input_dir, "atlas_rows")).outer_join(
        NAMED_PLACE_YEAR, {}
    )
    name_variants = materialize(joined.withColumn("codes", F.struct(*PLACE_YEAR_KEY)))
    # Emit one row per name variant and missing table, plus a null sentinel row to count the variants.
    # A table that is missing every variant does not contain the codes at all.
    exploded = name_variants.select(
        "codes", F.explode(F.array_append("missing_tables", None)).alias("table_no")
    )
    variant_count = F.max(F.when(F.isnull("table_no"), F.col("count")))
    max_missing = F.max(F.when(F.isnotnull("table_no"), F.col("count")))
    cause = F.when(max_missing == variant_count, "absent").when(
        max_missing < variant_count, "name_differs"
    )
    causes = (
        exploded.groupBy("codes", "table_no")
        .count()
        .groupBy("codes")
        .agg(cause.alias("cause"))
    )
    unmatched = name_variants.filter(F.size("missing_tables") > 0)
    dropped = join_lookup(
        unmatched, materialize(causes.filter(F.isnotnull("cause"))), ["codes"]
    )
    missing_tables = F.array_join(F.col("missing_tables").cast("array<string>"), ",")
    return dropped.select(
        geographic_level(),
        *NAMED_PLACE_YEAR,
        missing_tables.alias("missing_tables"),
        "cause",
    )


def atlas_column_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each indicator column's fill rate per geographic level, and flag the columns dropped as empty."""
    tables = build_atlas_tables(read_table(spark, input_dir, "atlas_rows"))
    # Append a null sentinel name to each place-year, so the null group counts the total place-years per level.
    names = F.explode(F.array_append("entries.name", None)).alias("name")
    grouped = (
        tables.entries(NAMED_PLACE_YEAR)
        .select(geographic_level(), "year", names)
        .groupBy("level", "name")
    )
    coverage = materialize(
        grouped.agg(
            F.count("*").alias("filled"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    level_totals = F.broadcast(
        coverage.filter(F.isnull("name")).selectExpr("level", "filled AS place_years")
    )
    level_columns = (
        tables.layout.select("name")
        .distinct()
        .withColumn("level", F.explode(string_array(LEVEL_KEYS)))
    )
    joined = level_columns.join(coverage, ["level", "name"], "left").join(
        level_totals, "level", "left"
    )
    zero_filled = joined.fillna(0, ["place_years", "filled"])
    return zero_filled.select(
        "level",
        "name",
        "place_years",
        "filled",
        F.try_divide("filled", "place_years").alias("share"),
        "first_year",
        "last_year",
        (F.col("filled") == 0).alias("dropped"),
    )


def atlas_sorted_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each raw atlas line a global sort position by value, with nulls last.

    Incorrectly parsed numbers show up as outliers at either end of the sort order.
    """
    lines = read_table(spark, input_dir, "atlas_rows").withColumn(
        "value", parse_number(F.col("total"))
    )
    ordered = number_rows(
        lines.select("export_id", "line_no", "value"),
        ["value", "export_id", "line_no"],
        "sort_pos",
    )
    return ordered.select("sort_pos", "export_id", "line_no", "value")
