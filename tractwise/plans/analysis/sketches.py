"""Nationwide approximate quantiles and distinct counts, computed with bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import all_null
from tractwise.functions.places import PLACE_YEAR_KEY, is_section, section_id
from tractwise.operators.aggregation import dedupe_observations
from tractwise.operators.stacking import union_all_columns
from tractwise.plans.datasets.atlas import parse_valid_lines
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table
from tractwise.vocabulary import TOTAL

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# A theta sketch of 2**14 hashes is exact up to that many sections, and has a standard error of 0.8% above that.
_SKETCH_LOG_SIZE = 14


def approx_indicator_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles across all sections for each atlas indicator and year."""
    atlas_rows = read_table(spark, input_dir, "atlas_rows")
    is_total = all_null(["age_ranges", "nationality"]) & (
        F.isnull("sex") | (F.col("sex") == TOTAL)
    )
    lines = parse_valid_lines(atlas_rows.filter(is_total)).filter(is_section())
    deduped = dedupe_observations(
        lines.select(*PLACE_YEAR_KEY, "indicator", "value"), "value"
    ).filter(F.isnotnull("value"))
    summaries = deduped.groupBy("indicator", "year").agg(
        F.count("*").alias("sections"),
        F.percentile_approx(
            "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return summaries.select("indicator", "year", "sections", *quantile_columns)


def section_sketches(atlas_rows: DataFrame) -> DataFrame:
    """Count non-null section values (``figures``) and build a ``sketch`` of their section IDs per province and year."""
    lines = parse_valid_lines(atlas_rows).filter(is_section() & F.isnotnull("value"))
    return lines.groupBy("province_code", "year").agg(
        F.count("*").alias("figures"),
        F.theta_sketch_agg(section_id(), _SKETCH_LOG_SIZE).alias("sketch"),
    )


def estimate_section_counts(sketches: DataFrame) -> DataFrame:
    """Merge :func:`section_sketches` into distinct count estimates per province and year, with subtotals for each.

    Rolled-up keys are null. The grand total row is returned even if the input is empty.
    """
    distinct_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _SKETCH_LOG_SIZE)
    )
    aggregates = [
        F.zeroifnull(F.sum("figures")).alias("figures"),
        F.zeroifnull(distinct_count).alias("sections"),
    ]
    keys = ["province_code", "year"]
    grouped = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*aggregates)
    return union_all_columns([grouped, sketches.agg(*aggregates)])


def approx_section_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct sections with data, merging stored sketches to get totals without a rescan."""
    sketches = section_sketches(read_table(spark, input_dir, "atlas_rows"))
    return estimate_section_counts(
        JobFolder(spark, "approx_section_counts", output_dir).publish(sketches)
    )
