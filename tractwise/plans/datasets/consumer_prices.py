"""The national monthly consumer price index, with one column per consumption class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.labels import extract_first_match
from tractwise.functions.numbers import parse_number
from tractwise.operators.aggregation import repeated_figures
from tractwise.operators.cleaning import split_months
from tractwise.operators.projection import filter_measure
from tractwise.operators.reshape import pivot_series, unpivot_indicators
from tractwise.plans.datasets.dataset import (
    HEADERS,
    Dataset,
    rename_keys_to_headers,
    rename_headers_to_keys,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import load_table, read_table
from tractwise.vocabulary import COUNTRY_CODE, INDEX_LABEL

_COLUMN_PREFIX = "CPI 2015 base ~ Class:"


def extract_class_code(label: Column) -> Column:
    """Extract the leading four-digit code from a Spanish or English class label; null for the general index."""
    return extract_first_match(label, r"\A([0-9]{4})")


def parse_price_lines(cpi_rows: DataFrame) -> DataFrame:
    """Filter to lines with a class and parse ``value``, plus ``year`` and ``month`` (null for an invalid period)."""
    with_periods = split_months(cpi_rows.filter(F.isnotnull("clases")), "periodo")
    return with_periods.withColumn("value", parse_number(F.col("total")))


def parse_index_lines(cpi_rows: DataFrame) -> DataFrame:
    """Apply :func:`parse_price_lines` and keep the index values, excluding rates of change."""
    return filter_measure(parse_price_lines(cpi_rows), "tipo_de_dato", INDEX_LABEL)


def add_class_labels(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each line's English ``label``. Joining on the class code makes the result independent of line order."""
    classes_by_code = classes.groupBy(extract_class_code(F.col("label")).alias("code"))
    # Safe to broadcast: at most one row per four-digit code.
    english_labels = F.broadcast(
        classes_by_code.agg(F.min_by("label", "class_pos").alias("label"))
    )
    joined = lines.withColumn("code", extract_class_code(F.col("clases"))).join(
        english_labels, "code", "left"
    )
    label = F.when(F.isnull("code"), "General").otherwise(
        F.trim(F.coalesce("label", "clases"))
    )
    return joined.withColumn("label", label).drop("code")


def build_national_table(labelled: DataFrame) -> DataFrame:
    """Pivot the labelled index lines to one row per month and one column per class, keeping the minimum value."""
    wide_df = pivot_series(
        labelled, ["year", "month"], "label", "value", _COLUMN_PREFIX
    )
    return wide_df.select(F.lit(COUNTRY_CODE).alias("country_code"), "*")


def consumer_price_levels(table: StoredTable) -> dict[str, DataFrame]:
    """Return the stored index as a single ``National`` table."""
    return {"National": table.read()}


def _build(spark: SparkSession, input_dir: str, folder: JobFolder) -> None:
    cpi_rows, quarantined = load_table(spark, input_dir, "cpi_rows")
    lines = parse_index_lines(cpi_rows)
    labelled = add_class_labels(
        lines.filter(F.isnotnull("month")), read_table(spark, input_dir, "cpi_classes")
    )
    reports = {
        "bad_periods": lines.filter(F.isnull("month")).select(
            "export_id", "line_no", "periodo"
        ),
        "repeated_figures": repeated_figures(
            labelled, ["year", "month", "label"], "value"
        ),
    }
    folder.publish(
        lambda: rename_keys_to_headers(build_national_table(labelled)),
        "tsv",
        quarantine=quarantined,
        reports=reports,
    )


def _rows(table: StoredTable) -> DataFrame:
    return rename_headers_to_keys(
        unpivot_indicators(table.read(), HEADERS, "double", keep_nulls=True)
    )


CONSUMER_PRICES = Dataset("consumer_price_index", _build, consumer_price_levels, _rows)


def consumer_price_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly consumer price table with English class names, and return it in long format, including nulls.

    The table is stored as TSV and reused by later runs; invalid periods and duplicate observations are reported.
    """
    return _rows(CONSUMER_PRICES.stored(spark, input_dir, output_dir))
