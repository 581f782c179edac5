"""Data quality checks for the consumer price index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.operators.joins import translate_by_position
from tractwise.operators.ordering import number_rows
from tractwise.operators.reshape import pivot_series
from tractwise.plans.datasets.consumer_prices import (
    extract_class_code,
    parse_index_lines,
    parse_price_lines,
)
from tractwise.sources.tables import read_table
from tractwise.vocabulary import INDEX_LABEL

# Label of the published rate for each lag in months.
_RATE_LABELS_BY_LAG = {1: "Variación mensual", 12: "Variación anual"}
# Rates are published to one decimal place, so allow 0.05 percentage points of rounding error plus a small margin.
_TOLERANCE = 0.06


def _build_rate_comparison(lag: int) -> Column:
    month_number = F.col("year") * 12 + F.col("month")
    lagged_index = F.max(INDEX_LABEL).over(
        Window.partitionBy("clases").orderBy(month_number).rangeBetween(-lag, -lag)
    )
    return F.struct(
        F.lit(lag).alias("lag_months"),
        (100 * (F.col(INDEX_LABEL) - lagged_index) / lagged_index).alias(
            "computed_rate"
        ),
        F.col(_RATE_LABELS_BY_LAG[lag]).alias("published_rate"),
    )


def cpi_rate_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute each class's monthly and annual inflation from its index, and flag published rates outside the tolerance."""
    lines = parse_price_lines(read_table(spark, input_dir, "cpi_rows")).filter(
        F.isnotnull("month")
    )
    class_month_key = ["clases", "year", "month"]
    monthly_series = pivot_series(
        lines,
        class_month_key,
        "tipo_de_dato",
        "value",
        labels=[INDEX_LABEL, *_RATE_LABELS_BY_LAG.values()],
    )
    with_rates = monthly_series.filter(F.col(INDEX_LABEL) > 0).withColumn(
        "rates", F.array(*map(_build_rate_comparison, _RATE_LABELS_BY_LAG))
    )
    exceeds_tolerance = (
        F.abs(F.col("computed_rate") - F.col("published_rate")) > _TOLERANCE
    )
    return with_rates.select(*class_month_key, F.inline("rates")).withColumn(
        "suspect", exceeds_tolerance.eqNullSafe(True)
    )


def cpi_classes_by_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Translate consumption classes by order of first appearance, and flag the lines that get the wrong label.

    The price table matches classes by code instead; this checks whether positional matching is reliable without codes.
    """
    lines = parse_index_lines(read_table(spark, input_dir, "cpi_rows"))
    distinct_lines = lines.select(
        "export_id", "line_no", "clases", "periodo", "value"
    ).distinct()
    labels = number_rows(
        read_table(spark, input_dir, "cpi_classes"), ["class_pos"], "position", start=0
    )
    class_code = extract_class_code(F.col("clases"))
    return translate_by_position(
        distinct_lines, "clases", labels, ["export_id", "line_no"]
    ).select(
        "export_id",
        "line_no",
        "clases",
        F.col("position").cast("int").alias("first_pos"),
        "label",
        "periodo",
        "value",
        (class_code.isNotNull() & ~F.col("label").startswith(class_code)).alias(
            "mislabelled"
        ),
    )
