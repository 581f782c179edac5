"""Model evaluation against a naive baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_error_metrics(
    df: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> DataFrame:
    """Return one row with the model and baseline mean absolute errors, ignoring rows where ``actual`` is null."""
    metrics = df.agg(
        F.count(actual).alias("rows"),
        F.avg(F.abs(predicted - actual)).alias("model_error"),
        F.avg(F.abs(baseline - actual)).alias("baseline_error"),
    )
    return metrics.withColumn(
        "error_ratio", F.try_divide("model_error", "baseline_error")
    )
