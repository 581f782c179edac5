"""One-year-ahead forecasts of district rents.

A district's annual growth is modelled as national growth plus a district deviation, which tends to persist. National
growth is forecast by exponential smoothing, and the deviation by its historical mean, shrunk towards zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.numbers import exact_mean
from tractwise.functions.places import DISTRICT_KEY
from tractwise.plans.analysis.figures import district_rents
from tractwise.plans.models.evaluation import compute_error_metrics
from tractwise.runtime import create_literal_table, materialize
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table

_SMOOTHING_WEIGHTS = (0.2, 0.4, 0.6, 0.8, 1.0)
# Shrinkage strength: the number of zero-deviation pseudo-observations (years) added to each district.
_PRIOR_YEARS = 1


def forecast_exponential_smoothing(series: Sequence[float]) -> float:
    """Forecast a short series one step ahead, using the smoothing weight with the lowest backtest error."""

    def backtest(weight: float) -> tuple[float, float]:
        levels = list(
            accumulate(series, lambda level, value: level + weight * (value - level))
        )
        return (
            sum(abs(value - level) for value, level in zip(series[1:], levels)),
            levels[-1],
        )

    return min(map(backtest, _SMOOTHING_WEIGHTS))[1] if series else 0.0


def forecast_rents(rents: DataFrame, year: int) -> DataFrame:
    """Return ``last_index`` and the ``forecast`` for ``year`` for each district with a rent in the previous year.

    Data from ``year`` onwards is excluded.
    """
    rent = F.col("rental_index")
    previous_rent = F.max(rent).over(
        Window.partitionBy(*DISTRICT_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    history = rents.filter((F.col("year") < year) & (rent > 0)).withColumn(
        "growth", F.log(rent / previous_rent)
    )

    national_growth = (
        history.groupBy("year")
        .agg(exact_mean(F.col("growth")).alias("national"))
        .filter(F.isnotnull("national"))
    )
    # Safe to collect and broadcast: there is at most one row per four-digit year.
    national_rows = sorted(national_growth.collect())
    national_forecast = forecast_exponential_smoothing(
        [row.national for row in national_rows]
    )

    joined = history.join(
        F.broadcast(
            create_literal_table(
                rents.sparkSession, national_rows, national_growth.schema
            )
        ),
        "year",
        "left",
    )
    num_years = F.count("growth")
    deviation = (
        F.zeroifnull(exact_mean(F.col("growth") - F.col("national")))
        * num_years
        / (num_years + _PRIOR_YEARS)
    )
    last_index = F.max(F.when(F.col("year") == year - 1, rent))
    forecasts = joined.groupBy(*DISTRICT_KEY).agg(
        last_index.alias("last_index"),
        (last_index * F.exp(national_forecast + deviation)).alias("forecast"),
    )
    return forecasts.filter(F.isnotnull("last_index"))


def rent_index_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Forecast each district's rent index for ``year`` from earlier years, including the ``actual`` value if known.

    Forecast error is reported against a no-change baseline.
    """
    rents = materialize(district_rents(read_table(spark, input_dir, "rent_rows")))
    actuals = rents.filter(F.col("year") == year).select(
        *DISTRICT_KEY, F.col("rental_index").alias("actual")
    )
    with_actuals = forecast_rents(rents, year).join(actuals, list(DISTRICT_KEY), "left")
    result = with_actuals.select(*DISTRICT_KEY, "last_index", "actual", "forecast")
    metrics = compute_error_metrics(
        result, F.col("actual"), F.col("forecast"), F.col("last_index")
    )
    return JobFolder(spark, "rent_index_forecast", output_dir).publish(
        result, reports={"errors": metrics}
    )
