"""Streaming upserts of the main income indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.functions.places import PLACE_YEAR_KEY, geographic_level
from tractwise.plans.analysis.figures import indicator_aggregates, filter_indicator_rows
from tractwise.plans.datasets.atlas import NET_INCOME
from tractwise.plans.maintenance.atlas import PROVINCE_YEAR_COLUMN, add_province_year
from tractwise.sources.outputs import JobFolder
from tractwise.streaming.feeds import start_stream, table_stream, upsert_into

_INDICATORS = {
    "per_person": NET_INCOME,
    "per_household": "Net income per household",
    "median_per_unit": "Median income per consumption unit",
}


def start_atlas_income_stream(
    atlas_rows: DataFrame, output: JobFolder, trigger: str | None = None
) -> StreamingQuery:
    """Start upserting the place-years changed by each micro-batch, rewriting only affected province-year partitions."""
    place_years = filter_indicator_rows(atlas_rows, _INDICATORS).groupBy(
        *PLACE_YEAR_KEY
    )
    updates = place_years.agg(
        *indicator_aggregates(_INDICATORS), F.max("landed_at").alias("last_landed_at")
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert_into(
            output.table,
            add_province_year(batch_df.select(geographic_level(), "*")),
            PLACE_YEAR_KEY,
            PROVINCE_YEAR_COLUMN,
        )

    return start_stream(updates, output, upsert_batch, trigger)


def stream_atlas_income(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a wide table of the minimum values of the three main income indicators, per place and year."""
    output = JobFolder(spark, "stream_atlas_income", output_dir)
    start_atlas_income_stream(
        table_stream(output, input_dir, "atlas_rows"), output
    ).awaitTermination()
    return output.table.read().drop(PROVINCE_YEAR_COLUMN)
