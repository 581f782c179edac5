"""Mean rent index per municipality, updated incrementally as district values are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.functions.numbers import exact_mean
from tractwise.functions.places import DISTRICT_KEY
from tractwise.operators.joins import upsert
from tractwise.plans.datasets.rents import parse_rent_lines
from tractwise.plans.maintenance.atlas import PROVINCE_YEAR_COLUMN, add_province_year
from tractwise.sources.outputs import JobFolder
from tractwise.streaming.feeds import start_stream, table_stream, upsert_into

_DISTRICT_YEAR_KEYS = (*DISTRICT_KEY, "year")
_MUNICIPALITY_YEAR_KEYS = ("municipality_code", "year")


def _compute_municipal_means(districts: DataFrame) -> DataFrame:
    return (
        add_province_year(districts)
        .groupBy(PROVINCE_YEAR_COLUMN, *_MUNICIPALITY_YEAR_KEYS)
        .agg(
            F.count("*").alias("districts"),
            F.count("rental_index").alias("reporting"),
            exact_mean(F.col("rental_index")).alias("rental_index"),
            F.sort_array(
                F.collect_list(F.struct("district_code", "rental_index"))
            ).alias("figures"),
        )
    )


def _apply_revisions(stored: DataFrame, changed: DataFrame) -> DataFrame:
    existing, updates = (
        df.select(*_MUNICIPALITY_YEAR_KEYS, F.inline("figures"))
        for df in (stored, changed)
    )
    return _compute_municipal_means(upsert(existing, updates, _DISTRICT_YEAR_KEYS))


def read_rent_means(folder: JobFolder) -> DataFrame:
    """Read the means written so far by :func:`start_rent_means_stream`."""
    return folder.table.read().drop(PROVINCE_YEAR_COLUMN, "figures")


def start_rent_means_stream(
    rent_rows: DataFrame, folder: JobFolder, trigger: str | None = None
) -> StreamingQuery:
    """Start a query that tracks the latest value per district and year and upserts the affected municipal means.

    Each mean is stored with its district values in ``figures``, so a batch needs a single write, limited to the
    affected province-year partitions.
    """
    latest_record = F.max(F.struct("landed_at", "export_id", "line_no", "rental_index"))
    latest_rents = (
        parse_rent_lines(rent_rows)
        .groupBy(*_DISTRICT_YEAR_KEYS)
        .agg(latest_record["rental_index"].alias("rental_index"))
    )

    def apply_batch(changed: DataFrame) -> None:
        upsert_into(
            folder.table,
            _compute_municipal_means(changed),
            _MUNICIPALITY_YEAR_KEYS,
            PROVINCE_YEAR_COLUMN,
            _apply_revisions,
        )

    return start_stream(latest_rents, folder, apply_batch, trigger)


def stream_rent_means(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each municipality's mean rent index. Newer values replace older ones, even if suppressed."""
    folder = JobFolder(spark, "stream_rent_means", output_dir)
    start_rent_means_stream(
        table_stream(folder, input_dir, "rent_rows"), folder
    ).awaitTermination()
    return read_rent_means(folder)
