"""District population totals, updated incrementally as register pages are fetched and refetched."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.functions.columns import all_not_null
from tractwise.functions.numbers import parse_code, parse_digits
from tractwise.plans.maintenance.register import upsert_pages, quarantine_fetches
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources.documents import (
    PAGE_KEYS,
    parse_datastore_fetches,
    filter_valid_fetches,
)
from tractwise.sources.outputs import JobFolder
from tractwise.streaming.feeds import start_stream, table_stream

_FIELDS = ("Data_Referencia", "Codi_Districte", "Valor")


def _compute_page_subtotals(fetches: DataFrame) -> DataFrame:
    """Return one row per valid fetch, with its subtotals in ``shares``. Pages with no subtotals are retained."""
    fetch_keys = [*PAGE_KEYS, "doc_id"]
    records = filter_valid_fetches(fetches).select(
        *fetch_keys, F.inline_outer("records")
    )
    population = parse_digits(F.col("Valor"))
    subtotals = records.groupBy(
        *fetch_keys,
        F.col("Data_Referencia").alias("snapshot"),
        parse_code(F.col("Codi_Districte")).alias("district_code"),
    ).agg(F.count(population).alias("records"), F.sum(population).alias("people"))
    subtotal_columns = ["snapshot", "district_code", "records", "people"]
    return subtotals.groupBy(fetch_keys).agg(
        F.collect_list(
            F.when(all_not_null(subtotal_columns), F.struct(*subtotal_columns))
        ).alias("shares")
    )


def _aggregate_district_totals(pages: DataFrame) -> DataFrame:
    subtotals = pages.select("province_code", "municipality_code", F.inline("shares"))
    return subtotals.groupBy(
        "province_code", "municipality_code", "snapshot", "district_code"
    ).agg(F.sum("records").alias("records"), F.sum("people").alias("people"))


def start_register_totals_stream(
    resource_docs: DataFrame, folder: JobFolder, trigger: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each page's latest subtotals and recomputes the totals in affected provinces.

    Overwriting a page's subtotals retracts the contribution of its previous fetch without reparsing that fetch.
    """
    pages_table = folder.side_table("pages")

    def update_totals(fetches: DataFrame) -> None:
        affected_provinces = upsert_pages(
            pages_table, materialize(_compute_page_subtotals(fetches))
        )
        folder.table.replace_partitions(
            _aggregate_district_totals(pages_table.read(affected_provinces)),
            "province_code",
            affected_provinces,
        )

    def apply_batch(fetches: DataFrame) -> None:
        quarantine_task = partial(
            quarantine_fetches, folder.quarantine("invalid_fetches"), fetches
        )
        run_concurrently(
            folder.spark, [partial(update_totals, fetches), quarantine_task]
        )

    return start_stream(
        parse_datastore_fetches(resource_docs, _FIELDS), folder, apply_batch, trigger
    )


def stream_register_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update population totals per district and snapshot, excluding and quarantining invalid fetches."""
    folder = JobFolder(spark, "stream_register_totals", output_dir)
    start_register_totals_stream(
        table_stream(folder, input_dir, "resource_docs"), folder
    ).awaitTermination()
    return folder.table.read().drop("province_code")
