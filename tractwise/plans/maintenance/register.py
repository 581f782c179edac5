"""Incremental sync of stored register records with the source portals."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.json_arrays import starts_with_object
from tractwise.functions.numbers import parse_digits
from tractwise.functions.places import province_code
from tractwise.operators.joins import upsert
from tractwise.operators.ordering import pick_row_per_group
from tractwise.plans.loads.records import REGISTER_FIELDS
from tractwise.plans.maintenance.batches import find_pending_months
from tractwise.runtime import materialize_to_parquet
from tractwise.sources.documents import (
    PAGE_KEYS,
    parse_datastore_fetches,
    invalid_fetches,
    filter_valid_fetches,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import read_table


def upsert_pages(
    table: StoredTable, pages: DataFrame, batch: str | None = None
) -> list[str]:
    """Upsert pages, keeping the highest ``doc_id`` for each, and return the rewritten province partitions.

    Each page is a single row with nested records, so an update replaces all of its previous records, and a page that
    becomes empty still retains its ``doc_id``.
    """

    def keep_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return pick_row_per_group(
            stored.unionByName(incoming), PAGE_KEYS, ["doc_id"], last=True
        )

    return table.merge(
        pages.select(province_code(), "*"), "province_code", keep_latest, batch
    )


def quarantine_fetches(table: StoredTable, fetches: DataFrame) -> None:
    """Idempotently upsert invalid fetches into a quarantine table partitioned by month."""
    invalid = invalid_fetches(fetches).withColumn(
        "month", F.substring(F.col("fetched_at").cast("string"), 1, 7)
    )
    table.merge(
        invalid, "month", lambda stored, incoming: upsert(stored, incoming, ["doc_id"])
    )


def merge_fetches(
    output: JobFolder, resource_docs: DataFrame, batches: Mapping[str, Column]
) -> None:
    """Quarantine the invalid fetches in ``batches``, then upsert each batch into the page table in order."""
    # Geography pages (top-level JSON arrays) are valid but do not belong in this table.
    pending_docs = resource_docs.filter(reduce(or_, batches.values())).withColumn(
        "is_register", starts_with_object(F.col("body"))
    )
    fetches = materialize_to_parquet(
        parse_datastore_fetches(pending_docs, REGISTER_FIELDS)
    )
    quarantine_fetches(
        output.quarantine("invalid_fetches"), fetches.drop("is_register")
    )
    pages = filter_valid_fetches(fetches).filter("is_register").drop("is_register")
    for batch, predicate in batches.items():
        upsert_pages(output.table, pages.filter(predicate), batch)


def register_page_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending fetches into the register table in monthly batches, and return a summary of each stored page.

    If a run is interrupted, the last merged month remains readable and the next run resumes from there.
    """
    output = JobFolder(spark, "register_page_merge", output_dir)
    docs = read_table(spark, input_dir, "resource_docs")
    if batches := find_pending_months(docs, "fetched_at", output.table):
        merge_fetches(output, docs, batches)
    population = F.aggregate(
        "records.Valor",
        F.lit(0).cast("bigint"),
        lambda acc, value: acc + F.zeroifnull(parse_digits(value)),
    )
    record_count = F.size(F.array_compact("records")).cast("bigint")
    return output.table.read().select(
        *PAGE_KEYS, "doc_id", record_count.alias("records"), population.alias("people")
    )
