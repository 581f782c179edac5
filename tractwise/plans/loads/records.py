"""Extraction of raw records from the portals' datastore responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.projection import rename_columns
from tractwise.runtime import run_concurrently
from tractwise.sources.documents import (
    PAGE_KEYS,
    ParsedPages,
    parse_datastore_fetches,
    explode_records,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table

REGISTER_FIELDS = (
    "Data_Referencia",
    "Codi_Districte",
    "Codi_Barri",
    "SEXE",
    "EDAT_1",
    "Valor",
)


def extract_record_fields(records: DataFrame) -> DataFrame:
    """Select the page keys, ``record_pos`` and one string column per field from exploded records."""
    return records.select(*PAGE_KEYS, "record_pos", "record.*")


def flatten_page_records(pages: DataFrame) -> DataFrame:
    """Explode each page's nested records and flatten them with :func:`extract_record_fields`."""
    return extract_record_fields(explode_records(pages))


def current_records(fetches: DataFrame) -> DataFrame:
    """Return the records from each page's latest valid fetch, flattened with :func:`extract_record_fields`."""
    return extract_record_fields(ParsedPages(fetches).current_records())


def datastore_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fields: Sequence[str] = REGISTER_FIELDS,
) -> DataFrame:
    """Flatten the current datastore pages into raw records, with ``fields`` as string columns named in lower case.

    Invalid fetches are quarantined, and the page's previous valid fetch remains current.
    """
    pages = ParsedPages(
        parse_datastore_fetches(read_table(spark, input_dir, "resource_docs"), fields)
    )
    output = JobFolder(spark, "datastore_records", output_dir)
    write_quarantine = partial(
        output.record, quarantine={"invalid_fetches": pages.invalid_fetches}
    )
    records, _ = run_concurrently(spark, [pages.current_records, write_quarantine])
    return rename_columns(
        extract_record_fields(records), {field: field.lower() for field in fields}
    )
