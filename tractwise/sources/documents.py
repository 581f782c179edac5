"""Parsers for the city portals' JSON responses: catalogs, datastore pages and geographies.

A *fetch* is one raw response. The ``parse_*_fetches`` functions parse each body once into a ``records`` array, which
is null if and only if the fetch is invalid: truncated, an error response, or otherwise missing the expected array.
The body is retained only for invalid fetches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tractwise.functions.columns import column, evaluate_once, quoted
from tractwise.functions.json_arrays import has_array_at, parse_records_at
from tractwise.operators.ordering import pick_row_per_group
from tractwise.runtime import broadcast_limit, materialize_to_parquet

PAGE_KEYS = ("municipality_code", "resource_id", "page_no")

_ID_BYTES = 16
_CATALOG_PATH = ("result", "results")
_DATASTORE_PATH = ("result", "records")
_DATASET_TYPE = (
    "struct<id: string, title_translated: struct<en: string>, resources: array<string>>"
)
_RESOURCE_TYPE = "struct<id: string, name: string, format: string>"
# A map preserves the source field order, regardless of the field names a portal uses.
_GEOGRAPHY_TYPE = "map<string, string>"


def _build_string_struct_ddl(fields: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"{quoted(field)}: string" for field in fields) + ">"


def _add_parsed_records(
    docs: DataFrame, records: Column, body_col: str = "body"
) -> DataFrame:
    parsed = docs.select("*", evaluate_once(records).alias("records"))
    return parsed.withColumn(body_col, F.when(F.isnull("records"), column(body_col)))


def _parse_resource_fetches(
    docs: DataFrame, path: Sequence[str], record_type: str, other_path: Sequence[str]
) -> DataFrame:
    # A page with an array at other_path is also valid. It yields no records but still supersedes earlier fetches.
    empty_fallback = F.when(has_array_at(F.col("body"), other_path), F.array())
    return _add_parsed_records(
        docs,
        F.coalesce(parse_records_at(F.col("body"), path, record_type), empty_fallback),
    )


def parse_catalog_fetches(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse catalog responses into a ``records`` array of the portal's datasets."""
    return _add_parsed_records(
        docs, parse_records_at(column(body_col), _CATALOG_PATH, _DATASET_TYPE), body_col
    )


def parse_datastore_fetches(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse datastore records from resource pages, reading the requested ``fields`` as strings."""
    return _parse_resource_fetches(
        docs, _DATASTORE_PATH, _build_string_struct_ddl(fields), ()
    )


def parse_geography_fetches(docs: DataFrame) -> DataFrame:
    """Parse geography records from resource pages as maps of field name to string value."""
    return _parse_resource_fetches(docs, (), _GEOGRAPHY_TYPE, _DATASTORE_PATH)


def filter_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Return the valid fetches with their parsed records."""
    return fetches.filter(F.isnotnull("records")).drop("body")


def _add_rejection_reason(fetches: DataFrame) -> DataFrame:
    reason = (
        F.when(F.isnull("body"), "no_body")
        .when(F.try_parse_json("body").isNull(), "malformed_json")
        .otherwise("no_record_array")
    )
    return fetches.withColumn("reason", reason)


def invalid_fetches(fetches: DataFrame) -> DataFrame:
    """Return the invalid fetches with their raw body and rejection reason."""
    return _add_rejection_reason(fetches.filter(F.isnull("records")).drop("records"))


def get_latest_fetches(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest valid fetch by ``doc_id`` per key. Suited to catalogs, where most fetches are superseded."""
    return pick_row_per_group(
        filter_valid_fetches(fetches), keys, ["doc_id"], last=True
    )


class ParsedPages:
    """Resource fetches, parsed once and materialized with one row per record.

    Most pages are fetched only once, so deduplication aggregates just the keys and avoids sorting the records.
    """

    def __init__(self, fetches: DataFrame):
        record = F.posexplode_outer("records").alias("record_pos", "record")
        observation = Observation()
        observed = fetches.observe(observation, F.count("*").alias("fetches"))
        self._rows = materialize_to_parquet(
            observed.select("*", F.isnotnull("records").alias("valid"), record).drop(
                "records"
            )
        )
        self._ids_are_few = _ID_BYTES * observation.get["fetches"] <= broadcast_limit(
            fetches.sparkSession
        )

    def invalid_fetches(self) -> DataFrame:
        """Return the invalid fetches with their raw body and rejection reason."""
        return _add_rejection_reason(
            self._rows.filter(~F.col("valid")).drop("valid", "record_pos", "record")
        )

    def current_records(self) -> DataFrame:
        """Return every ``record`` and its ``record_pos`` from each page's latest valid fetch by ``doc_id``."""
        valid_rows = self._rows.filter("valid").drop("valid", "body")
        latest_fetches = (
            valid_rows.filter(F.zeroifnull("record_pos") == 0)
            .groupBy(*PAGE_KEYS)
            .agg(F.max("doc_id").alias("doc_id"))
        )
        latest_ids = latest_fetches.select("doc_id").hint(
            "broadcast" if self._ids_are_few else "shuffle_hash"
        )
        return valid_rows.filter(F.isnotnull("record")).join(
            latest_ids, "doc_id", "semi"
        )


def explode_records(fetches: DataFrame, position_col: str = "record_pos") -> DataFrame:
    """Explode each fetch into one row per non-null ``record``, with its zero-based array position."""
    records = fetches.select("*", F.posexplode("records").alias(position_col, "record"))
    return records.filter(F.isnotnull("record")).drop("records")


def explode_resources(catalogs: DataFrame) -> DataFrame:
    """Explode parsed catalogs into one row per resource. A dataset with none gets a row with null ``resource_pos``."""
    datasets = explode_records(catalogs, "dataset_pos").withColumns(
        {
            "dataset_id": F.col("record.id"),
            "title_en": F.col("record.title_translated.en"),
        }
    )
    resources = datasets.select(
        "*", F.posexplode_outer("record.resources").alias("resource_pos", "text")
    ).drop("record")
    is_object = F.col("text").startswith("{")
    parsed = resources.withColumn(
        "resource", F.when(is_object, F.from_json("text", _RESOURCE_TYPE))
    )
    fields = {
        f"resource_{name}": F.col("resource")[name] for name in ("id", "name", "format")
    }
    fields["resource_pos"] = F.when(is_object, F.col("resource_pos"))
    return parsed.withColumns(fields).drop("text", "resource")


def scan_json_records(
    docs: DataFrame, body_col: str, schema: str, path: Sequence[str] = ()
) -> DataFrame:
    """Flatten the JSON array at ``path`` in ``body_col`` into rows with ``record_pos`` and the DDL ``schema`` fields."""
    parsed = _add_parsed_records(
        docs, parse_records_at(column(body_col), path, f"struct<{schema}>"), body_col
    ).drop(body_col)
    return explode_records(parsed).select("*", "record.*").drop("record")


def scan_datastore(docs: DataFrame, body_col: str, fields: Sequence[str]) -> DataFrame:
    """Flatten the datastore responses in ``body_col`` into rows with ``record_pos`` and ``fields`` as strings."""
    return scan_json_records(
        docs,
        body_col,
        ", ".join(f"{quoted(field)} string" for field in fields),
        _DATASTORE_PATH,
    )


def scan_catalog(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Flatten the catalog responses in ``body_col`` into dataset and resource rows; see :func:`explode_resources`."""
    return explode_resources(parse_catalog_fetches(docs, body_col).drop(body_col))
