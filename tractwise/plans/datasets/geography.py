"""City section geographies: the neighbourhood and boundary geometry of each census section."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import string_array
from tractwise.functions.places import PLACE_KEY, is_section
from tractwise.operators.joins import attach_neighborhoods
from tractwise.operators.levels import drop_empty_columns
from tractwise.operators.projection import rename_columns
from tractwise.operators.reshape import (
    column_names,
    select_indicators,
    unpivot_indicators,
)
from tractwise.operators.table_sets import TableSet
from tractwise.plans.datasets.atlas import (
    DIMENSIONS,
    NAMED_PLACE_YEAR,
    NET_INCOME,
    name_lines,
    parse_valid_lines,
)
from tractwise.plans.datasets.dataset import RESERVED_KEY_NAMES
from tractwise.plans.discovery.portals import (
    GEOGRAPHY_TITLE,
    parse_latest_catalog,
    get_latest_resources,
    filter_fetches_by_resource,
    find_geography_resources,
    load_parsed_catalogs,
)
from tractwise.runtime import run_concurrently, is_small, materialize
from tractwise.sources.documents import (
    ParsedPages,
    parse_geography_fetches,
    invalid_fetches,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table
from tractwise.vocabulary import COUNTRY_CODE, GEOGRAPHY_HEADERS, KEY_HEADERS

# Field names vary between portals, but the field order is always the same.
FIELDS = (
    "district_code",
    "section_code",
    "district_name",
    "geometry_etrs89",
    "geometry_wgs84",
    "neighborhood_name",
    "aeb_code",
    "neighborhood_code",
)
_HEADERS = KEY_HEADERS | GEOGRAPHY_HEADERS
# Non-indicator columns of the joined table, by both internal name and output header.
_NON_INDICATOR_COLUMNS = (
    *RESERVED_KEY_NAMES,
    "page_no",
    "record_pos",
    *GEOGRAPHY_HEADERS,
    *GEOGRAPHY_HEADERS.values(),
)
_NEIGHBORHOOD_COLUMNS = (
    "district_name",
    "neighborhood_code",
    "neighborhood_name",
    "aeb_code",
)


def _load_geography_pages(
    spark: SparkSession, input_dir: str, catalog: DataFrame, title: str
) -> ParsedPages:
    docs = filter_fetches_by_resource(
        read_table(spark, input_dir, "resource_docs"),
        find_geography_resources(catalog, title),
    )
    return ParsedPages(parse_geography_fetches(docs))


def _extract_record_fields(records: DataFrame) -> DataFrame:
    values = F.map_values("record")
    field_columns = (
        values[position].alias(name) for position, name in enumerate(FIELDS)
    )
    return records.filter(F.size("record") == len(FIELDS)).select(
        "municipality_code", "page_no", "record_pos", *field_columns
    )


def read_geography(
    spark: SparkSession, input_dir: str, title: str = GEOGRAPHY_TITLE
) -> DataFrame:
    """Return the same rows as :func:`section_geography` without writing quarantine tables."""
    catalog = parse_latest_catalog(read_table(spark, input_dir, "catalog_docs"))
    return _extract_record_fields(
        _load_geography_pages(spark, input_dir, catalog, title).current_records()
    )


def section_geography(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    title: str = GEOGRAPHY_TITLE,
) -> DataFrame:
    """Load the section geography listed in each city's catalogue, mapping its eight fields by position.

    Invalid fetches and records with an unexpected field count are quarantined.
    """
    catalogs = load_parsed_catalogs(spark, input_dir)
    pages = _load_geography_pages(
        spark, input_dir, get_latest_resources(catalogs), title
    )
    records = pages.current_records()
    JobFolder(spark, "section_geography", output_dir).record(
        quarantine={
            "invalid_catalogs": invalid_fetches(catalogs),
            "invalid_fetches": pages.invalid_fetches(),
            "misshapen_records": records.filter(F.size("record") != len(FIELDS)),
        }
    )
    return _extract_record_fields(records)


def _find_empty_columns(
    wide_df: DataFrame, columns: Mapping[str, str]
) -> dict[str, str]:
    non_empty_columns = drop_empty_columns(wide_df, keep=RESERVED_KEY_NAMES).columns
    return {
        label: name for label, name in columns.items() if name not in non_empty_columns
    }


def _find_columns_empty_in_all_sections(
    tables: TableSet, columns: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``columns`` that are null in all sections. Pivots only these columns, for sections with a value."""
    if not columns:
        return {}
    lines = tables.named_lines(
        tables.layout.filter(F.array_contains(string_array(columns), F.col("name")))
    )
    sections_with_values = materialize(
        lines.filter(is_section() & F.isnotnull("value")).select(*PLACE_KEY).distinct()
    )
    return _find_empty_columns(
        tables.of_places(sections_with_values).inner_join(NAMED_PLACE_YEAR, columns),
        columns,
    )


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    materialized = materialize(df)
    return materialized, is_small(materialized)


def _load_city_sections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the atlas sections for cities that have a portal, pivoting only those cities' lines.

    The result has a column for every indicator that is non-null in any atlas section. The rest of the country is
    checked only for indicators that are all null in these cities. Indicators exclusive to other levels are not pivoted.
    """

    def build_tables_and_columns() -> tuple[TableSet, dict[str, str]]:
        lines = parse_valid_lines(read_table(spark, input_dir, "atlas_rows"))
        may_have_values = F.bool_or(is_section() & F.col("total").rlike("[0-9]")).alias(
            "may_be_filled"
        )
        tables = TableSet(
            lines, "province_code", DIMENSIONS, name_lines, [may_have_values]
        )
        return tables, column_names(
            tables.names(F.col("owns") & F.col("may_be_filled")), _NON_INDICATOR_COLUMNS
        )

    portals = (
        read_table(spark, input_dir, "catalog_docs")
        .select("municipality_code")
        .distinct()
    )
    (tables, columns), cities = run_concurrently(
        spark, [build_tables_and_columns, lambda: _materialize_and_check_size(portals)]
    )
    wide_df = materialize(
        tables.of_places(*cities)
        .inner_join(NAMED_PLACE_YEAR, columns)
        .filter(is_section())
    )
    empty_columns = _find_columns_empty_in_all_sections(
        tables, _find_empty_columns(wide_df, columns)
    )
    return wide_df.select(F.lit(COUNTRY_CODE).alias("country_code"), "*").drop(
        *empty_columns.values()
    )


def join_sections_to_neighborhoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the income atlas sections, with all their indicator columns, to their city's geography."""
    sections, (geography, is_geography_small) = run_concurrently(
        spark,
        [
            lambda: _load_city_sections(spark, input_dir),
            lambda: _materialize_and_check_size(read_geography(spark, input_dir)),
        ],
    )
    return attach_neighborhoods(sections, geography, measured_small=is_geography_small)


def atlas_neighborhoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each section's net income with its neighbourhood, district name and geometries, ready for mapping."""
    joined = join_sections_to_neighborhoods(spark, input_dir)
    income_columns = select_indicators(
        joined, _NON_INDICATOR_COLUMNS, {"net_income": NET_INCOME}, "double"
    )
    geometry_columns = ("geometry_etrs89", "geometry_wgs84")
    return joined.select(
        *PLACE_KEY,
        "municipality_name",
        "year",
        *income_columns,
        *_NEIGHBORHOOD_COLUMNS,
        *geometry_columns,
    )


def neighborhood_table_publish(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish city sections with their neighbourhoods, geometries and all atlas indicators, and return them unpivoted.

    Any existing wide table is overwritten. A row whose indicators are all null is returned once, with null name and value.
    """
    joined = rename_columns(join_sections_to_neighborhoods(spark, input_dir), _HEADERS)
    published = JobFolder(spark, "neighborhood_table_publish", output_dir).publish(
        joined
    )
    unpivoted = unpivot_indicators(
        published, _NON_INDICATOR_COLUMNS, "double", keep_empty_rows=True
    )
    renamed = rename_columns(
        unpivoted, {header: name for name, header in _HEADERS.items()}
    )
    return renamed.select(
        *PLACE_KEY,
        "municipality_name",
        "year",
        "page_no",
        "record_pos",
        *_NEIGHBORHOOD_COLUMNS,
        "name",
        "value",
    )
