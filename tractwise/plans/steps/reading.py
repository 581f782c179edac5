"""Jobs that read documents, pages and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.places import DISTRICT_KEY
from tractwise.operators.projection import select_resources
from tractwise.plans.datasets.atlas import parse_valid_lines
from tractwise.plans.datasets.rents import parse_rent_lines
from tractwise.plans.discovery.menus import CENSUS_DOWNLOAD_URL, EXPORT_LINK_PATTERN
from tractwise.plans.discovery.portals import GEOGRAPHY_TITLE
from tractwise.sources.documents import scan_catalog, scan_datastore, scan_json_records
from tractwise.sources.lookups import province_dimension
from tractwise.sources.outputs import JobFolder
from tractwise.sources.pages import build_export_manifest, extract_links
from tractwise.sources.store import publish_table
from tractwise.sources.tables import read_table


def fetched_section_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the district and section codes of geography records from all fetches, coalescing Catalan and Spanish fields."""
    schema = (
        "codi_districte string, codi_seccio string, DISTRITO string, SECCION string"
    )
    return scan_json_records(
        read_table(spark, input_dir, "resource_docs"), "body", schema
    ).select(
        "doc_id",
        "record_pos",
        F.coalesce("codi_districte", "DISTRITO").alias("district_code"),
        F.coalesce("codi_seccio", "SECCION").alias("section_code"),
    )


def catalog_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the resources in every valid catalogue fetch, including superseded fetches."""
    resources = scan_catalog(read_table(spark, input_dir, "catalog_docs")).filter(
        F.isnotnull("resource_pos")
    )
    return resources.select(
        "doc_id",
        "dataset_pos",
        "title_en",
        "resource_pos",
        "resource_id",
        "resource_format",
    )


def fetched_register_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ID and raw count of every fetched register record, to trace corrections between fetches."""
    records = scan_datastore(
        read_table(spark, input_dir, "resource_docs"), "body", ["_id", "Valor"]
    )
    return records.select(
        "doc_id",
        "record_pos",
        F.col("_id").alias("record_id"),
        F.col("Valor").alias("valor"),
    )


def outgoing_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the absolute HTTP(S) and mailto links from every fetched page."""
    links = extract_links(
        read_table(spark, input_dir, "index_pages"), "html", "^(https?|mailto):"
    )
    return links.select("page_id", "link_pos", "href")


def census_download_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each download link on the fetched pages to its census table ID and URL, or null if it has no ID."""
    links = extract_links(
        read_table(spark, input_dir, "index_pages"), "html", EXPORT_LINK_PATTERN
    )
    return build_export_manifest(
        links.select("page_id", "link_pos", "href"), "tpx", CENSUS_DOWNLOAD_URL
    )


def published_district_rents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the district rent index as CSV partitioned by province, and read it back."""
    lines = parse_rent_lines(read_table(spark, input_dir, "rent_rows"))
    rents = lines.select("province_code", *DISTRICT_KEY, "year", "rental_index")
    path = JobFolder(spark, "published_district_rents", output_dir).table.path
    return publish_table(rents, path, "csv", ["province_code"])


def atlas_lines_per_province(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the valid atlas lines for each of the 52 official provinces, to identify those with no data yet."""
    counts = (
        parse_valid_lines(read_table(spark, input_dir, "atlas_rows"))
        .groupBy("province_code")
        .count()
    )
    provinces = province_dimension(spark).join(counts, "province_code", "left")
    return provinces.withColumn("lines", F.zeroifnull("count")).drop("count")


def json_geography_resources(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the JSON resources of the first administrative units dataset in each catalogue fetch."""
    resources = select_resources(
        scan_catalog(read_table(spark, input_dir, "catalog_docs")),
        GEOGRAPHY_TITLE,
        fmt="JSON",
    )
    return resources.select("doc_id", "resource_pos", "resource_id", "resource_name")
