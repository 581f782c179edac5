"""City portal catalogues: resource listings, download manifests and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.joins import join_lookup
from tractwise.operators.ordering import number_rows, pick_row_per_group
from tractwise.operators.projection import select_resources
from tractwise.operators.stacking import union_tagged
from tractwise.runtime import materialize, materialize_to_parquet
from tractwise.sources.documents import (
    PAGE_KEYS,
    parse_catalog_fetches,
    get_latest_fetches,
    parse_datastore_fetches,
    invalid_fetches,
    explode_resources,
    filter_valid_fetches,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table

PORTAL_URL = "https://portal.example"
REGISTER_TITLE = "Population by sex and age"
GEOGRAPHY_TITLE = "Administrative units of the city"

_RESOURCE_KEYS = ["municipality_code", "resource_id"]
_RESOURCE_KINDS = ["register", "geography"]


def get_latest_resources(catalogs: DataFrame) -> DataFrame:
    """Return the datasets and resources from each municipality's latest valid fetch in the parsed ``catalogs``."""
    return explode_resources(get_latest_fetches(catalogs, ["municipality_code"]))


def parse_latest_catalog(catalog_docs: DataFrame) -> DataFrame:
    """Parse the landed catalogues and apply :func:`get_latest_resources`."""
    return get_latest_resources(parse_catalog_fetches(catalog_docs))


def load_parsed_catalogs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse and materialize all catalogue fetches, so jobs that need both the latest and invalid ones parse only once."""
    return materialize(
        parse_catalog_fetches(read_table(spark, input_dir, "catalog_docs"))
    )


def find_register_resources(
    catalog: DataFrame, title: str = REGISTER_TITLE
) -> DataFrame:
    """Return all resources in each portal's register dataset."""
    return select_resources(catalog, title)


def find_geography_resources(
    catalog: DataFrame, title: str = GEOGRAPHY_TITLE
) -> DataFrame:
    """Return each portal's first JSON resource of census sections."""
    candidates = select_resources(
        catalog, title, fmt="JSON", name_contains="SeccionsCensals"
    )
    return pick_row_per_group(candidates, ["municipality_code"], ["resource_pos"])


def filter_fetches_by_resource(
    resource_docs: DataFrame, resources: DataFrame
) -> DataFrame:
    """Filter fetches to the given resources. The semi join avoids duplicates when a resource is listed more than once."""
    return join_lookup(
        resource_docs,
        materialize(resources.select(_RESOURCE_KEYS)),
        _RESOURCE_KEYS,
        "semi",
    )


def build_download_manifest(
    catalog: DataFrame, portal_url: str = PORTAL_URL
) -> DataFrame:
    """Return one row per required resource, with its ``kind`` and download ``url``."""
    catalog = materialize(
        catalog.filter(F.col("title_en").isin(REGISTER_TITLE, GEOGRAPHY_TITLE))
    )
    required_resources = union_tagged(
        {
            "register": find_register_resources(catalog),
            "geography": find_geography_resources(catalog),
        },
        "kind",
    )
    datastore_path = F.concat(
        F.lit("/api/action/datastore_search?resource_id="), "resource_id"
    )
    download_path = F.concat(
        F.lit("/dataset/"),
        "dataset_id",
        F.lit("/resource/"),
        "resource_id",
        F.lit("/download"),
    )
    path = F.when(F.col("kind") == "register", datastore_path).otherwise(download_path)
    resources = required_resources.select(
        "municipality_code", "kind", "dataset_id", "resource_id"
    ).distinct()
    return resources.withColumn(
        "url", F.concat(F.lit(f"{portal_url}/"), "municipality_code", path)
    )


def catalog_resources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the resources in each portal's latest catalogue, with their positions. Invalid fetches are quarantined."""
    catalogs = load_parsed_catalogs(spark, input_dir)
    JobFolder(spark, "catalog_resources", output_dir).record(
        quarantine={"invalid_fetches": invalid_fetches(catalogs)}
    )
    return (
        get_latest_resources(catalogs)
        .filter(F.isnotnull("resource_pos"))
        .select(
            "municipality_code",
            "doc_id",
            "dataset_pos",
            "dataset_id",
            "title_en",
            "resource_pos",
            "resource_id",
            "resource_name",
            "resource_format",
        )
    )


def portal_download_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    portal_url: str = PORTAL_URL,
) -> DataFrame:
    """Select the register and geography resources to download, and report portals that are missing either."""
    docs = read_table(spark, input_dir, "catalog_docs")
    manifest = build_download_manifest(parse_latest_catalog(docs), portal_url)
    expected = (
        docs.select("municipality_code")
        .distinct()
        .withColumn("kind", F.explode(F.lit(_RESOURCE_KINDS)))
    )
    missing_datasets = expected.join(
        manifest, ["municipality_code", "kind"], "left_anti"
    )
    JobFolder(spark, "portal_download_manifest", output_dir).record(
        reports={"missing_datasets": missing_datasets}
    )
    return manifest


def resource_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each required resource's download status, flagging missing resources and pages with no valid fetch."""
    manifest = build_download_manifest(
        parse_latest_catalog(read_table(spark, input_dir, "catalog_docs"))
    )
    fetches = parse_datastore_fetches(
        read_table(spark, input_dir, "resource_docs"), ["_id"]
    )
    page_stats = fetches.groupBy(*PAGE_KEYS).agg(
        F.count("*").alias("fetches"), F.count_if(F.isnull("records")).alias("failed")
    )
    needs_retry = F.col("failed") == F.col("fetches")
    resource_stats = page_stats.groupBy(_RESOURCE_KEYS).agg(
        F.sum("fetches").alias("fetches"),
        F.sum("failed").alias("failed_fetches"),
        F.count("*").alias("pages"),
        F.count_if(needs_retry).alias("open_pages"),
        F.min(F.when(needs_retry, F.col("page_no"))).alias("first_open_page"),
    )
    count_columns = ["fetches", "failed_fetches", "pages", "open_pages"]
    status = (
        F.when(F.col("fetches") == 0, "missing")
        .when(F.col("open_pages") > 0, "retry")
        .otherwise("done")
    )
    backlog = (
        manifest.join(resource_stats, _RESOURCE_KEYS, "left")
        .fillna(0, count_columns)
        .withColumn("status", status)
    )
    return backlog.select(
        "municipality_code",
        "kind",
        "resource_id",
        *count_columns,
        "first_open_page",
        "status",
    )


def _pair_consecutive_fetches(fetches: DataFrame) -> DataFrame:
    """Pair each fetch with its municipality's previous one, without shuffling a portal's fetches into one partition."""
    numbered = number_rows(
        fetches.select("municipality_code", "doc_id"),
        ["municipality_code", "doc_id"],
        "position",
    )
    previous = numbered.withColumn("position", F.col("position") + 1).withColumnRenamed(
        "doc_id", "previous_doc_id"
    )
    return numbered.join(previous, ["municipality_code", "position"]).drop("position")


def catalog_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the resources added, removed or changed between successive valid fetches of each catalogue."""
    fetches = materialize_to_parquet(
        filter_valid_fetches(
            parse_catalog_fetches(read_table(spark, input_dir, "catalog_docs"))
        )
    )
    # Each fetch is the new side of one comparison and the old side of the next.
    comparison_sides = _pair_consecutive_fetches(fetches).withColumn(
        "side", F.explode(F.array("previous_doc_id", "doc_id"))
    )
    resources = explode_resources(
        comparison_sides.join(
            fetches.select(F.col("doc_id").alias("side"), "records"), "side"
        )
    )

    resource_struct = F.struct(
        "dataset_pos", "resource_pos", "resource_name", "resource_format"
    )
    is_new = F.col("side") == F.col("doc_id")
    compared = (
        resources.filter(F.isnotnull("resource_id"))
        .groupBy("municipality_code", "doc_id", "previous_doc_id", "resource_id")
        .agg(
            F.min(F.when(~is_new, resource_struct)).alias("old"),
            F.min(F.when(is_new, resource_struct)).alias("new"),
        )
    )
    is_unchanged = F.expr(
        "old.resource_name <=> new.resource_name AND old.resource_format <=> new.resource_format"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~is_unchanged, "changed")
    )
    return compared.select(
        "municipality_code",
        "doc_id",
        "previous_doc_id",
        "resource_id",
        change_type.alias("change"),
        F.col("old.resource_name").alias("old_name"),
        F.col("old.resource_format").alias("old_format"),
        F.col("new.resource_name").alias("new_name"),
        F.col("new.resource_format").alias("new_format"),
    ).filter(F.isnotnull("change"))
