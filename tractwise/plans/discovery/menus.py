"""Discover the exports linked from the statistics office's menus and track which have landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.labels import extract_first_match, map_lookup
from tractwise.functions.links import resolve_link, filter_links
from tractwise.operators.graphs import find_nearest_roots
from tractwise.operators.joins import join_lookup
from tractwise.operators.ordering import assign_years, rows_after_marker
from tractwise.operators.stacking import union_tagged
from tractwise.runtime import materialize, materialize_to_parquet
from tractwise.sources.outputs import JobFolder
from tractwise.sources.pages import (
    get_latest_pages,
    build_export_manifest,
    extract_links,
)
from tractwise.sources.tables import read_files, read_table

ATLAS_ROOT = "?padre=7132"
CENSUS_ROOT = "?padre=10358"
ATLAS_DOWNLOAD_URL = "https://stats.example/files/t/en/csv_bd/{}.csv?nocab=1"
CENSUS_DOWNLOAD_URL = "https://stats.example/files/tpx/es/csv_bd/{}.csv?nocab=1"

# URL patterns that identify menu links and download links.
MENU_LINK_PATTERN = "capsel"
EXPORT_LINK_PATTERN = "Export"

_DATASET_BY_URL_PARAM = {"t": "atlas", "tpx": "census"}


def _load_site_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the links from each page's latest fetch, materialized to avoid reparsing during menu traversal."""
    return materialize_to_parquet(
        get_latest_pages(read_table(spark, input_dir, "index_pages"))
    )


def _find_root_pages(site_links: DataFrame, suffix: str) -> DataFrame:
    roots = site_links.filter(F.col("url").endswith(suffix))
    return roots.select(
        F.col("url").alias("root_url"),
        filter_links(F.col("links"), MENU_LINK_PATTERN).alias("links"),
    )


def _join_page_links(
    df: DataFrame, url_col: str, site_links: DataFrame, pattern: str
) -> DataFrame:
    """Add the matching ``links`` of the page at ``url_col``; null if that page has not landed."""
    pages = site_links.select(
        F.col("url").alias(url_col),
        filter_links(F.col("links"), pattern).alias("links"),
    )
    return join_lookup(df, pages, [url_col], "left")


def _explode_links(df: DataFrame, position_col: str) -> DataFrame:
    return df.select("*", F.posexplode("links").alias(position_col, "href")).drop(
        "links"
    )


def page_links(
    spark: SparkSession,
    input_dir: str,
    pattern: str = f"{MENU_LINK_PATTERN}|{EXPORT_LINK_PATTERN}",
) -> DataFrame:
    """List the links of every fetched page that match a regular expression, in document order."""
    links = extract_links(read_table(spark, input_dir, "index_pages"), "html", pattern)
    return links.select("page_id", "url", "link_pos", "href")


def atlas_export_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    url_template: str = ATLAS_DOWNLOAD_URL,
) -> DataFrame:
    """List the atlas exports to download, grouped by province page and in link order.

    Missing province pages and download links without an id are reported.
    """
    site_links = _load_site_links(spark, input_dir)
    groups = _explode_links(
        _find_root_pages(site_links, ATLAS_ROOT), "group_pos"
    ).select(
        "root_url",
        "group_pos",
        resolve_link(F.col("root_url"), F.col("href")).alias("group_url"),
    )
    group_pages = materialize(
        _join_page_links(groups, "group_url", site_links, EXPORT_LINK_PATTERN)
    )
    manifest = build_export_manifest(
        _explode_links(group_pages, "table_pos"), "t", url_template
    )
    JobFolder(spark, "atlas_export_manifest", output_dir).record(
        reports={
            "missing_pages": group_pages.filter(F.isnull("links")).drop("links"),
            "links_without_id": manifest.filter(F.isnull("table_id")).drop(
                "table_id", "download_url"
            ),
        }
    )
    return manifest.select(
        "root_url", "group_pos", "group_url", "table_pos", "table_id", "download_url"
    )


def find_census_menus(site_links: DataFrame) -> DataFrame:
    """Return each census root's last menu link as ``marker``, with the resolved ``menu_url`` and that page's ``links``."""
    markers = _find_root_pages(site_links, CENSUS_ROOT).select(
        "root_url", F.try_element_at("links", F.lit(-1)).alias("marker")
    )
    menus = markers.withColumn(
        "menu_url", resolve_link(F.col("root_url"), F.col("marker"))
    )
    return _join_page_links(menus, "menu_url", site_links, MENU_LINK_PATTERN)


def find_census_year_pages(menus: DataFrame) -> DataFrame:
    """Return the ``year_url`` for each ``year``. An expanded menu lists its year pages right after the marker link."""
    is_marker = F.col("href") == F.col("marker")
    year_links = rows_after_marker(
        _explode_links(menus, "link_pos"), ["root_url"], "link_pos", is_marker
    )
    return assign_years(year_links, ["root_url"], "link_pos").select(
        "root_url",
        "year",
        resolve_link(F.col("menu_url"), F.col("href")).alias("year_url"),
    )


def census_export_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    url_template: str = CENSUS_DOWNLOAD_URL,
) -> DataFrame:
    """List the census exports to download. Exports do not include their year, so it is derived from menu position.

    Roots with a missing marker link, missing year pages and download links without an id are reported.
    """
    site_links = _load_site_links(spark, input_dir)
    menus = find_census_menus(site_links)
    year_pages = materialize(
        _join_page_links(
            find_census_year_pages(menus), "year_url", site_links, EXPORT_LINK_PATTERN
        )
    )
    manifest = build_export_manifest(
        _explode_links(year_pages, "table_pos"), "tpx", url_template
    )
    has_marker = F.array_contains("links", F.col("marker")).eqNullSafe(True)
    JobFolder(spark, "census_export_manifest", output_dir).record(
        reports={
            "missing_markers": menus.filter(~has_marker).select(
                "root_url", "marker", "menu_url"
            ),
            "missing_pages": year_pages.filter(F.isnull("links")).drop("links"),
            "links_without_id": manifest.filter(F.isnull("table_id")).drop(
                "table_id", "download_url"
            ),
        }
    )
    return manifest.select(
        "root_url", "year", "year_url", "table_pos", "table_id", "download_url"
    )


def export_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the exports linked from the menus with the landed exports, so an interrupted download can resume."""
    pages = get_latest_pages(read_table(spark, input_dir, "index_pages"))
    id_pattern = f"({'|'.join(_DATASET_BY_URL_PARAM)})=([0-9]{{1,18}})&L"
    linked_exports = pages.select(
        F.explode(filter_links(F.col("links"), EXPORT_LINK_PATTERN)).alias("href")
    ).select(
        map_lookup(
            extract_first_match(F.col("href"), id_pattern, 1), _DATASET_BY_URL_PARAM
        ).alias("dataset"),
        extract_first_match(F.col("href"), id_pattern, 2)
        .cast("bigint")
        .alias("export_id"),
    )
    census_files = read_files(spark, input_dir, "census").heads.select("export_id")
    landed_exports = {
        "atlas": read_table(spark, input_dir, "atlas_rows").select("export_id"),
        "census": read_table(spark, input_dir, "census_rows")
        .select("export_id")
        .union(census_files),
    }
    export_refs = union_tagged(
        {
            "link": linked_exports.filter(F.isnotnull("export_id")),
            "landing": union_tagged(landed_exports, "dataset"),
        },
        "mention",
    )
    is_link = F.col("mention") == "link"
    exports = export_refs.groupBy("dataset", "export_id").agg(
        F.count_if(is_link).alias("links"), F.bool_or(~is_link).alias("has_landed")
    )
    status = (
        F.when(~F.col("has_landed"), "missing")
        .when(F.col("links") == 0, "unlisted")
        .otherwise("landed")
    )
    return exports.select("dataset", "export_id", "links", status.alias("status"))


def index_page_depths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each landed page's link depth from the nearest dataset root; null for unreachable pages."""
    site_links = _load_site_links(spark, input_dir)
    links = site_links.select("url", F.explode("links").alias("href"))
    edges = links.select(
        F.col("url").alias("source"),
        resolve_link(F.col("url"), F.col("href")).alias("target"),
    )
    roots = site_links.filter(
        F.col("url").endswith(ATLAS_ROOT) | F.col("url").endswith(CENSUS_ROOT)
    )
    # URLs that have not landed have no outgoing edges and are dropped by the final join.
    reachable = find_nearest_roots(edges, roots.select(F.col("url").alias("node")))
    return site_links.select("url").join(
        reachable.toDF("url", "depth", "root_url"), "url", "left"
    )
