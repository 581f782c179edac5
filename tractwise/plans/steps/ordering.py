"""Jobs whose results depend on row position and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.ordering import (
    distinct_in_order,
    pick_row_per_group,
    rows_after_marker,
    sort_nulls_last,
)
from tractwise.plans.datasets.rents import parse_rent_lines
from tractwise.plans.discovery.menus import (
    MENU_LINK_PATTERN,
    find_census_menus,
    find_census_year_pages,
)
from tractwise.sources.pages import get_latest_pages, extract_links
from tractwise.sources.tables import read_table


def municipality_label_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number the distinct atlas municipality labels, including spelling variants, in order of first appearance."""
    labelled_lines = read_table(spark, input_dir, "atlas_rows").filter(
        F.isnotnull("municipalities")
    )
    return distinct_in_order(labelled_lines, "municipalities", ["export_id", "line_no"])


def links_below_menu_start(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the links after the first menu link on each fetched page, skipping the page banner."""
    links = extract_links(
        read_table(spark, input_dir, "index_pages"), "html", ""
    ).select("page_id", "link_pos", "href")
    return rows_after_marker(
        links, ["page_id"], "link_pos", F.col("href").contains(MENU_LINK_PATTERN)
    )


def census_menu_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the menu page per year linked from each census root page, whether or not the menu page has been fetched."""
    return find_census_year_pages(
        find_census_menus(get_latest_pages(read_table(spark, input_dir, "index_pages")))
    )


def rents_in_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort all district rent index values in ascending order, with suppressed (null) values last."""
    lines = parse_rent_lines(read_table(spark, input_dir, "rent_rows")).select(
        "rental_index", "export_id", "line_no"
    )
    return sort_nulls_last(lines, "rental_index", ["export_id", "line_no"])


def latest_page_fetches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest fetch of each URL and flag failures, which need to be retried."""
    pages = read_table(spark, input_dir, "index_pages")
    fetches = pages.select(
        "url", "page_id", "fetched_at", F.isnull("html").alias("failed")
    )
    return pick_row_per_group(fetches, ["url"], ["page_id"], last=True)
