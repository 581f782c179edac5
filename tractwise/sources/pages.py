"""Extract links from the statistics office's raw HTML index pages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import column
from tractwise.functions.labels import extract_first_match
from tractwise.functions.links import extract_hrefs, filter_links
from tractwise.operators.ordering import pick_row_per_group


def extract_links(pages: DataFrame, html_col: str, pattern: str) -> DataFrame:
    """Return one row per link matching ``pattern``, with its ``href`` and its ``link_pos`` among the page's matches."""
    matches = filter_links(extract_hrefs(column(html_col)), pattern)
    return pages.select("*", F.posexplode(matches).alias("link_pos", "href")).drop(
        html_col
    )


def get_latest_pages(index_pages: DataFrame) -> DataFrame:
    """Return the ``links`` from the latest successful fetch of each ``url``. Only links are shuffled, not the HTML."""
    page_links = index_pages.filter(F.isnotnull("html")).select(
        "url", "page_id", extract_hrefs(F.col("html")).alias("links")
    )
    return pick_row_per_group(page_links, ["url"], ["page_id"], last=True).drop(
        "page_id"
    )


def build_export_manifest(
    links: DataFrame, id_param: str, url_template: str
) -> DataFrame:
    """Extract ``table_id`` from the ``id_param`` query parameter of each ``href`` and build its ``download_url``.

    ``url_template`` uses ``{}`` as the ID placeholder. Both columns are null for a link without an ID.
    """
    with_ids = links.withColumn(
        "table_id",
        extract_first_match(F.col("href"), rf"{re.escape(id_param)}=(\w+)&L"),
    )
    return with_ids.withColumn(
        "download_url", F.replace(F.lit(url_template), F.lit("{}"), F.col("table_id"))
    )
