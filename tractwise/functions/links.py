"""Link extraction from possibly malformed HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE_PATTERN = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE_PATTERN})?+"
_HREF_PATTERN = r"[\s/]*+href\s*+=\s*+"

# Also match comments, scripts, styles and other tags so that link-like text inside them is skipped. Each alternative
# can stop at the end of the input and never backtracks, which keeps matching linear on truncated pages.
_MARKUP_PATTERN = (
    "(?is)<(?:"
    + "|".join(
        [
            r"!--.*?(?:-->|\z)",
            r"script(?=[\s/>]).*?(?:</script(?=[\s/>])|\z)",
            r"style(?=[\s/>]).*?(?:</style(?=[\s/>])|\z)",
            rf"a(?=[\s/])(?:(?!{_HREF_PATTERN}){_ATTRIBUTE_PATTERN})*+{_HREF_PATTERN}({_VALUE_PATTERN})(?:{_ATTRIBUTE_PATTERN})*+[\s/]*+>",
            rf"[a-z][^\s/>]*+(?:{_ATTRIBUTE_PATTERN})*+",
        ]
    )
    + ")"
)


def _decode_attribute(value: Column) -> Column:
    unquoted = F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")
    return F.replace(unquoted, F.lit("&amp;"), F.lit("&"))


def extract_hrefs(html: Column) -> Column:
    """Extract the ``href`` values of a page's ``<a>`` tags as an array in document order."""
    raw_hrefs = F.array_remove(
        F.regexp_extract_all(html, F.lit(_MARKUP_PATTERN), 1), ""
    )
    return F.transform(raw_hrefs, _decode_attribute)


def filter_links(links: Column, pattern: str) -> Column:
    """Keep the links that contain a match for the regex ``pattern``."""
    return F.filter(links, lambda link: link.rlike(pattern))


def resolve_link(page_url: Column, link: Column) -> Column:
    """Resolve a query-only link by replacing the query string of ``page_url``. Other links are returned unchanged."""
    return F.when(
        link.startswith("?"), F.concat(F.substring_index(page_url, "?", 1), link)
    ).otherwise(link)
