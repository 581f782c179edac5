"""Keys and column expressions for the administrative hierarchy: province > municipality > district > section.

A section is identified by ten digits, ``PPMMMDDSSS``. The municipality code includes its province, while district and
section codes are unique only within their parent. Codes are always strings, to preserve leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tractwise.functions.labels import slice_text

DISTRICT_KEY = ("municipality_code", "district_code")
PLACE_KEY = (*DISTRICT_KEY, "section_code")
PLACE_YEAR_KEY = (*PLACE_KEY, "year")

# Start and end position (1-based, inclusive) of each code within a place label.
CODE_SPANS = {
    "province_code": (1, 2),
    "municipality_code": (1, 5),
    "district_code": (6, 7),
    "section_code": (8, 10),
}


def province_code() -> Column:
    """Extract the province code from the municipality code."""
    return slice_text(F.col("municipality_code"), *CODE_SPANS["province_code"]).alias(
        "province_code"
    )


def section_id() -> Column:
    """Concatenate the municipality, district and section codes. The result is null if any of them is null."""
    return F.concat(*PLACE_KEY).alias("section_id")


def geographic_level() -> Column:
    """Return ``Sections``, ``Districts`` or ``Municipality``, based on the row's most granular non-null code."""
    return (
        F.when(F.isnotnull("section_code"), "Sections")
        .when(F.isnotnull("district_code"), "Districts")
        .otherwise("Municipality")
        .alias("level")
    )


def is_section() -> Column:
    """Return true for section-level rows."""
    return F.isnotnull("section_code")


def is_district() -> Column:
    """Return true for district-level rows, excluding those of the district's sections."""
    return F.isnotnull("district_code") & F.isnull("section_code")


def is_municipality() -> Column:
    """Return true for municipality-level rows."""
    return F.isnotnull("municipality_code") & F.isnull("district_code")


def previous_year_value(column_name: str) -> Column:
    """Return the previous calendar year's value in a table keyed by place and year, or null if that year is missing."""
    return F.max(column_name).over(
        Window.partitionBy(*PLACE_KEY).orderBy("year").rangeBetween(-1, -1)
    )
