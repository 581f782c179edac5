"""Substring extraction and value mapping for labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.vocabulary import AGE_BAND_REPLACEMENTS


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def slice_text(text: Column, start: int, end: int | None = None) -> Column:
    """Return the substring from ``start`` to ``end`` (1-based, inclusive) or the end of the text; null if empty."""
    length = None if end is None else F.lit(end - start + 1)
    return empty_to_null(F.substr(text, F.lit(start), length))


def has_min_length(text: Column, min_length: int) -> Column:
    """Return true if the text has at least ``min_length`` characters, and false if it is shorter or null."""
    return (F.substring(text, min_length, 1) != "").eqNullSafe(True)


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small mapping by exact match, returning null if it is missing."""
    case_expr = F.when(F.lit(False), None)
    for source, target in mapping.items():
        case_expr = case_expr.when(key == source, target)
    return case_expr


def recode(label: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values by exact match, leaving nulls and unmapped values unchanged."""
    return map_lookup(label, mapping).otherwise(label)


def age_band(label: Column) -> Column:
    """Normalise a Spanish age band: ``De 0 a 4 años`` becomes ``0-4`` and ``100 y más años`` becomes ``>99``."""
    for old, new in AGE_BAND_REPLACEMENTS:
        label = F.replace(label, F.lit(old), F.lit(new))
    return label


def extract_first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match of ``pattern``, or null if there is none."""
    return empty_to_null(F.regexp_extract(text, pattern, group))
