"""Format detection and type parsing for string cells.

A cell has one format but may parse as several types: ``12.340`` is either 12340 or 12.34. Types are therefore inferred
from the formats of a whole column rather than a single cell, in :mod:`tractwise.operators.column_kinds`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT = "text"
_INTEGER_PATTERN = "(?:0|[1-9][0-9]{0,14})"
_LEADING_GROUP_PATTERN = "[1-9][0-9]{0,2}"
_EXPONENT_PATTERN = "(?:[eE][+-]?[0-9]{1,2})"
_DATE_PATTERN = "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"

# In order of precedence. A double represents up to 15 digits exactly; longer digit strings are treated as identifiers.
FORMAT_PATTERNS = {
    "digits": f"[+-]?{_INTEGER_PATTERN}",
    "code": "0[0-9][0-9.,]*|[0-9]{16,}",
    "point_group": rf"[+-]?{_LEADING_GROUP_PATTERN}\.[0-9]{{3}}",
    "comma_group": rf"[+-]?{_LEADING_GROUP_PATTERN},[0-9]{{3}}",
    "point_groups": rf"[+-]?{_LEADING_GROUP_PATTERN}(?:\.[0-9]{{3}}){{2,4}}",
    "comma_groups": rf"[+-]?{_LEADING_GROUP_PATTERN}(?:,[0-9]{{3}}){{2,4}}",
    "point_fraction": rf"[+-]?(?:{_INTEGER_PATTERN}?|{_LEADING_GROUP_PATTERN}(?:,[0-9]{{3}}){{1,4}})\.[0-9]+{_EXPONENT_PATTERN}?",
    "comma_fraction": rf"[+-]?(?:{_INTEGER_PATTERN}?|{_LEADING_GROUP_PATTERN}(?:\.[0-9]{{3}}){{1,4}}),[0-9]+{_EXPONENT_PATTERN}?",
    "power": f"[+-]?[1-9]{_EXPONENT_PATTERN}",
    "day": _DATE_PATTERN,
    "time": rf"{_DATE_PATTERN}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{{1,6}})?)?",
    "truth": "true|True|TRUE|false|False|FALSE",
}


class CellType(NamedTuple):
    """A cell type's Spark data type, accepted formats and thousands separators."""

    dtype: str
    shapes: tuple[str, ...]
    thousands: str = ""


_COMMON_NUMBER_FORMATS = ("digits", "point_group", "comma_group")
# If several types parse the same number of cells in a column, the first one listed wins.
CELL_TYPES = {
    "integer": CellType(
        "bigint", (*_COMMON_NUMBER_FORMATS, "point_groups", "comma_groups"), ".,"
    ),
    "decimal_point": CellType(
        "double",
        (*_COMMON_NUMBER_FORMATS, "comma_groups", "point_fraction", "power"),
        ",",
    ),
    "decimal_comma": CellType(
        "double",
        (*_COMMON_NUMBER_FORMATS, "point_groups", "comma_fraction", "power"),
        ".",
    ),
    "date": CellType("date", ("day",)),
    "timestamp": CellType("timestamp_ntz", ("day", "time")),
    "boolean": CellType("boolean", ("truth",)),
}


def _matches_format(text: Column, *formats: str) -> Column:
    return text.rlike(rf"\A(?:{'|'.join(FORMAT_PATTERNS[name] for name in formats)})\z")


def detect_cell_format(cell: Column) -> Column:
    """Return the first format in ``FORMAT_PATTERNS`` that matches the trimmed cell, or ``other`` if none does.

    Blank and null cells return null. Invalid calendar dates return ``other``.
    """
    text = F.trim(cell)
    cell_format = F.when(F.coalesce(text, F.lit("")) == "", None)
    for name in FORMAT_PATTERNS:
        is_valid = (
            text.try_cast("date").isNotNull()
            if name in CELL_TYPES["timestamp"].shapes
            else F.lit(True)
        )
        cell_format = cell_format.when(_matches_format(text, name) & is_valid, name)
    return cell_format.otherwise("other")


def parse_cell(cell: Column, cell_type: str) -> Column:
    """Parse the cell as one of ``CELL_TYPES``, returning null on failure. The ``text`` type returns it unchanged."""
    if cell_type == TEXT:
        return cell
    if cell_type not in CELL_TYPES:
        raise ValueError(
            f"Unknown kind {cell_type!r}; choose from {[TEXT, *CELL_TYPES]}."
        )
    dtype, formats, thousands_separators = CELL_TYPES[cell_type]
    cleaned = text = F.trim(cell)
    for separator in thousands_separators:
        cleaned = F.replace(cleaned, F.lit(separator))
    return F.when(
        _matches_format(text, *formats),
        F.replace(cleaned, F.lit(","), F.lit(".")).try_cast(dtype),
    )
