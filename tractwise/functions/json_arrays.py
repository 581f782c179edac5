"""Strict parsing of the record array in a JSON response."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions.columns import bind, quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def starts_with_object(body: Column) -> Column:
    """Return true if the body starts like a JSON object rather than an array or any other value."""
    return body.rlike(r"\A\s*+\{")


def _parse_array_strict(body: Column, path: Sequence[str], element_type: str) -> Column:
    """Parse the array at ``path``; null unless the whole body is well-formed and all elements match the given type."""
    document_type = f"array<{element_type}>"
    for key in reversed(path):
        document_type = f"struct<{quoted(key)}: {document_type}>"
    # from_json ignores anything after the first value. Wrapping the body in an envelope forces it to parse all of it.
    envelope = F.concat(F.lit('{"documents":['), body, F.lit('],"closed":true}'))
    parsed = F.from_json(
        envelope,
        f"documents array<{document_type}>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_array(result: Column) -> Column:
        node = F.get(result["documents"], 0)
        for key in path:
            node = node[key]
        return F.when(
            result["corrupt"].isNull()
            & result["closed"]
            & (F.size(result["documents"]) == 1),
            node,
        )

    # Skip parsing when the opening token already rules out the expected top-level type.
    return F.when(starts_with_object(body) == bool(path), bind(parsed, extract_array))


def has_array_at(body: Column, path: Sequence[str]) -> Column:
    """Return true if the body is well-formed JSON with an array at ``path``."""
    return _parse_array_strict(body, path, "string").isNotNull()


def parse_records_at(body: Column, path: Sequence[str], record_type: str) -> Column:
    """Parse the array at ``path`` into values of ``record_type``, a struct or map type in DDL form.

    Returns null if the body is truncated or otherwise malformed, or has no array at ``path``. Non-object elements
    become null and keep their position. Only bodies that fail the initial typed parse are reparsed element by element.
    """
    parsed_per_element = F.transform(
        _parse_array_strict(body, path, "string"),
        lambda element: F.when(
            element.startswith("{"), F.from_json(element, record_type)
        ),
    )
    return F.coalesce(_parse_array_strict(body, path, record_type), parsed_per_element)
