"""Helpers for column names with special characters and for expensive expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnFunction = Callable[[Column], Column]


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quoted(name))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, with dicts for structs. Unlike ``F.lit``, it is typed and one expression at any size."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def string_array(values: Iterable[str]) -> Column:
    return constant_array(values, "string")


def count_at_most(sorted_values: Sequence, element_type: str, value: Column) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are at most ``value``, using binary search."""
    sorted_array = constant_array(sorted_values, element_type)
    steps = constant_array(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))],
        "int",
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where none of the named columns is null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def all_null(names: Iterable[str]) -> Column:
    """Return true where all of the named columns are null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NULL" for name in names) or "true")


def bind(value: Column, func: ColumnFunction) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression for ``select`` so that predicate pushdown does not recompute it in later filters."""
    return F.explode(F.array(value))
