"""Operators that filter rows and select, rename or reorder columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.columns import column, quoted

CodeFilter = str | Collection[str] | None


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing from ``df``. Names must match exactly."""
    if missing := sorted(set(names) - set(df.columns)):
        raise ValueError(f"Unknown columns {missing}; the table has {df.columns}.")


def filter_measure(df: DataFrame, col: str, value: str) -> DataFrame:
    """Filter to one measure, such as an index rather than its rates of change, and drop the measure column."""
    return df.filter(column(col) == value).drop(col)


def code_list(codes: CodeFilter) -> list[str] | None:
    """Normalise a code filter to a list or ``None``. Numeric codes are rejected because they lose leading zeros."""
    if codes is None:
        return None
    if isinstance(codes, str):
        return [codes]
    if not isinstance(codes, list | tuple | set | frozenset) or not all(
        isinstance(code, str) for code in codes
    ):
        raise TypeError(
            f"Expected None, a code or a list of codes as text, not {codes!r}."
        )
    return list(codes)


def filter_codes(df: DataFrame, col: str, codes: CodeFilter = None) -> DataFrame:
    """Keep the rows where ``col`` matches any of ``codes``. ``None`` keeps all rows; an empty list keeps none."""
    allowed_codes = code_list(codes)
    return df if allowed_codes is None else df.filter(column(col).isin(allowed_codes))


def filter_labels(df: DataFrame, col: str, codes: CodeFilter = None) -> DataFrame:
    """Keep the rows whose label starts with any of ``codes``.

    Unlike a filter on a code extracted from the label, a prefix predicate can be pushed down to the scan.
    """
    prefixes = code_list(codes)
    return (
        df
        if prefixes is None
        else df.filter(reduce(or_, map(column(col).startswith, prefixes), F.lit(False)))
    )


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Rename columns by exact match. Unmapped columns keep their names, or raise ``ValueError`` if ``strict``."""
    if strict and (
        unmapped_cols := [name for name in df.columns if name not in mapping]
    ):
        raise ValueError(f"Unknown headers {unmapped_cols}.")
    return rename_by_position(df, [mapping.get(name, name) for name in df.columns])


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns) or len(set(names)) != len(names):
        raise ValueError(
            f"Expected {len(df.columns)} different names, got {list(names)}."
        )
    return df.toDF(*names)


def move_to_front(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the named columns to the front, in the given order."""
    return df.selectExpr(
        *map(quoted, [*names, *(name for name in df.columns if name not in names)])
    )


def project_columns(
    df: DataFrame,
    constants: Mapping[str, object] | None = None,
    copies: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add literal columns and ``copies`` (new name to source column), then drop the columns in ``drop``."""
    new_cols = {name: F.lit(value) for name, value in (constants or {}).items()}
    new_cols |= {name: column(source) for name, source in (copies or {}).items()}
    return df.withColumns(new_cols).drop(*drop)


def coalesce_hierarchy(
    df: DataFrame, levels: Sequence[str], output_col: str
) -> DataFrame:
    """Replace geographic columns, listed from coarsest to finest, with each row's finest non-null label.

    Returns ``df`` unchanged if any of the columns is missing.
    """
    if not set(levels) <= set(df.columns):
        return df
    finest_label = F.coalesce(*map(quoted, reversed(levels)))
    return df.withColumn(output_col, finest_label).drop(
        *(name for name in levels if name != output_col)
    )


def rename_and_concat(
    df: DataFrame, mapping: Mapping[str, Sequence[str]], sep: str = ""
) -> DataFrame:
    """Build each target column from its list of source columns, and drop all others.

    A single source keeps its type. Multiple sources are concatenated as strings, and the result is null if any source
    is null, which avoids partial keys.
    """
    target_cols = []
    for target, (first, *rest) in mapping.items():
        suffix_parts = [part for name in rest for part in (F.lit(sep), column(name))]
        target_cols.append(
            (F.concat(column(first), *suffix_parts) if rest else column(first)).alias(
                target
            )
        )
    return df.select(*target_cols)


def select_resources(
    catalog: DataFrame,
    title: str,
    fmt: str | None = None,
    name_contains: str | None = None,
) -> DataFrame:
    """Select the resources of the first dataset with this exact English title in each flattened catalogue.

    Only resources with a non-null id are returned, optionally filtered by format and name substring. Later datasets
    with the same title are ignored even if the first has no matching resources. The window is partitioned by catalogue
    document.
    """
    first_position = F.min("dataset_pos").over(
        Window.partitionBy("municipality_code", "doc_id")
    )
    title_matches = catalog.filter(F.col("title_en") == title).withColumn(
        "_first", first_position
    )
    resources = title_matches.filter(
        (F.col("dataset_pos") == F.col("_first")) & F.isnotnull("resource_id")
    ).drop("_first")
    if fmt is not None:
        resources = resources.filter(F.col("resource_format") == fmt)
    if name_contains is not None:
        resources = resources.filter(F.col("resource_name").contains(name_contains))
    return resources
