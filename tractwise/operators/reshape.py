"""Pivot long-format observations to wide format (one column per indicator), and unpivot them back."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import column, quoted, string_array
from tractwise.operators.aggregation import dedupe_observations
from tractwise.runtime import broadcast_limit, collect_bounded, create_literal_table
from tractwise.vocabulary import NAME_SEPARATOR, TOTAL

MAX_COLUMNS = 10_000

# One aggregate per column is faster than a second shuffle as long as whole-stage codegen applies (up to 100 fields).
_SINGLE_PASS_COLUMNS = 85


def name_indicators(
    df: DataFrame,
    dims: Sequence[str],
    subgroups: Mapping[str, str],
    output_col: str = "name",
) -> DataFrame:
    """Add an indicator name column: the values of ``dims``, then ``Title:value`` for each non-null subgroup.

    ``subgroups`` maps titles to columns, in the order in which they appear in the name.
    """
    parts = [F.trim(column(name)) for name in dims]
    parts += [
        F.concat(F.lit(f"{title}:"), column(name)) for title, name in subgroups.items()
    ]
    return df.withColumn(output_col, F.concat_ws(NAME_SEPARATOR, *parts))


def strip_total_subgroups(
    df: DataFrame, name_col: str, subgroups: Iterable[str]
) -> DataFrame:
    """Remove the ``Title:Total`` segments for the given subgroup titles from indicator names."""
    separator = re.escape(NAME_SEPARATOR)
    titles = "|".join(map(re.escape, subgroups))
    total_pattern = rf"{separator}(?:{titles}):{TOTAL}(?={separator}|\z)"
    return df.withColumn(
        name_col, F.regexp_replace(column(name_col), total_pattern, "")
    )


def column_names(labels: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each label to a unique column name, adding a numeric suffix on collision. Like Spark, this ignores case."""
    used_names = {name.lower() for name in reserved}
    names = {}
    for label in labels:
        candidates = chain([label], (f"{label} ({suffix})" for suffix in count(2)))
        names[label] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[label].lower())
    return names


def _label_metadata_key(name: str) -> str:
    """Return the metadata key for a column's label. It includes the column name because metadata survives renames."""
    return f"label of {name}"


def alias_with_label(value: Column, label: str, name: str) -> Column:
    """Alias a value column, storing the label in the column metadata if it differs from the name."""
    return (
        value.alias(name)
        if name == label
        else value.alias(name, metadata={_label_metadata_key(name): label})
    )


def get_label_mapping(wide_df: DataFrame, keys: Collection[str]) -> dict[str, str]:
    """Return a mapping from label to column name for the value columns of a wide table."""
    value_fields = (field for field in wide_df.schema if field.name not in keys)
    return {
        field.metadata.get(_label_metadata_key(field.name), field.name): field.name
        for field in value_fields
    }


def select_indicators(
    wide_df: DataFrame, keys: Collection[str], indicators: Mapping[str, str], dtype: str
) -> list[Column]:
    """Select value columns by label. ``indicators`` maps output names to labels; a missing label yields nulls."""
    names = get_label_mapping(wide_df, keys)
    return [
        (column(names[label]) if label in names else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, label in indicators.items()
    ]


def relabel(
    wide_df: DataFrame, keys: Collection[str], mapping: Mapping[str, str]
) -> DataFrame:
    """Rename value columns by exact label match, leaving the others unchanged."""
    old_names = get_label_mapping(wide_df, keys)
    new_names = column_names((mapping.get(label, label) for label in old_names), keys)
    if len(new_names) < len(old_names):
        raise ValueError("The new labels would give two columns the same name.")
    value_cols = [
        alias_with_label(F.expr(quoted(old)), *new)
        for old, new in zip(old_names.values(), new_names.items())
    ]
    return wide_df.select(
        *(quoted(name) for name in wide_df.columns if name in keys), *value_cols
    )


def collect_pivot_labels(df: DataFrame, pivot_col: str) -> list[str]:
    """Collect the sorted distinct values of the pivot column."""
    labels = [
        row[0]
        for row in collect_bounded(
            df.select(quoted(pivot_col)).distinct(), MAX_COLUMNS, "column labels"
        )
    ]
    if None in labels:
        raise ValueError(f"A null in {pivot_col!r} cannot name a column.")
    return sorted(labels)


def _fail_on_duplicates(
    df: DataFrame, keys: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    group_cols = [*map(quoted, keys), quoted(pivot_col)]
    counted_df = df.groupBy(*group_cols).agg(
        F.min(quoted(value_col)).alias(value_col), F.count("*").alias("_rows")
    )
    duplicate_error = F.raise_error(
        F.concat(F.lit("More than one figure for "), F.to_json(F.struct(*group_cols)))
    )
    return counted_df.withColumn(
        value_col,
        F.when(F.col("_rows") > 1, duplicate_error).otherwise(column(value_col)),
    )


def with_slots(df: DataFrame, pivot_col: str, labels: Sequence[str]) -> DataFrame:
    """Add ``_slot``: the index of the row's ``pivot_col`` value in the distinct ``labels``, or null if absent."""
    slots_df = create_literal_table(
        df.sparkSession, enumerate(labels), "_slot int, _label string"
    )
    if sum(len(label.encode()) for label in labels) <= broadcast_limit(df.sparkSession):
        slots_df = F.broadcast(slots_df)
    return df.join(slots_df, column(pivot_col) == F.col("_label"), "left").drop(
        "_label"
    )


def pivot_slots(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    columns: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot to one row per ``keys``, where value column n is the minimum ``value_col`` of the rows with ``_slot`` n.

    ``columns`` maps labels to column names, in slot order. ``extra_aggs`` are additional aggregates over the other
    columns of ``df`` and must be insensitive to duplicate rows.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"Found more than {MAX_COLUMNS:,} column labels.")
    key_cols = list(map(quoted, keys))
    quoted_value = quoted(value_col)

    def build_value_cols(slot_expr: Callable[[int], str]) -> list[Column]:
        return [
            alias_with_label(F.expr(slot_expr(slot)), *label_and_name)
            for slot, label_and_name in enumerate(columns.items())
        ]

    if len(columns) <= _SINGLE_PASS_COLUMNS:
        min_aggs = build_value_cols(
            lambda slot: f"min({quoted_value}) FILTER (WHERE _slot = {slot})"
        )
        return (
            df.groupBy(key_cols)
            .agg(F.count("*").alias("_rows"), *extra_aggs, *min_aggs)
            .drop("_rows")
        )

    # After deduplication, each row's map has at most one entry per output column.
    slot_map = F.expr(
        f"map_from_entries(collect_list(struct(_slot, {quoted_value})) FILTER (WHERE _slot IS NOT NULL))"
    )
    sparse_df = (
        dedupe_observations(df, value_col, within=keys)
        .groupBy(key_cols)
        .agg(*extra_aggs, slot_map.alias("_cells"))
    )
    return sparse_df.select(
        "*", *build_value_cols(lambda slot: f"_cells[{slot}]")
    ).drop("_cells")


def pivot_series(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    prefix: str = "",
    labels: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Pivot to one row per ``keys`` and one column per value of ``pivot_col``, named ``prefix`` plus the label.

    Passing ``labels`` fixes the output columns and avoids the scan that discovers them. If a cell has multiple values,
    the minimum is kept, or an error is raised when ``strict`` is set.
    """
    labels = (
        collect_pivot_labels(df, pivot_col)
        if labels is None
        else list(dict.fromkeys(labels))
    )
    if strict:
        df = _fail_on_duplicates(df, keys, pivot_col, value_col)
    slotted_df = with_slots(df, pivot_col, labels)
    columns = column_names((prefix + label for label in labels), keys)
    return pivot_slots(
        slotted_df.select(*map(quoted, [*keys, value_col]), "_slot"),
        keys,
        value_col,
        columns,
    )


def pivot_indicators(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    subgroups: Mapping[str, str],
    labels: Sequence[str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Pivot on all columns other than the keys and the value, naming output columns with :func:`name_indicators`.

    Only combinations present in the data become columns. If ``strict``, multiple values for a cell raise an error.
    """
    dims = [
        name
        for name in df.columns
        if name not in (*keys, value_col, *subgroups.values())
    ]
    return pivot_series(
        name_indicators(df, dims, subgroups, "_name"),
        keys,
        "_name",
        value_col,
        "",
        labels,
        strict,
    )


def unpivot_indicators(
    wide_df: DataFrame,
    keys: Collection[str],
    dtype: str,
    keep_nulls: bool = False,
    keep_empty_rows: bool = False,
) -> DataFrame:
    """Unpivot a wide table to its key columns plus ``name`` and ``value``.

    With ``keep_empty_rows``, a row whose values are all null yields a single row with null ``name`` and ``value``.
    """
    names = get_label_mapping(wide_df, keys)
    values = F.expr(
        f"CAST(array({', '.join(map(quoted, names.values()))}) AS array<{dtype}>)"
    )
    key_cols = [quoted(name) for name in wide_df.columns if name in keys]
    if keep_empty_rows:
        exploded = F.posexplode_outer(
            F.when(F.exists(values, lambda value: value.isNotNull()), values)
        )
    else:
        exploded = F.posexplode(values)
    long_df = wide_df.select(*key_cols, exploded.alias("_slot", "value"))
    if not keep_nulls:
        long_df = long_df.filter(F.isnotnull("value") | F.isnull("_slot"))
    name = F.get(string_array(names), "_slot")
    return long_df.select(*key_cols, name.alias("name"), "value")
