"""Type inference for string columns based on a full scan, and type conversion without silent data loss.

Spark's schema inference reads the code ``08019`` as 8019 and the number ``12.340`` as 12.34, and falls back to string
because of a single footnote. Here each task counts its cells by column and format, so only those counts are shuffled,
regardless of column size. Each column is then assigned the type (``kind``) that parses the most cells:

- If any cell has a leading zero, or more digits than a double can hold, the column holds codes and stays text.
- It also stays text if the fraction of non-blank cells that fail to parse exceeds ``tolerance``, or if none parse.
- A separator followed by exactly three digits is ambiguous, and is resolved from the column's other cells. If they are
  inconclusive, the caller's ``decimal`` separator decides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.cell_kinds import (
    CELL_TYPES,
    FORMAT_PATTERNS,
    TEXT,
    detect_cell_format,
    parse_cell,
)
from tractwise.functions.columns import column, evaluate_once


def _best_fitting_kind(decimal: str) -> Column:
    """Select the ``kind`` that parses the most cells, and its match count (``fits``), from the per-format counts."""
    decimal_sep, other_sep = (
        ("point", "comma") if decimal == "." else ("comma", "point")
    )
    match_counts = {
        name: F.expr(" + ".join(cell_type.shapes))
        for name, cell_type in CELL_TYPES.items()
    }
    # Treat the decimal separator as a thousands separator only if a cell repeats it or has the other one in its position.
    is_thousands_sep = F.expr(f"{decimal_sep}_groups + {other_sep}_group > 0")
    match_counts["integer"] -= F.when(is_thousands_sep, 0).otherwise(
        F.col(f"{decimal_sep}_group")
    )
    priority_order = sorted(CELL_TYPES, key=lambda name: name == f"decimal_{other_sep}")
    return F.greatest(
        *(
            F.struct(
                match_counts[name].alias("fits"),
                F.lit(-rank).alias("priority"),
                F.lit(name).alias("kind"),
            )
            for rank, name in enumerate(priority_order)
        )
    )


def profile_kinds(
    cells: DataFrame,
    keys: Sequence[str],
    cell_col: str = "cell",
    decimal: str = ".",
    tolerance: float = 0.0,
) -> DataFrame:
    """Infer column types from long-format data, one row per cell. Nothing is collected, so any number of columns works.

    Returns:
        One row per value of ``keys``, with the inferred ``kind`` and the counts of non-blank cells (``filled``), cells
        that fail to parse (``misfits``), and cells whose value depends on the decimal separator (``ambiguous``).
    """
    if decimal not in (".", ","):
        raise ValueError("The decimal mark is a point or a comma.")
    if not 0 <= tolerance <= 1:
        raise ValueError("The tolerance is a share of the filled cells, from 0 to 1.")
    formats = cells.select(
        F.struct(*map(column, keys)).alias("key"),
        detect_cell_format(column(cell_col)).alias("shape"),
    )

    def count_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)

    format_counts = (
        count_where(F.col("shape") == name, name) for name in FORMAT_PATTERNS
    )
    counts = (
        formats.groupBy("key", "shape")
        .count()
        .groupBy("key")
        .agg(count_where(F.isnotnull("shape"), "filled"), *format_counts)
    )
    invalid_count = F.col("filled") - F.col("best.fits")
    is_typed = F.expr("code = 0 AND best.fits > 0") & (
        invalid_count <= tolerance * F.col("filled")
    )
    return counts.withColumn("best", _best_fitting_kind(decimal)).select(
        "key.*",
        F.when(is_typed, F.col("best.kind")).otherwise(TEXT).alias("kind"),
        "filled",
        F.when(is_typed, invalid_count).otherwise(0).alias("misfits"),
        F.when(is_typed, F.expr("point_group + comma_group"))
        .otherwise(0)
        .alias("ambiguous"),
    )


def infer_kinds(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    decimal: str = ".",
    tolerance: float = 0.0,
) -> dict[str, str]:
    """Infer the type of each of ``columns`` (all string columns by default) in one pass over all rows."""
    columns = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if columns is None
        else columns
    )
    if not columns:
        return {}
    cells = df.select(
        F.posexplode(F.array(*map(column, columns))).alias("place", "cell")
    )
    kinds_by_index = dict(
        profile_kinds(cells, ["place"], "cell", decimal, tolerance)
        .select("place", "kind")
        .collect()
    )
    return {name: kinds_by_index.get(index, TEXT) for index, name in enumerate(columns)}


def apply_kinds(
    df: DataFrame, kinds: Mapping[str, str], rescued_data_col: str | None = None
) -> DataFrame:
    """Convert string columns to the types in ``kinds``, keeping column order and without a shuffle.

    Blank cells become null. A cell that cannot be parsed fails the job unless ``rescued_data_col`` is set. In that case
    it becomes null, and that column is appended as a map from column name to raw text, null for rows without errors.
    """
    if missing_cols := kinds.keys() - set(df.columns):
        raise ValueError(f"There are no columns {sorted(missing_cols)}.")
    if rescued_data_col and rescued_data_col.lower() in map(str.lower, df.columns):
        raise ValueError(f"There is a column {rescued_data_col!r} already.")
    non_text_kinds = {name: kind for name, kind in kinds.items() if kind != TEXT}
    parse_exprs = (
        parse_cell(column(name), kind).alias(f"v{index}")
        for index, (name, kind) in enumerate(non_text_kinds.items())
    )
    parsed_df = df.select(
        F.struct(*map(column, df.columns)).alias("cells"),
        evaluate_once(F.struct(*parse_exprs)).alias("values"),
    )

    output_cols = {name: F.col("cells")[name] for name in df.columns}
    rescued_entries = []
    for index, (name, kind) in enumerate(non_text_kinds.items()):
        cell, value = output_cols[name], F.col(f"values.v{index}")
        is_invalid = value.isNull() & (F.trim(cell) != "")
        parse_error = F.raise_error(
            F.format_string(
                f"The cell '%s' of %s cannot be read as {kind}.", cell, F.lit(name)
            )
        )
        output_cols[name] = (
            value
            if rescued_data_col
            else F.when(is_invalid, parse_error).otherwise(value)
        )
        rescued_entries += [F.lit(name), F.when(is_invalid, cell)]
    if rescued_data_col:
        rescued_data = F.map_filter(
            F.create_map(*rescued_entries).cast("map<string,string>"),
            lambda _, cell: cell.isNotNull(),
        )
        output_cols[rescued_data_col] = F.when(
            F.coalesce(F.lit(None), *rescued_entries[1::2]).isNotNull(), rescued_data
        )
    return parsed_df.select(*(expr.alias(name) for name, expr in output_cols.items()))
