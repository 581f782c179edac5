"""Operators that deduplicate observations or append totals. All pre-aggregate hot keys on the map side."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import all_not_null, column, quoted
from tractwise.functions.numbers import exact_mean
from tractwise.operators.grouping import reduce_groups
from tractwise.operators.projection import project_columns, require_columns
from tractwise.operators.stacking import union_all_columns

AGGREGATE_FUNCTIONS = {
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


@dataclass(frozen=True)
class Aggregate:
    """Specification of the aggregate rows to append to a table.

    Attributes:
        group_by: The grouping columns. Other dimension columns are null in the aggregate rows.
        functions: Maps each value column to a function name in ``AGGREGATE_FUNCTIONS``.
        labels: Constant columns that identify the aggregate rows.
    """

    group_by: Sequence[str]
    functions: Mapping[str, str]
    labels: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.functions.values()) - set(AGGREGATE_FUNCTIONS))
        if unknown or not self.functions:
            raise ValueError(
                f"Unknown aggregates {unknown}; name one or more of {sorted(AGGREGATE_FUNCTIONS)}."
            )


def dedupe_observations(
    df: DataFrame, value: str, within: Sequence[str] = (), slots: int = 0
) -> DataFrame:
    """Deduplicate on all columns except ``value``, keeping the minimum non-null ``value`` if there is one.

    If the result will be grouped by some of those columns, pass them as ``within`` so that both steps share one
    shuffle. ``df`` is scanned once up front to size the partitions.

    With ``slots``, rows that differ only in ``_slot`` are packed into one row, which uses far less memory. Its
    ``value`` is an array of length ``slots``, whose n-th entry is the minimum value of the rows with ``_slot`` n.
    """
    output_cols = [name for name in df.columns if not slots or name != "_slot"]
    key_cols = [name for name in output_cols if name != value]
    slot_mins = (
        F.expr(f"min({quoted(value)}) FILTER (WHERE _slot = {slot})")
        for slot in range(slots)
    )
    min_value = (F.array(*slot_mins) if slots else F.min(quoted(value))).alias(value)
    deduplicated = reduce_groups(
        df,
        within or key_cols,
        lambda rows: rows.groupBy(*map(quoted, key_cols)).agg(min_value),
    )
    return deduplicated.selectExpr(*map(quoted, output_cols))


def repeated_figures(lines: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``keys`` that occur on multiple lines, with ``lines``, ``min_value``, ``max_value`` and ``conflicting``.

    Lines are identified by ``export_id`` and ``line_no``, so a redelivered line is counted only once.
    """
    distinct_lines = lines.select(*keys, "export_id", "line_no", value).distinct()
    key_stats = distinct_lines.groupBy(*keys).agg(
        F.count("*").alias("lines"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    is_conflicting = ~F.col("min_value").eqNullSafe(F.col("max_value"))
    return key_stats.filter(F.col("lines") > 1).withColumn(
        "conflicting", is_conflicting
    )


def fingerprint(df: DataFrame) -> tuple:
    """Compute an order-independent checksum of the rows, for comparing two tables without shuffling either."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.expr(
        f"xxhash64({', '.join(f'{quoted(name)}, isnull({quoted(name)})' for name in df.columns)})"
    )
    hashes = df.select(row_hash.alias("hash"))
    return tuple(
        hashes.agg(
            F.count("*"), F.bit_xor("hash"), F.sum(F.shiftright("hash", 44))
        ).first()
    )


def rollup_sum(
    df: DataFrame, keys: Sequence[str], child_col: str, values: Sequence[str]
) -> DataFrame:
    """Append a subtotal row with null ``child_col`` for each parent that has child rows but no row of its own.

    The row holds the sums of the children's ``values``, or 0 where all are null. Rows with a null key are excluded
    from the sums. ``df`` is scanned twice.
    """
    sums = [
        F.expr(f"coalesce(sum({quoted(name)}), 0) AS {quoted(name)}") for name in values
    ]
    has_own_row = F.bool_or(column(child_col).isNull()).alias("_has_own_row")
    parents = (
        df.filter(all_not_null(keys))
        .groupBy(*map(quoted, keys))
        .agg(has_own_row, *sums)
    )
    return union_all_columns(
        [df, parents.filter(~F.col("_has_own_row")).drop("_has_own_row")]
    )


def rollup_mean(
    df: DataFrame, keys: Sequence[str], child_col: str, values: Sequence[str]
) -> DataFrame:
    """Append a row with null ``child_col`` for each parent, holding the unweighted means of its children's ``values``.

    Nulls are ignored, so a mean is null if all values are. Rows with a null key are excluded from the means. ``df`` is
    scanned twice.
    """
    means = [exact_mean(column(name)).alias(name) for name in values]
    return union_all_columns(
        [
            df,
            df.filter(all_not_null([*keys, child_col]))
            .groupBy(*map(quoted, keys))
            .agg(*means),
        ]
    )


def append_aggregates(df: DataFrame, specs: Iterable[Aggregate]) -> DataFrame:
    """Append the aggregate rows for each spec. All are computed from the original ``df``, with one scan per spec."""
    dfs = [df]
    for spec in specs:
        require_columns(df, [*spec.group_by, *spec.functions])
        agg_exprs = [
            AGGREGATE_FUNCTIONS[function](quoted(name)).alias(name)
            for name, function in spec.functions.items()
        ]
        dfs.append(
            project_columns(
                df.groupBy(*map(quoted, spec.group_by)).agg(*agg_exprs), spec.labels
            )
        )
    return union_all_columns(dfs)
