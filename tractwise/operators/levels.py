"""Operators that split a table of mixed administrative levels into one table per level."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import all_null, all_not_null, quoted

Levels = Mapping[str, Sequence[str]]


def _finer_codes(levels: Levels, level_name: str) -> list[str]:
    return sorted(
        {code_col for code_cols in levels.values() for code_col in code_cols}
        - set(levels[level_name])
    )


def _level_predicate(levels: Levels, level_name: str) -> Column:
    return all_not_null(levels[level_name]) & all_null(_finer_codes(levels, level_name))


def _non_null_counts(columns: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'count({quoted(name)})' for name in columns)})")


def _drop_all_null_columns(
    df: DataFrame, columns: Sequence[str], non_null_counts: Sequence[int]
) -> DataFrame:
    all_null_cols = {
        name for name, count in zip(columns, non_null_counts, strict=True) if count == 0
    }
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name not in all_null_cols)
    )


def split_levels(df: DataFrame, levels: Levels) -> dict[str, DataFrame]:
    """Split ``df`` into one DataFrame per level, based on which code columns are populated.

    ``levels`` maps each level to its code columns. A row belongs to a level if that level's code columns are non-null
    and all other code columns are null; those null columns are dropped. Rows that match no level are discarded.
    """
    return {
        name: df.filter(_level_predicate(levels, name)).drop(
            *_finer_codes(levels, name)
        )
        for name in levels
    }


def drop_empty_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in ``keep``. This triggers one aggregation."""
    candidate_cols = [name for name in df.columns if name not in keep]
    return _drop_all_null_columns(
        df, candidate_cols, df.agg(_non_null_counts(candidate_cols)).first()[0]
    )


def build_level_tables(
    df: DataFrame, levels: Levels, keys: Collection[str]
) -> dict[str, DataFrame]:
    """Split ``df`` by level and drop each level's all-null value columns, counting non-null values in a single pass.

    A level keeps its ``keys`` even if it has no rows.
    """
    value_cols = [name for name in df.columns if name not in keys]
    level_expr = F.coalesce(
        *(F.when(_level_predicate(levels, name), name) for name in levels)
    )
    counts_by_level = dict(
        df.groupBy(level_expr).agg(_non_null_counts(value_cols)).collect()
    )
    return {
        name: _drop_all_null_columns(
            level_df, value_cols, counts_by_level.get(name, [0] * len(value_cols))
        )
        for name, level_df in split_levels(df, levels).items()
    }
