"""Union DataFrames by column name. Duplicate rows are preserved."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import quoted
from tractwise.operators.projection import require_columns


def union_all_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_aligned(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames on the columns of the first. Extra columns are dropped; missing columns raise an error."""
    first_df, *other_dfs = dfs
    for df in other_dfs:
        require_columns(df, first_df.columns)
    return reduce(
        DataFrame.union,
        (df.selectExpr(*map(quoted, first_df.columns)) for df in other_dfs),
        first_df,
    )


def union_tagged(dfs_by_name: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames on all their columns, adding a leading ``tag_col`` column with each source's name."""
    return union_all_columns(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )
