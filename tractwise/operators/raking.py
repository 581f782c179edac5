"""Iterative proportional fitting of many two-way tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.joins import join_lookup
from tractwise.operators.kernels import rake_table
from tractwise.runtime import materialize, materialize_to_parquet

MAX_CELLS_PER_TASK = 250_000


def rake(
    cells: DataFrame, sweeps: int, max_cells_per_task: int = MAX_CELLS_PER_TASK
) -> DataFrame:
    """Scale the cells of each table alternately to their row targets and their column targets.

    A table with at most ``max_cells_per_task`` cells runs all iterations in a single task. Larger tables are
    distributed across tasks, with two passes per iteration. Both strategies accept any table and produce the same
    estimates.

    Args:
        cells: One row per ``table``, ``row`` and ``column``, with positive ``seed``, ``row_target`` and
            ``column_target``.
        sweeps: Number of iterations, each fitting the rows and then the columns. Must be at least 1.

    Returns:
        ``table``, ``row``, ``column``, ``seed`` and ``estimate``. The estimates in each column sum to its target.
    """
    if sweeps < 1:
        raise ValueError("Raking takes at least one sweep.")
    cells = materialize(cells)
    large_tables = materialize(
        cells.groupBy("table")
        .count()
        .filter(F.col("count") > max_cells_per_task)
        .select("table")
    )
    if large_tables.isEmpty():
        return _rake_within_tasks(cells, sweeps)
    large_table_cells, small_table_cells = (
        join_lookup(cells, large_tables, ["table"], how) for how in ("semi", "anti")
    )
    return _rake_within_tasks(small_table_cells, sweeps).union(
        _rake_across_tasks(large_table_cells, sweeps)
    )


def _rake_within_tasks(cells: DataFrame, sweeps: int) -> DataFrame:
    schema = cells.select(
        "table", "row", "column", "seed", F.lit(None).cast("double").alias("estimate")
    ).schema
    return cells.groupBy("table").applyInArrow(
        lambda table: rake_table(table, sweeps), schema
    )


def _rake_across_tasks(cells: DataFrame, sweeps: int) -> DataFrame:
    """Rake tables of any size using distributed aggregations.

    Each estimate is the product of its seed, a row factor and a column factor. Each set of factors is derived from the
    other in one aggregation, so only the factors are materialized between steps and the cells are never rewritten.
    """
    cells_with_factors = cells.withColumn("factor", F.lit(1.0))
    for axis in ("row", "column") * sweeps:
        margin_keys = ["table", axis]
        fitted = cells_with_factors.withColumn(
            "estimate", F.col("seed") * F.col("factor")
        ).drop("factor")
        factors = materialize_to_parquet(
            fitted.groupBy(margin_keys).agg(
                (F.min(f"{axis}_target") / F.sum("estimate")).alias("factor")
            )
        )
        cells_with_factors = join_lookup(cells, factors, margin_keys)
    estimate = (F.col("estimate") * F.col("factor")).alias("estimate")
    return join_lookup(fitted, factors, margin_keys).select(
        "table", "row", "column", "seed", estimate
    )
