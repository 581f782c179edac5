"""Batching of ingested rows for incremental merges into a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.sources.store import StoredTable


def find_pending_months(
    df: DataFrame, time_col: str, table: StoredTable
) -> dict[str, Column]:
    """Map each monthly batch not yet merged into ``table`` to its filter predicate, oldest first.

    Batch names include the calendar month and row count, so a month with late-arriving rows is reprocessed. If the
    input is empty and the table does not exist, one empty batch is returned so that the table gets created.
    """
    month = F.trunc(F.col(time_col).cast("date"), "month")
    monthly_counts = sorted(df.groupBy(month).count().collect())
    if not monthly_counts and not table.is_complete():
        return {"no rows": F.lit(True)}
    batches = {}
    for first_day, count in monthly_counts:
        # Range predicates on the raw column can be pushed down, so the scan skips files from other months.
        start, end = (
            F.add_months(F.lit(first_day), offset).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        batches[f"{first_day:%Y-%m} ({count} rows)"] = (F.col(time_col) >= start) & (
            F.col(time_col) < end
        )
    merged = table.merged_batches()
    return {
        name: predicate for name, predicate in batches.items() if name not in merged
    }
