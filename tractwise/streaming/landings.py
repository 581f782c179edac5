"""Daily ingestion metrics for atlas and census lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.functions.columns import ColumnFunction
from tractwise.functions.numbers import parse_count, parse_number
from tractwise.operators.stacking import union_tagged
from tractwise.runtime import run_concurrently
from tractwise.sources.outputs import JobFolder
from tractwise.streaming.feeds import start_stream, table_stream, upsert_into

_DAY_KEYS = ("week", "source", "table_no", "window_start")
_BLOCK_KEYS = (*_DAY_KEYS, "export_id", "block")


def _encode_delivery_bitmaps(df: DataFrame, parse_fn: ColumnFunction) -> DataFrame:
    """Encode each delivered line as one ``bit`` in a ``block`` of 64 line numbers."""
    landing_date = F.col("landed_at").cast("date")
    return df.select(
        F.trunc(landing_date, "week").alias("week"),
        "table_no",
        landing_date.cast("timestamp_ntz").alias("window_start"),
        "export_id",
        F.shiftright("line_no", 6).alias("block"),
        F.expr("shiftleft(1L, CAST(line_no & 63 AS int)) AS bit"),
        parse_fn(F.col("total")).isNull().alias("is_missing"),
    )


def _count_distinct_bits(bitmask: Column) -> Column:
    return F.zeroifnull(F.bit_count(F.bit_or(bitmask)))


def start_landing_counts_stream(
    atlas_rows: DataFrame,
    census_rows: DataFrame,
    folder: JobFolder,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start counting deliveries and distinct lines, and renewing the daily figures of the weeks that a batch touches.

    To recognise a line that is delivered again, each block of an export's line numbers keeps a bitmap, so exact counts
    take one row of state per 64 lines.
    """
    deliveries = union_tagged(
        {
            "atlas": _encode_delivery_bitmaps(atlas_rows, parse_number),
            "census": _encode_delivery_bitmaps(census_rows, parse_count),
        },
        "source",
    )
    agg_exprs = {
        "deliveries": F.count("*"),
        "lines": _count_distinct_bits(F.col("bit")),
        "missing_figures": _count_distinct_bits(
            F.when(F.col("is_missing"), F.col("bit"))
        ),
    }
    blocks_table = folder.side_table("blocks")

    def apply_batch(batch_df: DataFrame) -> None:
        affected_weeks = upsert_into(blocks_table, batch_df, _BLOCK_KEYS, "week")
        daily_counts = (
            blocks_table.read(affected_weeks)
            .groupBy(*_DAY_KEYS)
            .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        )
        folder.table.replace_partitions(daily_counts, "week", affected_weeks)

    block_counts = deliveries.groupBy(*_BLOCK_KEYS).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return start_stream(block_counts, folder, apply_batch, trigger)


def stream_landing_windows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each day's landings per source and table: rows delivered, distinct lines and lines without a figure."""
    folder = JobFolder(spark, "stream_landing_windows", output_dir)
    read_tasks = [
        partial(table_stream, folder, input_dir, name)
        for name in ("atlas_rows", "census_rows")
    ]
    start_landing_counts_stream(
        *run_concurrently(spark, read_tasks), folder
    ).awaitTermination()
    return folder.table.read().drop("week")
