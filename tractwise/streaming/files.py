"""Incremental, exactly-once ingestion of delimited files.

Spark's streaming CSV source maps columns by position. Here the stream only discovers new files, and each micro-batch
is read with a batch scan, so headers may differ between files and large files are still parsed in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.plans.steps.scanning import scan_census_files
from tractwise.runtime import scratch_scope
from tractwise.sources.outputs import JobFolder
from tractwise.sources.scans import Files
from tractwise.sources.tables import locate_files
from tractwise.streaming.feeds import table_stream

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_file_path_stream(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``path`` of every non-empty file under a directory, oldest first, without reading file contents.

    Files must be written atomically, e.g. by a rename. Files modified after discovery are not reprocessed.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    return reader.load(path, "binaryFile", _LISTING_SCHEMA).select("path")


def _get_batch_files(batch_df: DataFrame) -> Files:
    """Return the batch if it holds file contents, otherwise its paths, escaped because Spark treats paths as globs."""
    if "content" in batch_df.columns:
        return batch_df
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in batch_df.collect()]


def start_file_stream(
    file_stream: DataFrame,
    scan_fn: Callable[[Files], DataFrame],
    folder: JobFolder,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start a query that reads each micro-batch of new files with ``scan_fn`` and appends it to the output table.

    Writes are idempotent: batch IDs are committed with their rows, so a batch retried after a restart is skipped.

    Args:
        file_stream: A stream from :func:`read_file_path_stream`, or of whole files with ``export_id`` and ``content``.
        scan_fn: Reads a batch of files. It must declare column names and types; a schema mismatch fails the query.
        folder: Output location for the table and the checkpoint.
        trigger: An interval such as ``"10 minutes"``. If omitted, the query processes all available data and stops.
    """
    table = folder.table

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.merged_batches() or batch_df.isEmpty():
            return
        with scratch_scope(folder.spark):
            parsed_df = scan_fn(_get_batch_files(batch_df))
            if table.is_complete() and parsed_df.dtypes != table.read(()).dtypes:
                raise ValueError(
                    f"The new files do not give the columns and types of {table.path}."
                )
            table.append(parsed_df, str(batch_id))

    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    writer = file_stream.writeStream.option(
        "checkpointLocation", f"{folder.path}/progress"
    )
    return writer.foreachBatch(append_batch).trigger(**trigger_options).start()


def stream_census_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load raw census lines into a table, parsing only files added since the last run."""
    folder = JobFolder(spark, "stream_census_files", output_dir)
    files = locate_files(spark, input_dir, "census")
    if isinstance(files, DataFrame):
        file_stream = table_stream(folder, input_dir, "export_files").filter(
            F.col("dataset") == "census"
        )
    else:
        file_stream = read_file_path_stream(spark, files)
    start_file_stream(
        file_stream, lambda new_files: scan_census_files(spark, new_files), folder
    ).awaitTermination()
    if not folder.table.is_complete():
        folder.table.append(scan_census_files(spark, files).limit(0))
    return folder.table.read()
