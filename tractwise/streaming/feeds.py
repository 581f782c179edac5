"""Helpers for reading input tables as streams and writing streams to stored tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractwise.functions.columns import column
from tractwise.operators.joins import get_hot_key_threshold, join_null_safe, upsert
from tractwise.runtime import materialize, materialize_to_parquet
from tractwise.sources.exports import broken_lines
from tractwise.sources.filesystem import StoragePath
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import (
    SCHEMAS,
    read_export_lines,
    read_table,
    get_table_path,
)
from tractwise.sources.text_files import FILE_VERSION_COLUMNS, FolderFiles, list_files

BATCH_BYTES_SETTING = "spark.tractwise.maxBatchBytes"
_DEFAULT_BATCH_BYTES = 64 * 1024**3
# Minimum number of micro-batches per replayed table, so an interrupted run has a checkpoint to resume from.
_REPLAY_BATCHES = 3


class ChangedInputError(ValueError):
    """Raised when a stream cannot resume because previously ingested rows were modified or deleted."""


def _build_changed_input_error(
    replay_table: StoredTable, path: str
) -> ChangedInputError:
    hint = (
        "Land revisions as new rows or files, or start anew in another output folder."
    )
    return ChangedInputError(
        f"{path} no longer holds what was replayed into {replay_table.path}. {hint}"
    )


def _append_replay_batch(
    replay_table: StoredTable, df: DataFrame, batch_id: str | None = None
) -> None:
    replay_table.append(
        df, batch_id, maxRecordsPerFile=math.ceil(df.count() / _REPLAY_BATCHES)
    )


def _replay_file(replay_table: StoredTable, input_dir: str, name: str) -> None:
    """Append the rows added to a single Parquet file since it was last replayed."""
    path = get_table_path(input_dir, name)
    source_file = StoragePath(replay_table.spark, path)
    version = f"{source_file.size()} bytes at {source_file.modified()}"
    if version in replay_table.merged_batches():
        return
    df = read_table(replay_table.spark, input_dir, name)
    if replay_table.is_complete():
        if not replay_table.read().exceptAll(df).isEmpty():
            raise _build_changed_input_error(replay_table, path)
        df = materialize_to_parquet(df.exceptAll(replay_table.read()))
    _append_replay_batch(replay_table, df, version)


def _replay_exports(replay_table: StoredTable, path: str, name: str) -> None:
    """Append all lines, including malformed ones, from TSV files that have not been replayed yet."""
    new_files = None
    if replay_table.is_complete():
        processed_files = materialize(
            replay_table.read().select(*FILE_VERSION_COLUMNS).distinct()
        )
        new_files = materialize(
            list_files(replay_table.spark, path).subtract(processed_files)
        )
        if modified_file := new_files.join(processed_files, "path", "semi").first():
            raise _build_changed_input_error(replay_table, modified_file.path)
        if new_files.isEmpty():
            return
    _append_replay_batch(
        replay_table,
        read_export_lines(FolderFiles(replay_table.spark, path, only=new_files), name),
    )


def table_stream(folder: JobFolder, input_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, in micro-batches of at most ``spark.tractwise.maxBatchBytes`` (default 64 GiB).

    A Parquet directory is streamed in place. A single Parquet file or a directory of TSV exports is replayed from a
    staging copy in the job's output folder, and new data is appended to that copy on each start. Malformed lines are
    quarantined. Raises :class:`ChangedInputError` if previously replayed data has changed.
    """
    spark = folder.spark
    path = get_table_path(input_dir, name)
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))
    # By default, Spark would skip new files whose modification time is more than a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if StoragePath(spark, path).is_folder():
        return (
            reader.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(path)
        )

    replay_table = folder.side_table(f"replay/{name}")
    if StoragePath(spark, path).exists():
        _replay_file(replay_table, input_dir, name)
    else:
        _replay_exports(replay_table, f"{input_dir}/{name}", name)
        folder.quarantine(f"broken_{name}").replace(broken_lines(replay_table.read()))
    data_path = f"{replay_table.path}/data"
    committed_dirs = ",".join(
        data_dir.rpartition("/")[2] for data_dir in replay_table.data_folders()
    )
    batch_bytes = min(
        batch_bytes, math.ceil(StoragePath(spark, data_path).size() / _REPLAY_BATCHES)
    )
    reader = reader.schema(f"{SCHEMAS[name]}, fault string").option(
        "maxBytesPerTrigger", batch_bytes
    )
    return (
        reader.parquet(f"{data_path}/{{{committed_dirs}}}", recursiveFileLookup=True)
        .filter(F.isnull("fault"))
        .drop("fault")
    )


def start_stream(
    updates: DataFrame,
    folder: JobFolder,
    apply_batch: Callable[[DataFrame], object],
    trigger: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch of new or updated rows. A batch may be reprocessed after a restart.

    With a ``trigger`` such as ``"10 minutes"``, the query keeps running. Otherwise, it processes all available data
    and stops.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Cache the batch because a merge reads it more than once. The global temp view exposes it to the job's
        # session, since adaptive query execution is disabled in the streaming session.
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.persist().createGlobalTempView(view_name)
        try:
            batch_df.count()
            apply_batch(folder.spark.table(f"global_temp.{view_name}"))
        finally:
            folder.spark.catalog.dropGlobalTempView(view_name)
            batch_df.unpersist()

    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    writer = updates.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder.path}/progress"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger_options).start()


def upsert_into(
    table: StoredTable,
    updates: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> list[str]:
    """Upsert rows by key, or merge them with existing rows using ``merge_fn``. Return the rewritten partitions.

    A batch touches many small partitions, so per-file overhead dominates. Spark rebalances by size and would assign
    them all to one task. Instead, they are distributed across all tasks, and only skewed ones are split by key hash.
    """
    partition_expr = column(partition_column)
    rows_per_file = get_hot_key_threshold(table.spark)
    num_tasks = int(table.spark.conf.get("spark.sql.shuffle.partitions"))

    def merge_and_repartition(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        merged = (
            merge_fn(existing, incoming)
            if merge_fn
            else upsert(existing, incoming, keys)
        )
        row_counts = (
            existing.unionByName(incoming)
            .groupBy(partition_expr)
            .agg(F.count("*").alias("_rows"))
        )
        # Safe to broadcast: at most one row per partition, so no more than the table's version metadata lists.
        skewed_partitions = F.broadcast(
            row_counts.filter(F.col("_rows") > rows_per_file)
        )
        salt = F.pmod(
            F.xxhash64(*map(column, keys)), F.ceil(F.col("_rows") / rows_per_file)
        )
        return (
            join_null_safe(merged, skewed_partitions, [partition_column], "left")
            .repartition(num_tasks, partition_expr, salt)
            .drop("_rows")
        )

    return table.merge(
        updates, partition_column, merge_and_repartition, rebalance=False
    )
