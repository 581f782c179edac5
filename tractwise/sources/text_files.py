"""Read text files from a table or a folder as numbered lines.

Spark's CSV reader aligns columns across files by position and does not expose line numbers. Exports have different
headers from file to file, so they are read as plain lines instead. Values derived from a header are computed once per
file and then attached to that file's lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.columns import evaluate_once
from tractwise.functions.delimited import first_line, split_lines
from tractwise.functions.encodings import decode_bytes
from tractwise.functions.labels import extract_first_match
from tractwise.functions.periods import from_epoch_seconds
from tractwise.operators.joins import join_lookup
from tractwise.runtime import (
    broadcast_if_small,
    create_literal_table,
    materialize,
    materialize_to_parquet,
)
from tractwise.vocabulary import FIRST_CENSUS_YEAR

# The columns that identify a version of a file.
FILE_VERSION_COLUMNS = ("path", "file_bytes", "modified_at")


class TextFiles(Protocol):
    """Files that start with a header line."""

    heads: DataFrame
    """One row per file with ``export_id``, ``table_no``, ``landed_at`` and ``header_line``."""

    def lines(self, heads: DataFrame) -> DataFrame:
        """Expand ``heads``, optionally filtered or with extra columns, to one row per ``line_no`` and ``line``.

        An empty file yields one empty line.
        """


class TableBackedFiles:
    """Files whose full text is stored in the ``content`` column of a table.

    One file may hold much of a dataset. To avoid skew, the task that reads it only splits it into blocks of
    ``block_lines`` lines, which are repartitioned across tasks before any fields are parsed.
    """

    def __init__(self, files: DataFrame, block_lines: int = 2_000):
        self.heads = files.withColumn("header_line", first_line(F.col("content")))
        self._block_lines = block_lines

    def lines(self, heads: DataFrame) -> DataFrame:
        line_arrays = heads.withColumn(
            "_lines", evaluate_once(split_lines(F.coalesce("content", F.lit(""))))
        ).drop("content")
        block_starts = F.explode(
            F.sequence(F.lit(1), F.size("_lines"), F.lit(self._block_lines))
        )
        blocks = line_arrays.withColumn("_first", block_starts).withColumn(
            "_lines", F.slice("_lines", "_first", self._block_lines)
        )
        lines = blocks.repartition("export_id", "_first").select(
            "*", F.posexplode("_lines").alias("line_no", "line")
        )
        return lines.withColumn(
            "line_no", F.col("line_no").cast("bigint") + F.col("_first")
        ).drop("_lines", "_first")


def _normalise_path(uri: Column) -> Column:
    """Rewrite ``file:///x`` as ``file:/x``, since Spark uses both forms for a URI without a host."""
    return F.regexp_replace(uri, r"\A(\w+):///", "$1:/").alias("path")


def as_path_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the ``FILE_VERSION_COLUMNS`` of every non-empty file under ``paths``, without reading its content."""
    files = spark.read.load(as_path_list(paths), "binaryFile", recursiveFileLookup=True)
    path = _normalise_path(F.col("_metadata.file_path"))
    return files.select(path, "length", "modificationTime").toDF(*FILE_VERSION_COLUMNS)


def read_raw_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_filter: Column | str = "true",
    *extra_columns: Column,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read each ``line`` under ``paths`` with its ``_uri``, its ``_split`` and an ``_id`` that is sequential per split.

    ``file_filter`` selects files by their ``_metadata``, which ``extra_columns`` can also reference.
    """
    return (
        spark.read.text(as_path_list(paths), lineSep="\n", recursiveFileLookup=True)
        .filter(file_filter)
        .select(
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
            F.regexp_replace(decode_bytes(F.col("value"), encoding), r"\r\z", "").alias(
                "line"
            ),
            *extra_columns,
        )
    )


def _add_empty_files(listing: DataFrame) -> DataFrame:
    """Add zero-byte files to the listing. They have no input splits, so scans skip them.

    File names are fetched only if the counts show that a file is missing.
    """
    if len(listing._jdf.inputFiles()) == listing.count():
        return listing
    all_uris = create_literal_table(
        listing.sparkSession, ([uri] for uri in listing.inputFiles()), "uri string"
    )
    return all_uris.select(_normalise_path(F.col("uri"))).join(listing, "path", "left")


def _extract_partition_number(partition_column: str) -> Column:
    return extract_first_match(
        F.col("path"), f".*/{partition_column}=([0-9]{{1,9}})/"
    ).cast("int")


def _derive_export_id() -> Column:
    path_hash = F.xxhash64("path")
    candidate_id = F.coalesce(
        extract_first_match(F.col("path"), r"/([0-9]{1,18})(?:\.[^/]*)?\z").cast(
            "bigint"
        ),
        path_hash,
    )
    return F.when(
        F.count("*").over(Window.partitionBy(candidate_id)) == 1, candidate_id
    ).otherwise(path_hash)


class FolderFiles:
    """Files with a common ``encoding`` under one or more paths. Large files are split and read in parallel.

    ``table_no`` comes from a ``table_no=<n>`` folder, and ``edition`` from ``edition=<n>`` or ``year=<n>``; otherwise
    they are null. A numeric file name, such as ``30824.tsv``, is used as the ``export_id`` if it is unique; any other
    file gets a hash of its path. ``extra`` derives additional columns from the ``path``, and ``only`` restricts the
    files to a subset of the rows of :func:`list_files`.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        extra: Mapping[str, Column] | None = None,
        only: DataFrame | None = None,
        encoding: str = "utf-8",
    ):
        lines = read_raw_lines(spark, paths, encoding=encoding)
        files = _add_empty_files(list_files(spark, paths)).withColumn(
            "export_id", _derive_export_id()
        )
        if only is not None:
            lines_with_path = lines.select("*", _normalise_path(F.col("_uri")))
            lines = join_lookup(
                lines_with_path, only.select("path"), ["path"], "semi"
            ).drop("path")
            files = files.join(only.select("path"), "path", "semi")
        # Splits, and therefore ids, depend on the number of executors. Materialize the scan to keep them stable.
        self._lines = materialize_to_parquet(lines)
        metadata_columns = {
            "landed_at": from_epoch_seconds(F.unix_seconds("modified_at")),
            "table_no": _extract_partition_number("table_no"),
            "edition": F.coalesce(
                _extract_partition_number("edition"),
                _extract_partition_number("year") - FIRST_CENSUS_YEAR,
            ),
            "header_line": first_line(F.col("header_line")),
        }
        scanned_files = files.join(self._scanned_files(), "path", "left")
        self.heads = materialize(
            scanned_files.withColumns({**metadata_columns, **(extra or {})})
        )

    def _scanned_files(self) -> DataFrame:
        """Return each file's header line and the per-split offsets that convert line ids to line numbers."""
        splits = self._lines.groupBy("_uri", "_split").agg(
            F.count("*").alias("lines"),
            F.min("_id").alias("first_id"),
            F.min_by("line", "_id").alias("first_line"),
        )
        lines_before = F.sum("lines").over(
            Window.partitionBy("_uri").orderBy("_split")
        ) - F.col("lines")
        return (
            splits.withColumn("_shift", lines_before + 1 - F.col("first_id"))
            .groupBy(_normalise_path(F.col("_uri")))
            .agg(
                F.min_by("first_line", "_split").alias("header_line"),
                F.collect_list(F.struct("_uri", "_split", "_shift")).alias("_splits"),
            )
        )

    def lines(self, heads: DataFrame) -> DataFrame:
        splits = broadcast_if_small(
            heads.select("*", F.inline("_splits")).drop("_splits")
        )
        lines = (
            self._lines.join(splits, ["_uri", "_split"])
            .withColumn("line_no", F.col("_id") + F.col("_shift"))
            .drop("_uri", "_split", "_id", "_shift")
        )
        empty_files = heads.filter(F.isnull("_splits")).drop("_splits")
        return lines.unionByName(
            empty_files.withColumns({"line_no": F.lit(1), "line": F.lit("")})
        )
