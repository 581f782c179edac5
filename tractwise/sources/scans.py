"""Read delimited files with differing layouts as strings, aligning columns by header name.

Spark's CSV reader aligns columns across files by position. This module parses each line with its own file's header:

- Files up to ``spark.tractwise.filePartBytes`` (8 MiB) are read whole, so a single task has both the header and the
  lines. This needs no join or shuffle, regardless of the number of files.
- Larger or compressed files are read line by line, after a first pass extracts their headers. The headers are broadcast
  if small enough. Otherwise the join is salted into parts of that size, so a large file does not skew one task.
- Files stored whole in a table are repartitioned in blocks of lines.
- For multiline records, lines are numbered and materialized first, then :mod:`multiline` reassembles the records.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import evaluate_once, string_array
from tractwise.functions.delimited import (
    first_line,
    has_unclosed_quote,
    allows_quoting,
    split_fields,
    split_lines,
)
from tractwise.functions.encodings import decode_bytes
from tractwise.functions.labels import empty_to_null
from tractwise.operators.joins import join_lookup
from tractwise.operators.reshape import MAX_COLUMNS, column_names
from tractwise.runtime import (
    collect_bounded,
    is_small,
    materialize,
    materialize_to_parquet,
)
from tractwise.sources.exports import ExportFormat
from tractwise.sources.multiline import join_quoted_lines
from tractwise.sources.text_files import (
    FolderFiles,
    TableBackedFiles,
    as_path_list,
    read_raw_lines,
)

# One or more paths, or a table of whole files with ``export_id`` and ``content``.
Files = str | Sequence[str] | DataFrame
# The headers to read, or a mapping from header to output column name.
Headers = Sequence[str] | Mapping[str, str]

PART_BYTES_SETTING = "spark.tractwise.filePartBytes"
_DEFAULT_PART_BYTES = 8 * 1024 * 1024
# Extensions that Spark treats as compressed. For these, file size is a poor estimate of the uncompressed size.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_PERMISSIVE_FORMAT = ExportFormat({}, allow_unknown=True)


@dataclass(frozen=True)
class Dialect:
    """Parsing options for delimited files.

    Attributes:
        separator: The ASCII field delimiter, such as a tab, a comma or a semicolon.
        quoted: Whether fields may be double-quoted. Enabled by default for every separator except tab.
        encoding: UTF-8 or a single-byte encoding such as ``iso-8859-15``. Files in a table are already decoded.
        null_values: Values to read as null in addition to the empty string, such as ``..``.
        record_lines: The maximum lines per record when quoted fields contain line breaks, which are normalized to LF.
            A quote still open past this limit is treated as unclosed, and the following lines are parsed separately.
    """

    separator: str
    quoted: bool | None = None
    encoding: str = "utf-8"
    null_values: Sequence[str] = ()
    record_lines: int = 1

    def __post_init__(self) -> None:
        if len(self.separator.encode()) != 1 or self.separator in '"\r\n':
            raise ValueError(
                "The separator must be one ASCII character, and neither a quote nor a line break."
            )
        if isinstance(self.null_values, str):
            raise ValueError("Give null_values as a list of texts.")
        if self.record_lines < 1 or (
            self.record_lines > 1 and not allows_quoting(self.separator, self.quoted)
        ):
            raise ValueError(
                "A record has one line, or more if its fields may be quoted."
            )

    def fields(self, line: Column) -> Column:
        return split_fields(line, self.separator, self.quoted)

    def cells(self, line: Column) -> Column:
        """Split a data line into fields, replacing ``null_values`` with the empty string."""
        if not self.null_values:
            return self.fields(line)
        return F.transform(
            self.fields(line),
            lambda field: F.when(field.isin(*self.null_values), "").otherwise(field),
        )


class _LineSource(NamedTuple):
    """One row per ``file`` with its ``header_line``, and a function that expands those rows to one per ``line``."""

    heads: DataFrame
    lines: Callable[[DataFrame], DataFrame]


def _explode_content_lines(heads: DataFrame) -> DataFrame:
    return heads.withColumn("line", F.explode(split_lines(F.col("content"))))


def _join_lines_to_headers(lines: DataFrame, heads: DataFrame) -> DataFrame:
    if is_small(heads):
        return lines.select("file", "line").join(F.broadcast(heads), "file")
    salted_lines = lines.select(
        "file", "line", F.pmod(F.xxhash64("_split", "line"), "_parts").alias("_part")
    )
    replicated_heads = heads.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    return salted_lines.join(replicated_heads, ["file", "_part"])


def _build_folder_sources(
    spark: SparkSession, paths: str | Sequence[str], encoding: str
) -> list[_LineSource]:
    """Build one source for small uncompressed files and one for the rest.

    Spark applies the size and name filters during file listing, so each file is read by only one source.
    """
    part_bytes = int(spark.conf.get(PART_BYTES_SETTING, str(_DEFAULT_PART_BYTES)))
    file_size = F.col("_metadata.file_size")
    is_small_file = (file_size <= part_bytes) & ~F.col("_metadata.file_name").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )

    small_files = spark.read.text(
        as_path_list(paths), wholetext=True, recursiveFileLookup=True
    ).filter(is_small_file)
    small_files = small_files.select(
        "_metadata.file_path", decode_bytes(F.col("value"), encoding)
    ).toDF("file", "content")

    lines = read_raw_lines(
        spark,
        paths,
        ~is_small_file,
        F.ceil(file_size / part_bytes).alias("_parts"),
        encoding=encoding,
    )
    lines = lines.withColumnRenamed("_uri", "file")
    first_splits = lines.filter(F.col("_split") == 0).groupBy("file", "_parts")
    heads = materialize(
        first_splits.agg(first_line(F.min_by("line", "_id")).alias("header_line"))
    )
    return [
        _LineSource(
            small_files.withColumn("header_line", first_line(F.col("content"))),
            _explode_content_lines,
        ),
        _LineSource(heads, partial(_join_lines_to_headers, lines)),
    ]


def _build_multiline_source(
    spark: SparkSession, files: Files, dialect: Dialect
) -> _LineSource:
    """Build a source in which each ``line`` is a complete record.

    Files from a table get new ids so that those with a duplicate ``export_id`` stay distinct.
    """
    if isinstance(files, DataFrame):
        rekeyed_files = files.selectExpr(
            "string(export_id) AS file",
            "monotonically_increasing_id() AS export_id",
            "content",
        )
        text_files = TableBackedFiles(materialize(rekeyed_files))
    else:
        text_files = FolderFiles(
            spark, files, {"file": F.col("path")}, encoding=dialect.encoding
        )
    line = (
        F.when(F.col("line_no") == 1, F.col("header_line"))
        .otherwise(F.col("line"))
        .alias("line")
    )
    lines = text_files.lines(text_files.heads).select(
        "export_id", "line_no", "file", line
    )
    records = materialize_to_parquet(
        join_quoted_lines(lines, dialect.separator, dialect.record_lines)
    )
    heads = materialize(
        records.filter("line_no = 1").selectExpr(
            "export_id", "file", "line AS header_line"
        )
    )
    return _LineSource(
        heads,
        partial(join_lookup, records.select("export_id", "line"), keys=["export_id"]),
    )


def _build_sources(
    spark: SparkSession, files: Files, dialect: Dialect
) -> list[_LineSource]:
    if dialect.record_lines > 1:
        return [_build_multiline_source(spark, files, dialect)]
    if not isinstance(files, DataFrame):
        return _build_folder_sources(spark, files, dialect.encoding)
    table_files = TableBackedFiles(
        files.select(
            "export_id", "content", F.col("export_id").cast("string").alias("file")
        )
    )
    return [_LineSource(table_files.heads, table_files.lines)]


def _find_headers(sources: Sequence[_LineSource], dialect: Dialect) -> list[str]:
    """Return the distinct non-empty header names, ordered by their lowest position in any file."""
    header_lines = reduce(
        DataFrame.union, (source.heads.select("header_line") for source in sources)
    )
    headers = header_lines.select(
        F.posexplode(dialect.fields(F.col("header_line"))).alias("place", "name")
    )
    min_positions = (
        headers.filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.min("place").alias("place"))
    )
    limit_message = "headers, which is more than a table can have; name the columns to read, or use scan_records"
    return [
        name
        for _, name in sorted(
            collect_bounded(
                min_positions.select("place", "name"), MAX_COLUMNS, limit_message
            )
        )
    ]


def _get_body_lines(
    source: _LineSource, dialect: Dialect, headers: Sequence[str]
) -> DataFrame:
    """Return data lines with their ``file``, ``header``, header ``problem`` and indexes of ``headers`` (``places``)."""
    heads = source.heads.withColumn(
        "header", evaluate_once(dialect.fields(F.col("header_line")))
    )
    positions = F.transform(
        string_array(headers),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    lines = source.lines(
        heads.withColumns(
            {
                "problem": _PERMISSIVE_FORMAT.header_problem(F.col("header")),
                "places": positions,
            }
        )
    )
    is_empty_or_header = F.col("line").isin(
        F.lit(""), F.col("header_line"), F.concat(F.lit("\ufeff"), "header_line")
    )
    return lines.filter(~is_empty_or_header).select(
        "file", "line", "header", "problem", "places"
    )


def _read_sources(
    sources: Sequence[_LineSource],
    dialect: Dialect,
    headers: Sequence[str],
    value_columns: Sequence[Column],
    file_column: str | None,
    broken_column: str | None,
) -> DataFrame:
    """Select ``value_columns`` from each line's ``header``, ``places`` and ``fields`` (null for malformed lines)."""
    lines = reduce(
        DataFrame.union,
        (_get_body_lines(source, dialect, headers) for source in sources),
    )
    line, reason = F.col("line"), F.col("reason")
    parse_error = F.when(
        has_unclosed_quote(line, dialect.separator, dialect.quoted), "unclosed_quote"
    )
    parse_error = parse_error.when(
        F.size("fields") > F.size("header"), "too_many_fields"
    )
    fail_fast = F.raise_error(
        F.format_string("The line '%s' of %s cannot be read: %s.", line, "file", reason)
    )
    fields = F.when(F.isnull(reason), F.col("fields")).otherwise(
        None if broken_column else fail_fast
    )
    validated = lines.withColumn(
        "fields", evaluate_once(dialect.cells(line))
    ).withColumn("reason", F.coalesce("problem", parse_error))
    parsed = validated.withColumn("fields", evaluate_once(fields))

    source_columns = [F.col("file").alias(file_column)] if file_column else []
    error_columns = (
        [F.when(F.isnotnull(reason), F.struct(line, reason)).alias(broken_column)]
        if broken_column
        else []
    )
    return parsed.select(*source_columns, *value_columns, *error_columns)


def _as_dialect(dialect: Dialect | str) -> Dialect:
    return Dialect(dialect) if isinstance(dialect, str) else dialect


def scan_delimited(
    spark: SparkSession,
    files: Files,
    dialect: Dialect | str,
    columns: Headers | None = None,
    *,
    file_column: str | None = None,
    broken_column: str | None = None,
) -> DataFrame:
    """Read files into string columns named by header. Files may differ in their columns and column order.

    Empty values and columns missing from a file are read as null. Empty lines and repeated header lines are skipped.
    A line with too few fields, such as a footnote, is padded with nulls. A line is *malformed* if it has too many
    fields or an unclosed quote, or if its file's header is empty or has duplicate column names.

    Args:
        spark: The Spark session.
        files: Paths of files or folders, or a table of whole files with ``export_id`` and ``content``.
        dialect: The parsing options, or just the separator.
        columns: The headers to read, or a mapping from them to column names. This saves a pass over the small files.
            By default every header gets a column, up to ``MAX_COLUMNS``; :func:`scan_records` has no limit. Headers
            that differ only in case are disambiguated with a number.
        file_column: The name of a leading column with each line's source path, or its ``export_id`` as a string.
        broken_column: The name of a trailing column with the ``line`` and ``reason`` of a malformed line, whose values
            are null. If omitted, a malformed line fails the job.
    """
    dialect = _as_dialect(dialect)
    sources = _build_sources(spark, files, dialect)
    if not isinstance(columns, Mapping):
        headers = _find_headers(sources, dialect) if columns is None else columns
        columns = column_names(headers, filter(None, [file_column, broken_column]))
    value_columns = [
        F.expr(f"nullif(get(fields, places[{i}]), '')").alias(name)
        for i, name in enumerate(columns.values())
    ]
    return _read_sources(
        sources, dialect, list(columns), value_columns, file_column, broken_column
    )


def scan_tsv(
    spark: SparkSession, files: Files, columns: Headers | None = None, **options: str
) -> DataFrame:
    """Read tab-separated files with :func:`scan_delimited`."""
    return scan_delimited(spark, files, "\t", columns, **options)


def scan_csv(
    spark: SparkSession, files: Files, columns: Headers | None = None, **options: str
) -> DataFrame:
    """Read comma-separated files with :func:`scan_delimited`."""
    return scan_delimited(spark, files, ",", columns, **options)


def scan_records(
    spark: SparkSession,
    files: Files,
    dialect: Dialect | str,
    broken_column: str | None = None,
) -> DataFrame:
    """Read files like :func:`scan_delimited`, returning each line's ``file`` and a header-to-value ``record`` map.

    Each map is keyed by its own file's non-empty headers. Headers are not collected to the driver, so the number of
    distinct headers is unlimited.
    """
    entries = F.zip_with(
        "header",
        "fields",
        lambda name, field: F.struct(name.alias("name"), empty_to_null(field)),
    )
    record = F.map_from_entries(
        F.filter(entries, lambda entry: entry["name"] != "")
    ).alias("record")
    dialect = _as_dialect(dialect)
    return _read_sources(
        _build_sources(spark, files, dialect),
        dialect,
        [],
        [record],
        "file",
        broken_column,
    )
