"""Read delimited files into typed columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.column_kinds import apply_kinds, infer_kinds
from tractwise.sources.scans import Dialect, Files, Headers, scan_delimited


def scan_typed(
    spark: SparkSession,
    files: Files,
    dialect: Dialect | str,
    columns: Headers | None = None,
    *,
    kinds: Mapping[str | int, str] | None = None,
    decimal: str = ".",
    tolerance: float = 0.0,
    file_column: str | None = None,
    broken_column: str | None = None,
    misfit_column: str | None = None,
) -> DataFrame:
    """Read files like :func:`scan_delimited`, and cast their columns as described in :mod:`operators.column_kinds`.

    A column has the same kind (logical type) in all files. Inferring undeclared kinds takes an extra full scan.

    Args:
        spark: The Spark session.
        files: Paths of files or folders, or a table of whole files with ``export_id`` and ``content``.
        dialect: The parsing options, or just the separator.
        columns: The headers to read, or a mapping from them to column names.
        kinds: Declared kinds, keyed by column name or by zero-based position among the columns read.
        decimal: The decimal separator to use when it cannot be inferred from a column's values.
        tolerance: The fraction of non-empty values that may fail to parse before a column is left as a string.
        file_column: The name of a leading column with each line's source file.
        broken_column: The name of a column for malformed lines. If omitted, a malformed line fails the job.
        misfit_column: The name of a trailing column for unparseable values. If omitted, such a value fails the job.
    """
    raw_df = scan_delimited(
        spark,
        files,
        dialect,
        columns,
        file_column=file_column,
        broken_column=broken_column,
    )
    data_columns = [
        name for name in raw_df.columns if name not in (file_column, broken_column)
    ]
    declared_kinds = {
        data_columns[key] if isinstance(key, int) else key: kind
        for key, kind in (kinds or {}).items()
    }
    inferred_kinds = infer_kinds(
        raw_df,
        [name for name in data_columns if name not in declared_kinds],
        decimal,
        tolerance,
    )
    return apply_kinds(raw_df, inferred_kinds | declared_kinds, misfit_column)
