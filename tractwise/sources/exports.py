"""Load a dataset's export files by header name, tracking line numbers and quarantining invalid files and lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import evaluate_once, string_array
from tractwise.functions.delimited import line_error_reason, split_fields
from tractwise.functions.labels import empty_to_null
from tractwise.sources.text_files import TextFiles
from tractwise.vocabulary import NAME_SEPARATOR


class UnfitExportError(ValueError):
    """Raised when an export has an invalid header, or its table number or edition cannot be determined."""


@dataclass(frozen=True)
class ExportFormat:
    """The expected format of a dataset's export files.

    Attributes:
        columns: Mapping of known header names to output column names.
        required: Groups of alternative headers. A file must contain at least one header from each group.
        separator: The field delimiter.
        allow_unknown: Whether a file may contain headers not listed in ``columns``.
        unknown_column: If set, values under unknown headers are concatenated into this column instead of being ignored.
        numbers: Required file metadata: ``table_no``, ``edition`` or both.
    """

    columns: Mapping[str, str]
    required: Sequence[Sequence[str]] = ()
    separator: str = "\t"
    allow_unknown: bool = False
    unknown_column: str | None = None
    numbers: Sequence[str] = ()

    def unnumbered(self) -> ExportFormat:
        """Return a copy with no required metadata, for files whose table and edition come from the index pages."""
        return replace(self, numbers=())

    def unknown_headers(self, header: Column) -> Column:
        """Return the unrecognized names in ``header``, in their original order."""
        return F.array_except(header, string_array(self.columns))

    def header_problem(self, header: Column) -> Column:
        """Return the first validation error for ``header``, or null if it is valid."""
        names = F.array_remove(header, "")
        error = F.when(F.col("header_line") == "", "empty")
        if not self.allow_unknown:
            error = error.when(
                F.size(self.unknown_headers(header)) > 0, "unknown_header"
            )
        error = error.when(
            F.size(F.array_distinct(names)) < F.size(names), "repeated_header"
        )
        for alternatives in self.required:
            error = error.when(
                ~F.arrays_overlap(header, string_array(alternatives)), "missing_header"
            )
        return error


@dataclass(frozen=True)
class LoadedExports:
    """Parsed rows from valid files, plus the rejected files and malformed lines with their rejection reasons."""

    rows: DataFrame
    refused_files: DataFrame
    broken_lines: DataFrame

    def quarantine(self) -> dict[str, DataFrame]:
        return {"refused_files": self.refused_files, "broken_lines": self.broken_lines}


def inspect_headers(files: TextFiles, export_format: ExportFormat) -> DataFrame:
    """Return each file with its parsed ``header`` array and any validation error in ``problem``."""
    header = split_fields(F.col("header_line"), export_format.separator)
    headers = files.heads.select("*", evaluate_once(header).alias("header"))
    metadata_errors = (
        F.when(F.isnull(name), f"unknown_{name}") for name in export_format.numbers
    )
    return headers.withColumn(
        "problem",
        F.coalesce(export_format.header_problem(F.col("header")), *metadata_errors),
    )


def is_body_line() -> Column:
    """Return a predicate matching non-empty lines that follow a non-empty header."""
    return (F.col("header_line") != "") & (F.col("line_no") > 1) & (F.col("line") != "")


def get_body_lines(files: TextFiles, headers: DataFrame, separator: str) -> DataFrame:
    """Return the data lines of the files in ``headers``, with a ``fault`` that is null for well-formed lines."""
    lines = files.lines(headers.withColumn("header_fields", F.size("header"))).filter(
        is_body_line()
    )
    return lines.withColumn(
        "fault", line_error_reason(F.col("line"), separator, F.col("header_fields"))
    )


def _add_column_positions(headers: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Add the zero-based field positions of the known headers (-1 if absent) and the unknown headers."""

    def get_positions(names: Column) -> Column:
        return F.transform(
            names, lambda name: F.array_position("header", name).cast("int") - 1
        )

    return headers.withColumns(
        {
            "_known": get_positions(string_array(export_format.columns)),
            "_unknown": get_positions(export_format.unknown_headers(F.col("header"))),
        }
    )


def _parse_cells(
    lines: DataFrame, export_format: ExportFormat, keep_cols: Sequence[str]
) -> DataFrame:
    def get_field(position: Column) -> Column:
        return empty_to_null(F.get("_fields", position))

    known_positions = F.col("_known")
    fields = [
        get_field(known_positions[i]).alias(name)
        for i, name in enumerate(export_format.columns.values())
    ]
    if export_format.unknown_column:
        unknown_values = F.array_join(
            F.transform("_unknown", get_field), NAME_SEPARATOR
        )
        fields.append(empty_to_null(unknown_values).alias(export_format.unknown_column))
    return lines.withColumn(
        "_fields", split_fields(F.col("line"), export_format.separator)
    ).select(*keep_cols, *fields)


def refused_files(files: TextFiles, export_format: ExportFormat) -> DataFrame:
    """Return the files that fail validation against ``export_format``, with the rejection reason."""
    invalid_files = inspect_headers(files, export_format).filter(F.isnotnull("problem"))
    return invalid_files.selectExpr("export_id", "header_line", "problem AS reason")


def validate_export_files(files: TextFiles, export_format: ExportFormat) -> None:
    """Raise :class:`UnfitExportError` for the first file in a directory that fails validation."""
    headers = inspect_headers(files, export_format)
    if (
        invalid_file := headers.filter(F.isnotnull("problem"))
        .select("path", "problem", "header")
        .first()
    ):
        partition_path = "".join(f"{name}=<n>/" for name in export_format.numbers)
        hint = (
            f" Files belong in {partition_path}, unless the dataset is built from the menus."
            if partition_path
            else ""
        )
        raise UnfitExportError(
            f"Refused {invalid_file.path}: {invalid_file.problem} in {invalid_file.header}.{hint}"
        )


def parse_export_lines(
    files: TextFiles, export_format: ExportFormat, keep_cols: Sequence[str]
) -> DataFrame:
    """Parse the data lines of valid files into string columns, preceded by the metadata columns in ``keep_cols``.

    A line with the wrong number of fields gets a ``fault`` and retains its raw text in ``broken_line``. Its parsed
    values must not be used, because a truncated line may end partway through a number.
    """
    valid_headers = inspect_headers(files, export_format).filter(F.isnull("problem"))
    lines = get_body_lines(
        files,
        _add_column_positions(valid_headers, export_format),
        export_format.separator,
    )
    lines = lines.withColumn("broken_line", F.when(F.isnotnull("fault"), F.col("line")))
    return _parse_cells(lines, export_format, [*keep_cols, "fault", "broken_line"])


def filter_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Return the well-formed rows from :func:`parse_export_lines`."""
    return lines.filter(F.isnull("fault")).drop("fault", "broken_line")


def broken_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed rows from :func:`parse_export_lines`, with their raw text and rejection reason."""
    malformed_lines = lines.filter(F.isnotnull("fault"))
    return malformed_lines.selectExpr(
        "export_id", "line_no", "broken_line AS line", "fault AS reason"
    )


def load_exports(files: TextFiles, export_format: ExportFormat) -> LoadedExports:
    """Load export files with all fields as strings, quarantining invalid files and malformed lines.

    Rows contain ``export_id``, ``line_no``, ``table_no`` and the format's columns. Empty values and columns missing
    from a file are null.
    """
    lines = parse_export_lines(
        files, export_format, ["export_id", "line_no", "table_no"]
    )
    return LoadedExports(
        filter_well_formed_lines(lines),
        refused_files(files, export_format),
        broken_lines(lines),
    )
