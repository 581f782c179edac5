"""Jobs that scan the raw landed files, before any are rejected, and profile their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.cell_kinds import TEXT
from tractwise.functions.labels import extract_first_match
from tractwise.operators.column_kinds import profile_kinds
from tractwise.operators.stacking import union_tagged
from tractwise.sources import formats
from tractwise.sources.scans import Files, scan_csv, scan_records, scan_tsv
from tractwise.sources.tables import has_files, locate_files
from tractwise.sources.typed_scans import scan_typed

_LINEAGE_OPTIONS = {"file_column": "file", "broken_column": "broken"}


def _add_export_metadata(lines: DataFrame) -> DataFrame:
    """Replace ``file`` with its base name without extensions, and flatten ``broken`` into the malformed line and reason."""
    export_name = extract_first_match(F.col("file"), r"([^/.]+)[^/]*\z").alias("export")
    return lines.select(
        export_name, "*", F.col("broken.line").alias("broken_line"), "broken.reason"
    ).drop("file", "broken")


def _scan_landed_cells(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Return the ``file``, ``header`` and ``cell`` values of all well-formed lines, keyed by dataset."""

    def scan_dataset_cells(dataset: str) -> DataFrame:
        separator = formats.FILE_FORMATS[dataset].separator
        records = scan_records(
            spark, locate_files(spark, input_dir, dataset), separator, "broken"
        )
        return records.select("file", F.explode("record").alias("header", "cell"))

    landed_datasets = [
        dataset
        for dataset in formats.FILE_FORMATS
        if has_files(spark, input_dir, dataset)
    ]
    return {
        dataset: scan_dataset_cells(dataset)
        for dataset in landed_datasets or formats.FILE_FORMATS
    }


def scan_census_files(spark: SparkSession, files: Files) -> DataFrame:
    """Scan the given census files into the same schema as :func:`raw_census_files`."""
    return _add_export_metadata(
        scan_tsv(spark, files, formats.CENSUS_FORMAT.columns, **_LINEAGE_OPTIONS)
    )


def raw_census_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the census TSV files as strings aligned by header, keeping truncated lines and reporting malformed ones."""
    return scan_census_files(spark, locate_files(spark, input_dir, "census"))


def raw_indicator_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the indicator CSV files as unquoted strings aligned by header, reporting malformed lines."""
    files = locate_files(spark, input_dir, "indicators")
    return _add_export_metadata(
        scan_csv(spark, files, formats.INDICATORS_FORMAT.columns, **_LINEAGE_OPTIONS)
    )


def typed_indicator_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the indicator files with measures parsed as numbers, keeping the raw text of cells that fail to parse.

    ``misfits`` lists those cells as ``measure=text``. Types are declared, so the schema never depends on the data.
    """
    columns = formats.INDICATORS_FORMAT.columns
    column_kinds = dict.fromkeys(columns, TEXT) | dict.fromkeys(
        formats.INDICATOR_MEASURES, "decimal_point"
    )
    files = locate_files(spark, input_dir, "indicators")
    lines = scan_typed(
        spark,
        files,
        ",",
        columns,
        kinds=column_kinds,
        misfit_column="misfits",
        **_LINEAGE_OPTIONS,
    )
    parse_failures = F.transform(
        F.map_entries("misfits"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return _add_export_metadata(
        lines.withColumn("misfits", F.array_join(parse_failures, "; "))
    )


def export_header_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count files and cells per header in the landed files, to find columns the loaders do not support yet.

    Malformed lines are excluded. ``example`` is the column's minimum value.
    """
    flagged_cells = {
        dataset: cells.withColumn(
            "known", F.col("header").isin(*formats.FILE_FORMATS[dataset].columns)
        )
        for dataset, cells in _scan_landed_cells(spark, input_dir).items()
    }
    return (
        union_tagged(flagged_cells, "dataset")
        .groupBy("dataset", "header", "known")
        .agg(
            F.count_distinct("file").alias("files"),
            F.count("*").alias("cells"),
            F.count("cell").alias("filled"),
            F.min("cell").alias("example"),
        )
    )


def export_column_kinds(
    spark: SparkSession, input_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Infer each column's type from all landed cells, and count the cells that would fail to convert.

    If the decimal separator is ambiguous, assume a point for comma-separated files and a comma for all others.
    """

    def profile_dataset(dataset: str, cells: DataFrame) -> DataFrame:
        decimal_separator = (
            "." if formats.FILE_FORMATS[dataset].separator == "," else ","
        )
        return profile_kinds(cells, ["header"], "cell", decimal_separator, tolerance)

    cells_by_dataset = _scan_landed_cells(spark, input_dir)
    return union_tagged(
        {
            dataset: profile_dataset(dataset, cells)
            for dataset, cells in cells_by_dataset.items()
        },
        "dataset",
    )
