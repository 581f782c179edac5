"""File-level validation of landed files, to run before loading them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.delimited import line_error_reason, split_fields
from tractwise.functions.labels import map_lookup, empty_to_null
from tractwise.operators.cleaning import flag_numeric
from tractwise.runtime import materialize
from tractwise.sources.exports import (
    ExportFormat,
    get_body_lines,
    inspect_headers,
    is_body_line,
)
from tractwise.sources.formats import FILE_FORMATS, INDICATORS_FORMAT
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_files
from tractwise.sources.text_files import TextFiles

_FILE_COLUMNS = ("export_id", "dataset", "problem", "unknown_header", "header_fields")


def _dispatch_by_format(build_expr: Callable[[ExportFormat], Column]) -> Column:
    """Apply ``build_expr`` to each row's ``dataset`` format, disallowing unknown headers. Unknown datasets use an empty format."""
    exprs_by_dataset = {
        name: build_expr(replace(export_format, allow_unknown=False))
        for name, export_format in FILE_FORMATS.items()
    }
    return map_lookup(F.col("dataset"), exprs_by_dataset).otherwise(
        build_expr(ExportFormat(columns={}))
    )


def _scan_file_issues(files: TextFiles) -> DataFrame:
    """Scan all files once, returning one row per ``broken`` line and one per file with the count of its other ``lines``."""
    header_line = F.col("header_line")
    header = F.col("header")
    parsed_headers = files.heads.withColumn(
        "header",
        _dispatch_by_format(lambda fmt: split_fields(header_line, fmt.separator)),
    )
    checked_headers = parsed_headers.withColumns(
        {
            "problem": _dispatch_by_format(lambda fmt: fmt.header_problem(header)),
            "unknown_header": empty_to_null(
                F.get(_dispatch_by_format(lambda fmt: fmt.unknown_headers(header)), 0)
            ),
            "header_fields": F.when(header_line != "", F.size(header)).otherwise(0),
        }
    )
    error_reason = _dispatch_by_format(
        lambda fmt: line_error_reason(
            F.col("line"), fmt.separator, F.col("header_fields")
        )
    )
    lines = files.lines(checked_headers).withColumn(
        "reason", F.when(is_body_line(), error_reason)
    )
    malformed_line = F.when(
        F.isnotnull("reason"), F.struct("line_no", "line", "reason")
    )
    return lines.groupBy(*_FILE_COLUMNS, malformed_line.alias("broken")).agg(
        F.count_if(is_body_line()).alias("lines")
    )


def export_file_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each landed file's header and lines. Quarantine invalid files and malformed lines with the reason."""
    scan_results = materialize(_scan_file_issues(read_files(spark, input_dir)))
    file_stats = scan_results.groupBy(*_FILE_COLUMNS).agg(
        (F.sum("lines") - F.count("broken")).alias("data_lines"),
        F.count("broken").alias("broken_lines"),
    )
    status = F.coalesce(
        "problem", F.when(F.col("broken_lines") > 0, "broken_lines").otherwise("ok")
    )
    report = file_stats.withColumn("problem", status).withColumnRenamed(
        "problem", "status"
    )
    JobFolder(spark, "export_file_check", output_dir).record(
        quarantine={
            "unfit_files": report.filter(F.col("status") != "ok").withColumnRenamed(
                "status", "reason"
            ),
            "broken_lines": scan_results.filter(F.isnotnull("broken")).select(
                "export_id", "broken.*"
            ),
        }
    )
    return report


def numeric_cell_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count empty, numeric and text cells per column of the indicator files, to help infer column types."""
    files = read_files(spark, input_dir, "indicators")
    lines = get_body_lines(
        files, inspect_headers(files, INDICATORS_FORMAT), INDICATORS_FORMAT.separator
    ).filter(F.isnull("fault"))
    fields = lines.select(
        "header", split_fields(F.col("line"), INDICATORS_FORMAT.separator).alias("cell")
    )
    cells = fields.select(F.inline(F.arrays_zip("header", "cell"))).filter(
        F.col("header") != ""
    )
    text_value = F.when(~F.col("is_numeric"), empty_to_null(F.col("cell")))
    return (
        flag_numeric(cells, "cell", "is_numeric")
        .groupBy("header")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(F.col("cell") == "").alias("null_cells"),
            F.count_if("is_numeric").alias("numeric_cells"),
            F.count(text_value).alias("text_cells"),
            F.min(text_value).alias("first_text"),
        )
    )
