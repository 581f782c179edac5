"""Ingestion jobs for datasets delivered as whole delimited files.

Each job reads its files from the ``export_files`` table, falling back to the ``export_files/<dataset>``
directory. Rejected files and malformed lines are written to the job's quarantine with the rejection reason.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.labels import extract_first_match
from tractwise.functions.numbers import parse_decimal_point
from tractwise.functions.places import PLACE_KEY
from tractwise.operators.cleaning import clean_decimals, transform_columns
from tractwise.operators.projection import rename_columns
from tractwise.operators.reshape import pivot_series
from tractwise.plans.datasets.census import (
    SUBGROUPS,
    parse_locations,
    translate_subgroups,
)
from tractwise.runtime import run_concurrently
from tractwise.sources import formats
from tractwise.sources.exports import LoadedExports, load_exports
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_files

_ENGLISH_SUBGROUPS = dict(
    zip(SUBGROUPS, ("sex", "age", "nationality", "birthplace", "detailed_birthplace"))
)
_PERCENTILES = {f"Percentil {rank}": f"p{rank}" for rank in (10, 25, 50, 75, 90)}


def load_dataset_files(
    spark: SparkSession, input_dir: str, dataset: str
) -> LoadedExports:
    """Load a dataset's files as string columns, along with any rejected files and lines."""
    return load_exports(
        read_files(spark, input_dir, dataset), formats.FILE_FORMATS[dataset]
    )


def census_files_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load census files with varying headers and publish one long table with location codes and English labels."""
    exports = load_dataset_files(spark, input_dir, "census")
    lines = translate_subgroups(parse_locations(exports.rows)).select(
        "export_id",
        "line_no",
        "table_no",
        "province_code",
        *PLACE_KEY,
        *SUBGROUPS,
        F.col("value").alias("people"),
    )
    output = JobFolder(spark, "census_files_load", output_dir)
    return output.publish(
        rename_columns(lines, _ENGLISH_SUBGROUPS), quarantine=exports.quarantine()
    )


def section_indicators_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the census indicator CSV files as one typed row per line. Unparseable measures become null."""
    exports = load_dataset_files(spark, input_dir, "indicators")
    JobFolder(spark, "section_indicators_load", output_dir).record(
        quarantine=exports.quarantine()
    )
    typed_rows = transform_columns(
        exports.rows, dict.fromkeys(formats.INDICATOR_MEASURES, parse_decimal_point)
    )
    section_id = F.concat(*formats.INDICATOR_CODES).alias("section_id")
    return typed_rows.select(
        "export_id", "line_no", section_id, "nombre", *formats.INDICATOR_MEASURES
    )


def electricity_use_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load household electricity use percentiles as one row per section, keeping the minimum of duplicate values."""
    exports = load_dataset_files(spark, input_dir, "electricity")
    JobFolder(spark, "electricity_use_load", output_dir).record(
        quarantine=exports.quarantine()
    )
    keyed_rows = exports.rows.withColumn(
        "section_id", extract_first_match(F.col("secciones"), r"\A([0-9]{10})")
    )
    sections = clean_decimals(keyed_rows.filter(F.isnotnull("section_id")), ["total"])
    pivoted = pivot_series(
        sections, ["section_id"], "percentil", "total", labels=list(_PERCENTILES)
    )
    return rename_columns(pivoted, _PERCENTILES)


def section_living_conditions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Full outer join the 2021 census indicators with household electricity use, returning one row per section."""
    load_tasks = [
        partial(load, spark, input_dir, output_dir)
        for load in (section_indicators_load, electricity_use_load)
    ]
    indicator_rows, electricity = run_concurrently(spark, load_tasks)
    min_aggs = (F.min(name).alias(name) for name in formats.INDICATOR_MEASURES)
    indicators = (
        indicator_rows.filter(F.isnotnull("section_id"))
        .groupBy("section_id")
        .agg(*min_aggs)
    )
    electricity_kwh = rename_columns(
        electricity, {name: f"kwh_{name}" for name in _PERCENTILES.values()}
    )
    return indicators.join(electricity_kwh, "section_id", "full")
