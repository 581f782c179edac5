"""Incremental loading of new editions into the stored census table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.reshape import get_label_mapping
from tractwise.plans.datasets.census import (
    CENSUS,
    YEAR_PARTITION_COLUMN,
    build_census_tables,
    parse_locations,
    name_changes,
    pivot_census,
)
from tractwise.plans.datasets.dataset import HEADERS
from tractwise.plans.loads.files import load_dataset_files
from tractwise.runtime import (
    run_concurrently,
    create_literal_table,
    materialize_to_parquet,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable


def edition_lines(rows: DataFrame, year: int) -> DataFrame:
    """Parse locations and return one edition's lines at municipality level and below.

    The result is materialized because it is read twice.
    """
    return materialize_to_parquet(
        parse_locations(rows)
        .filter(F.isnotnull("municipality_code"))
        .withColumn("year", F.lit(year))
    )


def add_edition(table: StoredTable, lines: DataFrame, year: int) -> DataFrame:
    """Write the :func:`edition_lines` for ``year`` using the table's existing schema, and return column name changes.

    Only that year's partition is written, overwriting it if it exists.
    """
    label_mapping = get_label_mapping(
        table.read(partitions=[]), [*HEADERS, YEAR_PARTITION_COLUMN]
    )
    tables = build_census_tables(lines)
    table.replace_partitions(
        pivot_census(tables, label_mapping),
        YEAR_PARTITION_COLUMN,
        [year],
        rebalance=False,
    )
    return name_changes(
        tables, create_literal_table(table.spark, zip(label_mapping), "name string")
    )


def census_add_edition(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Load a census edition from export files into the stored wide table, and return the table's values.

    Earlier years are not rebuilt. Rejected files and malformed lines are quarantined. Columns that are new or missing
    in this edition are reported, and new columns are dropped.
    """
    output = JobFolder(spark, "census_add_edition", output_dir)
    exports = load_dataset_files(spark, input_dir, "census")
    table, lines, _ = run_concurrently(
        spark,
        [
            partial(CENSUS.stored, spark, input_dir, output_dir),
            partial(edition_lines, exports.rows, year),
            partial(output.record, quarantine=exports.quarantine()),
        ],
    )
    output.record(reports={"name_changes": add_edition(table, lines, year)})
    return CENSUS.rows(table).drop("country_code", "province_code")
