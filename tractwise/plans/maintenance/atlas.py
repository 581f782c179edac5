"""Publishing, revision upserts and version history for the long-format atlas table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.places import province_code
from tractwise.operators.aggregation import dedupe_observations, fingerprint
from tractwise.operators.grouping import reduce_groups
from tractwise.operators.joins import join_lookup, join_null_safe
from tractwise.operators.ordering import number_rows
from tractwise.plans.datasets.atlas import CELL, hash_cell_key, parse_valid_lines
from tractwise.plans.maintenance.batches import find_pending_months
from tractwise.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    materialize_to_parquet,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import read_table

# Partition column for revised cells, e.g. 08_2021. An export covers one province and revises only a few of its years.
PROVINCE_YEAR_COLUMN = "province_year"

_PARTITION_KEYS = ("province_code", "year")
_VERSIONED_CELL_COLUMNS = (*CELL, "value", "export_id", "landed_at")
_HISTORY_COLUMNS = (*CELL, "version", "value", "valid_from", "valid_to")
_MAX_WINDOW_ROWS = 10_000


def atlas_publish_partitioned(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the minimum value of each atlas cell as Parquet and TSV, partitioned by province and year.

    Both copies are staged, read back and verified to match before either is committed. Returns the TSV copy.
    """
    lines = parse_valid_lines(read_table(spark, input_dir, "atlas_rows"))
    cells = dedupe_observations(lines.select("province_code", *CELL, "value"), "value")
    output = JobFolder(spark, "atlas_publish_partitioned", output_dir)
    parquet = output.side_table("parquet")
    text = output.side_table("text")

    parquet_version = parquet.stage(cells, "parquet", _PARTITION_KEYS)
    parquet_rows = parquet.read_version(parquet_version)
    text_version = text.stage(parquet_rows, "tsv", _PARTITION_KEYS, rebalance=False)
    text_rows = text.read_version(text_version)

    expected, actual = run_concurrently(
        spark, [partial(fingerprint, parquet_rows), partial(fingerprint, text_rows)]
    )
    if expected != actual:
        raise RuntimeError(
            f"The text copy in {text.path} does not read back as the Parquet copy does."
        )
    parquet.commit(parquet_version)
    text.commit(text_version)
    return text_rows


def _build_version_key() -> Column:
    """Build a sort key whose maximum is a cell's current version: latest ingestion and export, then minimum value."""
    # Nulls sort first, so the maximum negated value selects the minimum value, and null only if all values are null.
    return F.struct(
        "landed_at", "export_id", (-F.col("value")).alias("negated"), "value"
    )


def get_latest_values(lines: DataFrame) -> DataFrame:
    """Return each cell's latest value with its ``export_id`` and ``landed_at``. Withdrawn values are null."""
    latest = reduce_groups(
        lines,
        CELL,
        lambda df: df.groupBy(*CELL).agg(F.max(_build_version_key()).alias("newest")),
    )
    return latest.select("*", "newest.*").select(*_VERSIONED_CELL_COLUMNS)


def add_province_year(df: DataFrame) -> DataFrame:
    """Add the ``province_year`` partition column."""
    return df.withColumn(
        PROVINCE_YEAR_COLUMN,
        F.concat_ws("_", province_code(), F.col("year").cast("string")),
    )


def _apply_revisions(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert ``lines`` into ``stored``. Revisions are sparse, so unaffected cells skip sorting and aggregation."""
    # Stored cells are unique, so the join key cannot be skewed.
    revised_hashes = broadcast_if_small(
        materialize(lines.select(hash_cell_key()).distinct())
    )
    hashed = stored.select("*", hash_cell_key())
    affected, unaffected = (
        hashed.join(revised_hashes, "cell_hash", how).drop("cell_hash")
        for how in ("semi", "anti")
    )
    return unaffected.union(add_province_year(get_latest_values(affected.union(lines))))


def merge_revisions(
    table: StoredTable, atlas_rows: DataFrame, batch: str | None = None
) -> None:
    """Merge ingested lines into a cell table, rewriting only the affected province-year partitions.

    Merges are idempotent and order-independent.
    """
    lines = add_province_year(
        parse_valid_lines(atlas_rows).select(*_VERSIONED_CELL_COLUMNS)
    )
    if table.is_complete():
        table.merge(
            materialize_to_parquet(lines), PROVINCE_YEAR_COLUMN, _apply_revisions, batch
        )
    else:
        table.merge(
            lines,
            PROVINCE_YEAR_COLUMN,
            lambda _stored, incoming: add_province_year(get_latest_values(incoming)),
            batch,
        )


def atlas_revision_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each cell's latest value into the stored table, in one batch per ingestion month.

    If a run is interrupted, the last merged month remains readable and the next run resumes from there.
    """
    table = JobFolder(spark, "atlas_revision_upsert", output_dir).table
    atlas_rows = read_table(spark, input_dir, "atlas_rows")
    for batch, predicate in find_pending_months(atlas_rows, "landed_at", table).items():
        merge_revisions(table, atlas_rows.filter(predicate), batch)
    return table.read().drop(PROVINCE_YEAR_COLUMN)


def atlas_as_of(
    spark: SparkSession, input_dir: str, cutoff: str = "2024-11-01"
) -> DataFrame:
    """Return a snapshot of the atlas before ``cutoff`` (a UTC date or timestamp), with each cell's current value."""
    lines = parse_valid_lines(read_table(spark, input_dir, "atlas_rows")).select(
        *_VERSIONED_CELL_COLUMNS
    )
    is_before_cutoff = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    version_aggs = [
        F.max(F.when(is_before_cutoff, _build_version_key())).alias("old"),
        F.max(_build_version_key()).alias("new"),
    ]
    cells = reduce_groups(lines, CELL, lambda df: df.groupBy(*CELL).agg(*version_aggs))
    value_exprs = [
        "old.value AS value",
        "new.value AS current_value",
        "NOT old.value <=> new.value AS revised",
    ]
    return cells.filter(F.isnotnull("old")).selectExpr(*CELL, *value_exprs)


def _build_history_with_window(observations: DataFrame) -> DataFrame:
    window = Window.partitionBy(*CELL).orderBy("valid_from")
    is_change = (F.row_number().over(window) == 1) | ~F.col("value").eqNullSafe(
        F.lag("value").over(window)
    )
    changes = observations.withColumn("is_change", is_change).filter("is_change")
    version_cols = {
        "version": F.row_number().over(window),
        "valid_to": F.lead("valid_from").over(window),
    }
    return changes.withColumns(version_cols).select(*_HISTORY_COLUMNS)


def _build_history_with_joins(observations: DataFrame) -> DataFrame:
    """Build the history without a per-cell window, by numbering rows in slices and self-joining adjacent rows."""

    def shift_position(df: DataFrame, offset: int, *columns: str | Column) -> DataFrame:
        return df.select(
            *CELL, (F.col("position") + offset).alias("position"), *columns
        )

    sort_keys = [*CELL, "valid_from"]
    join_keys = [*CELL, "position"]
    numbered = number_rows(observations, sort_keys, "position")
    changed_rows = join_null_safe(
        numbered, shift_position(numbered, 1, "value"), [*join_keys, "value"], "anti"
    )
    changes = number_rows(changed_rows.drop("position"), sort_keys, "position")
    intervals = join_null_safe(
        changes,
        shift_position(changes, -1, F.col("valid_from").alias("valid_to")),
        join_keys,
        "left",
    )
    start_positions = broadcast_if_small(
        changes.groupBy(*CELL).agg(F.min("position").alias("start"))
    )
    version = (F.col("position") - F.col("start") + 1).cast("int")
    return (
        join_null_safe(intervals, start_positions, CELL)
        .withColumn("version", version)
        .select(*_HISTORY_COLUMNS)
    )


def _find_skewed_cells(lines: DataFrame, threshold: int) -> DataFrame | None:
    """Return the hashes of cells that may exceed ``threshold`` distinct ingestion times, or None if there are none."""
    # The table's distinct timestamp count is an upper bound for every cell, and only needs a single-column scan.
    if lines.select("landed_at").distinct().count() <= threshold:
        return None
    skewed_hashes = materialize(
        lines.groupBy(hash_cell_key())
        .count()
        .filter(F.col("count") > threshold)
        .drop("count")
    )
    return None if skewed_hashes.isEmpty() else skewed_hashes


def build_value_history(
    lines: DataFrame, max_window_rows: int = _MAX_WINDOW_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history: one row per cell value change, with ``version``, ``valid_from`` and ``valid_to``.

    A per-cell window runs in a single task, so cells that may have more than ``max_window_rows`` observations
    use self-joins instead.
    """
    values = lines.select(*CELL, F.col("landed_at").alias("valid_from"), "value")
    observations = dedupe_observations(values, "value", within=CELL)
    skewed_hashes = _find_skewed_cells(lines, max_window_rows)
    if skewed_hashes is None:
        return _build_history_with_window(observations)
    hashed = observations.select("*", hash_cell_key())
    skewed, non_skewed = (
        join_lookup(hashed, skewed_hashes, ["cell_hash"], how)
        for how in ("semi", "anti")
    )
    return _build_history_with_window(non_skewed).union(
        _build_history_with_joins(skewed)
    )


def atlas_value_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every published version of each atlas value with its validity period, so past reports are reproducible."""
    history = build_value_history(
        parse_valid_lines(read_table(spark, input_dir, "atlas_rows"))
    )
    return JobFolder(spark, "atlas_value_history", output_dir).publish(history)
