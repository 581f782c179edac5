"""Build the atlas and census from menu manifests, so downloads do not need to be sorted into numbered folders.

An export does not identify its table or year. Both come from its position in the statistics office's menus, which the
manifests record by export id. Tab-separated exports can therefore be stored in one flat folder, named by that id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.places import PLACE_YEAR_KEY
from tractwise.operators.joins import join_lookup
from tractwise.operators.reshape import column_names
from tractwise.operators.stacking import union_all_columns
from tractwise.operators.table_sets import TableSet
from tractwise.plans.datasets import atlas, census
from tractwise.plans.datasets.dataset import (
    RESERVED_KEY_NAMES,
    unpivot_by_level,
    rename_keys_to_headers,
)
from tractwise.plans.discovery.menus import (
    atlas_export_manifest,
    census_export_manifest,
)
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources.exports import load_exports
from tractwise.sources.formats import CENSUS_FORMAT
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import has_files, load_table, read_files

_MENU_GROUP_KEYS = ("root_url", "group_pos")


def _join_manifest_to_exports(manifest: DataFrame, exports: DataFrame) -> DataFrame:
    """Full outer join the manifest to the non-empty ``exports`` on export id."""
    valid_manifest = manifest.filter(F.isnotnull("table_id"))
    return materialize(
        valid_manifest.join(
            exports, F.col("table_id") == F.col("export_id").cast("string"), "full"
        )
    )


def _get_matched_exports(manifest_exports: DataFrame) -> DataFrame:
    return manifest_exports.dropna(subset=["table_id", "export_id"])


def _get_unmatched_exports(manifest_exports: DataFrame) -> DataFrame:
    return manifest_exports.filter(F.isnull("table_id")).select(
        "export_id", F.lit("not_in_menus").alias("reason")
    )


def _get_missing_exports(manifest_exports: DataFrame, manifest: DataFrame) -> DataFrame:
    return manifest_exports.filter(F.isnull("export_id")).select(manifest.columns)


def atlas_from_menus(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the income atlas by grouping exports by menu page and joining each group in link order.

    Groups are unioned and written as one wide table, which is returned unpivoted with each value's source export.
    Unlisted exports, invalid files and rejected lines are quarantined; listed exports with no rows are reported.
    """
    manifest, (rows, quarantine) = run_concurrently(
        spark,
        [
            lambda: atlas_export_manifest(spark, input_dir, output_dir),
            lambda: load_table(spark, input_dir, "atlas_rows", by_menus=True),
        ],
    )
    lines = atlas.parse_valid_lines(rows).drop("table_no")
    manifest_exports = _join_manifest_to_exports(
        manifest, lines.select("export_id").distinct()
    )
    grouped_exports = _get_matched_exports(manifest_exports).groupBy(
        F.struct(*_MENU_GROUP_KEYS).alias("group"), "export_id"
    )
    lines_with_group = join_lookup(
        lines, grouped_exports.agg(F.min("table_pos").alias("table_no")), ["export_id"]
    )
    tables = TableSet(
        lines_with_group, "group", ["export_id", *atlas.DIMENSIONS], atlas.name_lines
    )

    def build_wide_table() -> DataFrame:
        columns = column_names(
            tables.names(), [*RESERVED_KEY_NAMES, "group", *_MENU_GROUP_KEYS]
        )
        return rename_keys_to_headers(
            tables.inner_join(atlas.NAMED_PLACE_YEAR, columns)
            .select("group.*", "*")
            .drop("group")
        )

    column_sources = (
        tables.layout.filter("owns").select("group.*", "name", "export_id").distinct()
    )
    published = JobFolder(spark, "atlas_from_menus", output_dir).publish(
        build_wide_table,
        quarantine=dict(
            quarantine,
            unusable_lines=atlas.unusable_lines(rows),
            unlisted_exports=_get_unmatched_exports(manifest_exports),
        ),
        reports={
            "exports_without_rows": _get_missing_exports(manifest_exports, manifest),
            "column_sources": column_sources,
        },
    )
    unpivoted = join_lookup(
        unpivot_by_level(published, "double", _MENU_GROUP_KEYS),
        column_sources,
        [*_MENU_GROUP_KEYS, "name"],
    )
    return unpivoted.select(
        *_MENU_GROUP_KEYS,
        "level",
        *atlas.NAMED_PLACE_YEAR,
        "name",
        "value",
        "export_id",
    )


def _load_combined_census_rows(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the union of pre-split census rows and rows parsed from raw files, with their merged quarantine tables."""
    rows, row_quarantine = load_table(spark, input_dir, "census_rows", by_menus=True)
    if not has_files(spark, input_dir, "census"):
        return rows, row_quarantine
    files = load_exports(
        read_files(spark, input_dir, "census"), CENSUS_FORMAT.unnumbered()
    )
    quarantine = files.quarantine()
    quarantine |= {
        name: union_all_columns([quarantine[name], df])
        for name, df in row_quarantine.items()
    }
    return union_all_columns([rows, materialize(files.rows)]), quarantine


def _assign_census_table_numbers(matched_exports: DataFrame) -> DataFrame:
    """Assign each export a ``table_no`` per ``year`` in menu order. Exports with the same ``layout`` share a number."""
    exports = matched_exports.groupBy("year", "layout", "export_id").agg(
        F.min("table_pos").alias("table_pos")
    )
    tables = exports.groupBy("year", "layout").agg(
        F.struct(F.min("table_pos"), F.min("export_id")).alias("first")
    )
    numbered = tables.withColumn(
        "table_no", F.row_number().over(Window.partitionBy("year").orderBy("first"))
    )
    return join_lookup(exports, materialize(numbered), ["year", "layout"]).select(
        "export_id", "year", "table_no"
    )


def census_from_menus(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the census for all years, deriving each export's year and table order from its menu position.

    The wide table is written and returned unpivoted. Unlisted exports, invalid files and malformed lines are
    quarantined; listed exports with no rows are reported.
    """
    manifest, (rows, quarantine) = run_concurrently(
        spark,
        [
            lambda: census_export_manifest(spark, input_dir, output_dir),
            lambda: _load_combined_census_rows(spark, input_dir),
        ],
    )
    lines = census.parse_locations(rows.drop("table_no")).filter(
        F.isnotnull("municipality_code")
    )
    layout = F.array(*(F.count(name) > 0 for name in census.SUBGROUPS))
    manifest_exports = _join_manifest_to_exports(
        manifest, lines.groupBy("export_id").agg(layout.alias("layout"))
    )
    table_numbers = materialize(
        _assign_census_table_numbers(_get_matched_exports(manifest_exports))
    )
    tables = census.build_census_tables(
        join_lookup(lines, table_numbers, ["export_id"])
    )

    published = JobFolder(spark, "census_from_menus", output_dir).publish(
        lambda: census.pivot_census(tables, census.get_first_year_columns(tables)),
        partition_by=[census.YEAR_PARTITION_COLUMN],
        rebalance=False,
        quarantine={
            **quarantine,
            "unlisted_exports": _get_unmatched_exports(manifest_exports),
        },
        reports={
            "exports_without_rows": _get_missing_exports(manifest_exports, manifest)
        },
    )
    return unpivot_by_level(
        published.drop(census.YEAR_PARTITION_COLUMN), "bigint"
    ).select("level", *PLACE_YEAR_KEY, "name", "value")
