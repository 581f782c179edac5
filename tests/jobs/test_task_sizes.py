"""Tests that high-cardinality aggregations run in tasks of bounded size, using a very low rows-per-task limit."""

from unittest.mock import patch

import pytest

from tests.landed import make_atlas_row, write_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    aggregates_in_scan_stage,
    count_rows_per_partition,
)
from tractwise.duckdb_sql import build_statement
from tractwise.jobs import JOBS
from tractwise.operators import aggregation
from tractwise.operators.aggregation import dedupe_observations
from tractwise.operators.grouping import TASK_ROWS_SETTING
from tractwise.plans.datasets.atlas import (
    CELL,
    NAMED_PLACE_YEAR,
    build_atlas_tables,
    parse_valid_lines,
)
from tractwise.plans.maintenance.atlas import get_latest_values
from tractwise.plans.quality import atlas as atlas_reports
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import SCHEMAS, read_table

SECTIONS, INDICATORS, TASK_ROWS = 400, 3, 100


@pytest.fixture
def many_cells(tmp_path, configure) -> str:
    configure(TASK_ROWS_SETTING, TASK_ROWS)
    # The values are synthetic.
    rows = [
        make_atlas_row(
            f"0801901{section:03}",
            str(section % (indicator_no + 5)),
            indicator=f"Indicator {indicator_no}",
        )
        for section in range(SECTIONS)
        for indicator_no in range(INDICATORS)
    ]
    return write_tables(
        tmp_path / "in", **dict.fromkeys(SCHEMAS, []) | {"atlas_rows": rows}
    )


def assert_bounded_task_size(df, expected_rows: int, lines_per_row: int = 1) -> None:
    partition_sizes = count_rows_per_partition(df)
    assert (
        sum(partition_sizes) == expected_rows
        and max(partition_sizes) * lines_per_row < 2 * TASK_ROWS
    )
    assert not aggregates_in_scan_stage(df)


def test_atlas_as_of_has_bounded_task_size(spark, many_cells):
    assert_bounded_task_size(
        JOBS["atlas_as_of"](spark, many_cells), SECTIONS * INDICATORS
    )


def test_deduplication_has_bounded_task_size(spark, many_cells):
    lines_df = parse_valid_lines(read_table(spark, many_cells, "atlas_rows")).select(
        *CELL, "value"
    )
    assert_bounded_task_size(
        dedupe_observations(lines_df, "value"), SECTIONS * INDICATORS
    )


def test_correlations_group_sections_with_bounded_task_size(spark, many_cells):
    sections_df = build_atlas_tables(
        read_table(spark, many_cells, "atlas_rows")
    ).entries(NAMED_PLACE_YEAR)
    assert_bounded_task_size(sections_df, SECTIONS, INDICATORS)
    assert not aggregates_in_scan_stage(
        JOBS["indicator_correlations"](spark, many_cells)
    )


def test_column_coverage_does_not_aggregate_in_scan_stage(spark, many_cells):
    with patch.object(
        atlas_reports, "materialize", wraps=atlas_reports.materialize
    ) as materialize_spy:
        coverage_df = atlas_reports.atlas_column_coverage(spark, many_cells)
    assert not aggregates_in_scan_stage(materialize_spy.call_args.args[0])
    assert_matches_sql(
        coverage_df,
        connect_duckdb(many_cells),
        build_statement("atlas_column_coverage"),
    )


def test_column_coverage_aggregates_to_one_row_per_place_and_table(spark, many_cells):
    with patch.object(
        aggregation, "reduce_groups", wraps=aggregation.reduce_groups
    ) as reduce_groups_spy:
        atlas_reports.atlas_column_coverage(spark, many_cells)
    lines_df, _, reduce_fn = reduce_groups_spy.call_args.args
    assert (lines_df.count(), reduce_fn(lines_df).count()) == (
        SECTIONS * INDICATORS,
        SECTIONS,
    )


def test_upsert_selects_latest_values_with_bounded_task_size(
    spark, many_cells, tmp_path
):
    lines_df = parse_valid_lines(read_table(spark, many_cells, "atlas_rows"))
    assert_bounded_task_size(get_latest_values(lines_df), SECTIONS * INDICATORS)
    with patch.object(
        StoredTable, "stage", autospec=True, side_effect=StoredTable.stage
    ) as stage_spy:
        JOBS["atlas_revision_upsert"](spark, many_cells, tmp_path)
    assert not aggregates_in_scan_stage(stage_spy.call_args.args[1])


@pytest.mark.parametrize(
    ("job", "task_rows"),
    [
        ("atlas_as_of", 6),
        ("indicator_correlations", 16),
        ("atlas_value_history", 6),
        ("census_reconciliation", 6),
        ("atlas_column_coverage", 16),
        ("atlas_revision_upsert", 6),
    ],
)
def test_results_do_not_change_with_hot_keys(
    spark, awkward_dir, configure, job, task_rows
):
    configure(TASK_ROWS_SETTING, task_rows)
    assert_matches_sql(
        JOBS[job](spark, awkward_dir), connect_duckdb(awkward_dir), build_statement(job)
    )
