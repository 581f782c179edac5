"""Tests for lookups over the broadcast limit (simulated on small tables) and more names than the column limit."""

import pytest

from tests.landed import (
    GEOGRAPHY_TITLE,
    make_atlas_row,
    catalog,
    make_census_row,
    make_dataset,
    make_fetch_row,
    make_geography_record,
    make_resource,
    write_tables,
)
from tests.support import assert_matches_sql, connect_duckdb
from tractwise.duckdb_sql import build_statement
from tractwise.jobs import JOBS
from tractwise.operators.joins import HOT_KEY_SETTING
from tractwise.operators.reshape import MAX_COLUMNS
from tractwise.runtime import BROADCAST_LIMIT_SETTING
from tractwise.sources.tables import SCHEMAS


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "job",
    [
        "section_income_ranks",
        "foreign_segregation",
        "atlas_join_losses",
        "place_directory",
        "section_geography",
        "income_atlas",
        "register_labels_in_use",
    ],
)
def test_results_do_not_change_without_broadcasts(spark, awkward_dir, configure, job):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure(HOT_KEY_SETTING, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        JOBS[job](spark, awkward_dir), connect_duckdb(awkward_dir), build_statement(job)
    )


@pytest.mark.parametrize(
    "job",
    [
        "atlas_column_coverage",
        "atlas_join_losses",
        "atlas_neighborhoods",
        "census_column_drift",
    ],
)
def test_column_limit_ignores_names_that_are_not_pivoted(spark, tmp_path, job):
    extra_names = [f"Stray {i}" for i in range(MAX_COLUMNS + 1)]
    section_rows = [
        make_atlas_row("0801901001", "5"),
        make_atlas_row("0801901001", "..", table_no=2),
        make_atlas_row("0801901002", "6"),
    ]
    write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))
    input_dir = write_tables(
        tmp_path,
        atlas_rows=[*section_rows, make_atlas_row("08019", "4")]
        + [make_atlas_row("08019", "1", table_no=2, indicator=n) for n in extra_names],
        census_rows=[make_census_row("08019", "5"), make_census_row("08019", "5", 1)]
        + [make_census_row("08019", "1", sexo=n) for n in extra_names],
        catalog_docs=[
            catalog(
                1,
                "08019",
                make_dataset(
                    "d", GEOGRAPHY_TITLE, make_resource("g1", "SeccionsCensals", "JSON")
                ),
            )
        ],
        resource_docs=[
            make_fetch_row(1, [make_geography_record("01", "001", "0 0")], "g1")
        ],
    )
    assert (
        assert_matches_sql(
            JOBS[job](spark, input_dir), connect_duckdb(input_dir), build_statement(job)
        )
        > 0
    )
