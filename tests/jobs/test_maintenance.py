import pytest
from pyspark.sql import functions as F

from tests.landed import (
    make_atlas_row,
    make_timestamp,
    make_fetch_row,
    record,
    make_records_response,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows, connect_duckdb
from tractwise.duckdb_sql import build_statement
from tractwise.plans.datasets.atlas import parse_valid_lines
from tractwise.plans.loads.records import flatten_page_records
from tractwise.plans.maintenance.atlas import (
    PROVINCE_YEAR_COLUMN,
    atlas_publish_partitioned,
    atlas_revision_upsert,
    merge_revisions,
    build_value_history,
)
from tractwise.plans.maintenance.census import census_add_edition
from tractwise.plans.maintenance.register import register_page_merge
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import read_table


def test_publish_is_idempotent_for_parquet_and_csv(spark, awkward_dir, tmp_path):
    first_run_rows = atlas_publish_partitioned(spark, awkward_dir, tmp_path).collect()
    atlas_publish_partitioned(spark, awkward_dir, tmp_path)
    for name, suffix in (("parquet", ".parquet"), ("text", ".csv")):
        published_df = (
            JobFolder(spark, "atlas_publish_partitioned", tmp_path)
            .side_table(name)
            .read()
        )
        assert_rows(published_df, first_run_rows)
        assert any(
            "/province_code=08/year=2021/" in file and file.endswith(suffix)
            for file in published_df.inputFiles()
        )


def test_merge_revisions_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    atlas_df = read_table(spark, awkward_dir, "atlas_rows")
    table = StoredTable(spark, tmp_path)
    for months in ([12], [9, 11], [10, 12]):
        merge_revisions(table, atlas_df.filter(F.month("landed_at").isin(months)))
    assert_matches_sql(
        table.read().drop(PROVINCE_YEAR_COLUMN),
        connect_duckdb(awkward_dir),
        build_statement("atlas_revision_upsert"),
    )


def test_interrupted_upsert_keeps_last_commit_and_resumes(
    spark, tmp_path, stop_at_commit
):
    rows = [
        make_atlas_row("08019", "1"),
        make_atlas_row("28079", "2", 2015),
        make_atlas_row("08019", "..", export_id=2, landed_at=make_timestamp(10)),
    ]
    input_dir = write_tables(tmp_path / "in", atlas_rows=rows)
    table = JobFolder(spark, "atlas_revision_upsert", tmp_path).table
    with stop_at_commit(table, 2):
        atlas_revision_upsert(spark, input_dir, tmp_path)
    assert_rows(
        table.read().select("municipality_code", "value"),
        [("08019", 1.0), ("28079", 2.0)],
    )
    first_batch_files = table.read(["28_2015"]).inputFiles()

    resumed_df = atlas_revision_upsert(spark, input_dir, tmp_path)
    assert_rows(
        resumed_df.select("municipality_code", "value"),
        [("08019", None), ("28079", 2.0)],
    )

    write_tables(
        tmp_path / "in",
        atlas_rows=[
            *rows,
            make_atlas_row("08019", "3", export_id=3, landed_at=make_timestamp(10, 20)),
        ],
    )
    updated_df = atlas_revision_upsert(spark, input_dir, tmp_path)
    assert_rows(
        updated_df.select("municipality_code", "value"),
        [("08019", 3.0), ("28079", 2.0)],
    )
    assert (
        first_batch_files and table.read(["28_2015"]).inputFiles() == first_batch_files
    )


def test_revision_rewrites_only_affected_partition(spark, tmp_path):
    rows = [
        make_atlas_row(municipality, "1", year)
        for municipality in ("08019", "28079")
        for year in (2020, 2021)
    ]
    files_before = set(
        atlas_revision_upsert(
            spark, write_tables(tmp_path / "in", atlas_rows=rows), tmp_path
        ).inputFiles()
    )
    rows.append(
        make_atlas_row("08019", "2", 2021, export_id=2, landed_at=make_timestamp(10))
    )
    files_after = set(
        atlas_revision_upsert(
            spark, write_tables(tmp_path / "in", atlas_rows=rows), tmp_path
        ).inputFiles()
    )
    assert {file.split("/")[-2] for file in files_before ^ files_after} == {
        "province_year=08_2021"
    } and len(files_before & files_after) == 3


@pytest.mark.parametrize("max_window_rows", [0, 3])
def test_value_history_does_not_change_with_hot_keys(
    spark, awkward_dir, many_partitions, max_window_rows
):
    history_df = build_value_history(
        parse_valid_lines(read_table(spark, awkward_dir, "atlas_rows")), max_window_rows
    )
    assert_matches_sql(
        history_df, connect_duckdb(awkward_dir), build_statement("atlas_value_history")
    )


def test_adding_an_edition_twice_rewrites_only_its_partition(
    spark, awkward_dir, tmp_path
):
    first_run_rows = census_add_edition(spark, awkward_dir, tmp_path).collect()
    census_table = JobFolder(spark, "population_census", tmp_path).table
    files_2021 = census_table.read([2021]).inputFiles()
    files_2024 = census_table.read([2024]).inputFiles()
    assert_rows(census_add_edition(spark, awkward_dir, tmp_path), first_run_rows)
    assert census_table.read([2021]).inputFiles() == files_2021
    assert census_table.read([2024]).inputFiles() != files_2024

    output = JobFolder(spark, "census_add_edition", tmp_path)
    changes = dict(
        output.report("name_changes").read().select("name", "change").collect()
    )
    assert changes["Population ~ Sex:Females ~ Age:95-99"] == "extra"
    assert changes["Population ~ Nationality:Foreign"] == "missing"
    assert output.quarantine("refused_files").read().count() == 6


def test_refetched_page_replaces_its_records(spark, tmp_path, stop_at_commit):
    fetches = [
        make_fetch_row(1, make_records_response(record("1"), record("2"))),
        make_fetch_row(
            3, make_records_response(record("5")), fetched_at=make_timestamp(10)
        ),
        make_fetch_row(
            2, make_records_response(record("9")), fetched_at=make_timestamp(11)
        ),
        make_fetch_row(4, "{", fetched_at=make_timestamp(11)),
    ]
    input_dir = write_tables(tmp_path / "in", resource_docs=fetches)
    output = JobFolder(spark, "register_page_merge", tmp_path)
    with stop_at_commit(output.table, 2):
        register_page_merge(spark, input_dir, tmp_path)
    assert_rows(
        flatten_page_records(output.table.read()).select("Valor"), [["1"], ["2"]]
    )

    assert_rows(
        register_page_merge(spark, input_dir, tmp_path), [("08019", "r1", 0, 3, 1, 5)]
    )
    assert_rows(flatten_page_records(output.table.read()).select("Valor"), [["5"]])
    assert_rows(output.quarantine("invalid_fetches").read().select("doc_id"), [[4]])


def test_page_fetched_twice_in_first_batch_is_deduplicated(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        resource_docs=[
            make_fetch_row(2, make_records_response(record("5"))),
            make_fetch_row(1, make_records_response(record("9"))),
        ],
    )
    assert_rows(register_page_merge(spark, input_dir), [("08019", "r1", 0, 2, 1, 5)])
