"""Tests for job reports, quarantine tables and strict-mode validation."""

import pytest

from tests.awkward_tables import SITE
from tests.landed import make_census_row, write_tables
from tests.support import assert_rows
from tractwise.jobs import JOBS
from tractwise.plans.datasets.census import InconsistentCensusError
from tractwise.sources.outputs import JobFolder


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_job(name: str) -> JobFolder:
        JOBS[name](spark, awkward_dir, tmp_path)
        return JobFolder(spark, name, tmp_path)

    return run_job


def test_atlas_manifest_reports(run):
    output = run("atlas_export_manifest")
    assert_rows(
        output.report("missing_pages").read().select("group_pos", "group_url"),
        [(1, f"{SITE}?capsel=404")],
    )
    links_without_id_df = (
        output.report("links_without_id").read().select("href").distinct()
    )
    assert_rows(links_without_id_df, [["helpExport.htm"], ["Export?tpx=11&L=0"]])


def test_census_manifest_reports(run):
    output = run("census_export_manifest")
    root_urls = [
        [f"https://stats.example/{name}.htm?padre=10358"] for name in ("old", "bare")
    ]
    assert_rows(output.report("missing_markers").read().select("root_url"), root_urls)
    assert_rows(output.report("missing_pages").read().select("year"), [[2022]])
    assert_rows(
        output.report("links_without_id").read().select("year", "table_pos"),
        [(2021, 2), (2024, 2)],
    )


def test_missing_portal_datasets_are_reported(run):
    expected = [
        (portal, kind)
        for portal in ("28079", "46250")
        for kind in ("register", "geography")
    ]
    assert_rows(
        run("portal_download_manifest").report("missing_datasets").read(), expected
    )


@pytest.mark.parametrize(
    ("job", "doc_ids"),
    [
        ("catalog_resources", [2, 6, 8]),
        ("datastore_records", [3, 9, 10, 14]),
        ("stream_register_totals", [3, 9, 10, 14]),
    ],
)
def test_invalid_fetches_are_quarantined(run, job, doc_ids):
    assert_rows(
        run(job).quarantine("invalid_fetches").read().select("doc_id"),
        [[doc_id] for doc_id in doc_ids],
    )


def test_geography_quarantine(run):
    output = run("section_geography")
    assert_rows(output.quarantine("invalid_fetches").read().select("doc_id"), [[14]])
    assert_rows(
        output.quarantine("misshapen_records").read().select("doc_id", "record_pos"),
        [(13, 4)],
    )


@pytest.mark.parametrize(
    ("check", "flaw"),
    [
        ("census_duplicate_cells", make_census_row("08019", "6")),
        ("census_column_drift", make_census_row("08019", "2", sexo="Mujer")),
    ],
)
def test_strict_census_loads_fail_on_inconsistent_data(spark, tmp_path, check, flaw):
    valid_rows = [
        make_census_row("08019", "5"),
        make_census_row("08019", "5", 1),
        make_census_row("08019", "1", 1, sexo="Hombre"),
    ]
    JOBS[check](
        spark, write_tables(tmp_path / "sound", census_rows=valid_rows * 2), strict=True
    )
    invalid_dir = write_tables(tmp_path / "flawed", census_rows=[*valid_rows, flaw])
    for job in (check, "population_census"):
        with pytest.raises(InconsistentCensusError):
            JOBS[job](spark, invalid_dir, strict=True)
    JOBS["population_census"](spark, invalid_dir, tmp_path / "stored")
    with pytest.raises(InconsistentCensusError):
        JOBS["population_census"](spark, invalid_dir, tmp_path / "stored", strict=True)
