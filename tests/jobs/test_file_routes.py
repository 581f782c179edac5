"""Tests for datasets built from folders of synthetic TSV exports: misplaced, malformed or resolved via menu pages."""

import pytest

from tests.landed import make_page, write_export, write_tables
from tests.support import assert_rows
from tractwise.jobs import JOBS
from tractwise.plans.datasets.from_menus import atlas_from_menus, census_from_menus
from tractwise.sources.exports import UnfitExportError
from tractwise.sources.outputs import JobFolder

SITE = "https://stats.example/index.htm"
ATLAS_HEADER = "Municipalities;Indicators;Periodo;Total"
CENSUS_HEADER = "Secciones;Total;Sexo"
SECTION = "0801901001"


@pytest.mark.parametrize(
    ("job", "file", "header", "problem"),
    [
        ("income_atlas", "atlas_rows/1.tsv", ATLAS_HEADER, "unknown_table_no"),
        (
            "population_census",
            "census_rows/2021/table_no=1/1.tsv",
            CENSUS_HEADER,
            "unknown_edition",
        ),
        (
            "population_census",
            "census_rows/edition=0/1.tsv",
            CENSUS_HEADER,
            "unknown_table_no",
        ),
    ],
)
def test_path_without_table_number_or_edition_raises(
    spark, tmp_path, job, file, header, problem
):
    write_export(tmp_path / file, header)
    with pytest.raises(UnfitExportError, match=f"1.tsv: {problem}"):
        JOBS[job](spark, str(tmp_path))


def test_truncated_line_is_quarantined(spark, tmp_path):
    export_dir = tmp_path / "census_rows"
    write_export(
        export_dir / "year=2021/table_no=1/1.tsv",
        CENSUS_HEADER,
        f"{SECTION};900;Ambos sexos",
        f"{SECTION};12",
    )
    write_export(
        export_dir / "year=2022/table_no=1/2.tsv",
        CENSUS_HEADER,
        f"{SECTION};800;Ambos sexos",
    )
    sections_df = JOBS["population_census"](
        spark, str(tmp_path), tmp_path / "out"
    ).filter("level = 'Sections'")
    assert_rows(
        sections_df.select("year", "name", "value"),
        [(2021, "Population", 900), (2022, "Population", 800)],
    )
    malformed_df = (
        JobFolder(spark, "population_census", tmp_path / "out")
        .quarantine("broken_lines")
        .read()
    )
    assert_rows(malformed_df, [(1, 3, f"{SECTION}\t12", "wrong_field_count")])


@pytest.mark.parametrize(
    ("job", "file", "header", "line"),
    [
        (
            "income_atlas",
            "atlas_rows/table_no=1/1.tsv",
            ATLAS_HEADER,
            "08019 Town;Net;2021;5",
        ),
        (
            "rental_price_index",
            "rent_rows/1.tsv",
            "Distritos;Tipo de dato;Periodo;Total",
            "0801901 D;Índice;2021;5",
        ),
    ],
)
def test_footnote_with_extra_field_is_quarantined(
    spark, tmp_path, job, file, header, line
):
    write_export(tmp_path / file, header, line, "Notes;;;;")
    assert {
        row[-1] for row in JOBS[job](spark, str(tmp_path), tmp_path / "out").collect()
    } == {5}
    malformed_df = (
        JobFolder(spark, job, tmp_path / "out").quarantine("broken_lines").read()
    )
    assert_rows(malformed_df.select("line_no", "reason"), [(3, "wrong_field_count")])


def test_atlas_from_menus_orders_and_joins_unpartitioned_exports(spark, tmp_path):
    export_dir = tmp_path / "atlas_rows"
    write_export(
        export_dir / "20.tsv",
        ATLAS_HEADER,
        "08019 Town;Gross;2021;30",
        "08020 Lost;Gross;2021;9",
        "08019 To",
    )
    write_export(
        export_dir / "10.tsv",
        ATLAS_HEADER,
        "08019 Town;Gross;2021;20",
        "08019 Town;Age;2021;44",
        ";Age;2021;1",
    )
    write_export(export_dir / "30.tsv", ATLAS_HEADER, "08019 Town;Gross;2021;1")
    write_export(export_dir / "40.tsv", "<html>Service busy")
    menu_pages = [
        make_page(1, f"{SITE}?padre=7132", "?capsel=1", "?capsel=2"),
        make_page(
            2,
            f"{SITE}?capsel=1",
            *(f"Export?t={table_id}&L" for table_id in (20, 40, 10, 20)),
        ),
        make_page(3, f"{SITE}?capsel=2", "Export?t=10&L"),
    ]
    result_df = atlas_from_menus(
        spark, write_tables(tmp_path, index_pages=menu_pages), tmp_path / "out"
    )
    expected = [
        (0, "Gross", 30.0, 20),
        (0, "Age", 44.0, 10),
        (1, "Gross", 20.0, 10),
        (1, "Age", 44.0, 10),
    ]
    assert_rows(result_df.select("group_pos", "name", "value", "export_id"), expected)

    output = JobFolder(spark, "atlas_from_menus", tmp_path / "out")
    quarantined_ids = {
        "unlisted_exports": 30,
        "refused_files": 40,
        "broken_lines": 20,
        "unusable_lines": 10,
    }
    for name, export_id in quarantined_ids.items():
        assert_rows(output.quarantine(name).read().select("export_id"), [[export_id]])
    assert_rows(
        output.report("exports_without_rows").read().select("table_id"), [["40"]]
    )


def test_census_from_menus_assigns_years_to_unpartitioned_exports(spark, tmp_path):
    export_dir = tmp_path / "census_rows"
    write_export(
        export_dir / "9.tsv",
        CENSUS_HEADER,
        f"{SECTION};900;Ambos sexos",
        "0801901002;5;Ambos sexos",
    )
    write_export(export_dir / "8.tsv", "Secciones;Total", f"{SECTION};100")
    write_export(
        export_dir / "7.tsv",
        CENSUS_HEADER,
        f"{SECTION};800;Ambos sexos",
        f"{SECTION};400;Mujer",
    )
    write_export(export_dir / "6.tsv", CENSUS_HEADER, "0801901002;50;Ambos sexos")
    write_export(export_dir / "5.tsv", CENSUS_HEADER, f"{SECTION};1;Ambos sexos")
    menu_pages = [
        make_page(1, f"{SITE}?padre=10358", "?capsel=0"),
        make_page(2, f"{SITE}?capsel=0", "?capsel=0", "?capsel=1", "?capsel=2"),
        make_page(3, f"{SITE}?capsel=1", "Export?tpx=9&L", "Export?tpx=8&L"),
        make_page(
            4, f"{SITE}?capsel=2", "Export?tpx=7&L", "Export?tpx=6&L", "Export?tpx=4&L"
        ),
    ]
    result_df = census_from_menus(
        spark, write_tables(tmp_path, index_pages=menu_pages), tmp_path / "out"
    )
    expected = [
        (2021, "001", 900),
        (2021, None, 900),
        (2022, "001", 800),
        (2022, "002", 50),
        (2022, None, 850),
    ]
    assert_rows(result_df.select("year", "section_code", "value"), expected)
    output = JobFolder(spark, "census_from_menus", tmp_path / "out")
    assert_rows(output.quarantine("unlisted_exports").read(), [(5, "not_in_menus")])
    assert_rows(
        output.report("exports_without_rows").read().select("year", "table_id"),
        [(2022, "4")],
    )
