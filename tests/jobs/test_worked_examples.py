"""Test the analysis and validation jobs on small synthetic inputs against hand-calculated results."""

from datetime import datetime

import pytest

from tests.landed import (
    GEOGRAPHY_TITLE,
    REGISTER_TITLE,
    make_atlas_row,
    catalog,
    make_census_row,
    make_dataset,
    make_export_file,
    make_fetch_row,
    make_house_price_row,
    label,
    make_geography_record,
    make_page,
    make_price_row,
    record,
    make_records_response,
    make_rent_row,
    make_resource,
    write_tables,
)
from tests.support import assert_rows
from tractwise.jobs import JOBS
from tractwise.plans.models.income import FALLBACK_INCOME
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import SCHEMAS

A, B, C, D, E = (f"080190100{number}" for number in range(1, 6))
PROVINCES = [
    {
        "province_code": "08",
        "province_name": "P",
        "community_code": "09",
        "community_name": "C",
    }
]
PORTAL_CATALOG = catalog(
    1,
    "08019",
    make_dataset("d1", REGISTER_TITLE, make_resource("r1")),
    make_dataset("d2", GEOGRAPHY_TITLE, make_resource("g1", "SeccionsCensals", "JSON")),
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables. Other tables default to empty, except for one province and one portal catalog."""
    default_tables = {
        **dict.fromkeys(SCHEMAS, []),
        "provinces": PROVINCES,
        "catalog_docs": [PORTAL_CATALOG],
    }
    return lambda job, *options, **tables: JOBS[job](
        spark, write_tables(tmp_path / "in", **default_tables | tables), *options
    )


def test_real_income(run):
    incomes = [
        make_atlas_row("08019", total, year)
        for year, total in ((2019, "900"), (2021, "1.100"), (2022, "1.500"))
    ]
    prices = [
        make_price_row("2021M01", "100"),
        make_price_row("2021M02", "120"),
        make_price_row("2021M03", "0"),
        make_price_row("2022M06", "125"),
    ]
    result_df = run("real_income", atlas_rows=incomes, cpi_rows=prices).select(
        "year", "real_income", "real_ratio"
    )
    assert_rows(
        result_df, [(2019, None, None), (2021, 1000.0, None), (2022, 1200.0, 1.2)]
    )


def test_real_house_prices(run):
    indices = [
        make_house_price_row("09 C", "150", f"2021Q{quarter}")
        for quarter in ("I", "II", "III")
    ]
    prices = [make_price_row("2021M03", "100"), make_price_row("2021M04", "125")]
    result_df = run("real_house_prices", house_price_rows=indices, cpi_rows=prices)
    assert_rows(
        result_df,
        [
            ("08", 2021, 1, 150.0, 100.0, 150.0, 1.0),
            ("08", 2021, 2, 150.0, 125.0, 120.0, 0.8),
        ],
    )


def test_rent_income_gap(run):
    rents = [
        make_rent_row("0801901", "100", 2015),
        make_rent_row("0801901", "140"),
        make_rent_row("0801901", "160"),
        make_rent_row("0801902", "100"),
    ]
    incomes = [
        make_atlas_row("0801901", "1.000", 2015),
        make_atlas_row("0801901", "1.200", 2022),
        make_atlas_row(A, "5", 2022),
    ]
    result_df = run(
        "rent_income_gap",
        rent_rows=rents,
        atlas_rows=[*incomes, make_atlas_row("0801902", "9", 2022)],
    )
    assert_rows(
        result_df,
        [("08019", "01", 2015, 1.0, 1.0, 1.0), ("08019", "01", 2022, 1.5, 1.2, 1.25)],
    )


def test_catalog_changes(run):
    old_catalog = catalog(
        1,
        "08019",
        make_dataset(
            "d",
            None,
            make_resource("moved"),
            make_resource("gone"),
            make_resource("edited", fmt=None),
        ),
    )
    new_catalog = catalog(
        3,
        "08019",
        make_dataset(
            "d",
            None,
            make_resource("new"),
            make_resource("edited", fmt=""),
            make_resource("moved"),
        ),
    )
    result_df = run(
        "catalog_changes",
        catalog_docs=[old_catalog, catalog(2, "08019", body="{"), new_catalog],
    )
    changes = [
        ("new", "added", None, None, "data", "CSV"),
        ("gone", "removed", "data", "CSV", None, None),
        ("edited", "changed", "data", None, "data", ""),
    ]
    assert_rows(result_df, [("08019", 3, 1, *change) for change in changes])


def test_resource_backlog(run):
    fetches = [
        make_fetch_row(1, make_records_response()),
        make_fetch_row(2, None),
        make_fetch_row(3, "{", page_no=4),
        make_fetch_row(4, None, page_no=2),
    ]
    expected = [
        ("08019", "register", "r1", 4, 3, 3, 2, 2, "retry"),
        ("08019", "geography", "g1", 0, 0, 0, 0, None, "missing"),
    ]
    assert_rows(run("resource_backlog", resource_docs=fetches), expected)


def test_export_backlog(run):
    pages = [
        make_page(1, "u", "Export?t=9&L"),
        make_page(2, "u", "Export?t=1&L", "Export?t=01&L", "Export?tpx=1&L", "Export"),
    ]
    files = [make_export_file(7, "census", None)]
    result_df = run(
        "export_backlog",
        index_pages=pages,
        atlas_rows=[make_atlas_row(A, "1")],
        export_files=files,
    )
    assert_rows(
        result_df,
        [
            ("atlas", 1, 2, "landed"),
            ("census", 1, 1, "missing"),
            ("census", 7, 0, "unlisted"),
        ],
    )


def test_register_median_age(run):
    counts_by_age = {"a": "5", "40": "3", "65": "2", "999": "50"}
    response = make_records_response(
        *(record(count, EDAT_1=age) for age, count in counts_by_age.items())
    )
    dictionary = [label("EDAT_1", "a", "10 years")]
    result_df = run(
        "register_median_age",
        resource_docs=[make_fetch_row(1, response)],
        register_dictionary=dictionary,
    )
    assert_rows(
        result_df,
        [("08019", "01", "01", datetime(2022, 12, 31, 23), 10, 10, 30.0, 0.2)],
    )


def test_register_census_gap(run):
    response = make_records_response(
        record("70"),
        record("40"),
        record("5", "2"),
        record("9", Data_Referencia="2023-07-01T00:00:00"),
    )
    counts = [
        make_census_row(A, "60", 2),
        make_census_row(B, "40", 2),
        make_census_row("0801901", "7", 2),
        make_census_row(A, "1", 1),
    ]
    result_df = run(
        "register_census_gap",
        resource_docs=[make_fetch_row(1, response)],
        census_rows=counts,
    )
    assert_rows(
        result_df,
        [
            ("08019", "01", 2023, 110, 100, 10, 1.1),
            ("08019", "02", 2023, 5, None, None, None),
        ],
    )


def test_census_reconciliation(run):
    counts = [
        make_census_row("08019", "10"),
        make_census_row(A, "6"),
        make_census_row(A, "7"),
        make_census_row(B, "4"),
        make_census_row("0801901", "99"),
    ]
    counts += [
        make_census_row("08019", "10", 1),
        make_census_row(A, "6", 1),
        make_census_row(B, "..", 1),
        make_census_row(A, "3", 2),
    ]
    result_df = run("census_reconciliation", census_rows=counts)
    expected = [
        (2021, 2, 10, 0, "equal"),
        (2022, 1, 6, 4, "differs"),
        (2023, 1, 3, None, "unpublished"),
    ]
    assert_rows(
        result_df.select("year", "sections", "section_sum", "difference", "status"),
        expected,
    )


def test_census_age_structure(run):
    age_bands = {
        "De 10 a 14 años": "10",
        "De 15 a 19 años": "30",
        "De 60 a 64 años": "20",
        "De 65 a 69 años": "14",
    }
    counts = [
        make_census_row(A, total, edad=band)
        for band, total in {**age_bands, "100 y más años": "1", "Total": "75"}.items()
    ]
    result_df = run(
        "census_age_structure",
        census_rows=[
            *counts,
            make_census_row(A, "4", sexo="Mujer", edad="De 65 a 69 años"),
        ],
    )
    assert_rows(
        result_df,
        [
            (A, 2021, "Total", 10, 50, 15, 0.5, 1.5),
            (A, 2021, "Females", 0, 0, 4, None, None),
        ],
    )


def test_cpi_rate_check(run):
    indices = [
        make_price_row("2021M01", "100"),
        make_price_row("2021M12", "104"),
        make_price_row("2022M01", "130"),
    ]
    published_rates = {"Variación mensual": "25,05", "Variación anual": "29,9"}
    rates = [
        make_price_row("2022M01", rate, tipo_de_dato=rate_type)
        for rate_type, rate in published_rates.items()
    ]
    result_df = run("cpi_rate_check", cpi_rows=indices + rates).drop("clases")
    null_rate_rows = [
        (2021, month, lag, None, None, False) for month in (1, 12) for lag in (1, 12)
    ]
    assert_rows(
        result_df,
        [
            *null_rate_rows,
            (2022, 1, 1, 25.0, 25.05, False),
            (2022, 1, 12, 30.0, 29.9, True),
        ],
    )


def test_income_quintile_moves(run):
    # The quintiles are 1, 1, 3, 4, 5 in 2021. In 2022, only four sections have an income, giving 4, 1, 2, 3.
    incomes_by_year = {2021: "10 10 30 40 50", 2022: "90 10 30 40 .."}
    incomes = [
        make_atlas_row(*section_income, year)
        for year, values in incomes_by_year.items()
        for section_income in zip((A, B, C, D, E), values.split())
    ]
    transitions = [(1, 4, 1, 0.5), (1, 1, 1, 0.5), (3, 2, 1, 1.0), (4, 3, 1, 1.0)]
    assert_rows(
        run("income_quintile_moves", atlas_rows=incomes),
        [("08", 2022, *transition) for transition in transitions],
    )


def test_neighborhood_income(run):
    neighborhoods = [
        ("001", "07"),
        ("001", "08"),
        ("002", "07"),
        ("003", "07"),
        ("004", None),
    ]
    result_df = run(
        "neighborhood_income",
        resource_docs=[
            make_fetch_row(
                1,
                [
                    make_geography_record("01", section, None, code)
                    for section, code in neighborhoods
                ],
                "g1",
            )
        ],
        census_rows=[
            make_census_row(A, "100"),
            make_census_row(B, "300"),
            make_census_row(C, "50"),
            make_census_row(D, "9"),
        ],
        atlas_rows=[
            make_atlas_row(A, "10"),
            make_atlas_row(B, "30"),
            make_atlas_row(D, "99"),
        ],
    )
    assert_rows(result_df, [("08019", "01", "07", 2021, 3, 450, 400, 25.0)])


def test_population_income_rollup(run):
    counts = [
        make_census_row(A, "100"),
        make_census_row("0801902001", "300"),
        make_census_row("9900101001", "50"),
        make_census_row("08019", "7"),
    ]
    result_df = run(
        "population_income_rollup",
        census_rows=counts,
        atlas_rows=[make_atlas_row(A, "10"), make_atlas_row("0801902001", "30")],
    )
    known_province_metrics = (2, 400, 25.0)
    unknown_province_metrics = (1, 50, None)
    expected_by_level = {
        "Districts": {
            "0801901": (1, 100, 10.0),
            "0801902": (1, 300, 30.0),
            "9900101": unknown_province_metrics,
        },
        "Municipality": {
            "08019": known_province_metrics,
            "99001": unknown_province_metrics,
        },
        "Province": {"08": known_province_metrics, "99": unknown_province_metrics},
        "Community": {"09": known_province_metrics, None: unknown_province_metrics},
        "National": {"ES": (3, 450, 25.0)},
    }
    assert_rows(
        result_df,
        [
            (level, code, 2021, *metrics)
            for level, areas in expected_by_level.items()
            for code, metrics in areas.items()
        ],
    )


def test_low_income_areas(run):
    # Five adjacent sections form a chain. The fourth is not below the municipal income, so it disconnects the fifth.
    sections = [
        make_geography_record("01", f"00{number}", f"{number} 0, {number + 1} 0")
        for number in range(1, 6)
    ]
    incomes = [
        make_atlas_row(area_code, "10" if area_code in ("08019", D) else "9")
        for area_code in ("08019", A, B, C, D, E)
    ]
    result_df = run(
        "low_income_areas",
        resource_docs=[make_fetch_row(1, sections, "g1")],
        atlas_rows=incomes,
    )
    assert_rows(
        result_df, [(A, 2021, A, 3), (B, 2021, A, 3), (C, 2021, A, 3), (E, 2021, E, 1)]
    )


def test_section_density(run):
    polygons = [
        (
            "001",
            "430000 4580000, 430000 4580500,430500  4580500 , 430500 4580000, 430000.0 4580000",
        ),
        ("001", "0 0, -100 0, 0 100, 0 0"),
        (
            "002",
            "430000.1 4580000.1, 430000.2 4580000.4, 430000.3 4580000.7, 430000.1 4580000.1",
        ),
        *(
            ("003", points)
            for points in (
                "0 0, 1 0, 1 1, 0 1",
                "0 0, 1 1, 0 0",
                "0 0, 1e3 0, 1 1, 0 0",
                None,
            )
        ),
    ]
    geography = make_fetch_row(
        1, [make_geography_record("01", *entry) for entry in polygons], "g1"
    )
    counts = [make_census_row(section, "100") for section in (A, B, C, D)]
    result_df = run("section_density", resource_docs=[geography], census_rows=counts)
    assert_rows(
        result_df,
        [
            (A, 2021, 100, 0.25, 400.0),
            (B, 2021, 100, 0.0, None),
            (C, 2021, 100, None, None),
        ],
    )


def test_indicator_correlations(run):
    series = {"a": "1 2 3 4", "b": "1 3 2 ..", "c": "5 5 5 1"}
    rows = [
        make_atlas_row(*section_value, indicator=name)
        for name, values in series.items()
        for section_value in zip((A, B, C, D), values.split())
    ]
    expected = [
        (2021, "a", "b", 3, 0.5),
        (2021, "a", "c", 4, -(0.6**0.5)),
        (2021, "b", "c", 3, None),
    ]
    assert_rows(run("indicator_correlations", atlas_rows=rows), expected)


def test_neighborhood_table_includes_all_section_level_indicators(spark, run, tmp_path):
    rows = [
        make_atlas_row(A, "7"),
        make_atlas_row(A, "2", indicator="AEB code"),
        make_atlas_row(B, ".."),
    ]
    rows += [
        make_atlas_row("08019", "1", indicator="Towns only"),
        make_atlas_row("0802001001", "3", indicator="Elsewhere"),
    ]
    geography = make_fetch_row(
        1,
        [make_geography_record("01", section, "0 0") for section in ("001", "002")],
        "g1",
    )
    for _ in range(2):
        result_df = run(
            "neighborhood_table_publish",
            tmp_path,
            atlas_rows=rows,
            resource_docs=[geography],
        )
    expected = [
        ("001", "Net income per person", 7.0),
        ("001", "AEB code", 2.0),
        ("002", None, None),
    ]
    assert_rows(result_df.select("section_code", "name", "value"), expected)
    published_df = JobFolder(spark, "neighborhood_table_publish", tmp_path).table.read()
    columns = [
        "Section code",
        "Neighborhood name",
        "AEB code",
        "Geometry WGS84",
        "Net income per person",
        "Elsewhere",
    ]
    geography_values = ("Old Town", "001", "POLYGON ((0 0))")
    assert_rows(
        published_df.select(columns),
        [("001", *geography_values, 7.0, None), ("002", *geography_values, None, None)],
    )
    assert "Towns only" not in published_df.columns


def test_section_profiles_are_partitioned_by_year(run):
    profiles_df = run(
        "section_profile",
        census_rows=[make_census_row(A, "5"), make_census_row(A, "6", 2)],
    )
    assert {file.split("/")[-2] for file in profiles_df.inputFiles()} == {
        "year=2021",
        "year=2023",
    }
    assert_rows(
        profiles_df.select("year", "community_code", "population"),
        [(2021, "09", 5), (2023, "09", 6)],
    )


def test_pivot_creates_column_per_observed_subgroup(run):
    rows = [
        make_atlas_row(A, total, indicator="Low", sex=sex)
        for sex, total in (("Total", "1"), ("Other", "2"), (None, "3"))
    ]
    wide_df = run("indicators_side_by_side", atlas_rows=rows)
    assert wide_df.select(wide_df.columns[4:]).first().asDict() == {
        "Low": 3,
        "Low ~ Sex:Other": 2,
        "Low ~ Sex:Total": 1,
    }


def test_section_counts_are_zero_without_sections(run):
    assert_rows(
        run("approx_section_counts", atlas_rows=[make_atlas_row("08019", "1")]),
        [(None, None, 0, 0)],
    )


def test_income_model_uses_fallback_without_training_data(run):
    predictions_df = run(
        "income_estimate_model",
        census_rows=[make_census_row(A, "5")],
        atlas_rows=[make_atlas_row(A, "0")],
    )
    assert_rows(predictions_df.select("predicted"), [[FALLBACK_INCOME]])
