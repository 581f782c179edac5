"""Tests for the population grid, deprivation index, similar sections and neighborhood table schema."""

import numpy as np
import pytest

from tests.landed import (
    GEOGRAPHY_TITLE,
    NET_INCOME,
    make_atlas_row,
    catalog,
    make_census_row,
    make_dataset,
    make_export_file,
    make_fetch_row,
    make_geography_record,
    make_resource,
    write_tables,
)
from tests.support import assert_rows, data_dir, connect_duckdb
from tractwise.duckdb_sql import build_statement
from tractwise.operators.table_sets import TableSet
from tractwise.plans.analysis.areas import population_grid
from tractwise.plans.datasets.geography import join_sections_to_neighborhoods
from tractwise.plans.models import deprivation, typology
from tractwise.sources.outputs import JobFolder

CATALOGS = [
    catalog(
        1,
        "08019",
        make_dataset(
            "d", GEOGRAPHY_TITLE, make_resource("g1", "SeccionsCensals", "JSON")
        ),
    )
]


def test_population_is_allocated_by_overlap_area(spark, tmp_path):
    polygons = [
        make_geography_record("01", "001", "-50 0, 150 0, 150 100, -50 100, -50 0"),
        make_geography_record("01", "001", "500 0, 700 0, 700 100, 500 100, 500 0"),
        make_geography_record("01", "001", "-1 0, 1 0, 1 1, -1 0"),
        make_geography_record(
            "01", "002", "100 0, 100 100, 200.00001 100, 200.00001 0, 100 0"
        ),
        make_geography_record("01", "003", "0 0, 5 5, 9 9, 0 0"),
    ]
    population_rows = [
        make_census_row("0801901001", "400"),
        make_census_row("0801901001", "40", 1),
        make_census_row("0801901002", "0"),
    ]
    fetches = [make_fetch_row(1, polygons * 2, "g1")]
    census_rows = [*population_rows, make_census_row("0801901003", "7")]
    input_dir = write_tables(
        tmp_path, census_rows=census_rows, catalog_docs=CATALOGS, resource_docs=fetches
    )
    expected_2021 = [
        (2021, -1, 0, 1, 5e3, 100.0),
        (2021, 0, 0, 1, 1e4, 200.0),
        (2021, 1, 0, 2, 1.5e4, 100.0),
    ]
    expected_2022 = [
        (2022, -1, 0, 1, 5e3, 10.0),
        (2022, 0, 0, 1, 1e4, 20.0),
        (2022, 1, 0, 1, 5e3, 10.0),
    ]
    assert_rows(population_grid(spark, input_dir), expected_2021 + expected_2022)


def get_section_indicators(input_dir: str, year: int):
    lines_pdf = (
        connect_duckdb(input_dir)
        .sql(build_statement("atlas_lines"))
        .filter(f"year = {year} AND level = 'Sections'")
        .df()
    )
    return lines_pdf.pivot_table("value", "section_id", "indicator", "min")


def test_deprivation_is_the_first_principal_component(spark, tmp_path):
    conditions = (
        connect_duckdb(data_dir("sf0.01"))
        .sql(build_statement("section_living_conditions"))
        .df()
    )
    conditions = conditions.set_index("section_id").assign(
        net_income=get_section_indicators(data_dir("sf0.01"), 2021)[NET_INCOME]
    )
    features = conditions[list(deprivation.FEATURES)].dropna()
    z_scores = (features - features.mean()) / features.std(ddof=0)
    weights = np.linalg.svd(z_scores, full_matrices=False).Vh[0]
    weights *= -np.sign(weights[0])

    expected = [
        (section, value, np.var(z_scores @ weights) / 5)
        for section, value in (z_scores @ weights).items()
    ]
    assert (
        assert_rows(
            deprivation.section_deprivation_index(spark, data_dir("sf0.01"), tmp_path),
            expected,
        )
        > 100
    )
    report_df = (
        JobFolder(spark, "section_deprivation_index", tmp_path).report("weights").read()
    )
    assert_rows(
        report_df, zip(features, features.mean(), features.std(ddof=0), weights)
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_deprivation_handles_constant_and_extreme_features(spark, tmp_path, count):
    indicators_csv = "cpro,cmun,dist,secc,pct_paro,pct_titulados,pct_alquiler\n"
    indicators_csv += "08,019,01,001,3e300,0.1,1e-300\n08,019,01,002,1e300,0.1,0\n08,019,01,003,,0.1,0"
    electricity_csv = "Secciones;Percentil;Total" + "".join(
        f"\n080190100{n};Percentil 50;7" for n in (1, 2, 3)
    )
    files = [
        make_export_file(1, "indicators", indicators_csv),
        make_export_file(2, "electricity", electricity_csv),
    ]
    income_rows = [make_atlas_row(f"080190100{n}", f"{n}.000") for n in (3, 1, 2)][
        : count + 1
    ]
    input_dir = write_tables(tmp_path, export_files=files, atlas_rows=income_rows)
    expected = [
        [],
        [("0801901001", 0.0, 0.0)],
        [("0801901001", 3**0.5, 0.6), ("0801901002", -(3**0.5), 0.6)],
    ]
    assert_rows(
        deprivation.section_deprivation_index(spark, input_dir), expected[count]
    )


def test_similar_sections_match_brute_force(spark):
    features = get_section_indicators(data_dir("sf0.01"), 2023)[
        list(typology.FEATURES.values())
    ].dropna()
    z_scores = (features - features.mean()) / features.std(ddof=0)
    expected = []
    for section, vector in z_scores.iterrows():
        candidates = z_scores[~z_scores.index.str.startswith(section[:5])]
        nearest = sorted(
            zip(np.linalg.norm(candidates - vector, axis=1).tolist(), candidates.index)
        )[:5]
        expected += [
            (section, rank, neighbor, distance)
            for rank, (distance, neighbor) in enumerate(nearest, start=1)
        ]
    result_df = typology.similar_sections(spark, data_dir("sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "int",
        "string",
        "double",
    ]
    assert assert_rows(result_df, expected) > 500


def test_neighborhood_join_uses_national_schema_without_full_pivot(
    spark, tmp_path, monkeypatch
):
    def make_section_rows(section: str, **extra_values: str) -> list[dict]:
        extra_rows = (
            make_atlas_row(section, total, indicator=name)
            for name, total in extra_values.items()
        )
        return [
            make_atlas_row(section, "1"),
            make_atlas_row(section, "2", table_no=2, indicator="Second"),
            *extra_rows,
        ]

    rows = [
        *make_section_rows("0801901001", Withheld=".."),
        *make_section_rows("0810101001", Elsewhere="3"),
        *make_section_rows("0810101002"),
    ]
    rows.append(
        make_atlas_row("0810101003", "4", indicator="Only where a table is missing")
    )
    fetches = [make_fetch_row(1, [make_geography_record("01", "001", "0 0")], "g1")]
    input_dir = write_tables(
        tmp_path, atlas_rows=rows, catalog_docs=CATALOGS, resource_docs=fetches
    )

    original_outer_join = TableSet.outer_join
    pivoted_dfs = []
    monkeypatch.setattr(
        TableSet,
        "outer_join",
        lambda *args: pivoted_dfs.append(original_outer_join(*args)) or pivoted_dfs[-1],
    )
    joined_df = join_sections_to_neighborhoods(spark, input_dir)
    indicator_columns = [name for name, dtype in joined_df.dtypes if dtype == "double"]
    assert indicator_columns == ["Elsewhere", NET_INCOME, "Second"]
    assert_rows(joined_df.select(indicator_columns), [(None, 1.0, 2.0)])
    assert [df.count() for df in pivoted_dfs] == [1, 2]
