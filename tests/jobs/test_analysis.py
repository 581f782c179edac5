"""Test analyses whose SQL is optimized or absent against their reference definitions."""

import random

import pytest

from tests.landed import make_atlas_row, write_tables
from tests.support import assert_rows, data_dir, get_physical_plan
from tractwise.plans.analysis.figures import net_incomes, section_counts
from tractwise.plans.analysis.income import income_gap_fill, income_inequality
from tractwise.plans.datasets.atlas import pivot_atlas
from tractwise.plans.steps.arranging import first_edition_lines, regional_atlas_lines
from tractwise.plans.steps.reading import atlas_lines_per_province
from tractwise.plans.steps.reshaping import rents_by_year
from tractwise.sources.tables import read_table


@pytest.mark.usefixtures("many_partitions")
def test_gini_matches_pairwise_definition(spark, tmp_path):
    rng = random.Random(8)
    sections = [
        (rng.randrange(8, 40) * 1000, rng.randrange(1, 2000)) for _ in range(90)
    ]
    rows = []
    for i, (income, population) in enumerate(sections):
        section_id = f"0801901{i:03d}"
        rows += [
            make_atlas_row(section_id, str(income)),
            make_atlas_row(section_id, str(population), indicator="Residents"),
        ]
    total_population = sum(population for _, population in sections)
    total_income = sum(income * population for income, population in sections)
    weighted_diff_sum = sum(
        w1 * w2 * abs(x1 - x2) for x1, w1 in sections for x2, w2 in sections
    )
    result_df = income_inequality(spark, write_tables(tmp_path, atlas_rows=rows))
    assert_rows(
        result_df.select("gini"),
        [[weighted_diff_sum / (2 * total_population * total_income)]],
    )


def test_gap_fill_uses_first_matching_rule(spark, tmp_path):
    section_incomes = {2015: "..", 2016: "10", 2019: "40", 2021: ".."}
    rows = [
        make_atlas_row("0801901001", total, year)
        for year, total in section_incomes.items()
    ]
    rows += [make_atlas_row("0801901", "7", 2017), make_atlas_row("0801901", "8", 2020)]
    rows += [make_atlas_row("08019", "9", 2020), make_atlas_row("08019", "6", 2021)]
    filled_df = income_gap_fill(spark, write_tables(tmp_path, atlas_rows=rows)).drop(
        "section_id"
    )
    expected_sources = [
        "none",
        "published",
        "interpolated",
        "interpolated",
        "published",
        "district",
        "municipality",
    ]
    assert_rows(
        filled_df,
        zip(
            range(2015, 2022),
            [None, 10.0, 20.0, 30.0, 40.0, 8.0, 6.0],
            expected_sources,
        ),
    )


def test_rent_pivot_has_one_column_per_input_year(spark, awkward_dir):
    pivoted_df = rents_by_year(spark, awkward_dir)
    assert pivoted_df.columns[2:] == [
        f"index_{year}" for year in (2015, 2016, 2017, 2021, 2022)
    ]
    assert_rows(
        pivoted_df.select("district_code", "index_2021"),
        [("01", 110.5), ("02", 130.0), ("01", None)],
    )


def test_line_counts_include_every_official_province(spark, tmp_path):
    rows = [
        make_atlas_row("08019", "1"),
        make_atlas_row("08020", "2"),
        make_atlas_row("99001", "3"),
        make_atlas_row("28079", "4", year=None),
    ]
    counts_df = atlas_lines_per_province(spark, write_tables(tmp_path, atlas_rows=rows))
    assert_rows(
        counts_df.select("province_code", "lines"),
        [(f"{code:02d}", 2 * (code == 8)) for code in range(1, 53)],
    )


def test_first_edition_has_no_hierarchy_columns(spark):
    lines_df = first_edition_lines(spark, data_dir("sf0.001"))
    assert "seccion_censal" in lines_df.columns and "provincias" not in lines_df.columns
    assert (
        lines_df.count()
        == read_table(spark, data_dir("sf0.001"), "census_rows")
        .filter("edition = 0")
        .count()
    )


def test_predicate_pushdown_and_column_pruning(spark, awkward_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    income_scan = get_physical_plan(
        net_incomes(read_table(spark, awkward_dir, "atlas_rows"))
    ).partition("PushedFilters")[2]
    assert (
        "StringContains(indicator,Net income per person)" in income_scan
        and "nationality" not in income_scan
    )
    census_plan = get_physical_plan(
        section_counts(read_table(spark, awkward_dir, "census_rows"), "population")
    )
    assert (
        "EqualTo(edad,Total)" in census_plan
        and census_plan.count("regexp_extract") == 1
    )
    regional_scan = get_physical_plan(
        regional_atlas_lines(spark, awkward_dir)
    ).partition("PushedFilters")[2]
    assert "StringStartsWith(municipalities,08)" in regional_scan


def test_atlas_pivot_uses_single_shuffle(spark, awkward_dir):
    assert (
        get_physical_plan(
            pivot_atlas(read_table(spark, awkward_dir, "atlas_rows"))
        ).count("Exchange hashpartitioning")
        == 1
    )
