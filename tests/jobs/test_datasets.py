"""End-to-end tests for the six datasets, from TSV exports to per-level tables, against hand-computed results."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.landed import (
    REGISTER_TITLE,
    catalog,
    make_dataset,
    make_fetch_row,
    label,
    record,
    make_records_response,
    make_resource,
    write_export,
    write_tables,
)
from tests.support import assert_rows, get_physical_plan
from tractwise import build_datasets, load_dataset
from tractwise.jobs import JOBS
from tractwise.operators.aggregation import Aggregate
from tractwise.plans.datasets.register import RegisterSpec, register_custom_spec
from tractwise.sources.outputs import JobFolder

MUNICIPALITY = {
    "Country code": "ES",
    "Province code": "08",
    "Municipality code": "08019",
}
DISTRICT = {**MUNICIPALITY, "District code": "01"}


def collect_as_dicts(df) -> list[dict]:
    return sorted((row.asDict() for row in df.collect()), key=str)


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    """Write synthetic exports and return the input directory."""
    root = tmp_path_factory.mktemp("exports")
    section_prefix = "08019 Barcelona;0801901 Barcelona d01;0801901001 Barcelona s01001"
    write_export(
        root / "atlas_rows" / "table_no=1" / "101.tsv",
        "Municipalities;Distritos;Secciones;Mean income indicators;Periodo;Total",
        "08019 Barcelona;;;Net income;2021;18.120",
        "08019 Barcelona;;;Tamaño medio del hogar;2021;2,4",
        "08019 Barcelona;0801901 Barcelona d01;;Net income;2021;12.340",
        *(
            f"{section_prefix};Net income;2021;{total}"
            for total in (".", "11.500", "11.000")
        ),
        "08020 Begues;;;Net income;2021;20.000",
        "28079 Madrid;;;Net income;2021;19.000",
        "Notes: a dot stands for a withheld figure.;;;;;",
        "Source: the statistics office.",
    )
    write_export(
        root / "atlas_rows" / "table_no=2" / "102.tsv",
        "Municipalities;Distritos;Secciones;Age ranges;Sex;Income thresholds;Periodo;Total",
        "08019 Barcelona;;;65 and over;Total;Low income;2021;9,5",
        "08019 Barcelona;;;65 and over;Males;Low income;2021;8,5",
        "08019 Barcelona;0801901 Barcelona d01;;65 and over;Total;Low income;2021;14,0",
        f"{section_prefix};65 and over;Total;Low income;2021;..",
    )
    municipality_prefix = "Total Nacional;08 Barcelona;08019 Barcelona"
    write_export(
        root / "census_rows" / "edition=0" / "table_no=1" / "201.tsv",
        "Total Nacional;Provincias;Municipios;Secciones;Sexo;Edad (grupos quinquenales);Total",
        "Total Nacional;;;;Ambos sexos;Total;47.000.000",
        f"{municipality_prefix};;Ambos sexos;Total;3.000",
        f"{municipality_prefix};0801901001;Ambos sexos;Total;1.200",
        f"{municipality_prefix};0801901002;Ambos sexos;Total;800",
        f"{municipality_prefix};0801901002;Ambos sexos;Total;850",
        f"{municipality_prefix};0801902001;Ambos sexos;Total;1,000",
        f"{municipality_prefix};0801901001;Mujer;De 0 a 4 años;30",
    )
    write_export(
        root / "census_rows" / "edition=1" / "table_no=1" / "202.tsv",
        "Sección censal;Edad (grupos quinquenales);Total",
        "0801901001;Total;1.250",
        "0801901001;100 y más años;2",
    )
    write_export(
        root / "house_price_rows" / "301.tsv",
        "National Total;Autonomous Communities and Cities;Index type;Indices and rates;Periodo;Total",
        "National;;General;Index;2023QIV;148,5",
        "National;09 Cataluña;General;Index;2023QIV;160,25",
        "National;09 Cataluña;General;Index;2023QIV;161",
        "National;09 Cataluña;New dwelling;Index;2023QIV;175,0",
        "National;09 Cataluña;New dwelling;Index;Latest;176,0",
        "National;09 Cataluña;General;Annual variation;2023QIV;-0,7",
    )
    write_export(
        root / "rent_rows" / "401.tsv",
        "Total Nacional;Distritos;Tipo de dato;Periodo;Total",
        "Total Nacional;;Índice;2022;115,0",
        "Total Nacional;0801901 Barcelona d01;Índice;2022;110,5",
        "Total Nacional;0801902 Barcelona d02;Índice;2022;120,5",
        "Total Nacional;0801903 Barcelona d03;Índice;2022;..",
        "Total Nacional;0801901 Barcelona d01;Variación anual;2022;2,1",
    )
    write_export(
        root / "cpi_rows" / "501.tsv",
        "Clases;Tipo de dato;Periodo;Total",
        "0112 Carne;Índice;2024M01;123,0",
        "Índice general;Índice;2024M01;113,404",
        "Índice general;Índice;2023M12;113,3",
        "Índice general;Índice;2023M12;113,3",
        "Índice general;Índice;2023;112",
        "0112 Carne;Variación mensual;2024M01;0,2",
    )
    register_response = make_records_response(
        record("10"),
        record("15", barri="2"),
        record("4", barri="2", SEXE="9"),
        record("..", "NC"),
    )
    return write_tables(
        root,
        catalog_docs=[
            catalog(
                1, "08019", make_dataset("d1", REGISTER_TITLE, make_resource("r1"))
            ),
            catalog(2, "08019", body="{"),
        ],
        resource_docs=[make_fetch_row(1, register_response), make_fetch_row(2, None)],
        register_dictionary=[
            label("SEXE", "1", "Female"),
            label("SEXE", "1", "Woman"),
            label("EDAT_1", "30", "30 years"),
        ],
    )


@pytest.fixture(scope="module")
def output(spark, exports, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("datasets"))
    assert not any(build_datasets(spark, exports, output_dir).values())
    return output_dir


@pytest.fixture(scope="module")
def load(spark, output):
    """Return a loader for stored datasets. The input directory does not exist, so nothing can be rebuilt."""
    return lambda name, **options: load_dataset(
        spark, name, "/no/such/input", output, **options
    )


def test_income_atlas(spark, load, output):
    levels = load("income_atlas", municipality_code="08019")
    keys = {"Municipality name": "Barcelona", "Year": 2021}
    shares = {"Low income ~ Age:>64": 9.5, "Low income ~ Sex:Males ~ Age:>64": 8.5}
    means = {"Net income": 18120, "Tamaño medio del hogar": 2.4}
    assert collect_as_dicts(levels["Municipality"]) == [
        MUNICIPALITY | keys | shares | means
    ]
    assert collect_as_dicts(levels["Districts"]) == [
        DISTRICT | keys | {"Net income": 12340, "Low income ~ Age:>64": 14}
    ]
    assert collect_as_dicts(levels["Sections"]) == [
        DISTRICT | keys | {"Section code": "001", "Net income": 11000}
    ]
    assert all("=08/" in file for file in levels["Sections"].inputFiles())
    rejected_df = (
        JobFolder(spark, "income_atlas", output).quarantine("unusable_lines").read()
    )
    assert_rows(
        rejected_df.select("export_id", "line_no", "reason"), [(101, 10, "no_year")]
    )
    malformed_df = (
        JobFolder(spark, "income_atlas", output).quarantine("broken_lines").read()
    )
    assert_rows(
        malformed_df.select("export_id", "line_no", "reason"),
        [(101, 11, "wrong_field_count")],
    )


@pytest.mark.parametrize("job", ["income_atlas", "population_census"])
def test_job_result_uses_single_file_scan(spark, output, job):
    assert (
        get_physical_plan(JOBS[job](spark, "/no/such/input", output)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    ("codes", "served"),
    [(None, ["08019", "28079"]), (["28079", "08020"], ["28079"]), ([], [])],
)
def test_atlas_municipality_filter(load, codes, served):
    levels = load("income_atlas", municipality_code=codes)
    assert_rows(
        levels["Municipality"].select("Municipality code"), [[code] for code in served]
    )
    assert {*DISTRICT, "Municipality name", "Section code", "Year"} <= set(
        levels["Sections"].columns
    )


def test_atlas_translates_column_names_to_english(load):
    columns = load("income_atlas", english=True)["Municipality"].columns
    assert {"Average size of households", "Net income"} <= set(columns)
    assert "Tamaño medio del hogar" not in columns


def test_population_census(spark, load, output):
    levels = load("population_census")
    females_0_4_col = "Population ~ Sex:Females ~ Age:0-4"
    assert collect_as_dicts(levels["Municipality"]) == [
        MUNICIPALITY | {"Year": 2021, "Population": 3000}
    ]
    districts_df = levels["Districts"].select(
        "District code", "Year", "Population", females_0_4_col
    )
    assert_rows(
        districts_df,
        [("01", 2021, 2000, 30), ("02", 2021, 1000, 0), ("01", 2022, 1250, 0)],
    )
    assert levels["Sections"].columns == [
        *DISTRICT,
        "Section code",
        "Year",
        "Population",
        females_0_4_col,
    ]
    job_output = JobFolder(spark, "population_census", output)
    expected_changes = [
        (2022, "Population ~ Age:>99", "extra"),
        (2022, females_0_4_col, "missing"),
    ]
    assert_rows(job_output.report("name_changes").read(), expected_changes)
    assert_rows(
        job_output.report("repeated_figures")
        .read()
        .select("section_code", "max_value"),
        [("002", 850)],
    )


def test_house_prices_join_to_builtin_provinces(spark, load, output):
    provinces_df = load("house_price_index")["Province"]
    assert provinces_df.count() == 53
    market_cols = [
        "Whole housing market",
        "First-hand housing market",
        "Second-hand housing market",
    ]
    quarter_df = provinces_df.filter("Year = 2023 AND Quarter = 4").select(
        "Province code", *market_cols
    )
    assert_rows(
        quarter_df,
        [
            (None, 148.5, None, None),
            *((code, 160.25, 175.0, None) for code in ("08", "17", "25", "43")),
        ],
    )
    job_output = JobFolder(spark, "house_price_index", output)
    assert_rows(job_output.report("bad_periods").read(), [(301, 6, "Latest")])
    assert_rows(
        job_output.report("repeated_figures").read().select("lines", "conflicting"),
        [(2, True)],
    )


def test_rent_index(load):
    levels = load("rental_price_index")
    assert collect_as_dicts(levels["Municipality"]) == [
        MUNICIPALITY | {"Year": 2022, "Household rental index": 115.5}
    ]
    districts_df = levels["Districts"].select("District code", "Household rental index")
    assert_rows(districts_df, [("01", 110.5), ("02", 120.5), ("03", None)])


def test_cpi_labels_are_matched_by_code_not_position(spark, load, output):
    national_df = load("consumer_price_index")["National"]
    class_cols = [f"CPI 2015 base ~ Class:{name}" for name in ("0112 Meat", "General")]
    assert national_df.columns == ["Country code", "Year", "Month", *class_cols]
    assert_rows(
        national_df, [("ES", 2024, 1, 123.0, 113.404), ("ES", 2023, 12, None, 113.3)]
    )
    job_output = JobFolder(spark, "consumer_price_index", output)
    assert_rows(job_output.report("bad_periods").read(), [(501, 6, "2023")])
    assert_rows(
        job_output.report("repeated_figures").read().select("label", "conflicting"),
        [("General", False)],
    )


def test_register(spark, load, output):
    levels = load("register_harmonise")
    reference_ts = datetime(2022, 12, 31, 23)
    expected_totals = [
        ("08019", "01", sex, "30 years", reference_ts, population)
        for sex, population in (("Female", 25), ("9", 4))
    ]
    assert_rows(levels["Districts"], expected_totals)
    assert_rows(
        levels["Neighborhoods"].select("neighborhood_code", "people"),
        [("01", 10), ("02", 15), ("02", 4)],
    )
    job_output = JobFolder(spark, "register_harmonise", output)
    assert_rows(
        job_output.quarantine("rejected_records").read().select("bad_fields"),
        [["Codi_Districte,Valor"]],
    )
    assert_rows(
        job_output.quarantine("invalid_fetches").read().select("doc_id", "reason"),
        [(2, "no_body")],
    )
    assert_rows(
        job_output.quarantine("invalid_catalogs").read().select("doc_id", "reason"),
        [(2, "malformed_json")],
    )
    assert_rows(
        job_output.report("repeated_codes").read(), [("SEXE", "1", 2, "Female", True)]
    )


def test_register_with_custom_spec(spark, exports):
    spec = RegisterSpec(
        title=REGISTER_TITLE,
        fields=["SEXE", "Codi_Barri"],
        decode=["SEXE"],
        columns={"group": ["Codi_Barri", "SEXE"]},
        separator="/",
        aggregates=[Aggregate([], {"group": "max"})],
    )
    expected_groups = ["1/Female", "2/Female", "2/9", "1/Female", "2/Female"]
    assert_rows(
        register_custom_spec(spark, exports, spec=spec),
        [[group] for group in expected_groups],
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: RegisterSpec(None, columns={"a": ["Nope"]}),
        lambda: RegisterSpec(None, columns={"a": ["Valor"]}, decode=["Nope"]),
        lambda: RegisterSpec(None, columns={"a": ["Valor"]}, functions={"Nope": abs}),
        lambda: RegisterSpec(
            None,
            columns={"a": ["Valor"]},
            aggregates=[Aggregate(["Nope"], {"a": "sum"})],
        ),
        lambda: RegisterSpec(
            None, columns={"a": ["Valor"]}, aggregates=[Aggregate([], {"a": "Nope"})]
        ),
    ],
)
def test_register_spec_rejects_unknown_names(make):
    with pytest.raises(ValueError, match="Nope"):
        make()


def test_tsv_output_has_header_and_preserves_leading_zeros(output):
    (file,) = Path(output, "income_atlas", "table").glob("data/*/*=28/*.csv")
    header, row = (
        line.split("\t") for line in file.read_text(encoding="utf-8").splitlines()
    )
    assert dict(zip(header[:4], row)) == MUNICIPALITY | {
        "Province code": "28",
        "Municipality code": "28079",
        "Municipality name": "Madrid",
    }


def test_rerun_reuses_committed_datasets_and_rebuilds_uncommitted(
    spark, exports, tmp_path
):
    build_datasets(spark, exports, tmp_path, ["house_price_index"])
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "house_price_index").rglob("*")
    }
    JobFolder(spark, "rental_price_index", tmp_path).table.stage(spark.range(5), "tsv")

    reused = build_datasets(
        spark, exports, tmp_path, ["house_price_index", "rental_price_index"]
    )
    assert reused == {"house_price_index": True, "rental_price_index": False}
    assert {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "house_price_index").rglob("*")
    } == original_mtimes
    assert (
        load_dataset(spark, "rental_price_index", exports, tmp_path)[
            "Districts"
        ].count()
        == 3
    )
    with pytest.raises(ValueError, match="Unknown dataset"):
        build_datasets(spark, exports, tmp_path, ["nope"])
