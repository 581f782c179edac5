"""Small input tables covering edge cases. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import json

from tests.landed import (
    GEOGRAPHY_TITLE,
    REGISTER_TITLE,
    make_atlas_row,
    catalog,
    make_census_row,
    make_dataset,
    make_timestamp,
    make_export_file,
    make_fetch_row,
    make_house_price_row,
    label,
    make_nationality_row,
    make_geography_record,
    make_page,
    make_price_row,
    record,
    make_records_response,
    make_rent_row,
    make_resource,
)

A = "0801901001"
B = "0801901002"
C = "0801901003"
D = "0801902001"
SITE = "https://stats.example/index.htm"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

_INCOME_BY_PLACE = {
    "08019": {2015: "20.000", 2016: "21.000", 2021: "22.000", 2022: "23.000"},
    "0801901": {2015: "15.000", 2016: "16.500", 2017: "0", 2018: "17.000", 2021: ".."},
    A: {2015: "10.000", 2018: "13.000", 2019: ".", 2021: "11.000", 2022: "30.000"},
    B: {2015: None, 2016: "n.d.", 2021: " 11.000 ", 2022: "12.000,5"},
    C: {2021: "9.000", 2022: "-0,0"},
    D: {2020: "..", 2021: "22.000", 2022: "1d"},
}

_ATLAS_ROWS = [
    *(
        make_atlas_row(place, total, year)
        for place, series in _INCOME_BY_PLACE.items()
        for year, total in series.items()
    ),
    *(
        make_atlas_row(
            place, f"{len(place)}{year % 7}0", year, table_no=2, indicator="Residents "
        )
        for place, series in _INCOME_BY_PLACE.items()
        for year in series
        if year != 2016
    ),
    # Revisions: an increase, a retraction, a revert to the original value, and two exports with the same landed_at.
    make_atlas_row(A, "11.500", export_id=5, landed_at=make_timestamp(10)),
    make_atlas_row(A, "..", export_id=6, landed_at=make_timestamp(11)),
    make_atlas_row(A, "11000,0", export_id=7, landed_at=make_timestamp(12)),
    make_atlas_row(B, "8.000", export_id=8, landed_at=make_timestamp(12, 31, 23)),
    make_atlas_row(B, None, export_id=9, landed_at=make_timestamp(12, 31, 23)),
    # An indicator name duplicated in a later table, and names that are problematic in Spark or text files.
    make_atlas_row(D, "99.000", 2020, table_no=2),
    *(
        make_atlas_row(A, "7", table_no=2, indicator=name)
        for name in (
            "residents",
            "Year",
            "value",
            "name",
            "level",
            'a.b `c` "d"',
            "tab\tand\nnewline",
            "_slot",
        )
    ),
    make_atlas_row(A, "2,5", table_no=2, indicator="Tamaño medio del hogar"),
    make_atlas_row(A, "9", table_no=2, indicator="TAMAÑO MEDIO DEL HOGAR"),
    make_atlas_row(
        A,
        "8,5",
        table_no=2,
        indicator="Low income share",
        sex="Total",
        age_ranges="65 and over",
    ),
    make_atlas_row(
        A,
        "9",
        table_no=2,
        indicator="Low income share",
        sex="Males",
        nationality="Extranjera",
        age_ranges="Total",
    ),
    make_atlas_row(A, "6", table_no=2, indicator="Low income share", sex="Total"),
    make_atlas_row(A, "5", table_no=2, indicator="Low income share"),
    make_atlas_row(A, "..", table_no=2, indicator="Never given"),
    # A province with different tables, whose municipality names are inconsistent, missing or need quoting.
    make_atlas_row("28001", "1", name="Ávila", table_no=10),
    make_atlas_row("28001", "2", name="ÁVILA", table_no=9),
    make_atlas_row("28002", "3", municipalities="28002", table_no=9),
    make_atlas_row("28002", "4", municipalities="28002", table_no=10),
    make_atlas_row("28003", "5", name=' "El Viejo", L\' \\ ', table_no=9),
    make_atlas_row(
        "28003", "1.234.567.890.123.456", name=' "El Viejo", L\' \\ ', table_no=10
    ),
    make_atlas_row("9900101001", "7.000,1234567"),
    make_atlas_row("9900101002", "+7.000"),
    make_atlas_row("08019", "1", municipalities="N/ote: a footnote"),
    # Invalid rows that should be rejected.
    make_atlas_row(A, "1", "2021 (p)"),
    make_atlas_row(A, "1", "2021\n"),
    make_atlas_row(A, "1", None),
    make_atlas_row(A, "1", indicator="  "),
    make_atlas_row(A, "1", distritos=None),
    make_atlas_row(A, "1", municipalities=None),
]

_POPULATION_BY_EDITION = {
    0: {
        "08019 Town": "3.000",
        A: "1.200",
        B: "800",
        C: "0",
        D: "1,000",
        "9900101002": "50",
    },
    1: {"08019 Town": "..", "0801902": "999", A: "1.200", B: "..", C: "10", D: "900"},
    3: {"08019 Town": "3.300", A: "1.300", B: "850", D: " 1.150 "},
}

_CENSUS_ROWS = [
    *(
        make_census_row(place, total, edition)
        for edition, places in _POPULATION_BY_EDITION.items()
        for place, total in places.items()
    ),
    *(
        make_nationality_row(place, nationality, total, edition)
        for edition, places in _POPULATION_BY_EDITION.items()
        for place in places
        if (place, edition) != (C, 1)
        for nationality, total in (
            ("Total", "5"),
            ("Española", f"{place[-1:]}00"),
            ("Extranjera", f"{edition * 40}"),
        )
    ),
    *(
        make_census_row(place, total, edition, edad=age_band)
        for place, edition, totals in (
            (A, 0, "30 500 2"),
            (B, 0, "60 300 .."),
            ("08019", 3, "120 900 4"),
        )
        for age_band, total in zip(
            ("De 0 a 4 años", "De 15 a 19 años", "100 y más años"), totals.split()
        )
    ),
    make_census_row(A, "1.150", export_id=3, landed_at=make_timestamp(10)),
    make_census_row(B, "..", export_id=3, landed_at=make_timestamp(10)),
    make_census_row(A, "14", sexo="Mujer", edad="De 0 a 4 años"),
    make_census_row(A, "15", sexo="Total", edad="De 0 a 4 años"),
    make_census_row(A, "3", 1, sexo="No consta", edad="De 65 a 69 años"),
    make_census_row("08019 A1", "1234567890123", sexo="Hombre"),
    make_census_row(None, "47.000.000", total_nacional="Total Nacional"),
    make_census_row(
        None, "5.700.000", total_nacional="Total Nacional", provincias="08 Province"
    ),
    make_census_row(
        None, "5.800.000", 1, total_nacional="Total Nacional", provincias="08 Province"
    ),
    make_nationality_row("Total Nacional", "Extranjera", "5.000.000"),
    make_census_row("Notas: una nota al pie", None, sexo=None, edad=None),
    make_census_row(None, "7"),
]

_RENT_ROWS = [
    make_rent_row("0801901", "100,0", 2015),
    make_rent_row("0801901", "104,5", 2016),
    make_rent_row("0801901", "109", 2017),
    make_rent_row("0801901", "110,5", 2021),
    make_rent_row("0801901", "120,5", 2021, export_id=4, landed_at=make_timestamp(10)),
    make_rent_row("0801902", "130", 2021),
    make_rent_row("0801902", "..", 2021, export_id=4, landed_at=make_timestamp(10)),
    make_rent_row("2807901", ".."),
    make_rent_row(None, "115,0"),
    make_rent_row("0801901", "2,1", tipo_de_dato="Variación anual"),
    make_rent_row("0801901", "1", "2022 (p)"),
    make_rent_row("0801901", "1", distritos="08019"),
]

_HOUSE_PRICE_ROWS = [
    make_house_price_row(None, "148,5"),
    make_house_price_row("09 Community", "160,25", "2021QI"),
    make_house_price_row("09 Community", "150", "2021QI"),
    make_house_price_row("09 Community", "140", "2021QII"),
    make_house_price_row("09 Community", "0", "2022QI"),
    make_house_price_row("09 Community", "175", "2021QI", index_type="New dwelling"),
    make_house_price_row("09 Community", "1", "2021T1"),
    make_house_price_row("09 Community", "2", "Notes"),
    make_house_price_row("09 Community", "3", index_type="Other"),
    make_house_price_row(
        "09 Community", "-0,7", indices_and_rates="Quarterly variation"
    ),
    make_house_price_row("77 Unknown", ".."),
]

_PRICE_ROWS = [
    make_price_row("2021M01", "100"),
    make_price_row("2021M02", "102,5"),
    make_price_row("2021M02", "102"),
    make_price_row("2021M04", "104"),
    make_price_row("2022M01", "110"),
    make_price_row("2022M02", "0"),
    make_price_row("2017M06", "94"),
    make_price_row("2018M06", "96"),
    make_price_row("2021M02", "2,0", tipo_de_dato="Variación mensual"),
    make_price_row("2022M01", "9,0", tipo_de_dato="Variación anual"),
    make_price_row("2021M01", "123", "0112 Carne"),
    make_price_row("2021M01", "..", "0111 Pan"),
    make_price_row("2021M02", "99", "9999 Sin etiqueta "),
    make_price_row("2021M05", "98", "Otra cosa"),
    make_price_row("2021M13", "1"),
    make_price_row("2021M03", "1", None),
]

_EXPORT_FILES = [
    make_export_file(
        11,
        "census",
        f"{BOM}Total;Sexo;Edad (grupos quinquenales);Sección censal\r\n1.400;Ambos sexos;Total;{A}\r\n\r\n"
        f"9;Mujer;De 95 a 99 años;{A}\r\n;;;\r\n..;Hombre;Total;{D}\r\ncut;off\r\n1;2;3;4;5",
    ),
    make_export_file(
        12,
        "census",
        f'Municipios;Secciones;Total\n08019 "Town;;5\n08019 Town;{A};6\n;{D};\n',
        table_no=2,
    ),
    make_export_file(13, "census", f"Periodo;Secciones;Total\n2024;{A};1\n"),
    make_export_file(14, "census", f"Secciones;Total;Total\n{A};1;2\n"),
    make_export_file(15, "census", f"Secciones;Sexo\n{A};Mujer\n"),
    make_export_file(16, "census", f"Secciones;;Total;Other\n{A};;1;2\n"),
    make_export_file(17, "census", None),
    make_export_file(18, "census", "\nSecciones;Total\n"),
    make_export_file(19, "census", "Secciones;Total"),
    make_export_file(
        21,
        "indicators",
        'secc,dist,"cmun",cpro,nombre,pct_paro,extra,personas\n001,01,019,08,"Town, ""Old""", 2.5e-2 ,x,007\n'
        '002,,019,08,"","0,31",,NaN\n003,01,019,08, Town ,1e999,1d,.5\n004,01,019,08,Town,1,2,"3\n005,01\n',
    ),
    make_export_file(22, "indicators", "cpro,cmun,dist\n08,019,01\n"),
    make_export_file(23, "indicators", "<html><body>\nService busy\n"),
    make_export_file(
        31,
        "electricity",
        f"Total;Percentil;Secciones\n1.200;Percentil 10;{A} x\n1.100,5;Percentil 10;{A}\n",
    ),
    make_export_file(
        32,
        "electricity",
        f"Secciones;Percentil;Total;Periodo\n{B};Percentil 99;5;2021\n08019;Percentil 10;5;\n",
    ),
    make_export_file(41, "other", "a;b\n1;2\n3\n"),
]

_PAGES = [
    make_page(1, f"{SITE}?padre=7132", "?capsel=9"),
    make_page(
        2,
        f"{SITE}?padre=7132",
        "?capsel=1",
        "?capsel=404",
        f"{SITE}?capsel=2",
        "?capsel=1",
        "?CAPSEL=2",
    ),
    make_page(3, f"{SITE}?padre=7132", html=None),
    make_page(
        4,
        f"{SITE}?capsel=1",
        html="""<!-- <a href="Export?t=90&L"> --><script>x='<a href="Export?t=91&L">'</script>
        <A HREF='dlgExport.htm?t=1&amp;L=1'>a</A><a class="x" href=Export?t=77&L=1>b</a><a data-href="Export?t=92&L">
        <a title="a>b" href = "Export?tpx=11&amp;L=0"><abbr href="Export?t=93&L"><img alt="<a href='Export?t=94&L'>">
        <a title=" href='Export?t=95&L'" href="helpExport.htm"><a href="Export?t=a_1&L"><a href="?nota=1">
        <!-- <a href=x>""",
    ),
    make_page(5, f"{SITE}?capsel=2"),
    make_page(6, f"{SITE}?padre=10358", "?capsel=2", "?capsel=20", "?nota=1"),
    make_page(
        7,
        f"{SITE}?capsel=20",
        "?capsel=2",
        "?capsel=20",
        "?capsel=21",
        "?capsel=404",
        "?capsel=20",
        "?capsel=21",
    ),
    make_page(
        8,
        f"{SITE}?capsel=21",
        "Export?tpx=2&L=0",
        "Export?tpx=0011&L=0",
        "Export?tpx=&L=0",
    ),
    make_page(9, "https://stats.example/old.htm?padre=10358", f"{SITE}?capsel=20"),
    make_page(10, "https://stats.example/bare.htm?padre=10358"),
    *(
        make_page(20 + step, f"{SITE}?nota={step}", f"?nota={step + 1}", "?nota=1")
        for step in range(1, 40)
    ),
    make_page(70, f"{SITE}?orphan", "?orphan"),
    make_page(71, f"{SITE}?failed", html=None),
]

_SECTIONS_RESOURCE = make_resource("g1", "BCN_SeccionsCensals", "JSON")

_CATALOGS = [
    catalog(
        1,
        "08019",
        make_dataset(
            "d1",
            REGISTER_TITLE,
            make_resource("r1", fmt=None),
            make_resource("old"),
            make_resource("r2", "x"),
        ),
    ),
    catalog(2, "08019", body='{"result":{"results":[{"id":"d1"}]}'),
    catalog(3, "08019"),
    catalog(
        4,
        "08019",
        make_dataset(
            "d1",
            REGISTER_TITLE,
            make_resource("r1", fmt=None),
            make_resource("r2", "x"),
        ),
    ),
    catalog(
        5,
        "08019",
        make_dataset("d0", None),
        make_dataset(
            "d1",
            REGISTER_TITLE,
            make_resource("r2", "x"),
            make_resource("r1", fmt=""),
            make_resource("r1"),
            make_resource(None),
        ),
        make_dataset("d2", REGISTER_TITLE, make_resource("old", "Año")),
        make_dataset(
            None,
            GEOGRAPHY_TITLE,
            {**_SECTIONS_RESOURCE, "id": None},
            {**_SECTIONS_RESOURCE, "id": "g0", "format": "json"},
            _SECTIONS_RESOURCE,
        ),
        {
            "id": 7,
            "title_translated": "not an object",
            "resources": [5, None, {"id": 8}],
        },
        "not a dataset",
    ),
    catalog(6, "08019", body='{"result":{"results":[]}} trailing'),
    catalog(
        7,
        "28079",
        make_dataset("d3", REGISTER_TITLE),
        make_dataset("d4", REGISTER_TITLE, make_resource("r1")),
    ),
    catalog(8, "46250", body=None),
    catalog(
        9,
        "41091",
        make_dataset("d5", REGISTER_TITLE, make_resource("r9")),
        make_dataset("d6", GEOGRAPHY_TITLE, _SECTIONS_RESOURCE),
    ),
]

_FETCHES = [
    make_fetch_row(1, make_records_response(record("999"), record("1", district="9"))),
    make_fetch_row(
        2,
        make_records_response(
            record("10"),
            record("10"),
            record(15, 1, 2, SEXE=1, EDAT_1=70),
            record("4", "001", "123", SEXE="9", EDAT_1="999"),
            record("0", SEXE=None, EDAT_1="100"),
            record("5", Data_Referencia="2023-03-26T02:30:00"),
            record("6", Data_Referencia="2023-10-29T02:30:00"),
            record("7", Data_Referencia="2021-01-01T23:59:59", EDAT_1="7"),
            record("8", Data_Referencia="2023-03-12T02:30:00"),
            record("1", Data_Referencia="2023-02-30T00:00:00"),
            record("1", Data_Referencia="2023-01-01 00:00:00"),
            record(".."),
            record(" 3", "NC", None),
            record("1234567890"),
            {},
        ),
        fetched_at=make_timestamp(10),
    ),
    make_fetch_row(
        3,
        json.dumps(make_records_response(record("1")))[:-1],
        fetched_at=make_timestamp(11),
    ),
    make_fetch_row(
        4,
        make_records_response(record("20", "2")),
        page_no=1,
        fetched_at=make_timestamp(12),
    ),
    make_fetch_row(5, make_records_response(), page_no=1),
    make_fetch_row(6, make_records_response(7, record("30", "2"), None, [1]), "r2"),
    make_fetch_row(7, make_records_response(record("40", "3")), "r2", page_no=5),
    make_fetch_row(8, [], "r2", page_no=5),
    make_fetch_row(
        9, {"success": False, "error": "Too many requests"}, "r2", page_no=7
    ),
    make_fetch_row(10, None, "r2", page_no=6),
    make_fetch_row(11, make_records_response(record("50")), "old"),
    make_fetch_row(12, make_records_response(record("60")), municipality_code="28079"),
    make_fetch_row(
        13,
        [
            make_geography_record("01", "001", "0 0, 1 0,1 1, 0 0"),
            make_geography_record("01", "002", "5 5, 6 6", "02"),
            make_geography_record("01", "002", " 1 1 , 2 2", "03"),
            make_geography_record("01", "003", None, None),
            {**make_geography_record("02", "001", "6 6"), "extra": 1},
            make_geography_record(None, "009", "0 0"),
            {**make_geography_record("03", "001", "9 9"), "s": 4},
        ],
        "g1",
    ),
    make_fetch_row(14, "[{'z': '01'}]", "g1"),
]


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::3]


EDGE_CASE_TABLES = {
    "atlas_rows": _with_duplicates(_ATLAS_ROWS),
    "census_rows": _with_duplicates(_CENSUS_ROWS),
    "rent_rows": _with_duplicates(_RENT_ROWS),
    "house_price_rows": _with_duplicates(_HOUSE_PRICE_ROWS),
    "cpi_rows": _with_duplicates(_PRICE_ROWS),
    "export_files": _EXPORT_FILES,
    "index_pages": _PAGES,
    "catalog_docs": _CATALOGS,
    "resource_docs": _FETCHES,
    "register_dictionary": [
        label("SEXE", "1", "Woman"),
        label("SEXE", "1", "Female"),
        label("sexe", "9", "Not stated"),
        label("EDAT_1", "30", "30 years"),
        label("EDAT_1", "30", "30 years"),
        label("EDAT_1", "1", "1 year"),
        label("EDAT_1", "999", None),
        label("SEXE", None, "Blank"),
        label(None, "70", "No field"),
    ],
    "provinces": [
        {
            "province_code": code,
            "province_name": f"P{code}",
            "community_code": community,
            "community_name": community,
        }
        for code, community in (("08", "09"), ("17", "09"), ("28", "13"))
    ],
    "cpi_classes": [
        {"class_pos": position, "label": text}
        for position, text in (
            (0, "General"),
            (7, "0111 Bread, n.e.c. "),
            (9, "0112 Meat"),
            (8, "0111 Second label"),
        )
    ],
}
