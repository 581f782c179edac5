"""Export format definitions for each dataset."""

from dataclasses import replace

from tractwise.sources.exports import ExportFormat

# The header of the indicator column differs for each atlas table.
ATLAS_FORMAT = ExportFormat(
    columns={
        "Municipalities": "municipalities",
        "Distritos": "distritos",
        "Secciones": "secciones",
        "Sex": "sex",
        "Age ranges": "age_ranges",
        "Nationality": "nationality",
        "Periodo": "periodo",
        "Total": "total",
    },
    required=[["Municipalities"], ["Periodo"], ["Total"]],
    allow_unknown=True,
    unknown_column="indicator",
    numbers=["table_no"],
)

CENSUS_FORMAT = ExportFormat(
    columns={
        "Sección censal": "seccion_censal",
        "Total Nacional": "total_nacional",
        "Provincias": "provincias",
        "Municipios": "municipios",
        "Secciones": "secciones",
        "Sexo": "sexo",
        "Edad (grupos quinquenales)": "edad",
        "Nacionalidad (española/extranjera)": "nacionalidad",
        "Lugar de nacimiento (España/extranjero)": "lugar_nacimiento",
        "Relación entre lugar de nacimiento y lugar de residencia": "relacion_nacimiento",
        "Total": "total",
    },
    required=[["Total"], ["Sección censal", "Secciones"]],
    numbers=["table_no"],
)

RENTS_FORMAT = ExportFormat(
    columns={
        "Total Nacional": "total_nacional",
        "Distritos": "distritos",
        "Tipo de dato": "tipo_de_dato",
        "Periodo": "periodo",
        "Total": "total",
    },
    required=[["Distritos"], ["Tipo de dato"], ["Periodo"], ["Total"]],
)

HOUSE_PRICES_FORMAT = ExportFormat(
    columns={
        "National Total": "national_total",
        "Autonomous Communities and Cities": "community",
        "Index type": "index_type",
        "Indices and rates": "indices_and_rates",
        "Periodo": "periodo",
        "Total": "total",
    },
    required=[
        ["Autonomous Communities and Cities"],
        ["Index type"],
        ["Indices and rates"],
        ["Periodo"],
        ["Total"],
    ],
    allow_unknown=True,
)

CONSUMER_PRICES_FORMAT = ExportFormat(
    columns={
        "Clases": "clases",
        "Tipo de dato": "tipo_de_dato",
        "Periodo": "periodo",
        "Total": "total",
    },
    required=[["Clases"], ["Tipo de dato"], ["Periodo"], ["Total"]],
    allow_unknown=True,
)

INDICATOR_CODES = ("cpro", "cmun", "dist", "secc")
INDICATOR_MEASURES = (
    "personas",
    "edad_media",
    "pct_titulados",
    "pct_paro",
    "viviendas",
    "pct_alquiler",
)
INDICATORS_FORMAT = ExportFormat(
    columns={name: name for name in (*INDICATOR_CODES, "nombre", *INDICATOR_MEASURES)},
    required=[[name] for name in INDICATOR_CODES],
    separator=",",
    allow_unknown=True,
)

ELECTRICITY_FORMAT = ExportFormat(
    columns={"Secciones": "secciones", "Percentil": "percentil", "Total": "total"},
    required=[["Secciones"], ["Percentil"], ["Total"]],
    allow_unknown=True,
)

# Formats of the datasets that are ingested as whole files.
FILE_FORMATS = {
    "census": CENSUS_FORMAT,
    "indicators": INDICATORS_FORMAT,
    "electricity": ELECTRICITY_FORMAT,
}

# Formats of the tables that hold one row per export line.
LINE_FORMATS = {
    "atlas_rows": ATLAS_FORMAT,
    "census_rows": replace(CENSUS_FORMAT, numbers=["edition", "table_no"]),
    "rent_rows": RENTS_FORMAT,
    "house_price_rows": HOUSE_PRICES_FORMAT,
    "cpi_rows": CONSUMER_PRICES_FORMAT,
}
