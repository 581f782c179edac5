"""Source labels used by the statistics office and their English equivalents in the output tables."""

COUNTRY_CODE = "ES"
LOCAL_TIMEZONE = "Europe/Madrid"

# Separates the parts of an indicator name, e.g. "Low income share ~ Sex:Males ~ Age:>64".
NAME_SEPARATOR = " ~ "
TOTAL = "Total"

# Headers of the key columns in the output tables.
KEY_HEADERS = {
    "country_code": "Country code",
    "community_code": "Autonomous community code",
    "community_name": "Autonomous community name",
    "province_code": "Province code",
    "province_name": "Province name",
    "municipality_code": "Municipality code",
    "municipality_name": "Municipality name",
    "district_code": "District code",
    "section_code": "Section code",
    "year": "Year",
    "quarter": "Quarter",
    "month": "Month",
}

# Headers of the geography columns in the section-level output table.
GEOGRAPHY_HEADERS = {
    "district_name": "District name",
    "geometry_etrs89": "Geometry ETRS89",
    "geometry_wgs84": "Geometry WGS84",
    "neighborhood_name": "Neighborhood name",
    "aeb_code": "AEB code",
    "neighborhood_code": "Neighborhood code",
}

# Price export labels for the index level (as opposed to its rates of change) and the all-items category.
INDEX_LABEL = "Índice"
GENERAL_INDEX_LABEL = "Índice general"

# Suffixes of quarterly periods.
QUARTERS = {"QI": 1, "QII": 2, "QIII": 3, "QIV": 4}

# Subgroup labels of the income atlas.
ATLAS_NATIONALITIES = {"Extranjera": "Foreign"}
ATLAS_AGES = {
    "Less than 18 years": "<18",
    "From 18 to 64 years old": "18-64",
    "65 and over": ">64",
}

# English translations of atlas indicators that are published in Spanish only.
ATLAS_ENGLISH_INDICATORS = {
    "Tamaño medio del hogar": "Average size of households",
    "Fuente de ingreso: otras prestaciones": "Source:Other benefits ~ Average per person gross income",
    "Fuente de ingreso: otros ingresos": "Source:Other incomes ~ Average per person gross income",
    "Fuente de ingreso: pensiones": "Source:Pension ~ Average per person gross income",
    "Fuente de ingreso: prestaciones por desempleo": "Source:Unemployment benefits ~ Average per person gross income",
    "Fuente de ingreso: salario": "Source:Salary ~ Average per person gross income",
    "Porcentaje de hogares unipersonales": "Percentage of single-person households",
}

# The year of the first annual census. Later editions are identified only by their ordinal position.
FIRST_CENSUS_YEAR = 2021

# Subgroup labels of the census.
CENSUS_SEXES = {"Hombre": "Males", "Mujer": "Females", "Ambos sexos": "Total"}
CENSUS_BIRTHPLACES = {"España": "Spain", "Extranjero": "Foreign country"}
CENSUS_NATIONALITIES = {"Española": "Spanish", "Extranjera": "Foreign"}
CENSUS_DETAILED_BIRTHPLACES = {
    "Mismo municipio": "Born in the same municipality",
    "Distinto municipio de la misma provincia": "Born in a municipality of the same province",
    "Distinta provincia de la misma comunidad": "Born in a municipality of the same autonomous community",
    "Distinta comunidad": "Born in a municipality of another autonomous community",
    "Nacido en el extranjero": "Born in another country",
}

# Substring replacements that shorten a census age band label, applied in this order.
AGE_BAND_REPLACEMENTS = (
    ("De ", ""),
    (" años", ""),
    (" a ", "-"),
    (" y más", ""),
    ("100", ">99"),
)

# Index types of the house price index.
HOUSING_MARKETS = {
    "General": "Whole housing market",
    "New dwelling": "First-hand housing market",
    "Second-hand dwelling": "Second-hand housing market",
}
