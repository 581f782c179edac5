"""Jobs that filter rows and project or rename columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.places import DISTRICT_KEY, PLACE_KEY
from tractwise.operators.levels import drop_empty_columns, split_levels
from tractwise.operators.projection import (
    CodeFilter,
    coalesce_hierarchy,
    filter_codes,
    filter_labels,
    filter_measure,
    project_columns,
    rename_and_concat,
    rename_by_position,
    rename_columns,
)
from tractwise.operators.stacking import union_tagged
from tractwise.plans.analysis.figures import BOTH_SEXES
from tractwise.plans.datasets.atlas import parse_valid_lines
from tractwise.plans.datasets.census import PLACE_LABEL_COLUMNS, parse_census_lines
from tractwise.plans.loads.files import load_dataset_files
from tractwise.sources.formats import INDICATOR_CODES
from tractwise.sources.tables import read_table
from tractwise.vocabulary import COUNTRY_CODE, TOTAL

_CATALAN_PROVINCES = ("08", "17", "25", "43")
_ALL_LEVELS = {
    "National": (),
    "Province": ("province_code",),
    "Municipality": ("province_code", "municipality_code"),
    "Districts": ("province_code", *DISTRICT_KEY),
    "Sections": ("province_code", *PLACE_KEY),
}


def rent_variation_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the year-over-year rent change lines, which the rent table excludes."""
    lines = filter_measure(
        read_table(spark, input_dir, "rent_rows"), "tipo_de_dato", "Variación anual"
    )
    return lines.drop("landed_at", "total_nacional")


def regional_atlas_lines(
    spark: SparkSession, input_dir: str, provinces: CodeFilter = _CATALAN_PROVINCES
) -> DataFrame:
    """Extract the valid atlas lines for the given provinces, for use by a regional office."""
    candidates = filter_labels(
        read_table(spark, input_dir, "atlas_rows"), "municipalities", provinces
    )
    lines = filter_codes(parse_valid_lines(candidates), "province_code", provinces)
    return lines.select(
        "export_id", "line_no", *PLACE_KEY, "year", "indicator", "value"
    )


def english_headed_rents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename the rent columns to English, raising an error on any unmapped column."""
    column_mapping = {
        "distritos": "district",
        "tipo_de_dato": "measure",
        "periodo": "period",
        "total": "figure",
    }
    lines = read_table(spark, input_dir, "rent_rows").drop(
        "landed_at", "total_nacional"
    )
    return rename_columns(
        lines,
        {"export_id": "export_id", "line_no": "line_no", **column_mapping},
        strict=True,
    )


def english_headed_atlas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename the atlas columns to English by position."""
    metadata_columns = ["export_id", "line_no", "landed_at", "table_no"]
    data_columns = [
        "municipality",
        "district",
        "section",
        "indicator",
        "sex",
        "age",
        "nationality",
        "period",
        "figure",
    ]
    return rename_by_position(
        read_table(spark, input_dir, "atlas_rows"), [*metadata_columns, *data_columns]
    )


def self_describing_rents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add country and subject columns to the rent lines, so they can be unioned with other sources."""
    return project_columns(
        read_table(spark, input_dir, "rent_rows"),
        constants={"country_code": COUNTRY_CODE, "subject": "Rents"},
        copies={"area": "distritos", "figure": "total"},
        drop=["landed_at", "total_nacional", "distritos", "total"],
    )


def census_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the most granular place label available for each census line."""
    with_location = coalesce_hierarchy(
        read_table(spark, input_dir, "census_rows"), PLACE_LABEL_COLUMNS, "location"
    )
    return with_location.select("export_id", "line_no", "location")


def population_lines_by_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag each published population total with one of the five geographic levels, from national to section."""
    is_total = (F.col("sexo") == BOTH_SEXES) & (F.col("edad") == TOTAL)
    is_place = F.isnotnull("province_code") | (F.col("location") == "Total Nacional")
    lines = parse_census_lines(read_table(spark, input_dir, "census_rows")).filter(
        is_total & is_place
    )
    totals = lines.select(
        "year", F.col("value").alias("population"), "province_code", *PLACE_KEY
    )
    return union_tagged(split_levels(totals, _ALL_LEVELS), "level")


def first_edition_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lines of the first census edition, dropping the columns its exports did not populate."""
    lines = (
        read_table(spark, input_dir, "census_rows")
        .filter(F.col("edition") == 0)
        .drop("edition", "landed_at")
    )
    return drop_empty_columns(lines, keep=["export_id", "line_no"])


def indicator_place_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate the codes of each indicator line into the place keys used by the other datasets."""
    key_columns = {
        "municipality_code": INDICATOR_CODES[:2],
        "district_id": INDICATOR_CODES[:3],
        "section_id": INDICATOR_CODES,
    }
    lines = load_dataset_files(spark, input_dir, "indicators").rows
    return rename_and_concat(
        lines,
        {
            "export_id": ["export_id"],
            "line_no": ["line_no"],
            **key_columns,
            "name": ["nombre"],
        },
    )
