"""Jobs that apply the cleaning operators to raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.numbers import parse_digits
from tractwise.functions.places import CODE_SPANS, DISTRICT_KEY
from tractwise.operators import cleaning
from tractwise.plans.analysis.figures import district_rents
from tractwise.plans.datasets.register import broad_age_group
from tractwise.plans.loads.files import load_dataset_files
from tractwise.plans.loads.records import current_records
from tractwise.plans.steps.arranging import census_locations
from tractwise.sources.documents import parse_datastore_fetches
from tractwise.sources.tables import read_table
from tractwise.vocabulary import (
    CENSUS_NATIONALITIES,
    CENSUS_SEXES,
    GENERAL_INDEX_LABEL,
    INDEX_LABEL,
)


def _read_export_columns(
    spark: SparkSession, input_dir: str, table_name: str, *columns: str
) -> DataFrame:
    return read_table(spark, input_dir, table_name).select(
        "export_id", "line_no", *columns
    )


def _read_register_fields(
    spark: SparkSession, input_dir: str, *fields: str
) -> DataFrame:
    records = current_records(
        parse_datastore_fetches(read_table(spark, input_dir, "resource_docs"), fields)
    )
    return records.toDF(*(name.lower() for name in records.columns))


def atlas_line_figures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the value of each atlas line as a number."""
    return cleaning.clean_decimals(
        _read_export_columns(spark, input_dir, "atlas_rows", "total"), ["total"]
    )


def census_line_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the value of each census line as a population count."""
    return cleaning.clean_counts(
        _read_export_columns(spark, input_dir, "census_rows", "total"), ["total"]
    )


def rent_line_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the label of each rent line into its place codes and district name."""
    slices = {code: ("distritos", *CODE_SPANS[code]) for code in DISTRICT_KEY} | {
        "district_name": ("distritos", 9, None)
    }
    return cleaning.slice_codes(
        _read_export_columns(spark, input_dir, "rent_rows", "distritos"), slices
    )


def census_line_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the four place codes from the location of each census line."""
    return cleaning.decode_location(census_locations(spark, input_dir), "location")


def numeric_unemployment_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether the unemployment rate of each indicator line is numeric."""
    lines = load_dataset_files(spark, input_dir, "indicators").rows.select(
        "export_id", "line_no", "pct_paro"
    )
    return cleaning.flag_numeric(lines, "pct_paro", "is_numeric")


def census_line_subgroups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Translate the sex and nationality labels of each census line."""
    translations = {"sexo": CENSUS_SEXES, "nacionalidad": CENSUS_NATIONALITIES}
    return cleaning.recode_labels(
        _read_export_columns(spark, input_dir, "census_rows", *translations),
        translations,
    )


def census_line_age_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise the age band of each census line to its short form."""
    return cleaning.normalise_age_bands(
        _read_export_columns(spark, input_dir, "census_rows", "edad"), "edad"
    )


def _join_rents_to_prices(
    spark: SparkSession, input_dir: str, prices: DataFrame, output_column: str
) -> DataFrame:
    yearly_prices = (
        cleaning.clean_decimals(prices, ["total"])
        .groupBy("year")
        .agg(F.min("total").alias(output_column))
    )
    # Safe to broadcast: at most one row per four-digit year.
    return district_rents(read_table(spark, input_dir, "rent_rows")).join(
        F.broadcast(yearly_prices), "year", "left"
    )


def rents_with_year_end_house_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each district's yearly rent index to the fourth-quarter national house price index."""
    is_national_index = (
        F.isnull("community")
        & (F.col("index_type") == "General")
        & (F.col("indices_and_rates") == "Index")
    )
    quarterly_prices = cleaning.split_quarters(
        read_table(spark, input_dir, "house_price_rows").filter(is_national_index),
        "periodo",
    )
    return _join_rents_to_prices(
        spark,
        input_dir,
        quarterly_prices.filter(F.col("quarter") == 4),
        "house_price_index",
    )


def rents_with_year_end_consumer_prices(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Join each district's yearly rent index to December's general consumer price index."""
    is_general_index = (F.col("clases") == GENERAL_INDEX_LABEL) & (
        F.col("tipo_de_dato") == INDEX_LABEL
    )
    monthly_prices = cleaning.split_months(
        read_table(spark, input_dir, "cpi_rows").filter(is_general_index), "periodo"
    )
    return _join_rents_to_prices(
        spark,
        input_dir,
        monthly_prices.filter(F.col("month") == 12),
        "consumer_price_index",
    )


def register_record_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Zero-pad the district and neighbourhood codes of each current register record to two digits."""
    records = _read_register_fields(spark, input_dir, "Codi_Districte", "Codi_Barri")
    return cleaning.pad_codes(records, ["codi_districte", "codi_barri"])


def register_record_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast the count of each current register record to an integer; suppressed counts become null."""
    return cleaning.cast_counts(
        _read_register_fields(spark, input_dir, "Valor"), ["valor"], strict=False
    )


def register_record_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the local date of each current register record to UTC."""
    return cleaning.local_to_utc(
        _read_register_fields(spark, input_dir, "Data_Referencia"), "data_referencia"
    )


def register_record_age_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply custom transforms to each current register record: bin ages into broad groups and parse counts strictly."""
    records = _read_register_fields(spark, input_dir, "EDAT_1", "Valor")
    return cleaning.transform_columns(
        records, {"edat_1": broad_age_group, "valor": parse_digits}
    )
