"""The yearly rent index per district and municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.numbers import parse_number
from tractwise.functions.periods import is_year
from tractwise.functions.places import CODE_SPANS, DISTRICT_KEY
from tractwise.operators.aggregation import rollup_mean
from tractwise.operators.cleaning import slice_codes
from tractwise.operators.levels import split_levels
from tractwise.operators.projection import filter_measure
from tractwise.operators.stacking import union_tagged
from tractwise.plans.datasets.dataset import (
    LEVEL_KEYS,
    Dataset,
    rename_keys_to_headers,
    rename_headers_to_keys,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import load_table
from tractwise.vocabulary import COUNTRY_CODE, INDEX_LABEL

_CODE_COLUMNS = ("province_code", *DISTRICT_KEY)
_VALUE_HEADER = "Household rental index"


def parse_rent_lines(rent_rows: DataFrame) -> DataFrame:
    """Parse codes, ``year`` and ``rental_index`` from district index lines, excluding rates and national rows."""
    index_rows = filter_measure(rent_rows, "tipo_de_dato", INDEX_LABEL).filter(
        is_year(F.col("periodo"))
    )
    with_codes = slice_codes(
        index_rows, {code: ("distritos", *CODE_SPANS[code]) for code in _CODE_COLUMNS}
    )
    return with_codes.filter(F.isnotnull("district_code")).withColumns(
        {
            "year": F.col("periodo").try_cast("int"),
            "rental_index": parse_number(F.col("total")),
        }
    )


def build_rent_table(rent_rows: DataFrame) -> DataFrame:
    """Return all district values, including duplicates, plus their unweighted mean per municipality and year."""
    districts = parse_rent_lines(rent_rows).select(
        F.lit(COUNTRY_CODE).alias("country_code"),
        *_CODE_COLUMNS,
        "year",
        "rental_index",
    )
    group_keys = ["country_code", "province_code", "municipality_code", "year"]
    return rollup_mean(districts, group_keys, "district_code", ["rental_index"])


def rent_levels(table: StoredTable) -> dict[str, DataFrame]:
    """Split the stored index into ``Municipality`` and ``Districts`` tables."""
    return split_levels(
        table.read(), {name: LEVEL_KEYS[name] for name in ("Municipality", "Districts")}
    )


def _build(spark: SparkSession, input_dir: str, folder: JobFolder) -> None:
    rows, quarantine = load_table(spark, input_dir, "rent_rows")
    table = rename_keys_to_headers(build_rent_table(rows)).withColumnRenamed(
        "rental_index", _VALUE_HEADER
    )
    folder.publish(table, "tsv", quarantine=quarantine)


def _rows(table: StoredTable) -> DataFrame:
    all_levels = rename_headers_to_keys(union_tagged(rent_levels(table), "level"))
    return all_levels.select(
        "level",
        "country_code",
        *_CODE_COLUMNS,
        "year",
        F.col(_VALUE_HEADER).alias("rental_index"),
    )


RENTS = Dataset("rental_price_index", _build, rent_levels, _rows)


def rental_price_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the yearly rent index per district, with each municipality's mean.

    Both levels are stored as one TSV table, which later runs reuse.
    """
    return _rows(RENTS.stored(spark, input_dir, output_dir))
