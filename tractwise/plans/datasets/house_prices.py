"""The quarterly house price index, published per community and expanded to provinces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.numbers import parse_number
from tractwise.operators.aggregation import repeated_figures
from tractwise.operators.cleaning import recode_labels, slice_codes, split_quarters
from tractwise.operators.joins import expand_to_provinces
from tractwise.operators.projection import filter_measure, move_to_front, rename_columns
from tractwise.operators.reshape import pivot_series
from tractwise.plans.datasets.dataset import (
    Dataset,
    rename_keys_to_headers,
    rename_headers_to_keys,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import load_table, read_table
from tractwise.vocabulary import HOUSING_MARKETS

MARKET_COLUMNS = dict(
    zip(
        HOUSING_MARKETS.values(),
        ("whole_market", "first_hand_market", "second_hand_market"),
    )
)

_COMMUNITY_QUARTER_KEYS = ("community_code", "year", "quarter")


def parse_index_lines(house_price_rows: DataFrame) -> DataFrame:
    """Filter to the three markets' index lines and parse ``community_code``, ``year``, ``quarter`` and ``value``."""
    index_rows = filter_measure(house_price_rows, "indices_and_rates", "Index")
    market_rows = recode_labels(
        index_rows.filter(F.col("index_type").isin(*HOUSING_MARKETS)),
        {"index_type": HOUSING_MARKETS},
    )
    with_codes = slice_codes(market_rows, {"community_code": ("community", 1, 2)})
    return split_quarters(with_codes, "periodo").withColumn(
        "value", parse_number(F.col("total"))
    )


def build_province_table(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return one row per province and quarter, with its community's minimum value for each market."""
    lines_with_year = lines.filter(F.isnotnull("year"))
    wide_df = pivot_series(
        lines_with_year,
        _COMMUNITY_QUARTER_KEYS,
        "index_type",
        "value",
        labels=list(MARKET_COLUMNS),
    )
    location_columns = [
        "community_code",
        "community_name",
        "province_code",
        "province_name",
    ]
    return move_to_front(expand_to_provinces(wide_df, provinces), location_columns)


def house_price_levels(table: StoredTable) -> dict[str, DataFrame]:
    """Return the stored index keyed by its only level, ``Province``."""
    return {"Province": table.read()}


def _build(spark: SparkSession, input_dir: str, folder: JobFolder) -> None:
    rows, quarantine = load_table(spark, input_dir, "house_price_rows")
    lines = parse_index_lines(rows)
    lines_with_year = lines.filter(F.isnotnull("year"))
    reports = {
        "bad_periods": lines.filter(F.isnull("quarter")).select(
            "export_id", "line_no", "periodo"
        ),
        "repeated_figures": repeated_figures(
            lines_with_year, [*_COMMUNITY_QUARTER_KEYS, "index_type"], "value"
        ),
    }
    table = build_province_table(lines, read_table(spark, input_dir, "provinces"))
    folder.publish(
        rename_keys_to_headers(table), "tsv", quarantine=quarantine, reports=reports
    )


def _rows(table: StoredTable) -> DataFrame:
    return rename_columns(rename_headers_to_keys(table.read()), MARKET_COLUMNS)


HOUSE_PRICES = Dataset("house_price_index", _build, house_price_levels, _rows)


def house_price_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the quarterly price index of the whole, first-hand and second-hand housing markets per province.

    National rows and unknown communities stay without a province, and a province without figures stays without a
    period. The table is stored as tab-separated text and reused; bad periods and repeated figures are reported.
    """
    return _rows(HOUSE_PRICES.stored(spark, input_dir, output_dir))
