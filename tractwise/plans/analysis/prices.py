"""Comparisons and inflation adjustments of incomes, rents and house prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.columns import all_not_null
from tractwise.functions.places import (
    DISTRICT_KEY,
    PLACE_YEAR_KEY,
    is_district,
    geographic_level,
    previous_year_value,
)
from tractwise.operators.projection import rename_columns
from tractwise.plans.analysis.figures import (
    district_rents,
    general_price_index,
    net_incomes,
)
from tractwise.plans.datasets.house_prices import (
    MARKET_COLUMNS,
    parse_index_lines,
    build_province_table,
)
from tractwise.sources.tables import read_table


def _deflate(col_name: str) -> Column:
    return 100 * F.col(col_name) / F.col("price_index")


def real_income(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deflate each place's income by the consumer price index and compute its ratio to the previous calendar year."""
    cpi = general_price_index(read_table(spark, input_dir, "cpi_rows"), "year")
    incomes = net_incomes(read_table(spark, input_dir, "atlas_rows")).join(
        cpi, "year", "left"
    )
    deflated = incomes.select(
        geographic_level(),
        *PLACE_YEAR_KEY,
        "net_income",
        "price_index",
        _deflate("net_income").alias("real_income"),
    )
    return deflated.withColumn(
        "real_ratio", F.try_divide("real_income", previous_year_value("real_income"))
    )


def real_house_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deflate each province's quarterly house price index and compute its ratio to the running maximum."""
    lines = parse_index_lines(read_table(spark, input_dir, "house_price_rows"))
    provinces = rename_columns(
        build_province_table(lines, read_table(spark, input_dir, "provinces")),
        MARKET_COLUMNS,
    )
    valid_prices = provinces.filter(
        all_not_null(["province_code", "quarter"]) & (F.col("whole_market") > 0)
    )
    cpi = general_price_index(
        read_table(spark, input_dir, "cpi_rows"), "year", "quarter"
    )
    deflated = valid_prices.join(cpi, ["year", "quarter"]).select(
        "province_code",
        "year",
        "quarter",
        "whole_market",
        "price_index",
        _deflate("whole_market").alias("real_index"),
    )
    running_max = F.max("real_index").over(
        Window.partitionBy("province_code").orderBy("year", "quarter")
    )
    return deflated.withColumn("peak_ratio", F.col("real_index") / running_max)


def rent_income_gap(
    spark: SparkSession, input_dir: str, base_year: int = 2015
) -> DataFrame:
    """Compare rent and income growth per district since ``base_year``; ``pressure`` exceeds 1 if rents grew faster."""
    rents = district_rents(read_table(spark, input_dir, "rent_rows")).filter(
        F.col("rental_index") > 0
    )
    incomes = net_incomes(read_table(spark, input_dir, "atlas_rows")).filter(
        is_district() & (F.col("net_income") > 0)
    )
    joined = rents.join(incomes, [*DISTRICT_KEY, "year"]).filter(
        F.col("year") >= base_year
    )

    def growth(name: str) -> Column:
        return F.col(name) / F.max(
            F.when(F.col("year") == base_year, F.col(name))
        ).over(Window.partitionBy(*DISTRICT_KEY))

    ratios = joined.select(
        *DISTRICT_KEY,
        "year",
        growth("rental_index").alias("rent_ratio"),
        growth("net_income").alias("income_ratio"),
    )
    return ratios.filter(F.isnotnull("rent_ratio")).withColumn(
        "pressure", F.col("rent_ratio") / F.col("income_ratio")
    )
