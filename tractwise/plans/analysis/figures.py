"""Base metrics shared by the analyses. Unless noted, duplicates for a place and period resolve to the minimum value."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.numbers import exact_mean
from tractwise.functions.places import DISTRICT_KEY, PLACE_YEAR_KEY, is_section
from tractwise.plans.datasets.atlas import NET_INCOME, parse_valid_lines
from tractwise.plans.datasets.census import parse_census_lines
from tractwise.plans.datasets.consumer_prices import parse_index_lines
from tractwise.plans.datasets.rents import parse_rent_lines
from tractwise.vocabulary import GENERAL_INDEX_LABEL, TOTAL

BOTH_SEXES = "Ambos sexos"

# Maps each census count used by the analyses to the subgroup column and value that select it.
_CENSUS_COUNTS = {
    "population": ("edad", TOTAL),
    "foreign_nationals": ("nacionalidad", "Extranjera"),
    "spanish_nationals": ("nacionalidad", "Española"),
}


def _conditional_mins(conditions: Mapping[str, Column]) -> list[Column]:
    return [
        F.min(F.when(condition, F.col("value"))).alias(name)
        for name, condition in conditions.items()
    ]


def filter_indicator_rows(
    atlas_df: DataFrame, indicators: Mapping[str, str]
) -> DataFrame:
    """Return the valid atlas rows for the given indicators."""
    # Unlike the comparison on trimmed labels, this predicate is pushed down to the scan and skips other tables' blocks.
    candidates_df = atlas_df.filter(
        reduce(
            or_, (F.col("indicator").contains(label) for label in indicators.values())
        )
    )
    return parse_valid_lines(candidates_df).filter(
        F.col("indicator").isin(*indicators.values())
    )


def indicator_aggregates(indicators: Mapping[str, str]) -> list[Column]:
    """Build a minimum-value aggregate for each indicator. ``indicators`` maps column names to atlas labels."""
    return _conditional_mins(
        {name: F.col("indicator") == label for name, label in indicators.items()}
    )


def pivot_atlas_indicators(
    atlas_df: DataFrame, indicators: Mapping[str, str]
) -> DataFrame:
    """Pivot ``indicators`` to one column each, with one row per place-year that has a record for any of them."""
    return (
        filter_indicator_rows(atlas_df, indicators)
        .groupBy(*PLACE_YEAR_KEY)
        .agg(*indicator_aggregates(indicators))
    )


def net_incomes(atlas_df: DataFrame) -> DataFrame:
    """Return the non-null per-capita ``net_income`` of each place-year, at all geographic levels."""
    return pivot_atlas_indicators(atlas_df, {"net_income": NET_INCOME}).filter(
        F.isnotnull("net_income")
    )


def section_incomes(atlas_df: DataFrame) -> DataFrame:
    """Return :func:`net_incomes` filtered to sections."""
    return net_incomes(atlas_df).filter(is_section())


def section_counts(census_df: DataFrame, *metrics: str) -> DataFrame:
    """Return the given counts per section-year: ``population``, ``foreign_nationals`` or ``spanish_nationals``."""
    conditions = {
        name: F.col(_CENSUS_COUNTS[name][0]) == _CENSUS_COUNTS[name][1]
        for name in metrics
    }
    filtered_df = census_df.filter(
        (F.col("sexo") == BOTH_SEXES) & reduce(or_, conditions.values())
    )
    return (
        parse_census_lines(filtered_df)
        .filter(is_section())
        .groupBy(*PLACE_YEAR_KEY)
        .agg(*_conditional_mins(conditions))
    )


def inhabited_sections(census_df: DataFrame, atlas_df: DataFrame) -> DataFrame:
    """Return the section-years with a positive ``population``, with their ``net_income`` where published."""
    inhabited_df = section_counts(census_df, "population").filter(
        F.col("population") > 0
    )
    return inhabited_df.join(section_incomes(atlas_df), list(PLACE_YEAR_KEY), "left")


def district_rents(rent_df: DataFrame) -> DataFrame:
    """Return the ``rental_index`` per district-year. Duplicates are averaged, as in the rent table."""
    return (
        parse_rent_lines(rent_df)
        .groupBy(*DISTRICT_KEY, "year")
        .agg(exact_mean(F.col("rental_index")).alias("rental_index"))
    )


def general_price_index(cpi_df: DataFrame, *period_cols: str) -> DataFrame:
    """Return the mean general consumer ``price_index`` by ``period_cols``: ``year``, or ``year`` and ``quarter``.

    The result has a broadcast hint: years have four digits, so it is always small enough.
    """
    general_df = parse_index_lines(cpi_df).filter(
        (F.col("clases") == GENERAL_INDEX_LABEL) & F.isnotnull("month")
    )
    monthly_df = (
        general_df.groupBy("year", "month")
        .agg(F.min("value").alias("value"))
        .filter(F.col("value") > 0)
    )
    with_quarter_df = monthly_df.withColumn(
        "quarter", F.ceil(F.col("month") / 3).cast("int")
    )
    return F.broadcast(
        with_quarter_df.groupBy(*period_cols).agg(
            exact_mean(F.col("value")).alias("price_index")
        )
    )
