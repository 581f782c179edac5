"""Column cleaning operators. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import ColumnFunction, column, evaluate_once, quoted
from tractwise.functions.labels import age_band, slice_text, recode
from tractwise.functions.numbers import (
    parse_count,
    parse_decimal_point,
    parse_number,
    zero_pad,
)
from tractwise.functions.periods import (
    parse_local_time,
    parse_month,
    parse_quarter,
    to_utc,
)
from tractwise.functions.places import CODE_SPANS
from tractwise.vocabulary import LOCAL_TIMEZONE


def transform_columns(
    df: DataFrame, functions: Mapping[str, ColumnFunction]
) -> DataFrame:
    """Replace each named column with the result of its function, either an expression builder or a pandas UDF."""
    return df.withColumns(
        {name: function(column(name)) for name, function in functions.items()}
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through the new columns.

    Spark would otherwise inline each expression into every downstream filter on it and parse the same cell repeatedly.
    """
    computed = df.select(
        "*",
        evaluate_once(
            F.struct(*(value.alias(name) for name, value in columns.items()))
        ).alias("_costly"),
    )
    return computed.withColumns(
        {name: F.expr(f"_costly.{quoted(name)}") for name in columns}
    ).drop("_costly")


def clean_decimals(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse Spanish-formatted numbers as doubles. Suppressed and malformed values become null."""
    return transform_columns(df, dict.fromkeys(cols, parse_number))


def clean_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse counts with thousands separators as integers. Suppressed and malformed values become null."""
    return transform_columns(df, dict.fromkeys(cols, parse_count))


def _parsed_or_raise(text: Column, parsed: Column, expected: str) -> Column:
    """Return ``parsed``, raising if it is null for non-null text. Unlike a cast, this fails regardless of ANSI mode."""
    parse_error = F.raise_error(F.concat(F.lit(f"Not {expected}: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def cast_counts(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Cast plain integer strings to bigint. Invalid values fail the job if ``strict``, and otherwise become null."""

    def cast_to_bigint(text: Column) -> Column:
        parsed = text.try_cast("bigint")
        return _parsed_or_raise(text, parsed, "an integer") if strict else parsed

    return transform_columns(df, dict.fromkeys(cols, cast_to_bigint))


def pad_codes(df: DataFrame, cols: Iterable[str], width: int = 2) -> DataFrame:
    """Left-pad integer codes with zeros to ``width``, without truncating. Non-integer values become null."""
    return transform_columns(
        df, dict.fromkeys(cols, lambda code: zero_pad(code.try_cast("bigint"), width))
    )


def flag_numeric(df: DataFrame, col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: true where ``col`` is a finite decimal number, false for other text and for null."""
    return df.withColumn(output_col, parse_decimal_point(column(col)).isNotNull())


def slice_codes(
    df: DataFrame, slices: Mapping[str, tuple[str, int, int | None]]
) -> DataFrame:
    """Extract codes and names from labels. ``slices`` maps each new column to its source, first and last position."""
    return df.withColumns(
        {
            name: slice_text(column(source), first, last)
            for name, (source, first, last) in slices.items()
        }
    )


def decode_location(df: DataFrame, col: str) -> DataFrame:
    """Add the four location codes from a label of any level. A code is null if the label has too few leading digits."""
    max_length = max(last for _, last in CODE_SPANS.values())
    digits = F.regexp_extract(F.substring(column(col), 1, max_length), r"\A[0-9]*+", 0)
    codes = {
        name: F.when(
            F.octet_length("_digits") >= last,
            F.substring("_digits", first, last - first + 1),
        )
        for name, (first, last) in CODE_SPANS.items()
    }
    return (
        df.select("*", evaluate_once(digits).alias("_digits"))
        .withColumns(codes)
        .drop("_digits")
    )


def recode_labels(
    df: DataFrame, mappings: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Recode each column's values by exact match. Unmapped values are kept, and missing columns are skipped."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: recode(column(name), labels)
            for name, labels in mappings.items()
            if name in existing_cols
        }
    )


def normalise_age_bands(df: DataFrame, col: str) -> DataFrame:
    """Normalise Spanish age band labels to ``0-4`` ... ``>99``."""
    return transform_columns(df, {col: age_band})


def split_quarters(df: DataFrame, col: str) -> DataFrame:
    """Parse periods such as ``2023QIV`` into ``year`` and ``quarter``. Invalid periods give nulls."""
    year, quarter = parse_quarter(column(col))
    return with_columns_no_pushdown(df, {"year": year, "quarter": quarter})


def split_months(df: DataFrame, col: str, strict: bool = False) -> DataFrame:
    """Parse periods such as ``2024M01`` into ``year`` and ``month``. Invalid ones give nulls, or fail if ``strict``."""
    parts = dict(zip(("year", "month"), parse_month(column(col))))
    if strict:
        parts = {
            name: _parsed_or_raise(column(col), part, "a month")
            for name, part in parts.items()
        }
    return with_columns_no_pushdown(df, parts)


def local_to_utc(df: DataFrame, col: str, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Convert ISO local times in ``zone`` to UTC timestamps. Invalid times become null."""
    parsed = transform_columns(df, {col: parse_local_time})
    return transform_columns(parsed, {col: lambda local_time: to_utc(local_time, zone)})
