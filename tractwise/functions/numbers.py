"""Parsers for the number formats used in the source data. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for every value that parse_number accepts.
_DECIMAL_TYPE = "decimal(22,6)"


def parse_number(text: Column) -> Column:
    """Parse a Spanish-formatted number as a double: ``1.234,5`` is 1234.5 and ``12.340`` is 12340."""
    cleaned = F.replace(F.trim(text), F.lit("."))
    value = F.replace(cleaned, F.lit(","), F.lit(".")).try_cast("double")
    # Adding 0.0 normalises the negative zero produced by "-0,0".
    return F.when(cleaned.rlike(r"\A[+-]?[0-9]{1,15}(?:,[0-9]{1,6})?\z"), value + 0.0)


def parse_count(text: Column) -> Column:
    """Parse a population count as a bigint, accepting ``.`` or ``,`` as the thousands separator."""
    cleaned = F.replace(F.replace(F.trim(text), F.lit(".")), F.lit(","))
    return F.when(cleaned.rlike(r"\A[+-]?[0-9]{1,12}\z"), cleaned.try_cast("bigint"))


def parse_decimal_point(text: Column) -> Column:
    """Parse a finite number that uses a decimal point. A plain cast would also accept ``NaN`` and ``1d``."""
    value = text.try_cast("double")
    is_well_formed = text.rlike(
        r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
    )
    return F.when(is_well_formed & (F.abs(value) < float("inf")), value)


def parse_digits(text: Column, max_digits: int = 9) -> Column:
    """Parse a digits-only string as a bigint, rejecting signs, spaces and separators."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def zero_pad(number: Column, width: int = 2) -> Column:
    """Left-pad an integer with zeros to ``width``. Longer numbers are never truncated."""
    text = number.cast("string")
    return F.when(
        number.between(0, 10**width - 1), F.lpad(text, width, "0")
    ).otherwise(text)


def parse_code(text: Column) -> Column:
    """Normalise a district or neighbourhood number to a code of at least two digits: ``7`` and ``007`` give ``07``."""
    return F.when(parse_digits(text).isNotNull(), zero_pad(text.try_cast("bigint")))


def exact_mean(value: Column) -> Column:
    """Compute the mean of parsed numbers using an exact decimal sum, so the result is independent of row order."""
    return F.try_divide(F.sum(value.cast(_DECIMAL_TYPE)).cast("double"), F.count(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of the non-null values, or null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
