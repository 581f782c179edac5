"""Parsers for years, quarters, months and local times. Invalid input returns null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions.labels import map_lookup
from tractwise.vocabulary import LOCAL_TIMEZONE, QUARTERS

_MONTH_PATTERN = r"\A[0-9]{4}M(?:0[1-9]|1[0-2])\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_SECONDS_PER_HOUR = 3600


def _parse_year_if_matches(period: Column, pattern: str) -> Column:
    return F.when(period.rlike(pattern), F.substring(period, 1, 4).try_cast("int"))


def is_year(period: Column) -> Column:
    """Return true if the period is exactly four digits. Provisional values such as ``2021 (p)`` do not match."""
    return period.rlike(r"\A[0-9]{4}\z")


def parse_quarter(period: Column) -> tuple[Column, Column]:
    """Parse a period such as ``2023QIV`` into year and quarter. An unknown suffix gives the year and a null quarter."""
    year = _parse_year_if_matches(period, r"\A[0-9]{4}")
    return year, F.when(
        year.isNotNull(), map_lookup(F.substr(period, F.lit(5)), QUARTERS)
    )


def parse_month(period: Column) -> tuple[Column, Column]:
    """Parse a period such as ``2024M01`` into year and month."""
    return _parse_year_if_matches(period, _MONTH_PATTERN), F.when(
        period.rlike(_MONTH_PATTERN), F.substring(period, 6, 2).try_cast("int")
    )


def parse_local_time(text: Column) -> Column:
    """Read a real calendar time written ``2023-01-01T00:00:00`` as a timestamp without zone."""
    is_well_formed = text.rlike(
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))


def _to_epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - F.expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``. Unlike a cast, this does not depend on the session time zone."""
    return F.expr(_EPOCH) + epoch_seconds.cast("interval second")


def _convert_time_zone(
    epoch_seconds: Column, convert: Callable[[Column, str], Column], zone: str
) -> Column:
    # from_utc_timestamp and to_utc_timestamp resolve the zone once per query; convert_timezone does so twice per row.
    return F.unix_seconds(convert(F.timestamp_seconds(epoch_seconds), zone))


def to_local_time(utc: Column, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert a UTC ``timestamp_ntz`` with second precision to local time in ``zone``."""
    return from_epoch_seconds(
        _convert_time_zone(_to_epoch_seconds(utc), F.from_utc_timestamp, zone)
    )


def to_utc(local: Column, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert a local ``timestamp_ntz`` with second precision from ``zone`` to UTC.

    Nonexistent and ambiguous times at DST transitions are interpreted as standard time.
    """
    local_seconds = _to_epoch_seconds(local)
    utc_seconds = _convert_time_zone(local_seconds, F.to_utc_timestamp, zone)
    # Spark resolves an ambiguous time to DST; only then does the instant an hour later have the same local time.
    is_ambiguous = (
        _convert_time_zone(utc_seconds + _SECONDS_PER_HOUR, F.from_utc_timestamp, zone)
        == local_seconds
    )
    return from_epoch_seconds(
        utc_seconds + F.when(is_ambiguous, _SECONDS_PER_HOUR).otherwise(0)
    )
