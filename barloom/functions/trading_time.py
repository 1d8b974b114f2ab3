"""Time zone conversions and the Chicago trading calendar.

``epoch_seconds`` is a Unix timestamp. ``local_seconds`` is a wall-clock time, in seconds since 1970-01-01 00:00 local
time. Both are plain integers, so nothing here depends on the Spark session or system time zone.
"""

from __future__ import annotations

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    date_from_unix_date,
    dayofmonth,
    from_utc_timestamp,
    lit,
    pmod,
    split,
    timestamp_seconds,
    to_utc_timestamp,
    try_make_timestamp_ntz,
    unix_seconds,
    when,
)

from barloom.functions.numeric import as_column, clamp, floor_div
from barloom.specs import DAY_MINUTES, EXCHANGE_ZONE, TRADING_DAY

DAY_SECONDS = DAY_MINUTES * 60

# IANA time zones that Java only recognizes under a different name.
_JAVA_ZONE_NAMES = {"Factory": "UTC", "ROC": "Asia/Taipei"}


@cache
def zone_names() -> tuple[str, ...]:
    """Return all IANA time zone names."""
    return tuple(sorted(zoneinfo.available_timezones() - {"localtime"}))


def normalize_timezone(name: Column) -> Column:
    """Return a time zone name that Spark accepts, or null if ``name`` is not an exact IANA name."""
    valid_zones = split(lit(" ".join(zone_names())), " ")
    java_aliases = [when(name == iana, java) for iana, java in _JAVA_ZONE_NAMES.items()]
    return when(array_contains(valid_zones, name), coalesce(*java_aliases, name))


def utc_to_local(
    epoch_seconds: Column | str, zone: Column | str = EXCHANGE_ZONE
) -> Column:
    """Convert epoch seconds to local wall-clock seconds in ``zone``."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch_seconds), zone))


def local_to_utc(local_seconds: Column | str, zone: Column | str) -> Column:
    """Convert a local time in ``zone`` to epoch seconds, using the first occurrence if it is ambiguous.

    A nonexistent local time, such as one in a DST gap, is shifted forward. A round trip through ``utc_to_local``
    detects this.
    """
    return unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), zone))


def minute_of_day(local_seconds: Column | str) -> Column:
    return pmod(floor_div(local_seconds, 60), lit(DAY_MINUTES)).cast("int")


def trading_date(local_seconds: Column | str) -> Column:
    """Return the trading date of a Chicago local time. It rolls to the next calendar day at 17:00, even on weekends."""
    shifted = as_column(local_seconds) + TRADING_DAY.offset(0) * 60
    return date_to_int(date_from_unix_date(floor_div(shifted, DAY_SECONDS).cast("int")))


def date_to_int(date: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer."""
    return F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)


def int_to_date(value: Column | str) -> Column:
    """Convert a YYYYMMDD integer to a date, or null if it is not a valid date."""
    value = as_column(value)
    year = floor_div(value, 10_000).cast("int")
    month = (floor_div(value, 100) % 100).cast("int")
    day = value % 100
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(year.between(1, 9999), midnight.cast("date"))


def estimate_trading_date(epoch_seconds: Column | str, offset_days: int = 0) -> Column:
    """Return a timestamp's UTC date plus ``offset_days`` as YYYYMMDD.

    The UTC date is either the trading date or the day before it, and is clamped to stay within years 1 to 9999.
    """
    epoch_day = (
        clamp(floor_div(epoch_seconds, DAY_SECONDS), -719_000, 2_932_000) + offset_days
    )
    return date_to_int(date_from_unix_date(epoch_day.cast("int")))
