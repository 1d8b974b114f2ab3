"""Expressions that map a minute of day to its window, session and 30-minute TPO period."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import char, coalesce, get, lit, pmod, split, when

from barloom.functions.columns import first_true_name
from barloom.functions.numeric import as_column, floor_div
from barloom.schemas import MINUTE_COL
from barloom.specs import DAY_MINUTES, ON, PERIOD_MINUTES, RTH, SESSIONS, IntradayWindow


def in_window(window: IntradayWindow, minute: Column | str = MINUTE_COL) -> Column:
    """Check whether ``minute`` is in a fixed window, using comparisons that allow Parquet predicate pushdown."""
    from_start = as_column(minute) >= window.start
    until_end = as_column(minute) <= window.end
    return from_start | until_end if window.wraps else from_start & until_end


def minutes_after(start: Column | str, minute: Column | str = MINUTE_COL) -> Column:
    """Return the minutes elapsed from ``start`` to ``minute``, wrapping around midnight if needed."""
    return pmod(as_column(minute) - as_column(start), lit(DAY_MINUTES))


def window_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the length in minutes of a window whose inclusive bounds are columns."""
    return minutes_after(start, end) + 1


def between_minutes(
    start: Column | str, end: Column | str, minute: Column | str = MINUTE_COL
) -> Column:
    """Check whether ``minute`` is in a window whose inclusive bounds are columns."""
    return minutes_after(start, minute) <= minutes_after(start, end)


def is_minute_of_day(value: Column | str) -> Column:
    return as_column(value).between(0, DAY_MINUTES - 1)


def session_of(minute: Column | str = MINUTE_COL) -> Column:
    """Return the session name, ``ON`` or ``RTH``, or null during the trading break from 16:00 to 16:59."""
    return first_true_name(
        {name: in_window(window, minute) for name, window in SESSIONS.items()}
    )


def session_start(session: Column | str = "session") -> Column:
    return when(as_column(session) == "RTH", RTH.start).when(
        as_column(session) == "ON", ON.start
    )


def session_minutes(session: Column | str = "session") -> Column:
    return when(as_column(session) == "RTH", RTH.minutes).when(
        as_column(session) == "ON", ON.minutes
    )


def period_in(window: IntradayWindow, minute: Column | str = MINUTE_COL) -> Column:
    """Return the zero-based index of the 30-minute period of ``window`` that contains ``minute``."""
    return floor_div(minutes_after(lit(window.start), minute), PERIOD_MINUTES).cast(
        "int"
    )


def period_index(minute: Column | str = MINUTE_COL) -> Column:
    """Return the 30-minute period index within the session: 0-30 overnight, 0-14 in regular hours, otherwise null."""
    return coalesce(
        *(
            when(in_window(window, minute), period_in(window, minute))
            for window in SESSIONS.values()
        )
    )


def rth_period_letter(period: Column | str) -> Column:
    """Return the letter (A to O) of a 30-minute period in regular trading hours."""
    return char(as_column(period) + ord("A"))


def tpo_label(session: Column | str, period: Column | str) -> Column:
    """Return a period's TPO label: a-z followed by aa, ab, ... overnight, and uppercase letters in regular hours."""
    labels = [prefix + letter for prefix in ("", "a") for letter in ascii_lowercase][
        : ON.periods
    ]
    overnight_label = get(split(lit(" ".join(labels)), " "), period)
    return when(as_column(session) == "ON", overnight_label).when(
        as_column(session) == "RTH", rth_period_letter(period)
    )
