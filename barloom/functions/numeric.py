"""Arithmetic helpers that behave the same with and without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Return the exact integer quotient, rounded toward negative infinity, as a bigint."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def is_finite(value: Column | str) -> Column:
    """Return false for positive or negative infinity, and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def count_and_percent(conditions: dict[str, Column], total: Column) -> list[Column]:
    """Return ``<name>_count`` and ``<name>_pct`` aggregates for each named condition."""
    columns = []
    for name, condition in conditions.items():
        count = count_if(condition)
        columns += [
            count.alias(f"{name}_count"),
            percent(count, total).alias(f"{name}_pct"),
        ]
    return columns
