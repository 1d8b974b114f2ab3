"""Tests for column expressions against the Python standard library. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, struct

from barloom.functions.coverage import Coverage, exclusion_reason
from barloom.functions.numeric import floor_div
from barloom.functions.trading_time import (
    int_to_date,
    utc_to_local,
    local_to_utc,
    minute_of_day,
    trading_date,
    normalize_timezone,
    zone_names,
)
from tests.builders import calendar_fields, chicago, make_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        return [
            row[0]
            for row in make_df(
                spark, f"value {data_type}", [(value,) for value in values]
            )
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def to_epoch_seconds(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())


def test_trading_date_rolls_over_at_5pm_including_weekends(evaluate):
    times = [
        "2025-01-02 16:59",
        "2025-01-02 17:00",
        "2025-01-03 17:00",
        "2024-12-31 23:59",
    ]
    assert evaluate(
        trading_date(utc_to_local("value")), map(chicago, times), "bigint"
    ) == [
        20250102,
        20250103,
        20250104,
        20250101,
    ]


def test_calendar_fields_match_zoneinfo(evaluate):
    rng = random.Random(3)
    timestamps = [rng.randrange(-(10**9), 2 * 10**11) for _ in range(2000)]
    timestamps += [
        chicago(day) + 600 * step
        for day in ("2025-03-09", "2025-11-02", "2040-11-04")
        for step in range(30)
    ]
    fields = struct(
        trading_date(utc_to_local("value")), minute_of_day(utc_to_local("value"))
    )
    assert evaluate(fields, timestamps, "bigint") == [
        calendar_fields(ts) for ts in timestamps
    ]


def test_ambiguous_dst_time_uses_first_occurrence_and_nonexistent_time_fails_round_trip(
    evaluate,
):
    utc_ts = local_to_utc("value", "America/Chicago")
    local_times = [
        to_epoch_seconds("2025-11-02 01:30"),
        to_epoch_seconds("2025-03-09 02:30"),
    ]
    ambiguous, nonexistent = evaluate(
        struct(utc_ts, utc_to_local(utc_ts) == col("value")), local_times, "bigint"
    )
    assert ambiguous == (1762065000, True)
    assert not nonexistent[1]


def test_normalize_timezone_accepts_only_iana_names(evaluate):
    assert None not in evaluate(
        utc_to_local(lit(0), normalize_timezone(col("value"))), zone_names()
    )
    assert set(
        evaluate(
            normalize_timezone(col("value")),
            ["Not/AZone", "+02:00", "", "utc", "UTC ", "CST", "localtime"],
        )
    ) == {None}


def test_int_to_date_returns_null_for_invalid_dates(evaluate):
    actual = evaluate(
        int_to_date("value").cast("string"),
        [20240229, 20230229, 20241301, 99, -20240101, 2**31 - 1],
        "int",
    )
    assert actual == ["2024-02-29", None, None, None, None, None]


def test_floor_division_is_exact(evaluate):
    numbers = [-61, -60, -1, 0, 59, 2**62 + 1]
    assert evaluate(floor_div("value", 60), numbers, "bigint") == [
        number // 60 for number in numbers
    ]


def test_coverage_missing_count_completeness_and_exclusion_reason(spark):
    exceeds_tolerance = "MISSING_EXCEEDS_TOLERANCE"
    no_data = "NO_DATA"
    cases = {
        (30, 30, 0.0): (0, True, None),
        (29, 30, 0.0): (1, False, exceeds_tolerance),
        (27, 30, 0.1): (3, True, None),
        (24, 30, 0.2): (6, True, None),
        (21, 30, 0.3): (9, True, None),
        (35, 30, 0.0): (0, True, None),
        (0, 30, 1.0): (30, True, no_data),
        (0, 30, 0.99): (30, False, exceeds_tolerance),
        (0, 0, 0.0): (0, True, no_data),
    }
    coverage = Coverage(col("observed"), col("expected"), col("tolerance"))
    actual = make_df(
        spark, "observed int, expected int, tolerance double", cases
    ).select(coverage.missing, coverage.is_complete, exclusion_reason(coverage))
    assert actual.collect() == list(cases.values())


def test_negative_counts_raise_error(evaluate):
    with pytest.raises(SparkRuntimeException, match="negative"):
        evaluate(Coverage(col("value"), lit(30), lit(0.0)).is_complete, [-1], "int")
