"""Resample 1-minute bars to longer intervals in one pre-aggregated shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod

from barloom.functions.columns import alias_columns
from barloom.functions.numeric import floor_div
from barloom.functions.ohlc import ohlc_aggregates
from barloom.functions.sessions import period_index, session_of, tpo_label
from barloom.schemas import BARS_30M, BARS_N_MINUTES, DAY_KEY, TIMESTAMP_COL, MINUTE_COL
from barloom.specs import PERIOD_MINUTES

BUCKET_MINUTE_COL = "bucket_ct_minute_of_day"


def buckets(bars: DataFrame, minutes: int = PERIOD_MINUTES) -> DataFrame:
    """Aggregate bars to one row per instrument, trading date and non-empty clock-aligned bucket.

    Stored calendar columns are assumed to be correct. An hour repeats when daylight saving time ends, so the grouping
    key also includes ``utc_minute``, the bucket's nominal start. ``bucket_start_utc`` and ``last_bar_utc`` are the
    timestamps of the first and last observed bars.
    """
    bucket_offset = pmod(MINUTE_COL, lit(minutes))
    return bars.groupBy(
        *DAY_KEY,
        (col(MINUTE_COL) - bucket_offset).alias(BUCKET_MINUTE_COL),
        (floor_div(TIMESTAMP_COL, 60) - bucket_offset).alias("utc_minute"),
    ).agg(
        F.min(TIMESTAMP_COL).alias("bucket_start_utc"),
        F.max(TIMESTAMP_COL).alias("last_bar_utc"),
        *alias_columns(ohlc_aggregates()),
        *_completeness_columns(count("*"), lit(minutes)),
    )


def half_hour_bars(bars: DataFrame) -> DataFrame:
    """Resample to 30-minute bars with session, period index, TPO label and ``last_bar_utc``.

    Partial and out-of-session buckets are kept.
    """
    labelled_df = with_session_labels(buckets(bars), BUCKET_MINUTE_COL)
    return labelled_df.withColumn(
        "derived_from_import_id", lit(None).cast("bigint")
    ).select(*BARS_30M.fieldNames(), "last_bar_utc")


def with_session_labels(df: DataFrame, minute_col: str) -> DataFrame:
    """Add ``session``, ``period_index`` and ``tpo``, derived from a minute-of-day column."""
    session_df = df.withColumns(
        {"session": session_of(minute_col), "period_index": period_index(minute_col)}
    )
    return session_df.withColumn("tpo", tpo_label("session", "period_index"))


def resample_to_intervals(bars: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Resample to several intervals in one scan by rolling up from buckets of their greatest common divisor."""
    if not intervals or any(minutes < 1 or 60 % minutes for minutes in intervals):
        raise ValueError(f"intervals must divide the hour: {intervals}")
    interval = col("interval_minutes")
    bucket_offset = pmod(BUCKET_MINUTE_COL, interval)
    return (
        buckets(bars, math.gcd(*intervals))
        .withColumn("interval_minutes", explode(lit(sorted(set(intervals)))))
        .withColumns(
            {
                name: col(name) - bucket_offset
                for name in (BUCKET_MINUTE_COL, "utc_minute")
            }
        )
        .groupBy(interval, *DAY_KEY, BUCKET_MINUTE_COL, "utc_minute")
        .agg(
            F.min("bucket_start_utc").alias("bucket_start_utc"),
            *alias_columns(
                ohlc_aggregates(first="bucket_start_utc", last="last_bar_utc")
            ),
            *_completeness_columns(F.sum("bar_count_1m"), interval),
        )
        .select(BARS_N_MINUTES.fieldNames())
    )


def _completeness_columns(observed: Column, expected: Column) -> list[Column]:
    return [
        observed.cast("int").alias("bar_count_1m"),
        (observed == expected).cast("int").alias("is_complete"),
    ]
