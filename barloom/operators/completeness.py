"""Completeness checks for stored bars: by half hour, by minute, by day and against the market calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    sequence,
    sort_array,
    when,
)

from barloom.functions.columns import explode_structs, build_struct
from barloom.functions.coverage import Coverage
from barloom.functions.numeric import clamp
from barloom.functions.sessions import in_window, minutes_after, session_start
from barloom.functions.trading_time import int_to_date, date_to_int
from barloom.operators.audit import last_runs
from barloom.operators.resample import BUCKET_MINUTE_COL
from barloom.schemas import DATE_COL, DAY_KEY, INSTRUMENT_COL
from barloom.specs import (
    DAY_MINUTES,
    PERIOD_MINUTES,
    SESSIONS,
    TRADING_DAY,
    IntradayWindow,
)


def summarize_instrument_coverage(
    instruments: DataFrame, imports: DataFrame, bars_30m: DataFrame
) -> DataFrame:
    """Summarize each instrument's date range, bar count, fraction of complete 30-minute buckets and latest import."""
    daily_counts = bars_30m.groupBy(DAY_KEY).agg(
        F.sum("bar_count_1m").alias("bars"),
        count("*").alias("buckets"),
        F.sum("is_complete").alias("complete"),
    )
    coverage = daily_counts.groupBy(INSTRUMENT_COL).agg(
        F.min(DATE_COL).alias("first_trading_date"),
        F.max(DATE_COL).alias("last_trading_date"),
        count("*").alias("day_count"),
        F.sum("bars").alias("bar_count"),
        F.sum("buckets").alias("bucket_count"),
        (F.sum("complete") / F.sum("buckets")).alias("complete_bucket_share"),
    )
    last_import = last_runs(imports).selectExpr(
        INSTRUMENT_COL,
        "last_run.import_id AS last_import_id",
        "last_run.started_at_utc AS last_import_started_at_utc",
        "last_run.status AS last_import_status",
    )
    return (
        instruments.select(INSTRUMENT_COL, "symbol")
        .join(coverage, INSTRUMENT_COL, "left")
        .join(last_import, INSTRUMENT_COL, "left")
        .fillna(0, ["day_count", "bar_count", "bucket_count"])
    )


def half_hour_completeness(bars_30m: DataFrame) -> DataFrame:
    """Count how often each of the day's 48 half-hour buckets is complete, partial or absent, per instrument."""
    minute = col(BUCKET_MINUTE_COL)
    is_complete = col("is_complete") == 1
    daily_counts = bars_30m.groupBy(*DAY_KEY, minute).agg(
        count_if(is_complete).alias("complete"), count_if(~is_complete).alias("partial")
    )
    bucket_counts = daily_counts.groupBy(INSTRUMENT_COL, minute).agg(
        F.sum("complete").alias("complete_buckets"),
        F.sum("partial").alias("partial_buckets"),
        count("*").alias("present_days"),
    )
    days_per_instrument = bars_30m.groupBy(INSTRUMENT_COL).agg(
        count_distinct(DATE_COL).alias("days")
    )
    bucket_starts = explode(sequence(lit(0), lit(DAY_MINUTES - 1), lit(PERIOD_MINUTES)))
    return (
        days_per_instrument.withColumn(BUCKET_MINUTE_COL, bucket_starts)
        .join(bucket_counts, [INSTRUMENT_COL, BUCKET_MINUTE_COL], "left")
        .fillna(0)
        .selectExpr(
            INSTRUMENT_COL,
            BUCKET_MINUTE_COL,
            "complete_buckets",
            "partial_buckets",
            "days - present_days AS absent_days",
        )
        .withColumn(
            "complete_share",
            expr(
                "complete_buckets / (complete_buckets + partial_buckets + absent_days)"
            ),
        )
    )


def find_missing_minute_runs(bars: DataFrame) -> DataFrame:
    """Find every maximal run of missing minutes within a session, on dates with at least one bar.

    A session has at most 930 distinct minute offsets. Adding a sentinel just before and just after the session makes
    every run a gap between two adjacent sorted offsets.
    """

    def collect_offsets(session: IntradayWindow) -> Column:
        observed = collect_set(
            when(in_window(session), minutes_after(lit(session.start)))
        )
        return sort_array(concat(observed, lit([-1, session.minutes])))

    daily_offsets = bars.groupBy(DAY_KEY).agg(
        *(
            collect_offsets(window).alias(f"{name}_marks")
            for name, window in SESSIONS.items()
        )
    )
    sessions = explode_structs(
        build_struct(session=name, marks=col(f"{name}_marks")) for name in SESSIONS
    )
    adjacent_offsets = expr(
        "inline(arrays_zip(marks, slice(marks, 2, size(marks)))) AS (before, after)"
    )
    prev_offset = col("before")
    next_offset = col("after")
    return (
        daily_offsets.select(*DAY_KEY, sessions)
        .select(*DAY_KEY, "session", adjacent_offsets)
        .where(next_offset - prev_offset > 1)
        .select(
            *DAY_KEY,
            "session",
            ((session_start() + prev_offset + 1) % DAY_MINUTES).alias(
                "first_minute_ct"
            ),
            ((session_start() + next_offset - 1) % DAY_MINUTES).alias("last_minute_ct"),
            (next_offset - prev_offset - 1).alias("missing_minutes"),
        )
    )


def get_market_closures(calendar: DataFrame) -> DataFrame:
    """Return one row per holiday or early close, with the trading day's length from 17:00 as ``open_minutes``.

    A manually maintained calendar may have duplicate or conflicting entries. Holidays take precedence, followed by
    the earliest close.
    """
    is_holiday = col("day_kind") == "holiday"
    is_early_close = (col("day_kind") == "early_close") & isnotnull("last_minute_ct")
    minutes_until_close = (
        clamp(F.min("last_minute_ct"), -1, TRADING_DAY.end) + 1 + TRADING_DAY.offset(0)
    )
    return (
        calendar.where(is_holiday | is_early_close)
        .groupBy(DATE_COL)
        .agg(
            when(bool_or(is_holiday), "holiday")
            .otherwise("early_close")
            .alias("day_kind"),
            when(bool_or(is_holiday), 0)
            .otherwise(minutes_until_close)
            .cast("bigint")
            .alias("open_minutes"),
        )
    )


def session_coverage_by_calendar(
    bars: DataFrame, calendar: DataFrame, tolerance: float
) -> DataFrame:
    """Compute each session's completeness, expecting bars only while the calendar shows the market as open."""
    is_open = minutes_after(lit(TRADING_DAY.start)) < col("open_minutes")
    count_exprs = [
        count_if(in_window(window) & condition).alias(f"{name}_{label}")
        for name, window in SESSIONS.items()
        for label, condition in (("open", is_open), ("closed", ~is_open))
    ]
    daily_counts = (
        bars.join(get_market_closures(calendar), DATE_COL, "left")
        .fillna({"day_kind": "regular", "open_minutes": DAY_MINUTES})
        .groupBy(*DAY_KEY, "day_kind", "open_minutes")
        .agg(*count_exprs)
    )
    sessions = explode_structs(
        build_struct(
            session=name,
            day_kind=col("day_kind"),
            expected_bar_count=clamp(
                col("open_minutes") - TRADING_DAY.offset(window.start),
                0,
                window.minutes,
            ),
            observed_bar_count=col(f"{name}_open"),
            bars_while_closed=col(f"{name}_closed"),
        )
        for name, window in SESSIONS.items()
    )
    coverage = Coverage(
        col("observed_bar_count"), col("expected_bar_count"), lit(tolerance)
    )
    return daily_counts.select(*DAY_KEY, sessions).withColumns(
        {"missing_ratio": coverage.missing_ratio, "is_complete": coverage.is_complete}
    )


def find_missing_trading_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find the non-holiday weekdays within each instrument's date range on which it has no bars."""
    days = bars.select(DAY_KEY).distinct()
    missing_weekdays = (
        days.withColumn("date", int_to_date(DATE_COL))
        .withColumn(
            "next_date",
            lead("date").over(Window.partitionBy(INSTRUMENT_COL).orderBy("date")),
        )
        .where("date_diff(next_date, date) > 1")
        .withColumn("absent", expr("explode(sequence(date + 1, next_date - 1))"))
        .where("weekday(absent) < 5")
        .select(
            INSTRUMENT_COL,
            date_to_int("absent").alias(DATE_COL),
            date_to_int("date").alias("prev_trading_date"),
            date_to_int("next_date").alias("next_trading_date"),
        )
    )
    instrument_counts = days.groupBy(DATE_COL).agg(
        count("*").alias("instruments_trading")
    )
    return (
        missing_weekdays.join(
            calendar.where("day_kind = 'holiday'"), DATE_COL, "left_anti"
        )
        .join(instrument_counts, DATE_COL, "left")
        .fillna(0, ["instruments_trading"])
        .select(
            *DAY_KEY, "prev_trading_date", "next_trading_date", "instruments_trading"
        )
    )
