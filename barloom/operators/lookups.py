"""Batch bar lookups. Every join is an equi-join on instrument and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from barloom.functions.numeric import floor_div
from barloom.functions.sessions import between_minutes, is_minute_of_day, minutes_after
from barloom.functions.trading_time import DAY_SECONDS
from barloom.operators.joins import (
    explode_ranges_to_days,
    join_bars_to_requests,
    skew_safe_join,
)
from barloom.operators.resample import half_hour_bars
from barloom.operators.sequences import with_row_number
from barloom.operators.windows import MarketData
from barloom.schemas import (
    BAR_KEY,
    BARS_30M,
    DATE_COL,
    DAY_KEY,
    TIMESTAMP_COL,
    INSTRUMENT_COL,
    MINUTE_COL,
    VALUE_COLUMNS,
)
from barloom.sources.scratch import keep


def get_chart_bars_by_timestamp(
    charts: DataFrame, bars: DataFrame, timestamp_col: str = TIMESTAMP_COL
) -> DataFrame:
    """Return each chart's bars with ``timestamp_col`` between ``from_utc`` and ``to_utc``, numbered in time order."""
    bars_with_day = bars.withColumn("utc_day", floor_div(timestamp_col, DAY_SECONDS))
    ranges = charts.where("from_utc <= to_utc").select(
        "chart_id", INSTRUMENT_COL, "from_utc", "to_utc"
    )
    first_day, last_day = (
        floor_div(name, DAY_SECONDS) for name in ("from_utc", "to_utc")
    )
    requested_days = keep(
        explode_ranges_to_days(
            ranges, bars_with_day, INSTRUMENT_COL, "utc_day", first_day, last_day
        )
    )
    candidate_bars = join_bars_to_requests(
        bars_with_day, requested_days, [INSTRUMENT_COL, "utc_day"], "chart_id"
    )
    matched_bars = candidate_bars.where(f"{timestamp_col} BETWEEN from_utc AND to_utc")
    return with_row_number(
        matched_bars, "chart_id", timestamp_col, DAY_SECONDS, "bar_no"
    ).select("chart_id", "bar_no", *bars.columns)


def get_chart_bars_by_period(charts: DataFrame, market: MarketData) -> DataFrame:
    """Return each chart's 30-minute bars for one trading date, filtered by session and period when specified."""
    requests = charts.selectExpr(
        "chart_id",
        *DAY_KEY,
        "session AS wanted_session",
        "period_index AS wanted_period",
    )
    bars_30m = market.bars_30m
    if bars_30m is None:
        bars_30m = half_hour_bars(
            market.bars_1m.join(
                requests.select(DAY_KEY).distinct(), DAY_KEY, "left_semi"
            )
        )
    bar_no = row_number().over(
        Window.partitionBy("chart_id").orderBy("bucket_start_utc")
    )
    return (
        skew_safe_join(requests, bars_30m, DAY_KEY)
        .where("wanted_session IS NULL OR wanted_session = session")
        .where("wanted_period IS NULL OR wanted_period = period_index")
        .select(
            "chart_id", bar_no.cast("bigint").alias("bar_no"), *BARS_30M.fieldNames()
        )
        .drop("derived_from_import_id")
    )


def get_request_window_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the 1-minute bars matching each request's instrument, trading date range and X window."""
    ranges = requests.where(is_minute_of_day("x_start") & is_minute_of_day("x_end"))
    requested_days = keep(
        explode_ranges_to_days(
            ranges, bars, INSTRUMENT_COL, DATE_COL, "start_date", "end_date"
        ).select("request_id", *DAY_KEY, "x_start", "x_end")
    )
    return (
        join_bars_to_requests(bars, requested_days, DAY_KEY, "request_id")
        .where(between_minutes("x_start", "x_end"))
        .select(
            "request_id",
            *BAR_KEY,
            DATE_COL,
            MINUTE_COL,
            *VALUE_COLUMNS,
            minutes_after("x_start").alias("minute_in_window"),
        )
    )
