"""Plans that process the ``chart_requests``, ``analysis_requests`` and ``gap_requests`` tables.

Each plan first determines which instruments and dates its requests cover, then reads only those partitions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.analyses import gap_requests, requests
from barloom.operators import lookups
from barloom.operators.windows import MarketData
from barloom.schemas import (
    BAR_KEY,
    BARS_30M,
    DATE_COL,
    TIMESTAMP_COL,
    INSTRUMENT_COL,
    VALUE_COLUMNS,
)
from barloom.sources.scratch import keep
from barloom.sources.tables import Tables

log = logging.getLogger(__name__)


def fetch_bars_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the 1-minute bars for each chart request's instrument and timestamp range, numbered in time order."""
    tables = Tables(spark, data_dir)
    charts = tables["chart_requests"].where("from_utc <= to_utc")
    in_requested_range = col(TIMESTAMP_COL).between(
        *charts.agg(F.min("from_utc"), F.max("to_utc")).first()
    )
    bars = (
        tables.market_between(charts)
        .bars_1m.where(in_requested_range)
        .select(*BAR_KEY, *VALUE_COLUMNS)
    )
    return lookups.get_chart_bars_by_timestamp(
        tables.spread("chart_requests", "chart_id"), bars
    )


def fetch_half_hours_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the 30-minute bars that start within each chart request's timestamp range, numbered in time order."""
    tables = Tables(spark, data_dir)
    market = tables.market_between(tables["chart_requests"])
    bars_30m = (
        market.half_hours().select(BARS_30M.fieldNames()).drop("derived_from_import_id")
    )
    return lookups.get_chart_bars_by_timestamp(
        tables.spread("chart_requests", "chart_id"), bars_30m, "bucket_start_utc"
    )


def fetch_bars_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the 30-minute bars matching each chart request's instrument, trading date, session and period."""
    tables = Tables(spark, data_dir)
    charts = tables["chart_requests"]
    return lookups.get_chart_bars_by_period(
        charts, tables.market_for(_select_date_ranges(charts, DATE_COL, DATE_COL))
    )


def intraday_window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the bars matching each analysis request's instrument, date range and X window."""
    tables = Tables(spark, data_dir)
    market = tables.market_for(_select_date_ranges(tables["analysis_requests"]))
    return lookups.get_request_window_bars(
        tables.spread("analysis_requests", "request_id"), market.bars_1m
    )


def check_analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each analysis request, returning its error code or, if valid, its window lengths and bar resolution."""
    checked = requests.checked_requests(Tables(spark, data_dir)["analysis_requests"])
    return checked.select(
        "request_id", "error_code", "x_minutes", "y_minutes", "resolution"
    )


def pair_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each valid request's X and Y windows per trading date, with the result of the coverage check."""
    pairs = requests.build_window_pairs(*_valid_requests(Tables(spark, data_dir)))
    return pairs.select(
        "request_id", DATE_COL, *requests.PAIR_COLUMNS, "included", "exclusion_reason"
    )


def range_break_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count range breaks for each valid request, using its windows, direction, minimum break size and policy."""
    return requests.summarize_break_requests(*_valid_requests(Tables(spark, data_dir)))


def rolling_breach_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling breach rates for each valid request, using its rolling window length."""
    return requests.compute_request_rolling_rates(
        *_valid_requests(Tables(spark, data_dir))
    )


def gap_fill_requests(
    spark: SparkSession, data_dir: str, *, daily: bool = False
) -> DataFrame:
    """Return each gap request's opening gap and fill statistics, or its error code if it is invalid.

    With ``daily``, return the underlying date pairs instead, each with close, open, gap, fills and exclusion reason.
    """
    tables = Tables(spark, data_dir)
    checked = keep(
        gap_requests.checked_requests(tables.spread("gap_requests", "gap_request_id"))
    )
    valid_requests = checked.where("error_code IS NULL")
    pairs = keep(
        gap_requests.build_request_day_pairs(
            valid_requests, tables.with_history(_select_date_ranges(valid_requests))
        )
    )
    date_ranges = _select_date_ranges(pairs, DATE_COL, DATE_COL).union(
        _select_date_ranges(pairs, "prev_trading_date", "prev_trading_date")
    )
    gaps = gap_requests.with_request_gaps(pairs, tables.market_for(date_ranges))
    if daily:
        return gaps.select(
            "gap_request_id",
            DATE_COL,
            *gap_requests.PAIR_COLUMNS,
            "included",
            "exclusion_reason",
        )
    return gap_requests.summarize_gap_requests(checked, gaps)


def _select_date_ranges(
    df: DataFrame, first: str = "start_date", last: str = "end_date"
) -> DataFrame:
    return df.selectExpr(INSTRUMENT_COL, f"{first} AS td_min", f"{last} AS td_max")


def _valid_requests(tables: Tables) -> tuple[DataFrame, MarketData]:
    """Return the valid analysis requests and the market data they need, logging invalid counts per error code."""
    checked = keep(
        requests.checked_requests(tables.spread("analysis_requests", "request_id"))
    )
    if error_counts := dict(
        checked.dropna(subset=["error_code"]).groupBy("error_code").count().collect()
    ):
        log.warning(
            "passing over invalid requests, which check_analysis_requests lists: %s",
            error_counts,
        )
    valid_requests = checked.where("error_code IS NULL")
    return valid_requests, tables.market_for(_select_date_ranges(valid_requests))
