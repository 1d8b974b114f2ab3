"""Process a table of gap requests in a single job, each with its own instrument, dates, windows and policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lag, when, zeroifnull

from barloom.analyses.gaps import is_gap_filled, gap_aggregates, with_gap_size
from barloom.analyses.requests import (
    common_error_conditions,
    with_error_code,
    with_window_metrics,
)
from barloom.functions.coverage import Coverage, exclusion_count_aggregates
from barloom.operators.joins import explode_ranges_to_days, skew_safe_join
from barloom.operators.windows import (
    MarketData,
    instrument_history_window,
    with_inclusion_status,
)
from barloom.schemas import (
    DATE_COL,
    DAY_KEY,
    GAP_REQUESTS,
    INSTRUMENT_COL,
    PRICE_COLUMNS,
)

PAIR_COLUMNS = [
    "prev_trading_date",
    "prev_close",
    "next_open",
    "gap_size",
    "gap_direction",
    "filled_a",
    "filled_b",
]

# The date column and missing-bar tolerance column for each window.
_WINDOW_DATE_COLUMNS = {
    "close": "prev_trading_date",
    "open": DATE_COL,
    "fill_a": DATE_COL,
    "fill_b": DATE_COL,
}
_WINDOW_TOLERANCE_COLUMNS = {
    "close": "y_tol",
    "open": "x_tol",
    "fill_a": "x_tol",
    "fill_b": "x_tol",
}


def checked_requests(requests: DataFrame) -> DataFrame:
    """Validate gap requests using ``with_error_code``."""
    error_conditions = common_error_conditions(
        GAP_REQUESTS.fieldNames(), list(_WINDOW_DATE_COLUMNS)
    ) | {"BAD_OPTION": expr("start_date > end_date")}
    return with_error_code(requests, error_conditions, list(_WINDOW_DATE_COLUMNS))


def build_request_day_pairs(valid_requests: DataFrame, days: DataFrame) -> DataFrame:
    """Return one row per request and day that has a previous trading date, even one before the request's range."""
    pairs = days.withColumn(
        "prev_trading_date", lag(DATE_COL).over(instrument_history_window())
    ).dropna()
    return skew_safe_join(
        explode_ranges_to_days(
            valid_requests, days, INSTRUMENT_COL, DATE_COL, "start_date", "end_date"
        ),
        pairs,
        DAY_KEY,
    )


def with_request_gaps(pairs: DataFrame, market: MarketData) -> DataFrame:
    """Add the inclusion status based on all four windows and, for included pairs, the gap and both fill flags."""
    pairs_with_status = with_inclusion_status(
        with_window_metrics(pairs, market, _WINDOW_DATE_COLUMNS, PRICE_COLUMNS),
        *(
            Coverage(
                col(f"{name}_bar_count"), col(f"{name}_minutes"), col(tolerance_col)
            )
            for name, tolerance_col in _WINDOW_TOLERANCE_COLUMNS.items()
        ),
    )
    fill_flags = {
        f"filled_{suffix}": is_gap_filled(f"fill_{suffix}_high", f"fill_{suffix}_low")
        for suffix in "ab"
    }
    return with_gap_size(pairs_with_status, "close_close", "open_open").withColumns(
        fill_flags
    )


def summarize_gap_requests(requests: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return one summary row per request.

    Valid requests without day pairs get zero counts. Invalid requests get only their ``error_code``.
    """
    totals = gaps.groupBy("gap_request_id").agg(
        count("gap_size").alias("total_pairs_evaluated"),
        *exclusion_count_aggregates(),
        *gap_aggregates({"fill_a": "filled_a", "fill_b": "filled_b"}),
    )
    count_cols = [name for name, dtype in totals.dtypes[1:] if dtype == "bigint"]
    return (
        requests.select("gap_request_id", "error_code")
        .join(totals, "gap_request_id", "left")
        .withColumns(
            {name: when(isnull("error_code"), zeroifnull(name)) for name in count_cols}
        )
    )
