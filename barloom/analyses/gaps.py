"""Opening gap analysis: gap sizes, fill rates and time to fill."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from barloom.analyses.range_break import break_count_aggregates, with_breaks
from barloom.functions.columns import first_true_name
from barloom.functions.coverage import (
    Coverage,
    exclusion_count_aggregates,
    primary_exclusion_reason,
)
from barloom.functions.numeric import count_and_percent, percent
from barloom.functions.sessions import in_window
from barloom.operators.windows import (
    MarketData,
    instrument_history_window,
    with_inclusion_status,
)
from barloom.schemas import DATE_COL, DAY_KEY, TIMESTAMP_COL, INSTRUMENT_COL
from barloom.sources.scratch import keep
from barloom.specs import BreakStudy, GapStudy

GAP_COLUMNS = [
    "prev_close",
    "next_open",
    "gap_size",
    "gap_direction",
    "filled_in_rth",
    "filled_in_first_hour",
]

_FILL_FLAG_COLUMNS = {
    "fill_rth": "filled_in_rth",
    "fill_first_hour": "filled_in_first_hour",
}
_FILL_BOUNDS_COLUMNS = ["fill_high", "fill_low", "fill_first_utc", "fill_last_utc"]
_BUCKETS_PER_RANGE = 4
_MAX_SIZE_BUCKET = 8


def compute_daily_gaps(market: MarketData, study: GapStudy) -> DataFrame:
    """Return one row per instrument and pair of consecutive dates with bars, keyed by the later date."""
    return _build_gap_days(market, study).where("prev_trading_date IS NOT NULL")


def _build_gap_days(market: MarketData, study: GapStudy) -> DataFrame:
    """Compute gaps before filtering to the study's date range, so the first date in the range keeps its gap."""
    return market.under_study(with_gaps(market.daily(study.windows), study))


def with_gaps(days: DataFrame, study: GapStudy) -> DataFrame:
    """Add gap columns to daily rows that contain the study's window metrics.

    Each day is paired with the previous one, even if that day is incomplete. The gap columns are null for excluded
    pairs and on an instrument's first day. A flat open counts as filled.
    """
    lag_columns = {
        "prev_trading_date": col(DATE_COL),
        "prev_close": col("closing_close"),
        "prev_range": col("closing_high") - col("closing_low"),
    }
    pairs = days.withColumns(
        {
            name: lag(column).over(instrument_history_window())
            for name, column in lag_columns.items()
        }
        | {
            "prev_bar_count": lag("closing_bar_count", default=0).over(
                instrument_history_window()
            )
        }
    )
    current_day_windows = {
        window: name for name, window in study.windows.items() if name != "closing"
    }
    pairs_with_status = with_inclusion_status(
        pairs,
        Coverage.of("prev", study.close_window, study.policy.y_tolerance),
        *(
            Coverage.of(name, window, study.policy.x_tolerance)
            for window, name in current_day_windows.items()
        ),
    )
    return (
        with_gap_size(pairs_with_status, "prev_close", "opening_open")
        .withColumn("filled_in_rth", is_gap_filled("fill_high", "fill_low"))
        .withColumn("filled_in_first_hour", is_gap_filled("early_high", "early_low"))
    )


def with_gap_size(pairs: DataFrame, close_col: str, open_col: str) -> DataFrame:
    """Add ``prev_close``, ``next_open``, ``gap_size`` and ``gap_direction``, which are null unless ``included``."""
    included = col("included")
    gap = col("gap_size")
    return (
        pairs.withColumns(
            {
                "prev_close": when(included, col(close_col)),
                "next_open": when(included, col(open_col)),
            }
        )
        .withColumn("gap_size", col("next_open") - col("prev_close"))
        .withColumn(
            "gap_direction",
            first_true_name({"up": gap > 0, "down": gap < 0, "flat": gap == 0}),
        )
    )


def is_gap_filled(high_col: str = "high", low_col: str = "low") -> Column:
    """Return whether a bar or window with the given high and low retraces to ``prev_close``."""
    gap = col("gap_size")
    prev_close = col("prev_close")
    return (
        when(gap > 0, col(low_col) <= prev_close)
        .when(gap < 0, col(high_col) >= prev_close)
        .when(gap == 0, True)
    )


def summarize_gaps(market: MarketData, study: GapStudy) -> DataFrame:
    """Summarize pair counts, gap directions, fill rates and signed gap sizes for each instrument with bars."""
    reason = when(isnotnull("prev_trading_date"), col("exclusion_reason"))
    return (
        _build_gap_days(market, study)
        .withColumn("exclusion_reason", reason)
        .groupBy(INSTRUMENT_COL)
        .agg(
            count("gap_size").alias("total_pairs_evaluated"),
            count("exclusion_reason").alias("excluded_pairs"),
            primary_exclusion_reason().alias("exclusion_reason"),
            *exclusion_count_aggregates(),
            *gap_aggregates(),
        )
    )


def gap_aggregates(fill_flags: Mapping[str, str] = _FILL_FLAG_COLUMNS) -> list[Column]:
    """Return aggregates for gap counts and percentages per fill flag and direction, plus signed size statistics."""
    direction_flags = {
        f"gap_{direction}": col("gap_direction") == direction
        for direction in ("up", "down", "flat")
    }
    return [
        *count_and_percent(
            {name: col(flag) for name, flag in fill_flags.items()} | direction_flags,
            count("gap_size"),
        ),
        *(
            agg_func(when(direction_flags[name], col("gap_size"))).alias(
                f"{name}_{suffix}"
            )
            for name in ("gap_up", "gap_down")
            for suffix, agg_func in (("min", F.min), ("max", F.max), ("avg", avg))
        ),
    ]


def compute_fill_rates_by_size(gaps: DataFrame) -> DataFrame:
    """Compute fill rates across all instruments, bucketed by gap size in quarters of the previous day's range."""
    relative_size = try_divide(F.abs("gap_size"), "prev_range") * _BUCKETS_PER_RANGE
    size_bucket = floor(least(relative_size, lit(_MAX_SIZE_BUCKET))).cast("int")
    pair_count = count("*")
    return (
        gaps.where("gap_size != 0 AND prev_range != 0")
        .groupBy("gap_direction", size_bucket.alias("size_band"))
        .agg(
            pair_count.alias("pair_count"),
            percent(count_if("filled_in_rth"), pair_count).alias("fill_rth_pct"),
            percent(count_if("filled_in_first_hour"), pair_count).alias(
                "fill_first_hour_pct"
            ),
        )
    )


def compute_gaps_and_breaks(
    market: MarketData,
    gap_study: GapStudy,
    break_study: BreakStudy,
    *extra_aggs: Column,
) -> DataFrame:
    """Run the gap and range-break analyses in a single scan. Each one's columns are null on the days it excludes.

    ``gap_included`` and ``break_included`` hold the inclusion status for each analysis.
    """
    days = market.daily(gap_study.windows | break_study.windows, *extra_aggs)
    gaps = market.under_study(with_gaps(days, gap_study)).withColumnRenamed(
        "included", "gap_included"
    )
    return (
        with_breaks(gaps, break_study)
        .withColumnRenamed("included", "break_included")
        .drop("exclusion_reason")
    )


def summarize_breaks_by_gap(
    market: MarketData, gap_study: GapStudy, break_study: BreakStudy
) -> DataFrame:
    """Summarize range breaks by instrument, gap direction and first-hour fill, for days included in both analyses."""
    return (
        compute_gaps_and_breaks(market, gap_study, break_study)
        .where("gap_included AND break_included")
        .groupBy(INSTRUMENT_COL, "gap_direction", "filled_in_first_hour")
        .agg(
            count("*").alias("day_count"),
            count_if("filled_in_rth").alias("fill_rth_count"),
            *break_count_aggregates(),
            *(
                avg(
                    when(col(f"broke_{direction}"), col(f"break_{direction}_size"))
                ).alias(f"avg_break_{direction}_size")
                for direction in ("up", "down")
            ),
        )
    )


def find_intraday_fills(market: MarketData, study: GapStudy) -> DataFrame:
    """Find each gap's same-day fill time and the largest move away from the open before the fill.

    The bars are shuffled and sorted once, by instrument and date, for both the join and the window function. If the
    gaps table is small enough to broadcast, bars from other days are dropped before the shuffle.
    """
    gaps = (
        compute_daily_gaps(market, study)
        .where("gap_size != 0")
        .select(*DAY_KEY, "prev_close", "next_open", "gap_size")
    )
    timestamp = col(TIMESTAMP_COL)
    fill_ts = col("fill_ts_utc")
    open_price = col("next_open")
    excursion = when(col("gap_size") > 0, col("high") - open_price).otherwise(
        open_price - col("low")
    )
    return (
        market.bars_1m.where(in_window(study.fill_window))
        .join(gaps, DAY_KEY)
        .withColumn(
            "fill_ts_utc",
            F.min(when(is_gap_filled(), timestamp)).over(Window.partitionBy(DAY_KEY)),
        )
        .groupBy(*DAY_KEY, "gap_size", "fill_ts_utc")
        .agg(
            ((fill_ts - F.min(timestamp)) / 60).alias("minutes_to_fill"),
            greatest(
                F.max(when(fill_ts.isNull() | (timestamp < fill_ts), excursion)),
                lit(0.0),
            ).alias("max_move_away"),
        )
    )


def find_eventual_fills(market: MarketData, study: GapStudy) -> DataFrame:
    """Find the first bar that fills each gap, on the same or any later day. Fill columns are null for unfilled gaps.

    Joining gaps to all later bars would be quadratic. Instead, a single reverse scan of each instrument's daily rows
    (bounded by the calendar) finds the fill date, and only that date's bars are joined to find the minute.
    """
    days = keep(
        _build_gap_days(market, study)
        .withColumn("day_no", row_number().over(instrument_history_window()))
        .withColumn(
            "gaps_so_far",
            count_if(col("gap_size") != 0).over(instrument_history_window()),
        )
        .where("gaps_so_far > 0 AND fill_bar_count > 0")
        .select(
            *DAY_KEY,
            "day_no",
            "prev_close",
            "gap_size",
            "gap_direction",
            *_FILL_BOUNDS_COLUMNS,
        )
    )
    gaps = days.where("gap_direction IN ('up', 'down')").select(
        *DAY_KEY, "prev_close", "gap_size"
    )
    fill_days = days.groupBy(INSTRUMENT_COL).applyInPandas(
        _fill_days,
        f"{INSTRUMENT_COL} bigint, {DATE_COL} int, fill_trading_date int, days_to_fill bigint",
    )
    bars = market.bars_1m.where(in_window(study.fill_window)).withColumnRenamed(
        DATE_COL, "fill_trading_date"
    )
    fills = (
        keep(gaps.join(fill_days, DAY_KEY))
        .join(bars, [INSTRUMENT_COL, "fill_trading_date"])
        .where(is_gap_filled())
        .groupBy(DAY_KEY)
        .agg(
            F.min(TIMESTAMP_COL).alias("fill_ts_utc"),
            *(
                min_by(name, TIMESTAMP_COL).alias(name)
                for name in ("fill_trading_date", "days_to_fill")
            ),
        )
    )
    return gaps.join(fills, DAY_KEY, "left")


def _fill_days(days: pd.DataFrame) -> pd.DataFrame:
    """Return the candidate fill dates for each gap of a single instrument."""
    days = days.sort_values(DATE_COL)
    start_ts = days["fill_first_utc"].to_numpy()
    end_ts = days["fill_last_utc"].to_numpy()
    min_later_start_ts = np.append(
        np.minimum.accumulate(start_ts[::-1])[::-1][1:], np.iinfo(np.int64).max
    )
    pairs = []
    for direction, price_col, sign in (
        ("up", "fill_low", 1),
        ("down", "fill_high", -1),
    ):
        # Compare ranks so that NaN sorts above every number, as it does in Spark.
        ranks = (
            sign
            * np.unique(
                np.concatenate([days[price_col], days["prev_close"]]),
                return_inverse=True,
            )[1]
        )
        fill_indices = _find_first_at_or_below(*np.split(ranks, 2))
        for gap_idx in np.flatnonzero(
            (days["gap_direction"] == direction) & (fill_indices >= 0)
        ):
            fill_idx = fill_indices[gap_idx]
            pairs.append((gap_idx, fill_idx))
            # Stored dates may be inconsistent with the timestamps, so a later date can contain an earlier bar.
            if min_later_start_ts[fill_idx] < end_ts[fill_idx]:
                pairs += [
                    (gap_idx, idx)
                    for idx in np.flatnonzero(start_ts < end_ts[fill_idx])
                    if idx > fill_idx
                ]
    gap_rows, fill_rows = (
        days.iloc[indices].reset_index(drop=True)
        for indices in np.array(pairs, dtype=int).reshape(-1, 2).T
    )
    return gap_rows[DAY_KEY].assign(
        fill_trading_date=fill_rows[DATE_COL],
        days_to_fill=fill_rows["day_no"] - gap_rows["day_no"],
    )


def _find_first_at_or_below(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each index ``i``, return the first ``j >= i`` where ``values[j] <= thresholds[i]``, or -1 if none exists."""
    result = np.full(len(values), -1)
    # Monotonic stack of the running minima from the current index onward, with the nearest (and highest) on top.
    stack_values, stack_indices = [], []
    for i in reversed(range(len(values))):
        while stack_values and stack_values[-1] >= values[i]:
            stack_values.pop()
            stack_indices.pop()
        stack_values.append(values[i])
        stack_indices.append(i)
        if match_count := bisect_right(stack_values, thresholds[i]):
            result[i] = stack_indices[match_count - 1]
    return result
