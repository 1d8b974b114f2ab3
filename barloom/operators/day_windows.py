"""Aggregation over windows that vary by day, in O(bars + windows) rather than O(bars * windows)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from barloom.functions.columns import alias_columns
from barloom.functions.numeric import floor_to
from barloom.functions.sessions import minutes_after
from barloom.operators.windows import (
    HALF_HOUR,
    ONE_MINUTE,
    MarketData,
    window_aggregates,
)
from barloom.schemas import DAY_KEY, MINUTE_COL
from barloom.sources.scratch import keep
from barloom.specs import DAY_MINUTES, PERIOD_MINUTES

_RUN_KEY = [*DAY_KEY, "resolution"]
_WINDOW_KEY = [*_RUN_KEY, "start", "end"]
_PART_KEY = [*_RUN_KEY, "half_hour", "part_start", "part_end"]


def compute_window_metrics(windows: DataFrame, market: MarketData) -> DataFrame:
    """Compute metrics for each distinct window that contains bars.

    ``windows`` has an instrument, a trading date, the ``start`` and ``end`` minutes, and the ``resolution`` to read.
    Windows are split at half-hour boundaries into parts, most of which are shared between windows. Each distinct part
    is aggregated once, and the partial aggregates are then merged per window.
    """
    agg_exprs = alias_columns(window_aggregates())
    parts = _parts(windows.distinct())
    # Hint sort-merge joins: Spark would estimate the exploded parts to be as small as the windows and broadcast them.
    return (
        _pieces(windows, market)
        .withColumn("half_hour", floor_to(MINUTE_COL, PERIOD_MINUTES))
        .join(
            parts.select(_PART_KEY).distinct().hint("merge"), [*_RUN_KEY, "half_hour"]
        )
        .where(f"{MINUTE_COL} BETWEEN part_start AND part_end")
        .groupBy(_PART_KEY)
        .agg(*agg_exprs)
        .join(parts.hint("merge"), _PART_KEY)
        .groupBy(_WINDOW_KEY)
        .agg(*agg_exprs)
    )


def _parts(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per half hour it overlaps, with the minute range of the overlap."""
    half_hour = col("half_hour")
    last_minute = col("start") + minutes_after("start", "end")
    half_hours = sequence(
        floor_to("start", PERIOD_MINUTES), last_minute, lit(PERIOD_MINUTES)
    )
    return windows.withColumn("half_hour", explode(half_hours)).withColumns(
        {
            "part_start": greatest("start", half_hour) % DAY_MINUTES,
            "part_end": least(last_minute, half_hour + PERIOD_MINUTES - 1)
            % DAY_MINUTES,
            "half_hour": half_hour % DAY_MINUTES,
        }
    )


def _pieces(windows: DataFrame, market: MarketData) -> DataFrame:
    """Return the bars for the windows' days, pre-aggregating half hours that no window splits before the shuffle."""
    split_mask_sql = " | ".join(
        f"if(({boundary}) % {PERIOD_MINUTES} = 0, 0L, shiftleft(1L, int(({boundary}) div {PERIOD_MINUTES})))"
        for boundary in ("start", "`end` + 1")
    )
    days = keep(
        windows.groupBy(_RUN_KEY).agg(
            expr(f"bit_or({split_mask_sql}) AS cut_half_hours")
        )
    )
    is_split = expr(
        f"getbit(cut_half_hours, int({MINUTE_COL} div {PERIOD_MINUTES})) = 1"
    )
    bucket_start = when(is_split, col(MINUTE_COL)).otherwise(
        floor_to(MINUTE_COL, PERIOD_MINUTES)
    )

    def aggregate_minute_bars(requested_days: DataFrame) -> DataFrame:
        bars = market.at(ONE_MINUTE).join(requested_days, DAY_KEY)
        return bars.groupBy(*_RUN_KEY, bucket_start.alias(MINUTE_COL)).agg(
            *alias_columns(window_aggregates())
        )

    if market.bars_30m is None:
        return aggregate_minute_bars(days)
    is_half_hourly = col("resolution") == HALF_HOUR
    bars_30m = market.at(HALF_HOUR).join(
        days.where(is_half_hourly).select(_RUN_KEY), DAY_KEY
    )
    return aggregate_minute_bars(days.where(~is_half_hourly)).unionByName(bars_30m)
