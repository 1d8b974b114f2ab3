"""Minute-level breakout analysis for regular trading hours: breach time, maximum extension and retracement time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lag, median, when

from barloom.functions.columns import any_of, explode_structs, build_struct
from barloom.functions.coverage import Coverage, exclusion_reason
from barloom.functions.numeric import percent
from barloom.functions.sessions import in_window
from barloom.operators.windows import MarketData, instrument_history_window
from barloom.schemas import DAY_KEY, TIMESTAMP_COL, INSTRUMENT_COL
from barloom.specs import FULL_DAY, ON, RTH, IntradayWindow


@dataclass(frozen=True)
class PriceRange:
    """The high and low of a window, on the same trading date or on the instrument's previous one.

    The range is valid only if its fraction of missing bars is at most ``tolerance``.
    """

    window: IntradayWindow
    tolerance: float
    prior_day: bool = False


STANDARD_RANGES = {
    "ON": PriceRange(ON, 0.2),
    "PRIOR_RTH": PriceRange(RTH, 0.1, prior_day=True),
    "PRIOR_FULL_DAY": PriceRange(FULL_DAY, 0.2, prior_day=True),
}

_DIRECTIONS = ("up", "down")


@dataclass(frozen=True)
class _BreakoutSide:
    """Column names and expressions for tracking the upper or lower bound of a reference range."""

    place: int
    range_name: str
    direction: str

    def name(self, part: str) -> str:
        return f"{part}_{self.place}_{self.direction}"

    def __getitem__(self, part: str) -> Column:
        return col(self.name(part))

    @property
    def beyond(self) -> Column:
        return (
            col("high") > self["level"]
            if self.direction == "up"
            else col("low") < self["level"]
        )

    @property
    def back(self) -> Column:
        return (
            col("low") <= self["level"]
            if self.direction == "up"
            else col("high") >= self["level"]
        )

    @property
    def distance(self) -> Column:
        return (
            col("high") - self["level"]
            if self.direction == "up"
            else self["level"] - col("low")
        )


def compute_breakouts(
    market: MarketData,
    ranges: Mapping[str, PriceRange],
    x_tolerance: float,
    x_window: IntradayWindow = RTH,
) -> DataFrame:
    """Return one row per evaluated day, range and direction. Breakout metrics are null if the level was not breached.

    The bars of window X are shuffled and sorted once, by instrument and date, for both the join and the window
    functions. All levels are evaluated in that single pass. If the daily levels are small enough to broadcast, bars
    from excluded days are dropped before the shuffle.
    """
    sides = [
        _BreakoutSide(index, name, direction)
        for index, name in enumerate(ranges)
        for direction in _DIRECTIONS
    ]
    day_window = Window.partitionBy(DAY_KEY)
    timestamp = col(TIMESTAMP_COL)

    def first_timestamp_where(condition: Column) -> Column:
        return F.min(when(condition, timestamp)).over(day_window)

    def build_outcome(side: _BreakoutSide) -> Column:
        in_breakout = (timestamp >= side["breach"]) & (
            side["retrace"].isNull() | (timestamp < side["retrace"])
        )
        breach_ts = F.min(side["breach"])
        retrace_ts = F.min(side["retrace"])
        return build_struct(
            reference_range=side.range_name,
            direction=side.direction,
            level=F.min(side["level"]),
            breach_ts_utc=breach_ts,
            retrace_ts_utc=retrace_ts,
            minutes_to_retrace=(retrace_ts - breach_ts) / 60,
            max_extension=F.max(when(in_breakout, side.distance)),
        )

    return (
        market.bars_1m.where(in_window(x_window))
        .select(*DAY_KEY, TIMESTAMP_COL, "high", "low")
        .join(
            _compute_breakout_levels(market, ranges, sides, x_tolerance, x_window),
            DAY_KEY,
        )
        .withColumns(
            {side.name("breach"): first_timestamp_where(side.beyond) for side in sides}
        )
        .withColumns(
            {
                side.name("retrace"): first_timestamp_where(
                    side.back & (timestamp > side["breach"])
                )
                for side in sides
            }
        )
        .groupBy(DAY_KEY)
        .agg(array(*map(build_outcome, sides)).alias("outcomes"))
        .select(*DAY_KEY, inline("outcomes"))
        .where("level IS NOT NULL")
    )


def summarize_breakouts(
    market: MarketData,
    ranges: Mapping[str, PriceRange],
    x_tolerance: float,
    x_window: IntradayWindow = RTH,
) -> DataFrame:
    """Summarize breakout counts, extensions and retracements by range and direction for each instrument with bars."""
    group_keys = [INSTRUMENT_COL, "reference_range", "direction"]
    breakout_count = count("breach_ts_utc")
    retrace_count = count("retrace_ts_utc")
    totals = (
        compute_breakouts(market, ranges, x_tolerance, x_window)
        .groupBy(group_keys)
        .agg(
            count("*").alias("days_evaluated"),
            breakout_count.alias("breakouts"),
            retrace_count.alias("retraces"),
            percent(retrace_count, breakout_count).alias("retrace_pct"),
            avg("max_extension").alias("avg_extension"),
            median("minutes_to_retrace").alias("median_minutes"),
        )
    )
    all_sides = explode_structs(
        build_struct(reference_range=name, direction=direction)
        for name in ranges
        for direction in _DIRECTIONS
    )
    return (
        market.under_study(market.days())
        .select(INSTRUMENT_COL)
        .distinct()
        .select(INSTRUMENT_COL, all_sides)
        .join(totals, group_keys, "left")
        .fillna(0, ["days_evaluated", "breakouts", "retraces"])
    )


def _compute_breakout_levels(
    market: MarketData,
    ranges: Mapping[str, PriceRange],
    sides: list[_BreakoutSide],
    x_tolerance: float,
    x_window: IntradayWindow,
) -> DataFrame:
    """Compute each side's daily price level. There is no level if window X or the range is missing too many bars."""
    days = market.daily(
        {"x": x_window}
        | {
            f"y{index}": price_range.window
            for index, price_range in enumerate(ranges.values())
        }
    )

    def build_level(side: _BreakoutSide) -> Column:
        prefix = f"y{side.place}"
        price_range = ranges[side.range_name]
        has_coverage = exclusion_reason(
            Coverage.of(prefix, price_range.window, price_range.tolerance)
        ).isNull()
        price = when(
            has_coverage,
            col(f"{prefix}_high" if side.direction == "up" else f"{prefix}_low"),
        )
        return (
            lag(price).over(instrument_history_window())
            if price_range.prior_day
            else price
        ).alias(side.name("level"))

    return (
        market.under_study(
            days.select(*DAY_KEY, "x_bar_count", *map(build_level, sides))
        )
        .where(exclusion_reason(Coverage.of("x", x_window, x_tolerance)).isNull())
        .where(any_of(side["level"].isNotNull() for side in sides))
        .drop("x_bar_count")
    )
