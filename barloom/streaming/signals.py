"""Live signals, defined as views for ``start_feed_merge``.

Each affected day is recomputed from its current bars, so a correction can update or retract a signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, last, min_by, when

from barloom.functions.columns import explode_structs, build_struct
from barloom.functions.sessions import in_window
from barloom.jobs.derived import DailyView
from barloom.operators.windows import MarketData
from barloom.schemas import (
    BREAK_ALERTS,
    DATE_COL,
    DAY_KEY,
    TIMESTAMP_COL,
    INSTRUMENT_COL,
    LIVE_GAPS,
)
from barloom.sources.scratch import ScratchDirectory
from barloom.sources.store import Store
from barloom.sources.tables import Tables
from barloom.specs import ON, RTH


def break_alert_view(store: Store) -> DailyView:
    """Build the ``break_alerts`` view: one row per day and direction in which RTH breaks the overnight range."""
    return DailyView(
        store.dated_table("break_alerts", BREAK_ALERTS),
        lambda bars_df, _: break_alerts(bars_df),
    )


def live_gap_view(store: Store, history_dir: str | None = None) -> DailyView:
    """Build the ``live_gaps`` view: each day's opening gap from the most recent prior RTH close.

    Closes are read from ``history_dir``, which defaults to the store. Each micro-batch re-reads the closes it needs.
    """

    def get_rth_closes(market: MarketData) -> DataFrame:
        return (
            market.daily({"x": RTH})
            .where("x_bar_count > 0")
            .selectExpr(*DAY_KEY, "x_close AS close")
        )

    def compute_gaps(bars_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        date_ranges_df = bars_df.where(in_window(RTH)).selectExpr(
            INSTRUMENT_COL, f"{DATE_COL} AS td_min", f"{DATE_COL} AS td_max"
        )
        history = Tables(store.spark, history_dir or store.location)
        return live_gaps(
            bars_df, history.with_history(date_ranges_df, get_rth_closes, scratch.keep)
        )

    return DailyView(store.dated_table("live_gaps", LIVE_GAPS), compute_gaps)


def break_alerts(bars_df: DataFrame) -> DataFrame:
    """Return the first RTH breach time and the maximum break size for each overnight high and low.

    A single overnight bar is enough to define the range.
    """
    overnight_df = (
        bars_df.where(in_window(ON))
        .groupBy(DAY_KEY)
        .agg(
            F.max("high").alias("on_high"),
            F.min("low").alias("on_low"),
            count("*").alias("on_bar_count"),
        )
    )
    high, low, on_high, on_low = map(col, ("high", "low", "on_high", "on_low"))
    exprs_by_direction = {
        "up": (on_high, high > on_high, high - on_high),
        "down": (on_low, low < on_low, on_low - low),
    }
    alerts = explode_structs(
        build_struct(
            direction=direction,
            level=F.min(level),
            on_bar_count=F.min("on_bar_count"),
            breach_ts_utc=F.min(when(is_breach, col(TIMESTAMP_COL))),
            break_size=F.max(when(is_breach, distance)),
        )
        for direction, (level, is_breach, distance) in exprs_by_direction.items()
    )
    return (
        bars_df.where(in_window(RTH))
        .join(overnight_df, DAY_KEY)
        .groupBy(DAY_KEY)
        .agg(alerts)
        .dropna(subset=["breach_ts_utc"])
    )


def live_gaps(bars_df: DataFrame, closes_df: DataFrame) -> DataFrame:
    """Return each day's opening gap from the latest prior close in ``closes_df``, and its first fill time, if any."""
    rth_bars_df = bars_df.where(in_window(RTH))
    days_df = rth_bars_df.select(DAY_KEY).distinct()
    close_history_df = closes_df.select(
        *DAY_KEY,
        build_struct(prev_trading_date=col(DATE_COL), prev_close=col("close")).alias(
            "closed"
        ),
    )
    # As-of join at daily grain: a live day sorts before the close of the same date, so it only matches earlier closes.
    as_of_window = Window.partitionBy(INSTRUMENT_COL).orderBy(
        DATE_COL, isnotnull("closed")
    )
    prev_closes_df = (
        days_df.unionByName(close_history_df, allowMissingColumns=True)
        .withColumn("previous", last("closed", ignorenulls=True).over(as_of_window))
        .where("closed IS NULL AND previous IS NOT NULL")
        .select(*DAY_KEY, "previous.*")
    )
    timestamp = col(TIMESTAMP_COL)
    prev_close = col("prev_close")
    gap = min_by("open", timestamp) - F.min(prev_close)
    fill_timestamp = (
        when(gap > 0, F.min(when(col("low") <= prev_close, timestamp)))
        .when(gap < 0, F.min(when(col("high") >= prev_close, timestamp)))
        .otherwise(F.min(timestamp))
    )
    return (
        rth_bars_df.join(prev_closes_df, DAY_KEY)
        .groupBy(*DAY_KEY, "prev_trading_date")
        .agg(
            F.min(prev_close).alias("prev_close"),
            gap.alias("gap_size"),
            fill_timestamp.alias("fill_ts_utc"),
        )
    )
