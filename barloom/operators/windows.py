"""Aggregate bars to one row per instrument and trading date, the first step of every analysis."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, isnull, lit

from barloom.functions.columns import alias_columns
from barloom.functions.coverage import Coverage, exclusion_reason
from barloom.functions.ohlc import ohlc_aggregates, filtered_aggregate
from barloom.functions.sessions import in_window, period_in
from barloom.operators.resample import BUCKET_MINUTE_COL, half_hour_bars
from barloom.schemas import (
    DATE_COL,
    DAY_KEY,
    TIMESTAMP_COL,
    INSTRUMENT_COL,
    MINUTE_COL,
    VALUE_COLUMNS,
)
from barloom.specs import IntradayWindow

ONE_MINUTE, HALF_HOUR = "1m", "30m"


@dataclass(frozen=True)
class MarketData:
    """Input bars for an analysis.

    With ``bars_30m``, a run whose windows all align to half hours reads one thirtieth of the rows. Bars before
    ``first_date`` are lookback data, used only to supply the previous day for the first dates analyzed.
    """

    bars_1m: DataFrame
    bars_30m: DataFrame | None = None
    first_date: int | None = None

    def where(self, condition: Column) -> MarketData:
        """Return a copy filtered by a condition on instrument and trading date."""
        bars_30m = None if self.bars_30m is None else self.bars_30m.where(condition)
        return replace(self, bars_1m=self.bars_1m.where(condition), bars_30m=bars_30m)

    def under_study(self, df: DataFrame) -> DataFrame:
        """Filter to the rows on or after ``first_date``, if it is set."""
        return (
            df
            if self.first_date is None
            else df.where(col(DATE_COL) >= self.first_date)
        )

    def days(self) -> DataFrame:
        """Return the distinct instrument and trading date pairs, read from the smaller table."""
        return (
            (self.bars_1m if self.bars_30m is None else self.bars_30m)
            .select(DAY_KEY)
            .distinct()
        )

    def half_hours(self) -> DataFrame:
        """Return the session-labelled 30-minute bars, derived on the fly if none are stored."""
        return half_hour_bars(self.bars_1m) if self.bars_30m is None else self.bars_30m

    def with_half_hours(self) -> MarketData:
        """Return a copy with 30-minute bars, derived on the fly if none are stored."""
        return replace(self, bars_30m=self.half_hours())

    def resolution(self, windows: Iterable[IntradayWindow]) -> str:
        """Return the coarsest available bar resolution that supports all the given windows."""
        aligned = [window.fits_half_hours for window in windows]
        if not aligned:
            raise ValueError("a run needs at least one window")
        return HALF_HOUR if all(aligned) and self.bars_30m is not None else ONE_MINUTE

    def at(self, resolution: str) -> DataFrame:
        """Return bars at the given resolution in a common schema.

        ``bar_count`` counts 1-minute bars, so a partial bucket is not treated as complete.
        """
        if resolution == ONE_MINUTE:
            bars = self.bars_1m
            minute_col = MINUTE_COL
            first_ts_col = TIMESTAMP_COL
            last_ts_col = TIMESTAMP_COL
            count_expr = "1"
        else:
            bars = self.bars_30m
            minute_col = BUCKET_MINUTE_COL
            count_expr = "bar_count_1m"
            first_ts_col = "bucket_start_utc"
            last_ts_col = "last_bar_utc"
        return bars.selectExpr(
            *DAY_KEY,
            f"{minute_col} AS {MINUTE_COL}",
            f"{first_ts_col} AS first_utc",
            f"{last_ts_col} AS last_utc",
            f"{count_expr} AS bar_count",
            *VALUE_COLUMNS,
        )

    def daily(
        self, windows: Mapping[str, IntradayWindow], *extra_aggs: Column
    ) -> DataFrame:
        """Aggregate bars by instrument and trading date, with columns such as ``<name>_open`` for each window.

        All windows are computed in one conditional aggregation. This takes one scan, shuffles only daily rows, needs
        no join to combine windows, and keeps days on which a window is empty. Spark prunes unused columns.
        ``extra_aggs`` are computed in the same aggregation.
        """
        flag_cols = {
            window: f"within_{window.start}_{window.end}" for window in windows.values()
        }
        window_aggs = [
            alias_columns(window_aggregates(flag_cols[window]), f"{name}_")
            for name, window in windows.items()
        ]
        return (
            self.at(self.resolution(flag_cols))
            .withColumns(
                {flag_col: in_window(window) for window, flag_col in flag_cols.items()}
            )
            .groupBy(DAY_KEY)
            .agg(*chain(*window_aggs), *extra_aggs)
        )

    def periods(self, window: IntradayWindow) -> DataFrame:
        """Aggregate bars to one row per instrument, trading date and non-empty 30-minute period of ``window``."""
        bars = self.at(self.resolution([window])).where(in_window(window))
        return bars.groupBy(*DAY_KEY, period_in(window).alias("period_index")).agg(
            *alias_columns(window_aggregates())
        )


def window_aggregates(filter_col: str | None = None) -> dict[str, Column]:
    """Return aggregates that roll up ``MarketData.at`` rows into one bar, filtered by ``filter_col`` if given."""
    return {
        **ohlc_aggregates(filter_col, "first_utc", "last_utc"),
        "bar_count": coalesce(filtered_aggregate("sum(bar_count)", filter_col), lit(0)),
        "first_utc": filtered_aggregate("min(first_utc)", filter_col),
        "last_utc": filtered_aggregate("max(last_utc)", filter_col),
    }


def with_inclusion_status(daily_df: DataFrame, *coverages: Coverage) -> DataFrame:
    """Add ``included`` and ``exclusion_reason`` based on each day's coverage of all required windows."""
    checked_df = daily_df.withColumn("exclusion_reason", exclusion_reason(*coverages))
    return checked_df.withColumn("included", isnull("exclusion_reason"))


def instrument_history_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by trading date.

    Over daily rows, each partition holds at most 366 rows per year, regardless of the number of bars.
    """
    return Window.partitionBy(INSTRUMENT_COL).orderBy(DATE_COL)
