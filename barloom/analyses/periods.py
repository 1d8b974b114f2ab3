"""Statistics by half-hour (TPO) period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from barloom.functions.coverage import Coverage
from barloom.functions.numeric import percent
from barloom.functions.sessions import in_window, period_in, rth_period_letter
from barloom.operators.windows import MarketData
from barloom.schemas import DATE_COL, DAY_KEY, TIMESTAMP_COL, INSTRUMENT_COL
from barloom.specs import PERIOD_MINUTES, RTH


def compute_breach_matrix(market: MarketData) -> DataFrame:
    """Compute how often each complete RTH period breaks the range of each earlier one on the same day.

    A day has at most 15 such periods. They are collected into one row for comparison, and the counts are partially
    aggregated into each instrument's 105 matrix cells before the shuffle.
    """
    days = (
        market.periods(RTH)
        .where(col("bar_count") >= PERIOD_MINUTES)
        .groupBy(DAY_KEY)
        .agg(
            sort_array(collect_list(struct("period_index", "high", "low"))).alias(
                "periods"
            )
        )
    )
    broke_up = col("x.high") > col("y.high")
    broke_down = col("x.low") < col("y.low")
    return (
        days.selectExpr(
            INSTRUMENT_COL, "periods", "posexplode(periods) AS (earlier, x)"
        )
        .selectExpr(INSTRUMENT_COL, "x", "explode(slice(periods, 1, earlier)) AS y")
        .groupBy(
            INSTRUMENT_COL,
            col("y.period_index").alias("y_period"),
            col("x.period_index").alias("x_period"),
        )
        .agg(
            count("*").alias("days_evaluated"),
            count_if(broke_up).alias("break_up_count"),
            count_if(broke_down).alias("break_down_count"),
            count_if(broke_up & broke_down).alias("break_both_count"),
            (count_if(broke_up | broke_down) / count("*")).alias("break_either_rate"),
        )
    )


def find_extreme_periods(bars: DataFrame, tolerance: float) -> DataFrame:
    """Count how often each RTH period contains the session high or low, per instrument. Ties go to the earliest bar."""
    period = period_in(RTH).alias("period")
    timestamp = col(TIMESTAMP_COL)
    days = (
        bars.where(in_window(RTH))
        .groupBy(DAY_KEY)
        .agg(
            count("*").alias("x_bar_count"),
            F.max(struct("high", bitwise_not(timestamp), period))["period"].alias(
                "high_period"
            ),
            F.min(struct("low", timestamp, period))["period"].alias("low_period"),
        )
        .where(Coverage.of("x", RTH, tolerance).is_complete)
    )

    def count_in_period(extreme: str) -> Column:
        return count_if(col(f"{extreme}_period") == col("period_index"))

    return (
        days.withColumn("period_index", explode(sequence(lit(0), lit(RTH.periods - 1))))
        .groupBy(INSTRUMENT_COL, "period_index")
        .agg(
            rth_period_letter("period_index").alias("tpo"),
            *(
                count_in_period(extreme).alias(f"{extreme}_count")
                for extreme in ("high", "low")
            ),
            *(
                percent(count_in_period(extreme), count("*")).alias(f"{extreme}_pct")
                for extreme in ("high", "low")
            ),
        )
    )


def compute_relative_activity(
    half_hour_bars: DataFrame, baseline_length: int
) -> DataFrame:
    """Compute each complete period's volume and range relative to that period's rolling average on previous days."""
    if baseline_length < 1:
        raise ValueError(
            f"the baseline needs at least one occasion, not {baseline_length}"
        )
    baseline_window = (
        Window.partitionBy(INSTRUMENT_COL, "session", "period_index")
        .orderBy("bucket_start_utc")
        .rowsBetween(-baseline_length, -1)
    )
    return (
        half_hour_bars.where("session IS NOT NULL AND is_complete = 1")
        .selectExpr(
            INSTRUMENT_COL,
            "bucket_start_utc",
            DATE_COL,
            "session",
            "period_index",
            "volume",
            "high - low AS range",
        )
        .withColumns(
            {
                "baseline_n": count("*").over(baseline_window),
                **{
                    f"relative_{name}": try_divide(
                        name, avg(name).over(baseline_window)
                    )
                    for name in ("volume", "range")
                },
            }
        )
    )
