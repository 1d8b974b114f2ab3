"""The daily job: ingest new bars and publish the core statistics for every symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    median,
    when,
)

from barloom.analyses.gaps import gap_aggregates, with_gaps
from barloom.analyses.range_break import with_breaks
from barloom.functions.columns import first_true_name
from barloom.functions.coverage import NO_DATA, TOO_MANY_MISSING
from barloom.functions.numeric import percent
from barloom.jobs.derived import build_half_hours
from barloom.jobs.merging import merge_batch
from barloom.operators.windows import MarketData, instrument_history_window
from barloom.schemas import DATE_COL, INSTRUMENT_COL
from barloom.sources.store import Store
from barloom.sources.tables import Tables
from barloom.specs import OPENING_GAP, OVERNIGHT_BREAK, Direction, MergePolicy

ROLLING_DAYS = 20

_BREAK_COLUMNS = [
    "total_days_evaluated",
    "excluded_days",
    "break_up_pct",
    "break_down_pct",
    "break_either_pct",
]
_FILL_COLUMNS = [
    "total_pairs_evaluated",
    "excluded_pairs",
    "fill_rth_pct",
    "fill_first_hour_pct",
]
_GAP_COLUMNS = ["gap_up_count", "gap_down_count", "gap_up_avg", "gap_down_avg"]
_CORE_STATS_COLUMNS = [
    INSTRUMENT_COL,
    "symbol",
    "last_trading_date",
    "rolling_breach_rate",
    *_BREAK_COLUMNS,
    "on_median_range",
    "rth_median_range",
    *_FILL_COLUMNS,
    *_GAP_COLUMNS,
    "exclusion_reason",
]


def publish_core_stats(
    store: Store, staged: DataFrame, policy: MergePolicy | str = MergePolicy.OVERWRITE
) -> DataFrame:
    """Merge a batch and overwrite the store's ``core_stats`` report, which is computed from the 30-minute bars."""
    merge_batch(store, staged, policy)
    if not store.half_hours_are_current():
        build_half_hours(store)
    statistics = core_stats(Tables(store.spark, store.location).market())
    return store.report("core_stats").publish(
        store.instruments.read()
        .join(statistics, INSTRUMENT_COL)
        .select(_CORE_STATS_COLUMNS)
    )


def core_stats(market: MarketData) -> DataFrame:
    """Compute overnight range break, session range and opening gap statistics per instrument in a single scan."""
    daily_aggregates = market.daily(OPENING_GAP.windows | OVERNIGHT_BREAK.windows)
    gap_reason = when(isnotnull("prev_trading_date"), col("exclusion_reason"))
    gaps_and_breaks = with_breaks(
        with_gaps(daily_aggregates, OPENING_GAP).withColumn("gap_reason", gap_reason),
        OVERNIGHT_BREAK,
    )
    rolling_rate = avg(col("breached").cast("int")).over(
        instrument_history_window().rowsBetween(1 - ROLLING_DAYS, 0)
    )
    evaluated_count = count_if("included")

    def median_range(prefix: str) -> Column:
        return median(
            when(col("included"), col(f"{prefix}_high") - col(f"{prefix}_low"))
        )

    def has_exclusion_reason(reason: str) -> Column:
        return bool_or(
            (col("exclusion_reason") == reason) | (col("gap_reason") == reason)
        )

    return (
        gaps_and_breaks.withColumn("rolling_rate", rolling_rate)
        .groupBy(INSTRUMENT_COL)
        .agg(
            F.max(DATE_COL).alias("last_trading_date"),
            max_by("rolling_rate", DATE_COL).alias("rolling_breach_rate"),
            evaluated_count.alias("total_days_evaluated"),
            count("exclusion_reason").alias("excluded_days"),
            *(
                percent(count_if(f"broke_{direction}"), evaluated_count).alias(
                    f"break_{direction}_pct"
                )
                for direction in Direction
            ),
            median_range("y").alias("on_median_range"),
            median_range("x").alias("rth_median_range"),
            count("gap_size").alias("total_pairs_evaluated"),
            count("gap_reason").alias("excluded_pairs"),
            *gap_aggregates(),
            first_true_name(
                {
                    reason: has_exclusion_reason(reason)
                    for reason in (TOO_MANY_MISSING, NO_DATA)
                }
            ).alias("exclusion_reason"),
        )
    )
