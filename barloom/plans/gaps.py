"""Opening gap queries. By default, they compare the regular-session open with the previous regular-session close.

``scope`` filters symbols and dates; the first date in scope is still paired with the previous trading date.
``study`` sets the windows and the missing-data policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from barloom.analyses import gaps
from barloom.schemas import DAY_KEY, INSTRUMENT_COL
from barloom.sources.tables import Tables
from barloom.specs import (
    FULL_SCOPE,
    OPENING_GAP,
    OVERNIGHT_BREAK,
    BreakStudy,
    GapStudy,
    Scope,
)


def gap_fill_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: GapStudy = OPENING_GAP,
) -> DataFrame:
    """Return each opening gap and whether it filled during regular hours and within the first hour."""
    daily_gaps = gaps.compute_daily_gaps(
        Tables(spark, data_dir).market_with_eve(scope), study
    )
    return daily_gaps.select(
        *DAY_KEY, "prev_trading_date", *gaps.GAP_COLUMNS, "included", "exclusion_reason"
    )


def gap_fill_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: GapStudy = OPENING_GAP,
    by_reason: bool = False,
) -> DataFrame:
    """Summarize gap direction (up, down or flat), size and fill rate per instrument.

    ``by_reason`` splits the excluded date pairs into ``excluded_missing`` and ``excluded_no_data``.
    """
    summary = gaps.summarize_gaps(Tables(spark, data_dir).market_with_eve(scope), study)
    return (
        summary if by_reason else summary.drop("excluded_missing", "excluded_no_data")
    )


def gap_exclusion_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: GapStudy = OPENING_GAP,
) -> DataFrame:
    """Count the date pairs excluded from the gap analysis, per instrument and reason."""
    excluded_df = gaps.compute_daily_gaps(
        Tables(spark, data_dir).market_with_eve(scope), study
    ).where("NOT included")
    return excluded_df.groupBy(INSTRUMENT_COL, "exclusion_reason").agg(
        count("*").alias("excluded_pairs")
    )


def gap_fill_by_size(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: GapStudy = OPENING_GAP,
) -> DataFrame:
    """Compute fill rates by gap size relative to the previous day's range."""
    return gaps.compute_fill_rates_by_size(
        gaps.compute_daily_gaps(Tables(spark, data_dir).market_with_eve(scope), study)
    )


def gap_stats_1m(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: GapStudy = OPENING_GAP,
) -> DataFrame:
    """Find the minute of each gap's same-day fill and the maximum adverse excursion before it."""
    return gaps.find_intraday_fills(
        Tables(spark, data_dir).market_with_eve(scope), study
    )


def gap_days_to_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: GapStudy = OPENING_GAP,
) -> DataFrame:
    """Find the minute at which each gap fills, searching all later history. Fill columns are null for open gaps."""
    return gaps.find_eventual_fills(
        Tables(spark, data_dir).market_with_eve(scope), study
    )


def range_break_by_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    gap_study: GapStudy = OPENING_GAP,
    break_study: BreakStudy = OVERNIGHT_BREAK,
) -> DataFrame:
    """Compute the overnight range break rate for each type of opening gap."""
    return gaps.summarize_breaks_by_gap(
        Tables(spark, data_dir).market_with_eve(scope), gap_study, break_study
    )
