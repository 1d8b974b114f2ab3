"""Analyses of the trading day by 30-minute TPO (time price opportunity) period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.analyses import periods, price_profile
from barloom.analyses.price_profile import LEVELS_PER_POINT
from barloom.analyses.sketches import estimate_period_percentiles
from barloom.operators.resample import with_session_labels
from barloom.schemas import BAR_COLUMNS, MINUTE_COL
from barloom.sources.tables import Tables
from barloom.specs import FULL_SCOPE, Scope


def labelled_bars_1m(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the 1-minute bars in scope, labelled with session, period and TPO letter."""
    return with_session_labels(
        Tables(spark, data_dir).market(scope).bars_1m.select(BAR_COLUMNS), MINUTE_COL
    )


def period_breach_matrix(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute how often each regular-session period breaks the high or low of each earlier one."""
    return periods.compute_breach_matrix(Tables(spark, data_dir).market(scope))


def extreme_period_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    tolerance: float = 0.1,
) -> DataFrame:
    """Count how often each regular-session period sets the daily high and the daily low, per instrument."""
    return periods.find_extreme_periods(
        Tables(spark, data_dir).market(scope).bars_1m, tolerance
    )


def period_relative_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    baseline_length: int = 20,
) -> DataFrame:
    """Compute each complete period's volume and range relative to a trailing baseline for the same period."""
    return periods.compute_relative_activity(
        Tables(spark, data_dir).market(scope).half_hours(), baseline_length
    )


def approx_period_percentiles(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Estimate percentiles of 1-minute range, volume and trade count per instrument and period."""
    return estimate_period_percentiles(Tables(spark, data_dir).market(scope).bars_1m)


def tpo_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    levels_per_point: int = LEVELS_PER_POINT,
) -> DataFrame:
    """Build each day's TPO profile: the letters of the regular-session periods that traded at each price level."""
    return price_profile.compute_profile_levels(
        Tables(spark, data_dir).market(scope).bars_1m, levels_per_point
    )


def tpo_value_area(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    area_percent: int = 70,
    levels_per_point: int = LEVELS_PER_POINT,
) -> DataFrame:
    """Compute each day's point of control (the price level with the most TPOs) and the value area around it."""
    return price_profile.compute_value_areas(
        Tables(spark, data_dir).market(scope).bars_1m, area_percent, levels_per_point
    )
