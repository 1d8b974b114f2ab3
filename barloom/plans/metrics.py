"""Price, activity and completeness metrics for intraday windows and sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.analyses import window_metrics
from barloom.analyses.window_metrics import PERCENTILES, STANDARD_SESSIONS
from barloom.sources.tables import Tables
from barloom.specs import (
    FULL_SCOPE,
    FIRST_HOUR,
    STRICT,
    TOLERANT,
    IntradayWindow,
    MissingPolicy,
    Scope,
)

_X_TOLERANT_POLICY = MissingPolicy(x_tolerance=0.1)


def window_metrics_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    window: IntradayWindow = FIRST_HOUR,
    policy: MissingPolicy = TOLERANT,
) -> DataFrame:
    """Compute a window's OHLC, range, volume and completeness per instrument and trading date."""
    return window_metrics.compute_daily_metrics(
        Tables(spark, data_dir).market(scope), {"X": window}, policy
    ).drop("session")


def window_metrics_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    window: IntradayWindow = FIRST_HOUR,
    policy: MissingPolicy = TOLERANT,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Summarize a window's daily range, volume and trade distributions per instrument, with excluded-day counts."""
    market = Tables(spark, data_dir).market(scope)
    return window_metrics.summarize_metrics(
        market, {"X": window}, policy, percentiles
    ).drop("session")


def session_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    policy: MissingPolicy = STRICT,
) -> DataFrame:
    """Compute daily metrics and completeness for the overnight, regular and full-day sessions."""
    return window_metrics.compute_daily_metrics(
        Tables(spark, data_dir).market(scope), STANDARD_SESSIONS, policy
    )


def session_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    policy: MissingPolicy = STRICT,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Summarize daily range, volume and trade distributions per instrument and session, with excluded-day counts."""
    market = Tables(spark, data_dir).market(scope)
    return window_metrics.summarize_metrics(
        market, STANDARD_SESSIONS, policy, percentiles
    ).drop("days_in_range")


def window_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    policy: MissingPolicy = _X_TOLERANT_POLICY,
) -> DataFrame:
    """Check each saved window's daily coverage against the missing-data policy, as both the X and the Y window."""
    tables = Tables(spark, data_dir)
    return window_metrics.compute_coverage_per_window(
        tables.market(scope), tables["window_specs"], policy
    )


def window_metrics_auto_resolution(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute daily metrics per saved window, using 30-minute bars if it aligns with them and 1-minute bars if not."""
    tables = Tables(spark, data_dir)
    return window_metrics.compute_metrics_per_window(
        tables.market(scope).with_half_hours(), tables["window_specs"]
    )
