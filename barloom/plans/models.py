"""Cross-instrument comparisons and models trained on the daily statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.analyses.range_break import compute_daily_breaks
from barloom.models import break_odds, day_types, forecasts, peers, similar_days
from barloom.sources.tables import Tables
from barloom.specs import FULL_SCOPE, OVERNIGHT_BREAK, BreakStudy, Scope


def breach_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: BreakStudy = OVERNIGHT_BREAK,
    peer_count: int = 3,
    min_common_days: int = 5,
) -> DataFrame:
    """Find each instrument's closest peers by how often their range break outcomes agree."""
    return peers.find_closest_peers(
        compute_daily_breaks(Tables(spark, data_dir).market(scope), study),
        peer_count,
        min_common_days,
    )


def correlated_instrument_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    tolerance: float = 0.1,
    min_correlation: float = 0.8,
    min_common_days: int = 10,
) -> DataFrame:
    """Group correlated instruments so that cross-symbol statistics can avoid double-counting a market."""
    moves = peers.compute_daily_moves(Tables(spark, data_dir).market(scope), tolerance)
    return peers.find_correlated_groups(moves, min_correlation, min_common_days)


def break_state_long_run(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: BreakStudy = OVERNIGHT_BREAK,
) -> DataFrame:
    """Compute each break outcome's day-to-day persistence and stationary probability per instrument."""
    return break_odds.compute_stationary_distribution(
        compute_daily_breaks(Tables(spark, data_dir).market(scope), study)
    )


def breach_rate_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: BreakStudy = OVERNIGHT_BREAK,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each instrument's break rates with bootstrap confidence intervals."""
    return break_odds.compute_break_rate_intervals(
        compute_daily_breaks(Tables(spark, data_dir).market(scope), study), confidence
    )


def similar_overnight_days(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    matches: int = 5,
    slack: float = similar_days.DEFAULT_SLACK,
) -> DataFrame:
    """Find each day's nearest neighbors by overnight price path, among earlier days of any instrument.

    A match's distance may be up to ``1 + slack`` times that of the true neighbor; pass 0 for an exact search.
    """
    paths = similar_days.compute_overnight_paths(Tables(spark, data_dir).market(scope))
    return similar_days.find_nearest_earlier_days(paths, matches, slack)


def breach_probability_model(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Predict the pre-open probability that the regular session breaks the overnight high, on held-out dates."""
    return forecasts.breach_probabilities(Tables(spark, data_dir).market(scope).bars_1m)


def gap_fill_model(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Predict the probability at the open that the gap fills during the regular session, on held-out dates."""
    return forecasts.gap_fill_probabilities(
        Tables(spark, data_dir).market(scope).bars_1m
    )


def rth_range_forecast(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Forecast the regular-session range from pre-open data, on held-out dates."""
    return forecasts.range_forecasts(Tables(spark, data_dir).market(scope).bars_1m)


def day_shape_clusters(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE, clusters: int = 4
) -> DataFrame:
    """Cluster trading days by their volume distribution across the regular session's 30-minute periods."""
    return day_types.cluster_volume_shapes(
        day_types.compute_volume_shapes(Tables(spark, data_dir).market(scope)), clusters
    )


def volatility_regime_days(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Label each day's volatility regime (calm or turbulent) and number each consecutive run of the same regime."""
    return day_types.label_daily_regimes(Tables(spark, data_dir).market(scope).bars_1m)


def volatility_regimes(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Summarize duration, range break rate and gap fill rate per instrument and regime."""
    return day_types.summarize_regimes(
        volatility_regime_days(spark, data_dir, scope=scope)
    )
