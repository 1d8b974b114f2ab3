"""Range break queries.

By default, they check whether regular hours (up to 10% missing data) break the overnight range (up to 20% missing).

``scope`` filters symbols and dates. ``study`` sets the windows, their order, the missing-data policy, the direction and
the minimum break size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.analyses import breakouts, range_break
from barloom.analyses.breakouts import STANDARD_RANGES, PriceRange
from barloom.analyses.range_break import (
    HIGH_LOW_COLUMNS,
    NAMED_POLICIES,
    OUTCOME_COLUMNS,
    ROLLING_COLUMNS,
    TOLERANCE_STEPS,
)
from barloom.schemas import DATE_COL, DAY_KEY, INSTRUMENT_COL
from barloom.sources.tables import Tables
from barloom.specs import (
    FULL_SCOPE,
    ON,
    OVERNIGHT_BREAK,
    TOLERANT,
    BreakStudy,
    Direction,
    MissingPolicy,
    Scope,
)


def range_break_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: BreakStudy = OVERNIGHT_BREAK,
) -> DataFrame:
    """Report whether window X broke window Y's high or low on each trading date, and by how much.

    Single-direction studies also include the ``breached`` column; for ``either``, use ``broke_either``.
    """
    daily_breaks = range_break.compute_daily_breaks(
        Tables(spark, data_dir).market(scope), study
    )
    breach_cols = [] if study.direction == Direction.EITHER else ["breached"]
    return daily_breaks.select(
        *DAY_KEY,
        *HIGH_LOW_COLUMNS,
        *OUTCOME_COLUMNS,
        *breach_cols,
        "included",
        "exclusion_reason",
    )


def range_break_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: BreakStudy = OVERNIGHT_BREAK,
) -> DataFrame:
    """Summarize per symbol how often window X breaks window Y's high, low, either, both or neither."""
    tables = Tables(spark, data_dir)
    return _with_symbol(
        tables,
        range_break.summarize_breaks(
            range_break.compute_daily_breaks(tables.market(scope), study)
        ),
    )


def rolling_breach_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: BreakStudy = OVERNIGHT_BREAK,
    length: int = 20,
) -> DataFrame:
    """Compute the breach rate in the study's direction over the last ``length`` trading days, per symbol and date."""
    tables = Tables(spark, data_dir)
    rolling_rates = range_break.compute_rolling_breach_rates(
        range_break.compute_daily_breaks(tables.market(scope), study), length
    )
    return _with_symbol(
        tables, rolling_rates.select(INSTRUMENT_COL, DATE_COL, *ROLLING_COLUMNS)
    )


def rolling_breach_cross_symbol(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: BreakStudy = OVERNIGHT_BREAK,
    length: int = 20,
) -> DataFrame:
    """Compute the mean and dispersion of rolling breach rates across symbols for each trading date."""
    daily_breaks = range_break.compute_daily_breaks(
        Tables(spark, data_dir).market(scope), study
    )
    return range_break.aggregate_across_symbols(
        range_break.compute_rolling_breach_rates(daily_breaks, length)
    )


def exclusion_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: BreakStudy = OVERNIGHT_BREAK,
    policies: Mapping[str, MissingPolicy] = NAMED_POLICIES,
) -> DataFrame:
    """Count the days that each missing-data policy would exclude, by reason and failing window."""
    return range_break.count_exclusions_by_policy(
        Tables(spark, data_dir).market(scope), study, policies
    )


def tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    study: BreakStudy = OVERNIGHT_BREAK,
    steps: Sequence[int] = TOLERANCE_STEPS,
) -> DataFrame:
    """Compute the usable days and break rate for each combination of X and Y tolerances in ``steps`` (percent)."""
    return range_break.compute_tolerance_grid(
        Tables(spark, data_dir).market(scope), study, steps
    )


def breakout_retrace(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    policy: MissingPolicy = TOLERANT,
) -> DataFrame:
    """Return each day's first breakout of the overnight high or low, with its excursion and retrace time."""
    overnight_ranges = {"ON": PriceRange(ON, policy.y_tolerance)}
    daily_breakouts = breakouts.compute_breakouts(
        Tables(spark, data_dir).market(scope), overnight_ranges, policy.x_tolerance
    )
    return daily_breakouts.dropna(subset=["breach_ts_utc"]).drop("reference_range")


def breakout_retrace_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    ranges: Mapping[str, PriceRange] = STANDARD_RANGES,
    x_tolerance: float = 0.1,
) -> DataFrame:
    """Summarize breakouts and retraces per instrument for the overnight, prior regular and prior full-day ranges."""
    return breakouts.summarize_breakouts(
        Tables(spark, data_dir).market_with_eve(scope), ranges, x_tolerance
    )


def _with_symbol(tables: Tables, df: DataFrame) -> DataFrame:
    return (
        tables["instruments"].select(INSTRUMENT_COL, "symbol").join(df, INSTRUMENT_COL)
    )
