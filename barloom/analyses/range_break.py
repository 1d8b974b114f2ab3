"""Range-break analysis: whether window X trades above the high or below the low of window Y.

Provides daily results, summaries, rolling rates and comparisons across missing-data policies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from barloom.functions.columns import first_true_name, explode_structs, build_struct
from barloom.functions.coverage import (
    NO_DATA,
    TOO_MANY_MISSING,
    Coverage,
    primary_exclusion_reason,
)
from barloom.functions.numeric import count_and_percent, percent
from barloom.operators.windows import (
    MarketData,
    instrument_history_window,
    with_inclusion_status,
)
from barloom.schemas import DATE_COL, DAY_KEY, INSTRUMENT_COL
from barloom.specs import STRICT, TOLERANT, BreakStudy, Direction, MissingPolicy

HIGH_LOW_COLUMNS = ["y_high", "y_low", "x_high", "x_low"]
OUTCOME_COLUMNS = [
    "broke_up",
    "broke_down",
    "broke_either",
    "broke_both",
    "break_up_size",
    "break_down_size",
]
ROLLING_COLUMNS = [
    "rolling_n",
    "rolling_breach_count",
    "rolling_breach_rate",
    "rolling_excluded_days",
]

NAMED_POLICIES = {"strict": STRICT, "tolerant": TOLERANT, "open": MissingPolicy(1, 1)}
TOLERANCE_STEPS = (0, 5, 10, 20, 50, 100)


def compute_daily_breaks(market: MarketData, study: BreakStudy) -> DataFrame:
    """Return one row per instrument and trading date with window metrics, inclusion status and break columns."""
    return with_breaks(market.daily(study.windows), study)


def with_breaks(days: DataFrame, study: BreakStudy) -> DataFrame:
    """Add the inclusion status and break columns to daily rows that already contain the study's window metrics."""
    x_coverage = Coverage.of("x", study.x, study.policy.x_tolerance)
    y_coverage = Coverage.of("y", study.y, study.policy.y_tolerance)
    return with_outcomes(
        with_inclusion_status(days, x_coverage, y_coverage),
        lit(str(study.direction)),
        lit(study.min_break_size).cast("double"),
    )


def with_outcomes(
    days: DataFrame, direction: Column, min_break_size: Column
) -> DataFrame:
    """Add the break flags and sizes, and ``breached`` for the given direction. All are null on excluded days.

    Touching a level, or exceeding it by less than ``min_break_size``, does not count as a break.
    """
    included = col("included")
    sides = {"up": (col("x_high"), col("y_high")), "down": (col("y_low"), col("x_low"))}
    columns = {}
    for side, (upper, lower) in sides.items():
        meets_min_size = min_break_size.isNull() | (upper - lower >= min_break_size)
        columns[f"broke_{side}"] = when(included, (upper > lower) & meets_min_size)
        columns[f"break_{side}_size"] = when(
            included, greatest(upper - lower, lit(0.0))
        )
    breached = coalesce(
        *(
            when(direction.isin(member.value), col(f"broke_{member}"))
            for member in Direction
        )
    )
    return (
        days.withColumns(columns)
        .selectExpr(
            "*",
            "broke_up OR broke_down AS broke_either",
            "broke_up AND broke_down AS broke_both",
        )
        .withColumn("breached", breached)
    )


def break_count_aggregates() -> list[Column]:
    """Return aggregates that count the days that break up, down, in both directions and in neither."""
    return [
        *(
            count_if(f"broke_{direction}").alias(f"break_{direction}_count")
            for direction in ("up", "down", "both")
        ),
        count_if(~col("broke_either")).alias("no_break_count"),
    ]


def summarize_breaks(breaks: DataFrame) -> DataFrame:
    """Summarize the number of evaluated days and the frequency of each outcome per instrument."""
    evaluated_count = count_if("included")
    outcomes = {
        f"break_{direction}": col(f"broke_{direction}") for direction in Direction
    } | {"no_break": ~col("broke_either")}
    return breaks.groupBy(INSTRUMENT_COL).agg(
        evaluated_count.alias("total_days_evaluated"),
        count("exclusion_reason").alias("excluded_days"),
        primary_exclusion_reason().alias("exclusion_reason"),
        *count_and_percent(outcomes, evaluated_count),
    )


def compute_rolling_breach_rates(breaks: DataFrame, length: int) -> DataFrame:
    """Compute the breach rate over each instrument's last ``length`` days with bars.

    Excluded days count toward the window length.
    """
    if length < 1:
        raise ValueError(f"the rolling length must be at least one day, not {length}")
    rolling_window = instrument_history_window().rowsBetween(1 - length, 0)
    return breaks.select(
        *DAY_KEY,
        count("breached").over(rolling_window).alias("rolling_n"),
        count_if("breached").over(rolling_window).alias("rolling_breach_count"),
        count("exclusion_reason").over(rolling_window).alias("rolling_excluded_days"),
    ).withColumn("rolling_breach_rate", try_divide("rolling_breach_count", "rolling_n"))


def aggregate_across_symbols(rolling_rates: DataFrame) -> DataFrame:
    """Compute the unweighted mean and dispersion of the instruments' rolling rates for each trading date."""
    rate_col = "rolling_breach_rate"
    return rolling_rates.groupBy(DATE_COL).agg(
        count("*").alias("symbol_count"),
        count(rate_col).alias("rated_symbol_count"),
        avg(rate_col).alias("avg_rate"),
        stddev_samp(rate_col).alias("stddev_rate"),
        F.min(rate_col).alias("min_rate"),
        F.max(rate_col).alias("max_rate"),
    )


def count_exclusions_by_policy(
    market: MarketData, study: BreakStudy, policies: Mapping[str, MissingPolicy]
) -> DataFrame:
    """Count the days excluded by each named policy, grouped by instrument, exclusion reason and failing window."""
    tolerances = explode_structs(
        build_struct(
            policy=name,
            x_tolerance=policy.by_role["X"],
            y_tolerance=policy.by_role["Y"],
        )
        for name, policy in policies.items()
    )
    x_coverage, y_coverage = _build_coverages(
        study, col("x_tolerance"), col("y_tolerance")
    )
    x_fails, y_fails = (
        when(col("exclusion_reason") == NO_DATA, coverage.observed == 0).otherwise(
            ~coverage.is_complete
        )
        for coverage in (x_coverage, y_coverage)
    )
    failing_window = first_true_name(
        {"BOTH": x_fails & y_fails, "X": x_fails, "Y": y_fails}
    )
    return (
        with_inclusion_status(
            market.daily(study.windows).select("*", tolerances), x_coverage, y_coverage
        )
        .where("NOT included")
        .groupBy(
            INSTRUMENT_COL,
            "policy",
            "exclusion_reason",
            failing_window.alias("failing_window"),
        )
        .agg(count("*").alias("excluded_days"))
    )


def compute_tolerance_grid(
    market: MarketData, study: BreakStudy, steps: Sequence[int] = TOLERANCE_STEPS
) -> DataFrame:
    """Compute evaluated days and the break rate across all instruments for each pair of X and Y tolerances in percent.

    Days are pre-aggregated by their two bar counts and outcome, so only the aggregated rows are exploded over the grid.
    """
    days = market.daily(study.windows).withColumn("included", lit(True))
    outcomes = with_outcomes(
        days, lit(str(Direction.EITHER)), lit(study.min_break_size).cast("double")
    )
    day_counts = outcomes.groupBy("x_bar_count", "y_bar_count", "breached").count()
    # A zero-count placeholder row ensures every grid cell is present, even when there are no bars.
    placeholder = days.sparkSession.sql("SELECT 0L, 0L, false, 0L")

    def count_days_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    grid = day_counts.union(placeholder)
    for name in ("x_tol_pct", "y_tol_pct"):
        grid = grid.withColumn(name, explode(lit(list(steps))))
    return (
        with_inclusion_status(
            grid,
            *_build_coverages(study, col("x_tol_pct") / 100, col("y_tol_pct") / 100),
        )
        .groupBy("x_tol_pct", "y_tol_pct")
        .agg(
            count_days_where(col("included")).alias("days_evaluated"),
            count_days_where(col("exclusion_reason") == TOO_MANY_MISSING).alias(
                "excluded_missing"
            ),
            count_days_where(col("exclusion_reason") == NO_DATA).alias(
                "excluded_no_data"
            ),
            count_days_where(col("included") & col("breached")).alias(
                "break_either_count"
            ),
        )
        .withColumn("break_either_pct", percent("break_either_count", "days_evaluated"))
    )


def _build_coverages(
    study: BreakStudy, x_tolerance: Column, y_tolerance: Column
) -> tuple[Coverage, Coverage]:
    return (
        Coverage(col("x_bar_count"), lit(study.x.minutes), x_tolerance),
        Coverage(col("y_bar_count"), lit(study.y.minutes), y_tolerance),
    )
