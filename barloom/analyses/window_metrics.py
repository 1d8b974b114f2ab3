"""Daily metrics, completeness checks and summary statistics for intraday windows."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    when,
)

from barloom.functions.columns import (
    int_array,
    alias_columns,
    explode_structs,
    build_struct,
)
from barloom.functions.coverage import (
    TOO_MANY_MISSING,
    Coverage,
    exclusion_reason,
    primary_exclusion_reason,
)
from barloom.functions.sessions import between_minutes, is_minute_of_day, window_minutes
from barloom.operators.windows import MarketData, window_aggregates
from barloom.schemas import (
    COUNT_COLUMNS,
    DAY_KEY,
    INSTRUMENT_COL,
    MINUTE_COL,
    PRICE_COLUMNS,
)
from barloom.specs import DAY_MINUTES, FULL_DAY, SESSIONS, IntradayWindow, MissingPolicy

STANDARD_SESSIONS = {**SESSIONS, "FULL_DAY": FULL_DAY}
PERCENTILES = (25, 75, 90)
SUMMARY_METRICS = ("range", *COUNT_COLUMNS)
ALL_METRICS = (*PRICE_COLUMNS, *SUMMARY_METRICS)

_WINDOW_BOUND_COLUMNS = ["start_minute_ct", "end_minute_ct"]


def compute_daily_metrics(
    market: MarketData,
    windows: Mapping[str, IntradayWindow],
    policy: MissingPolicy,
    metrics: Sequence[str] = ALL_METRICS,
) -> DataFrame:
    """Compute metrics per instrument, trading date and named window (``session``), all at the same resolution.

    Spark does not prune columns through the unpivot from windows to rows, so pass fewer ``metrics`` to read less data.
    """
    daily_aggregates = market.daily(
        {f"w{i}": window for i, window in enumerate(windows.values())}
    )
    window_rows = explode_structs(
        build_struct(
            session=name,
            **_metric_columns(i, metrics),
            expected_bar_count=_bigint_literal(window.minutes),
        )
        for i, (name, window) in enumerate(windows.items())
    )
    coverage = Coverage(
        col("bar_count"), col("expected_bar_count"), lit(policy.x_tolerance)
    )
    return daily_aggregates.select(*DAY_KEY, window_rows).withColumns(
        {
            "is_complete": coverage.is_complete,
            "exclusion_reason": exclusion_reason(coverage),
        }
    )


def summarize_metrics(
    market: MarketData,
    windows: Mapping[str, IntradayWindow],
    policy: MissingPolicy,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute each metric's mean, median and exact percentiles over included days, per instrument and named window."""
    if any(percentile not in range(101) for percentile in percentiles):
        raise ValueError(f"percentiles are whole numbers from 0 to 100: {percentiles}")
    is_included = isnull("exclusion_reason")
    metric_rows = explode_structs(
        build_struct(metric=name, value=when(is_included, col(name).cast("double")))
        for name in SUMMARY_METRICS
    )
    named_percentiles = {"median": 50} | {
        f"p{percentile}": percentile for percentile in percentiles
    }
    quantiles = F.percentile(
        "value", [percentile / 100 for percentile in named_percentiles.values()]
    )
    return (
        compute_daily_metrics(market, windows, policy, SUMMARY_METRICS)
        .select(INSTRUMENT_COL, "session", "exclusion_reason", metric_rows)
        .groupBy(INSTRUMENT_COL, "session", "metric")
        .agg(
            count("*").alias("days_in_range"),
            count_if(is_included).alias("included_days"),
            count("exclusion_reason").alias("excluded_days"),
            primary_exclusion_reason().alias("exclusion_reason"),
            avg("value").alias("mean"),
            *(quantiles[i].alias(name) for i, name in enumerate(named_percentiles)),
        )
    )


def compute_metrics_per_window(
    market: MarketData, window_specs: DataFrame
) -> DataFrame:
    """Compute daily metrics for every valid saved window, choosing each window's ``resolution`` independently."""
    if not (windows := _collect_distinct_windows(window_specs)):
        raise ValueError("a run needs at least one window")
    metrics = _aggregate_per_window(market, window_specs, windows).withColumn(
        "range", col("high") - col("low")
    )
    return metrics.select(
        "window_id", *DAY_KEY, "resolution", *ALL_METRICS, "bar_count"
    )


def compute_coverage_per_window(
    market: MarketData, window_specs: DataFrame, policy: MissingPolicy
) -> DataFrame:
    """Check completeness per valid saved window and day, with one row for each role (X and Y)."""
    roles = explode_structs(
        build_struct(role=role, tolerance_used=tolerance)
        for role, tolerance in policy.by_role.items()
    )
    expected = (
        window_minutes(*_WINDOW_BOUND_COLUMNS)
        .cast("bigint")
        .alias("expected_bar_count")
    )
    windows = _collect_distinct_windows(window_specs) or [FULL_DAY]
    counts = _aggregate_per_window(market, window_specs, windows).select(
        "*", expected, roles
    )
    coverage = Coverage(
        col("bar_count"), col("expected_bar_count"), col("tolerance_used")
    )
    return counts.withColumn("is_complete", coverage.is_complete).select(
        "window_id",
        "role",
        *DAY_KEY,
        coverage.observed.alias("observed_bar_count"),
        "expected_bar_count",
        coverage.missing.alias("missing_bar_count"),
        coverage.missing_ratio.alias("missing_ratio"),
        "tolerance_used",
        "is_complete",
        when(~col("is_complete"), TOO_MANY_MISSING).alias("exclusion_reason"),
    )


def _collect_distinct_windows(window_specs: DataFrame) -> list[IntradayWindow]:
    """Collect the distinct valid windows to the driver. There are at most 1,440 x 1,440, regardless of input size."""
    valid_specs = window_specs.where(
        is_minute_of_day(_WINDOW_BOUND_COLUMNS[0])
        & is_minute_of_day(_WINDOW_BOUND_COLUMNS[1])
    )
    return [
        IntradayWindow(*bounds)
        for bounds in sorted(
            valid_specs.select(_WINDOW_BOUND_COLUMNS).distinct().collect()
        )
    ]


def _aggregate_per_window(
    market: MarketData, window_specs: DataFrame, windows: Sequence[IntradayWindow]
) -> DataFrame:
    """Aggregate bars per saved window and day, with one scan per resolution.

    The window boundaries split the day into segments that are entirely inside or outside each window. Bars are
    pre-aggregated by segment before the shuffle, and the segments are then rolled up into each distinct window.
    """
    windows_by_resolution: dict[str, list[IntradayWindow]] = {}
    for window in windows:
        windows_by_resolution.setdefault(market.resolution([window]), []).append(window)

    def aggregate_at_resolution(
        resolution: str, window_group: Sequence[IntradayWindow]
    ) -> DataFrame:
        boundaries = sorted(
            {
                0,
                *(
                    bound
                    for window in window_group
                    for bound in (window.start, window.end + 1)
                ),
            }
        )
        segment = get(
            int_array(
                boundaries[bisect_right(boundaries, minute) - 1]
                for minute in range(DAY_MINUTES)
            ),
            MINUTE_COL,
        )
        encoded_windows = int_array(
            window.start * DAY_MINUTES + window.end for window in window_group
        )
        return (
            market.at(resolution)
            .groupBy(*DAY_KEY, segment.alias(MINUTE_COL))
            .agg(*alias_columns(window_aggregates()))
            .withColumn("code", explode(encoded_windows))
            .withColumns(
                dict(
                    zip(
                        _WINDOW_BOUND_COLUMNS,
                        [
                            expr(f"int(code div {DAY_MINUTES})"),
                            col("code") % DAY_MINUTES,
                        ],
                    )
                )
            )
            .withColumn("inside", between_minutes(*_WINDOW_BOUND_COLUMNS))
            .groupBy(*DAY_KEY, *_WINDOW_BOUND_COLUMNS)
            .agg(
                *alias_columns(window_aggregates("inside")),
                lit(resolution).alias("resolution"),
            )
        )

    return reduce(
        DataFrame.union,
        (aggregate_at_resolution(*item) for item in windows_by_resolution.items()),
    ).join(window_specs, _WINDOW_BOUND_COLUMNS)


def _metric_columns(window_index: int, names: Sequence[str]) -> dict[str, Column]:
    """Return the requested metric columns and the bar count for one window of the daily aggregates."""
    return {
        name: expr(
            f"w{window_index}_high - w{window_index}_low"
            if name == "range"
            else f"w{window_index}_{name}"
        )
        for name in (*names, "bar_count")
    }


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")
