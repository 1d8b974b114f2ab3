"""Process a table of range-break requests in a single job, each with its own instrument, dates and settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    try_divide,
    when,
)

from barloom.analyses.range_break import (
    ROLLING_COLUMNS,
    break_count_aggregates,
    with_outcomes,
)
from barloom.functions.columns import (
    any_null,
    any_of,
    first_true_name,
    explode_structs,
    build_struct,
)
from barloom.functions.coverage import Coverage, exclusion_count_aggregates
from barloom.functions.numeric import percent
from barloom.functions.sessions import between_minutes, is_minute_of_day, window_minutes
from barloom.operators.day_windows import compute_window_metrics
from barloom.operators.joins import explode_ranges_to_days
from barloom.operators.windows import (
    HALF_HOUR,
    ONE_MINUTE,
    MarketData,
    with_inclusion_status,
)
from barloom.schemas import (
    ANALYSIS_REQUESTS,
    DATE_COL,
    DAY_KEY,
    INSTRUMENT_COL,
    PRICE_COLUMNS,
)
from barloom.sources.scratch import keep
from barloom.specs import PERIOD_MINUTES, Direction, OrderRule

WINDOW_ROLES = ("x", "y")
PAIR_COLUMNS = [
    f"{role}_{name}" for role in WINDOW_ROLES for name in (*PRICE_COLUMNS, "bar_count")
]


def common_error_conditions(
    required_cols: Sequence[str], window_names: Sequence[str]
) -> dict[str, Column]:
    """Return the error conditions shared by all request types, keyed by error code in order of precedence."""
    is_strict = col("policy_mode") == "STRICT"
    return {
        "MISSING_VALUE": any_null(required_cols),
        "BAD_WINDOW": any_of(
            ~is_minute_of_day(f"{name}_{bound}")
            for name in window_names
            for bound in ("start", "end")
        ),
        "BAD_POLICY": ~col("policy_mode").isin("STRICT", "ALLOW_MISSING_UP_TO")
        | any_of(
            ~col(f"{role}_tol").between(0, when(is_strict, 0).otherwise(1))
            for role in WINDOW_ROLES
        ),
    }


def with_error_code(
    requests: DataFrame,
    error_conditions: Mapping[str, Column],
    window_names: Sequence[str],
) -> DataFrame:
    """Add an ``error_code`` to invalid requests, and the window lengths and resolution to valid ones."""
    is_valid = isnull("error_code")
    is_unaligned = any_of(
        col(f"{name}_{suffix}") % PERIOD_MINUTES != 0
        for name in window_names
        for suffix in ("start", "minutes")
    )
    return (
        requests.withColumn("error_code", first_true_name(error_conditions))
        .withColumns(
            {
                f"{name}_minutes": when(
                    is_valid, window_minutes(f"{name}_start", f"{name}_end")
                )
                for name in window_names
            }
        )
        .withColumn(
            "resolution",
            first_true_name({ONE_MINUTE: is_valid & is_unaligned, HALF_HOUR: is_valid}),
        )
    )


def with_window_metrics(
    days: DataFrame,
    market: MarketData,
    date_cols: Mapping[str, str],
    price_cols: Sequence[str],
) -> DataFrame:
    """Add ``<window>_<price>`` and ``<window>_bar_count`` for each window, using its date column from ``date_cols``.

    Joining requests directly to bars would duplicate an instrument's bars for each of its requests. Instead, the
    requested windows are deduplicated per day and each is aggregated once, at the request's resolution.
    """
    bounds = explode_structs(
        build_struct(
            **{DATE_COL: col(date_col)},
            start=col(f"{name}_start"),
            end=col(f"{name}_end"),
        )
        for name, date_col in date_cols.items()
    )
    requested_windows = days.select(INSTRUMENT_COL, "resolution", bounds)
    columns = ["start", "end", *price_cols, "bar_count"]
    metrics = keep(
        compute_window_metrics(requested_windows, market).select(
            *DAY_KEY, "resolution", *columns
        )
    )
    for name, date_col in date_cols.items():
        prefixed_metrics = metrics.toDF(
            INSTRUMENT_COL,
            date_col,
            "resolution",
            *(f"{name}_{column}" for column in columns),
        )
        days = days.join(
            prefixed_metrics,
            [INSTRUMENT_COL, date_col, "resolution", f"{name}_start", f"{name}_end"],
            "left",
        )
    return days.fillna(0, [f"{name}_bar_count" for name in date_cols])


def checked_requests(requests: DataFrame) -> DataFrame:
    """Validate range-break requests using ``with_error_code``."""
    requires_order = col("order_rule") == OrderRule.Y_ENDS_BEFORE_X_START.value
    error_conditions = {
        **common_error_conditions(
            [
                name
                for name in ANALYSIS_REQUESTS.fieldNames()
                if name != "min_break_size"
            ],
            WINDOW_ROLES,
        ),
        "BAD_OPTION": ~col("direction").isin(
            [direction.value for direction in Direction]
        )
        | ~(requires_order | (col("order_rule") == OrderRule.ANY.value))
        | expr("rolling_length_days < 1 OR start_date > end_date"),
        "OVERLAP": requires_order
        & (
            between_minutes("x_start", "x_end", "y_start")
            | between_minutes("y_start", "y_end", "x_start")
        ),
        "BAD_ORDER": requires_order & expr("y_end >= x_start OR x_start > x_end"),
    }
    return with_error_code(requests, error_conditions, WINDOW_ROLES)


def build_window_pairs(
    valid_requests: DataFrame,
    market: MarketData,
    price_cols: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """Expand each valid request to one row per trading date with bars, adding window metrics and inclusion status."""
    request_days = keep(
        explode_ranges_to_days(
            valid_requests,
            market.days(),
            INSTRUMENT_COL,
            DATE_COL,
            "start_date",
            "end_date",
        )
    )
    return with_inclusion_status(
        with_window_metrics(
            request_days, market, dict.fromkeys(WINDOW_ROLES, DATE_COL), price_cols
        ),
        *(
            Coverage(
                col(f"{role}_bar_count"), col(f"{role}_minutes"), col(f"{role}_tol")
            )
            for role in WINDOW_ROLES
        ),
    )


def compute_request_breaks(valid_requests: DataFrame, market: MarketData) -> DataFrame:
    """Add break columns to the output of ``build_window_pairs``, using each request's direction and minimum size."""
    return with_outcomes(
        build_window_pairs(valid_requests, market, ["high", "low"]),
        col("direction"),
        col("min_break_size"),
    )


def summarize_break_requests(
    valid_requests: DataFrame, market: MarketData
) -> DataFrame:
    """Return one row of break counts per valid request, with zeros for requests that match no days."""
    counts = (
        compute_request_breaks(valid_requests, market)
        .groupBy("request_id")
        .agg(
            count_if("included").alias("total_days_evaluated"),
            *exclusion_count_aggregates(),
            *break_count_aggregates(),
            count_if("breached").alias("breached_count"),
        )
    )
    return (
        valid_requests.select("request_id")
        .join(counts, "request_id", "left")
        .fillna(0)
        .withColumn("breached_pct", percent("breached_count", "total_days_evaluated"))
    )


def compute_request_rolling_rates(
    valid_requests: DataFrame, market: MarketData
) -> DataFrame:
    """Compute the rolling breach rate for each valid request over its ``rolling_length_days``.

    Window frame bounds cannot come from a column, so each count is a running total minus the running total
    ``rolling_length_days`` rows earlier. Partitioning by day number modulo that length lets ``lag`` find that row.
    """
    cumulative_window = (
        Window.partitionBy("request_id")
        .orderBy(DATE_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lag_window = Window.partitionBy(
        "request_id", col("day_no") % col("rolling_length_days")
    ).orderBy(DATE_COL)
    totals = {
        "rolling_n": count("breached"),
        "rolling_breach_count": count_if("breached"),
        "rolling_excluded_days": count("exclusion_reason"),
    }
    return (
        compute_request_breaks(valid_requests, market)
        .withColumns(
            {
                name: total.over(cumulative_window)
                for name, total in {**totals, "day_no": count("*")}.items()
            }
        )
        .withColumns(
            {name: col(name) - lag(name, default=0).over(lag_window) for name in totals}
        )
        .withColumn(
            "rolling_breach_rate", try_divide("rolling_breach_count", "rolling_n")
        )
        .select("request_id", DATE_COL, *ROLLING_COLUMNS)
    )
