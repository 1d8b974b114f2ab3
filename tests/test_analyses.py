"""Tests for the analyses and their parameters, using hand-computed results for five trading days."""

from __future__ import annotations

import pytest

from barloom import (
    FIRST_HOUR,
    ON,
    RTH,
    BreakStudy,
    GapStudy,
    IntradayWindow,
    MissingPolicy,
    Scope,
)
from barloom.analyses import price_profile, window_metrics
from barloom.operators.windows import MarketData
from barloom.plans import breaks, gaps, metrics
from barloom.sources.tables import Tables
from tests.builders import make_bar, make_df, instrument, make_minute_bars, write_tables
from tests.support import collect_sorted_rows, have_same_rows

DATE_COL = "trading_date_ct_int"

# Per day: overnight (high, low, bar count), regular session (open, high, low, close), first hour (high, low).
WEEK = [
    ((105, 95, 930), (100, 107, 96, 104), (102, 98)),
    ((108, 103, 930), (106, 108, 101, 102), (107, 105)),
    ((103, 99, 930), (100, 104, 97, 98), (102, 99)),
    ((101, 96, 930), (98, 100, 97, 99), (99, 97)),
    ((104, 103, 100), (103, 106, 102, 105), (104, 102)),
]


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    bars = make_minute_bars("2025-01-06 08:30", 450, instrument_id=2)
    for day, (
        (overnight_high, overnight_low, overnight_bar_count),
        (rth_open, rth_high, rth_low, rth_close),
        (first_hour_high, first_hour_low),
    ) in enumerate(WEEK, 6):
        overnight_bars = make_minute_bars(
            f"2025-01-{day - 1:02} 17:00",
            overnight_bar_count,
            overnight_low,
            high=overnight_high,
        )
        rth_bars = make_minute_bars(f"2025-01-{day:02} 08:30", 450, rth_open)
        rth_bars[10] |= {"high": first_hour_high, "low": first_hour_low}
        rth_bars[100] |= {"high": rth_high}
        rth_bars[200] |= {"low": rth_low}
        rth_bars[-1] |= {"close": rth_close}
        bars += overnight_bars + rth_bars
    return write_tables(
        tmp_path_factory.mktemp("week"),
        instruments=[instrument(1), instrument(2)],
        bars_1m=bars,
    )


SINGLE_SYMBOL_SCOPE = Scope(["SYM1"])


def test_range_touch_is_not_a_break_and_incomplete_day_has_null_outcome(spark, week):
    days = collect_sorted_rows(
        breaks.range_break_daily(spark, week, scope=SINGLE_SYMBOL_SCOPE),
        DATE_COL,
        "broke_up",
        "broke_down",
        "break_up_size",
        "break_down_size",
    )
    assert [day[1:] for day in days] == [
        (True, False, 2, 0),
        (False, True, 0, 2),
        (True, True, 1, 2),
        (False, False, 0, 0),
        (None,) * 4,
    ]


def test_break_summary(spark, week):
    count_columns = [
        f"{outcome}_count"
        for outcome in (
            "break_up",
            "break_down",
            "break_either",
            "break_both",
            "no_break",
        )
    ]
    summary = breaks.range_break_summary(spark, week)
    assert collect_sorted_rows(
        summary,
        "symbol",
        "total_days_evaluated",
        "excluded_days",
        *count_columns,
        "break_either_pct",
    ) == [
        ("SYM1", 4, 1, 2, 2, 3, 1, 1, 75.0),
        ("SYM2", 0, 1, 0, 0, 0, 0, 0, None),
    ]


def test_excluded_days_count_toward_rolling_window_length(spark, week):
    breach_rates = breaks.rolling_breach_rate(
        spark, week, scope=SINGLE_SYMBOL_SCOPE, length=3
    )
    counts = collect_sorted_rows(
        breach_rates,
        DATE_COL,
        "rolling_n",
        "rolling_breach_count",
        "rolling_excluded_days",
    )
    assert [row[1:] for row in counts] == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (3, 2, 0),
        (2, 1, 1),
    ]


def test_breach_respects_direction_min_size_and_missing_policy(spark, week):
    study = BreakStudy(direction="up", min_break_size=2, policy=MissingPolicy(1, 1))
    days = collect_sorted_rows(
        breaks.range_break_daily(spark, week, study=study),
        "instrument_id",
        DATE_COL,
        "breached",
        "exclusion_reason",
    )
    assert [day[2] for day in days] == [True, False, False, False, True, None]
    assert days[-1][3] == "NO_DATA"


def test_break_summary_with_custom_windows(spark, week):
    study = BreakStudy(x=IntradayWindow(570, 650), y=FIRST_HOUR)
    summary = breaks.range_break_summary(
        spark, week, scope=Scope(["SYM1", "UNKNOWN"], 20250107, 20250109), study=study
    )
    assert collect_sorted_rows(
        summary, "total_days_evaluated", "break_up_count", "break_down_count"
    ) == [(3, 3, 0)]


def test_gap_sizes_and_fills(spark, week):
    pairs = collect_sorted_rows(
        gaps.gap_fill_daily(spark, week),
        DATE_COL,
        "gap_size",
        "gap_direction",
        "filled_in_rth",
        "filled_in_first_hour",
    )
    assert [pair[1:] for pair in pairs] == [
        (2, "up", True, False),
        (-2, "down", True, True),
        (0, "flat", True, True),
        (4, "up", False, False),
    ]
    fill_stats = collect_sorted_rows(
        gaps.gap_stats_1m(spark, week), DATE_COL, "minutes_to_fill", "max_move_away"
    )
    assert fill_stats == [(20250107, 200, 2), (20250108, 10, 0), (20250110, None, 3)]


def test_gap_summary_by_reason_with_overnight_open(spark, week):
    summary = gaps.gap_fill_summary(
        spark,
        week,
        scope=SINGLE_SYMBOL_SCOPE,
        study=GapStudy(open_window=ON),
        by_reason=True,
    )
    columns = [
        "total_pairs_evaluated",
        "excluded_missing",
        "excluded_no_data",
        "gap_down_count",
        "gap_down_min",
        "gap_down_avg",
    ]
    assert collect_sorted_rows(summary, *columns) == [(3, 1, 0, 3, -3, -2)]


def test_percentiles_interpolate_over_included_days(spark, week):
    summary = metrics.session_summary(
        spark, week, scope=SINGLE_SYMBOL_SCOPE, percentiles=[0, 90]
    ).where("session = 'ON' AND metric = 'range'")
    assert collect_sorted_rows(
        summary, "included_days", "excluded_days", "mean", "median", "p0", "p90"
    ) == [(4, 1, 6, 5, 4, pytest.approx(8.5))]


@pytest.mark.parametrize(
    ("windows", "resolution"),
    [
        ([(510, 959), (1020, 509)], "30m"),
        ([(515, 959)], "1m"),
        ([(510, 958)], "1m"),
        ([(510, 959), (540, 554)], "1m"),
    ],
)
def test_uses_30m_bars_only_when_all_windows_are_aligned(spark, windows, resolution):
    market = MarketData(make_df(spark, "bars_1m", []), make_df(spark, "bars_30m", []))
    assert (
        market.resolution(IntradayWindow(*bounds) for bounds in windows) == resolution
    )
    assert MarketData(market.bars_1m).resolution([RTH]) == "1m"


def test_window_metrics_require_at_least_one_window(spark):
    with pytest.raises(ValueError, match="at least one window"):
        window_metrics.compute_metrics_per_window(
            MarketData(make_df(spark, "bars_1m", [])),
            make_df(spark, "window_specs", []),
        )


def test_window_metrics_match_at_1m_and_30m_resolution(spark, odd_dir):
    market = Tables(spark, odd_dir).market()
    windows = make_df(
        spark,
        "window_specs",
        [(n, None, 120 * n, (120 * n + 689) % 1440) for n in range(12)],
    )
    metrics_1m, metrics_30m = (
        window_metrics.compute_metrics_per_window(source, windows)
        for source in (market, market.with_half_hours())
    )
    assert collect_sorted_rows(metrics_30m.select("resolution").distinct()) == [
        ("30m",)
    ]
    assert have_same_rows(metrics_1m.drop("resolution"), metrics_30m)


def test_window_coverage_scans_bars_once_regardless_of_window_count(spark, tmp_path):
    specs = [(n, None, n % 1440, n * 7 // 11 % 1440) for n in range(10_001)]
    data_dir = write_tables(
        tmp_path, window_specs=specs, bars_1m=make_minute_bars("2025-01-06 08:30", 20)
    )
    coverage = metrics.window_coverage(spark, data_dir).where("role = 'X'")
    assert (
        coverage._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("FileScan parquet [instrument_id")
        == 1
    )
    assert collect_sorted_rows(coverage, "window_id", "observed_bar_count") == [
        (
            n,
            sum(
                (minute - start) % 1440 <= (end - start) % 1440
                for minute in range(510, 530)
            ),
        )
        for n, _, start, end in specs
    ]


@pytest.mark.parametrize("plan", [gaps.gap_fill_daily, gaps.gap_stats_1m])
def test_date_filter_keeps_first_gap_regardless_of_prior_close_age(
    spark, odd_dir, plan
):
    scoped = plan(spark, odd_dir, scope=Scope(None, 20241107, 20241108))
    assert (4, 20241108) in collect_sorted_rows(
        scoped, "instrument_id", DATE_COL
    ) and scoped.where(f"{DATE_COL} = 20241107").count()
    assert have_same_rows(
        scoped, plan(spark, odd_dir).where(f"{DATE_COL} BETWEEN 20241107 AND 20241108")
    )


def test_value_area_handles_extreme_spike_and_sparse_price_levels(spark):
    bars = [
        make_bar("2025-01-06 08:30", 0.0, high=1e9),
        make_bar("2025-01-06 09:00", 5e8),
    ]
    bars += [make_bar("2025-01-07 08:30", -1.1), make_bar("2025-01-07 09:00", 1e9)]
    value_areas = price_profile.compute_value_areas(make_df(spark, "bars_1m", bars))
    assert collect_sorted_rows(value_areas.drop("instrument_id")) == [
        (
            20250106,
            2_000_000_000,
            1_200_000_000,
            4_000_000_000,
            2_800_000_002,
            4_000_000_002,
        ),
        (20250107, -5, -5, 4_000_000_000, 2, 2),
    ]


def test_profile_lists_each_level_of_wide_price_range_once(spark):
    levels = price_profile.compute_profile_levels(
        make_df(spark, "bars_1m", [make_bar("2025-01-06 08:30", -0.1, high=2500.0)])
    )
    assert collect_sorted_rows(levels, "price_level") == [
        (level,) for level in range(-1, 10_001)
    ]
