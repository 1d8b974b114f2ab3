"""Tests for estimators and ML models, validated against exact results and held-out dates."""

from __future__ import annotations

import math
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr

from barloom.models import break_odds, day_types, forecasts
from barloom.plans import models, periods, quality
from barloom.plans.sql import load_statement
from barloom.sources.tables import Tables
from tests.builders import make_df, make_minute_bars
from tests.support import run_in_parallel, collect_sorted_rows, run_sql

DAY_KEY = ["instrument_id", "trading_date_ct_int"]
FORECASTS = [
    models.breach_probability_model,
    models.gap_fill_model,
    models.rth_range_forecast,
]


def make_break_days(spark, states):
    """Build included daily rows from each instrument's break states: 0 none, 1 up only, 2 down only, 3 both."""
    rows = [
        (key, day, state in (1, 3), state >= 2)
        for key, days in states.items()
        for day, state in enumerate(days)
    ]
    return make_df(
        spark,
        "instrument_id bigint, trading_date_ct_int int, broke_up boolean, broke_down boolean",
        rows,
    ).selectExpr(
        "*",
        "broke_up OR broke_down AS broke_either",
        "broke_up AND broke_down AS broke_both",
        "true AS included",
    )


def test_stationary_distribution_matches_markov_chain_limit(spark):
    rng = np.random.default_rng(1)
    states = {
        1: rng.choice(4, 300, p=[0.1, 0.5, 0.3, 0.1]).tolist(),
        2: [1] * 200 + [2] * 50,
        3: [0, 3],
        4: [2],
    }
    expected = []
    for key in (1, 2, 3):
        transition_counts = np.ones((4, 4))
        for transition in pairwise(states[key]):
            transition_counts[transition] += 1
        probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        stationary = np.linalg.matrix_power(probs, 10_000)[0]
        expected += sorted(
            (
                key,
                name,
                states[key].count(state),
                pytest.approx(probs[state, state]),
                pytest.approx(stationary[state]),
            )
            for state, name in enumerate(break_odds.STATES)
        )
    assert (
        collect_sorted_rows(
            break_odds.compute_stationary_distribution(make_break_days(spark, states))
        )
        == expected
    )


def test_break_rate_intervals_match_exact_bootstrap_quantiles(spark):
    rng = np.random.default_rng(2)
    states = {
        days: rng.choice(4, days, p=[0.2, 0.5, 0.29, 0.01]).tolist()
        for days in (1, 2, 7, 40, 1500)
    }
    intervals = collect_sorted_rows(
        break_odds.compute_break_rate_intervals(make_break_days(spark, states))
    )
    assert len(intervals) == 4 * len(states)
    for key, direction, days, rate, low, high in intervals:
        break_states = {
            "up": (1, 3),
            "down": (2, 3),
            "either": (1, 2, 3),
            "both": (3,),
        }[direction]
        hits = sum(state in break_states for state in states[key])
        cum_counts = list(
            accumulate(
                math.comb(days, k) * hits**k * (days - hits) ** (days - k)
                for k in range(days + 1)
            )
        )
        quantiles = [
            sum(total < level * cum_counts[-1] for total in cum_counts) / days
            for level in (Fraction(1, 40), Fraction(39, 40))
        ]
        assert (days, rate, low, high) == (key, hits / days, *quantiles)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_root, odd_dir
):
    for data_dir in (str(data_root / "sf0.01"), odd_dir):
        bars = (
            run_sql(load_statement("labelled_bars_1m"), data_dir)
            .to_pandas()
            .eval("range = high - low")
        )
        groups = dict(list(bars.groupby(["instrument_id", "session", "period_index"])))
        estimates = periods.approx_period_percentiles(spark, data_dir).collect()
        assert len(estimates) == 3 * len(groups)
        for row in estimates:
            values = np.sort(groups[row[:3]][row["metric"]].to_numpy(float))
            assert row["bar_count"] == len(values)
            for quantile, estimate in (
                (0.5, row["p50"]),
                (0.9, row["p90"]),
                (0.99, row["p99"]),
            ):
                min_rank = np.searchsorted(values, estimate) + 1
                max_rank = np.searchsorted(values, estimate, "right")
                tolerance = 0.005 * len(values) + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= quantile * len(values)
                    <= max_rank + tolerance
                )


def test_approx_distinct_counts_are_within_tolerance(spark, data_root, odd_dir):
    exact_counts_sql = """
        SELECT coalesce(floor(trading_date_ct_int / 100)::BIGINT::VARCHAR, 'ALL'), count(*),
            count(DISTINCT instrument_id), count(DISTINCT (instrument_id, ts_start_utc))
        FROM (FROM bars_1m UNION ALL BY NAME FROM staged_bars)
        WHERE instrument_id + ts_start_utc + trading_date_ct_int IS NOT NULL
        GROUP BY ROLLUP (floor(trading_date_ct_int / 100))
    """
    for data_dir in (str(data_root / "sf0.01"), odd_dir):
        exact_counts = sorted(
            tuple(row.values())
            for row in run_sql(exact_counts_sql, data_dir).to_pylist()
        )
        assert collect_sorted_rows(quality.approx_distinct_bars(spark, data_dir)) == [
            (
                scope,
                row_count,
                *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
            )
            for scope, row_count, *distinct_counts in exact_counts
        ]


def test_forecasts_beat_baselines_on_held_out_dates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    breaches, fills, ranges = run_in_parallel(
        lambda plan: plan(spark, data_dir).toPandas(), FORECASTS
    )
    for predictions, label, examples_sql in (
        (
            breaches,
            "broke_up",
            f"FROM ({load_statement('range_break_daily')}) WHERE included",
        ),
        (
            fills,
            "filled_in_rth",
            f"FROM ({load_statement('gap_fill_daily')}) WHERE gap_size != 0",
        ),
    ):
        examples = run_sql(examples_sql, data_dir).to_pandas()
        dates = sorted(set(examples[DAY_KEY[1]]))
        is_held_out = examples[DAY_KEY[1]] >= dates[-math.ceil(len(dates) / 5)]
        assert sorted(predictions[[*DAY_KEY, label]].to_numpy().tolist()) == sorted(
            examples[is_held_out][[*DAY_KEY, label]].to_numpy().tolist()
        )
        assert predictions["baseline"].to_numpy() == pytest.approx(
            examples[~is_held_out][label].mean()
        )
        errors = {
            name: ((predictions[name] - predictions[label]) ** 2).mean()
            for name in ("probability", "baseline")
        }
        assert errors["probability"] <= 0.92 * errors["baseline"]
    errors = {
        name: np.log(ranges[name] / ranges["rth_range"]).abs().mean()
        for name in ("predicted_range", "prev_range")
    }
    assert errors["predicted_range"] <= 0.97 * errors["prev_range"]


def test_forecasts_have_no_leakage_from_target_session(spark, odd_dir):
    bars = Tables(spark, odd_dir)["bars_1m"]
    is_last_session = (
        "trading_date_ct_int = 20241110 AND ct_minute_of_day BETWEEN 510 AND 1019"
    )
    shifts = {"high": 50, "low": -50, "close": 9}
    perturbed_bars = bars.withColumns(
        {
            name: expr(f"{name} + if({is_last_session}, {shift}, 0)")
            for name, shift in shifts.items()
        }
    )
    runs = [
        (model, input_df)
        for model in (
            forecasts.breach_probabilities,
            forecasts.gap_fill_probabilities,
            forecasts.range_forecasts,
        )
        for input_df in (bars, perturbed_bars)
    ]
    results = run_in_parallel(lambda run: collect_sorted_rows(run[0](run[1])), runs)
    for before, after in zip(results[::2], results[1::2]):
        assert before != after
        assert all(0 <= row[-1] < math.inf for row in before)
        assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


def test_forecasts_fall_back_to_baselines_without_training_data(spark):
    bars = make_df(
        spark,
        "bars_1m",
        make_minute_bars("2025-01-02 08:30", 450, high=103.0)
        + make_minute_bars("2025-01-02 17:00", 1380, 101.0, high=102.0),
    )
    assert collect_sorted_rows(
        forecasts.breach_probabilities(bars), "baseline", "probability"
    ) == [(0.5, 0.5)]
    assert collect_sorted_rows(
        forecasts.range_forecasts(bars), "rth_range", "predicted_range"
    ) == [(1, 3)]


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    plans = [
        *FORECASTS,
        models.day_shape_clusters,
        models.volatility_regimes,
        models.break_state_long_run,
        models.breach_rate_interval,
    ]
    assert not any(
        run_in_parallel(lambda plan: plan(spark, empty_dir).collect(), plans)
    )


def test_clusters_are_compact_and_days_are_assigned_to_nearest_centroid(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    bars = run_sql(load_statement("regular_bars"), data_dir).to_pandas()
    volumes = bars.pivot_table("volume", DAY_KEY, "period", "sum", fill_value=0)[
        bars.groupby(DAY_KEY).size() >= 450
    ]
    shapes = volumes.div(volumes.sum(axis=1), axis=0).dropna()
    days = (
        models.day_shape_clusters(spark, data_dir)
        .toPandas()
        .set_index(DAY_KEY)
        .sort_index()
    )
    assert days.index.to_list() == shapes.index.to_list()
    assert days["peak_period"].to_list() == shapes.idxmax(axis=1).to_list()

    centroids = shapes.groupby(days["cluster_id"].to_numpy()).mean()
    assert days["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(shapes - centroids.loc[days["cluster_id"]].to_numpy(), axis=1)
    )
    assert (days["distance"] ** 2).sum() <= 0.6 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()
    min_distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.isclose(min_distances, days["distance"]).mean() >= 0.95


def test_identical_shapes_share_a_cluster(spark):
    rows = [(key, 20250102, 0, [1 / 15] * 15) for key in range(3)]
    shapes = make_df(
        spark,
        "instrument_id bigint, trading_date_ct_int int, peak_period int, shape array<double>",
        rows,
    )
    assert (
        collect_sorted_rows(
            day_types.cluster_volume_shapes(shapes), "cluster_id", "distance"
        )
        == [(0, pytest.approx(0))] * 3
    )


def test_detects_injected_turbulent_regime_and_labels_stable_or_short_histories_calm(
    spark,
):
    rng = np.random.default_rng(4)
    daily_ranges = {1: [1] * 12 + [4] * 10 + [1] * 8, 2: [2] * 15, 3: [1, 9, 1]}
    bars = [
        row
        for key, ranges in daily_ranges.items()
        for day, price_range in enumerate(ranges)
        for row in make_minute_bars(
            f"{date(2025, 1, 1) + timedelta(day)} 08:30",
            405,
            instrument_id=key,
            high=100 + price_range * rng.uniform(0.9, 1.1),
        )
    ]
    summary = day_types.summarize_regimes(
        day_types.label_daily_regimes(make_df(spark, "bars_1m", bars))
    )
    assert collect_sorted_rows(
        summary, "instrument_id", "regime", "day_count", "stretch_count"
    ) == [
        (1, "calm", 20, 2),
        (1, "turbulent", 10, 1),
        (2, "calm", 15, 1),
        (3, "calm", 3, 1),
    ]


def test_regime_rates_reconcile_with_overall_totals(spark, odd_dir):
    regimes = (
        models.volatility_regimes(spark, odd_dir).where("instrument_id = 1").toPandas()
    )
    breaks = (
        run_sql(load_statement("range_break_daily"), odd_dir)
        .to_pandas()
        .query("instrument_id == 1 and included")
    )
    gaps = (
        run_sql(load_statement("gap_fill_daily"), odd_dir)
        .to_pandas()
        .query("instrument_id == 1 and included and gap_size != 0")
    )
    assert regimes.eval("break_rate * break_days_evaluated").sum() == pytest.approx(
        breaks["broke_either"].sum()
    )
    assert regimes.eval("gap_fill_rate * gaps_evaluated").sum() == pytest.approx(
        gaps["filled_in_rth"].sum()
    )
