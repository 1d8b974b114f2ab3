"""Tests for tile- and cell-based similarity searches, checked against brute force using small tiles and cells."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from barloom.models.peers import find_closest_peers, find_correlated_groups
from barloom.models.similar_days import DEFAULT_SLACK, find_nearest_earlier_days
from barloom.operators.tiles import PAIRINGS_PER_TASK, compare_series
from barloom.plans.models import similar_overnight_days
from tests.builders import make_df
from tests.support import run_in_parallel, collect_sorted_rows

DAY_SCHEMA = "instrument_id bigint, trading_date_ct_int int"


def random_date_ranges(rng, num_instruments):
    """Generate overlapping date ranges across several years, one per instrument, some too short to compare."""
    dates = [
        year * 10_000 + 100 + day for year in range(2020, 2024) for day in range(1, 16)
    ]
    starts = rng.integers(0, 35, num_instruments)
    return {
        key: [
            date
            for date in dates[start : start + rng.integers(1, 40)]
            if rng.random() < 0.9
        ]
        for key, start in enumerate(starts)
    }


def test_closest_peers_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(1)
    outcomes = {
        key: {date: tuple(map(bool, rng.integers(0, 2, 2))) for date in dates}
        for key, dates in random_date_ranges(rng, 40).items()
    }
    outcomes |= dict.fromkeys(range(100, 120), max(outcomes.values(), key=len))
    expected = []
    for key, series in sorted(outcomes.items()):
        matches_by_peer = {
            peer: [
                series[date] == peer_series[date]
                for date in series.keys() & peer_series.keys()
            ]
            for peer, peer_series in outcomes.items()
            if peer != key
        }
        ranked = sorted(
            (-sum(days) / len(days), -len(days), peer)
            for peer, days in matches_by_peer.items()
            if len(days) >= 5
        )
        expected += [
            (key, rank, peer, -overlap, -agreement)
            for rank, (agreement, overlap, peer) in enumerate(ranked[:3], 1)
        ]
    rows = [
        (key, date, *flags, True)
        for key, days in outcomes.items()
        for date, flags in days.items()
    ]
    breaks = make_df(
        spark,
        f"{DAY_SCHEMA}, broke_up boolean, broke_down boolean, included boolean",
        rows,
    )
    assert (
        collect_sorted_rows(
            find_closest_peers(breaks, tile_size=7).drop("agreeing_days")
        )
        == expected
    )


def test_correlated_groups_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(2)
    date_ranges = random_date_ranges(rng, 60)
    dates = sorted({date for date_range in date_ranges.values() for date in date_range})
    factors = {date: rng.normal(size=2) for date in dates}
    # Rotate the factor loadings slightly for each series, so distant series are only connected transitively.
    moves = {
        key: {
            date: factors[date] @ (math.cos(key / 12), math.sin(key / 12))
            for date in date_range
        }
        for key, date_range in date_ranges.items()
        if date_range
    }
    moves |= {key: dict.fromkeys(dates, 0.1) for key in (70, 71)}
    moves |= {
        key: {20100000 + key: 1e9} | dict.fromkeys(dates, 0.1) for key in (72, 73)
    }
    moves[74] = {20190101: -1e9} | {date: factors[date][0] for date in dates}
    moves[75] = {date: factors[date][0] for date in dates} | {dates[20]: math.nan}
    moves |= dict.fromkeys((80, 81), moves[74]) | dict.fromkeys((82, 83), moves[75])

    adjacency = {key: set() for key in moves}
    for left, right in permutations(moves, 2):
        a, b = (
            [series[date] for date in sorted(moves[left].keys() & moves[right].keys())]
            for series in (moves[left], moves[right])
        )
        if (
            len(a) >= 10
            and len(set(a)) > 1
            and len(set(b)) > 1
            and np.corrcoef(a, b)[0, 1] >= 0.8
        ):
            adjacency[left].add(right)
    expected = []
    for key in sorted(moves):
        component = {key}
        while (
            frontier := set().union(*(adjacency[node] for node in component))
            - component
        ):
            component |= frontier
        expected.append((key, min(component), len(component), len(adjacency[key])))

    rows = [
        (key, date, float(move))
        for key, series in moves.items()
        for date, move in series.items()
    ]
    assert (
        collect_sorted_rows(
            find_correlated_groups(
                make_df(spark, f"{DAY_SCHEMA}, move double", rows), tile_size=6
            )
        )
        == expected
    )
    assert any(size > 2 * degree > 0 for _, _, size, degree in expected)


def assert_matches_within_factor(rows, paths, factor):
    """Assert each day has five matches (or all available), with correct distances within ``factor`` times optimal."""
    matches = {}
    for instrument, date, rank, *match, distance in rows:
        matches.setdefault((instrument, date), []).append(
            (rank, tuple(match), distance)
        )
    for day, path in paths.items():
        distances = {
            other: np.linalg.norm(path - paths[other])
            for other in paths
            if other[1] < day[1]
        }
        optimal_distances, day_matches = np.sort(list(distances.values()))[
            :5
        ], matches.get(day, [])
        assert [rank for rank, _, _ in day_matches] == list(
            range(1, len(optimal_distances) + 1)
        )
        assert len({match for _, match, _ in day_matches}) == len(optimal_distances)
        for (_, match, distance), optimal_distance in zip(
            day_matches, optimal_distances
        ):
            assert distance == pytest.approx(distances[match], nan_ok=True)
            assert (
                math.isnan(optimal_distance)
                or distance <= factor * optimal_distance + 1e-9
            )


@pytest.fixture(scope="module")
def walks(spark):
    """Return random walks as a dict keyed by day and as a DataFrame.

    Two thirds of the walks share one date. Many duplicate paths and one NaN path are also included.
    """
    rng = np.random.default_rng(3)
    paths = {
        (key, 20240100 + int(rng.choice([2, 2, key % 28 + 1]))): rng.normal(
            size=31
        ).cumsum()
        / 8
        for key in range(300)
    }
    paths |= {(key, 20240101 + key % 20): np.zeros(31) for key in range(300, 450)}
    paths[500, 20240101] = np.full(31, math.nan)
    paths_df = make_df(
        spark,
        f"{DAY_SCHEMA}, path array<double>",
        [(*day, path.tolist()) for day, path in paths.items()],
    )
    return paths, paths_df


def test_similar_days_stay_within_error_bound_with_duplicates_and_date_skew(walks):
    paths, paths_df = walks
    slacks = [0, 0.2, DEFAULT_SLACK]
    results = run_in_parallel(
        lambda slack: collect_sorted_rows(
            find_nearest_earlier_days(paths_df, slack=slack, cell_size=24)
        ),
        slacks,
    )
    for slack, matches in zip(slacks, results):
        assert_matches_within_factor(matches, paths, 1 + slack)
    exact, approx = (
        pd.DataFrame(matches).groupby([0, 1])[5].sum()
        for matches in (results[0], results[-1])
    )
    assert (approx <= 1.2 * exact).mean() >= 0.99
    assert approx.sum() <= 1.01 * exact.sum()


def test_exact_search_matches_brute_force_with_multiple_cell_levels(walks):
    paths, paths_df = walks
    assert_matches_within_factor(
        collect_sorted_rows(
            find_nearest_earlier_days(paths_df, slack=0, cell_size=24, fan_out=4)
        ),
        paths,
        1,
    )


def test_default_search_is_close_to_exact_across_multiple_full_cells(spark):
    rng = np.random.default_rng(4)
    paths = rng.normal(size=(3000, 31)).cumsum(axis=1) / 8
    dates = 20240101 + np.arange(3000) % 28
    rows = [
        (key, int(date), path.tolist())
        for key, (date, path) in enumerate(zip(dates, paths))
    ]
    totals_df = (
        find_nearest_earlier_days(
            make_df(spark, f"{DAY_SCHEMA}, path array<double>", rows)
        )
        .groupBy("instrument_id")
        .sum("distance")
    )
    ratios = [
        total
        / np.sort(np.linalg.norm(paths[dates < dates[key]] - paths[key], axis=1))[
            :5
        ].sum()
        for key, total in totals_df.collect()
    ]
    assert (
        len(ratios) == (dates > dates.min()).sum()
        and max(ratios) <= 1.2
        and np.mean(ratios) <= 1.01
    )


def test_task_count_scales_with_tile_pairs_but_not_duplicate_series(spark):
    def count_tasks(num_series, num_copies):
        days = spark.range(num_series * num_copies).selectExpr(
            "id AS instrument_id",
            "20240102 AS trading_date_ct_int",
            f"double(id % {num_series}) AS value",
        )
        result_df, _ = compare_series(
            days,
            ["value"],
            1,
            lambda left, right: pd.DataFrame(),
            "id long",
            max_tile_size=2,
        )
        return result_df.rdd.getNumPartitions()

    assert (
        count_tasks(64, 3)
        == count_tasks(64, 1)
        == math.ceil(32 * 33 / 2 / PAIRINGS_PER_TASK)
        < count_tasks(128, 1)
    )


def test_similar_days_from_bars(spark, data_root, odd_dir, empty_dir):
    data_dirs = [str(data_root / "sf0.01"), odd_dir, empty_dir]
    for data_dir, matches in zip(
        data_dirs,
        run_in_parallel(
            lambda data_dir: collect_sorted_rows(
                similar_overnight_days(spark, data_dir, slack=0)
            ),
            data_dirs,
        ),
    ):
        bars = (
            pd.read_parquet(f"{data_dir}/bars_1m.parquet")
            .sort_values("ts_start_utc")
            .query("not 510 <= ct_minute_of_day < 1020")
        )
        paths = {}
        for day, overnight in bars.groupby(["instrument_id", "trading_date_ct_int"]):
            closes = (
                overnight.groupby((overnight["ct_minute_of_day"] + 420) % 1440 // 30)[
                    "close"
                ]
                .last()
                .to_numpy()
            )
            price_range = overnight["high"].max(skipna=False) - overnight["low"].min()
            if len(closes) == 31 and 0 < price_range < math.inf:
                paths[day] = (closes - overnight["open"].iloc[0]) / price_range
        assert {row[:2] for row in matches} <= paths.keys()
        assert_matches_within_factor(matches, paths, 1)
