"""Test the operators that split large groups against whole-group reference results computed in Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

from barloom.operators.components import find_connected_components
from barloom.operators.joins import (
    explode_ranges_to_days,
    join_bars_to_requests,
    prune_to_batch_days,
)
from barloom.operators.sequences import (
    with_row_number,
    timestamp_delta_histogram,
    with_increasing_ids,
)
from tests.builders import make_bar, make_df
from tests.support import collect_sorted_rows, settings


def test_timestamp_deltas_are_counted_across_days(spark):
    rng = random.Random(1)
    timestamps_by_key = {
        key: [rng.randrange(-40, 40) * 21_600 for _ in range(count)]
        for key, count in ((1, 200), (2, 9), (3, 1))
    }
    rows = [
        (key, ts)
        for key, timestamps in timestamps_by_key.items()
        for ts in [*timestamps, None]
    ]
    expected = []
    for key, timestamps in timestamps_by_key.items():
        deltas = sorted(curr - prev for prev, curr in pairwise(sorted(set(timestamps))))
        expected += [
            (key, delta, count, delta == deltas[len(deltas) // 2])
            for delta, count in Counter(deltas).items()
        ]
    histogram_df = timestamp_delta_histogram(
        make_df(spark, "key int, at bigint", rows), "key", "at"
    ).dropna()
    assert collect_sorted_rows(histogram_df.drop("first_from_utc")) == expected


def test_row_numbers_are_consecutive_across_blocks(spark):
    positions = sorted(random.Random(2).sample(range(-500, 500), 200))
    df = make_df(
        spark,
        "key int, place int",
        [(key, position) for key in (1, 2) for position in positions[::key]],
    )
    assert collect_sorted_rows(with_row_number(df, "key", "place", 16, "number")) == [
        (key, position, row_number)
        for key in (1, 2)
        for row_number, position in enumerate(positions[::key], 1)
    ]


def test_ids_increase_monotonically_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ids = [
            row[1]
            for row in collect_sorted_rows(
                with_increasing_ids(
                    spark.range(500).repartition(5), ["id"], "new_id", above=40
                )
            )
        ]
    assert ids[0] == 41
    assert all(prev < curr for prev, curr in pairwise(ids))


def test_ranges_explode_to_existing_days_only(spark):
    ranges_df = make_df(
        spark,
        "key int, first bigint, last bigint",
        [(1, -(2**63), 2**63 - 1), (1, 6, 8), (1, 9, 5), (2, 0, 9), (1, 9, None)],
    )
    days_df = make_df(spark, "key int, day int", [(1, 5), (1, 5), (1, 8), (1, 2**30)])
    assert collect_sorted_rows(
        explode_ranges_to_days(ranges_df, days_df, "key", "day", "first", "last"),
        "first",
        "day",
    ) == [
        *((-(2**63), day) for day in (5, 8, 2**30)),
        (6, 8),
    ]


def test_skewed_join_returns_each_bar_once_per_request(spark):
    requests = [(request_id, 1 if request_id < 700 else 2) for request_id in range(703)]
    bars_df = make_df(
        spark,
        "day int, minute int",
        [(day, minute) for day in (1, 2, 3) for minute in range(3)],
    )
    joined_df = join_bars_to_requests(
        bars_df, make_df(spark, "request int, day int", requests), ["day"], "request"
    )
    assert collect_sorted_rows(joined_df, "request", "day", "minute") == [
        (*request, minute) for request in requests for minute in range(3)
    ]


def test_stored_bars_are_pruned_to_batch_instruments_days_and_time_range(spark):
    stored_df = make_df(
        spark,
        "bars_1m",
        [
            make_bar(0),
            make_bar(60),
            make_bar(120),
            make_bar(86_400),
            make_bar(60, instrument_id=2),
        ],
    )
    batch_df = make_df(spark, "bars_1m", [make_bar(60), make_bar(2 * 86_400)])
    assert collect_sorted_rows(
        prune_to_batch_days(stored_df, batch_df), "instrument_id", "ts_start_utc"
    ) == [(1, 60), (1, 120)]
    assert prune_to_batch_days(stored_df, batch_df.limit(0)).isEmpty()


def test_connected_components_handle_long_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [*pairwise(chain), *((9, leaf) for leaf in range(2, 20)), (50, 50)]
    assert collect_sorted_rows(
        find_connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == [
        *((node, 2) for node in range(3, 20)),
        *((node, 100) for node in range(101, 160)),
    ]
