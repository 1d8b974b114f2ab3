"""Tests for optimizations that keep import cost proportional to input size. All rows and files are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from barloom.jobs import derived
from barloom.sources import key_sets
from barloom.sources.scratch import keep
from barloom.sources.store import Store
from tests.builders import make_bar, make_df, make_minute_bars
from tests.support import collect_sorted_rows

RANGES_SCHEMA = "instrument_id bigint, td_min int, td_max int, import_id bigint"


def test_rebuild_resamples_only_requested_dates_per_instrument(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path), shards=1)
    captured_rows = []
    original_resample = derived.half_hour_bars
    bars = [
        make_bar(f"2025-01-0{day} 08:30", instrument_id=key)
        for key in (1, 2)
        for day in (2, 3)
    ]
    store.bars_1m.append(make_df(spark, "bars_1m", bars))
    monkeypatch.setattr(
        derived,
        "half_hour_bars",
        lambda bars: captured_rows.extend(bars.collect()) or original_resample(bars),
    )
    derived.rebuild_half_hours(
        store,
        make_df(
            spark,
            RANGES_SCHEMA,
            [(1, 20250102, 20250102, 1), (2, 20250103, 20250103, 1)],
        ),
    )
    assert sorted(
        (row.instrument_id, row.trading_date_ct_int) for row in captured_rows
    ) == [(1, 20250102), (2, 20250103)]


def test_date_range_filter_has_no_false_negatives_for_extreme_ranges(spark):
    rng = random.Random(1)
    dates = [-(2**31), -65, -1, 0, 2**31 - 1, *range(20241200, 20241340)]
    dates += rng.sample(range(20000000, 20300000), 60)
    date_bounds = [
        (-(2**31), 2**31 - 1),
        (-65, 0),
        (20241231, 20241231),
        *(rng.sample(dates, 2) for _ in range(60)),
    ]
    ranges = [
        (key, *bounds, 1)
        for key, bounds in zip([2**63 - 9, *range(-5, 70)], date_bounds)
    ]
    df = make_df(
        spark,
        "instrument_id bigint, trading_date_ct_int int",
        [(r[0], day) for r in ranges for day in dates],
    )
    matched = set(
        collect_sorted_rows(
            key_sets.DateRangeFilter(
                make_df(spark, RANGES_SCHEMA, ranges), keep
            ).matching(df)
        )
    )
    expected = {
        (key, day)
        for key, start, end, _ in ranges
        for day in dates
        if start <= day <= end
    }
    assert expected <= matched and len(matched) < 2 * len(expected)


def test_timestamp_column_compresses_efficiently(spark, store):
    store.bars_1m.append(
        make_df(spark, "bars_1m", make_minute_bars("2025-01-01 17:00", 1380))
    )
    (file,) = store.bars_1m.scan().inputFiles()
    ts_metadata = pq.read_metadata(file).row_group(0).column(1)
    assert (
        ts_metadata.path_in_schema == "ts_start_utc"
        and ts_metadata.total_compressed_size < 200
    )
