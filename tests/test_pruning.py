"""Tests for partition pruning in store lookups and rebuilds, and for consistency between 1m and 30m bars."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from barloom.jobs.derived import build_half_hours
from barloom.plans import gaps, metrics, requests
from barloom.sources.reach import ScanRange
from barloom.sources.store import Store
from barloom.sources.tables import Tables
from tests.builders import (
    make_bar,
    chicago,
    make_df,
    instrument,
    make_minute_bars,
    write_tables,
)
from tests.support import run_in_parallel, collect_sorted_rows, have_same_rows

MARKET_OPEN_TS = chicago("2025-01-15 08:30")
RANGES_SCHEMA = "instrument_id bigint, td_min int, td_max int"


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory):
    bars = [
        make_bar(f"2025-01-{day:02} 08:00", instrument_id=key)
        for day in range(1, 29)
        for key in range(1, 9)
    ]
    bars += [
        make_bar(MARKET_OPEN_TS + 60 * minute, 100.0 + minute) for minute in range(450)
    ]
    bars += make_minute_bars("2025-01-16 08:30", 450, 540.0)
    # One bar's minute of day is inconsistent with its timestamp, so its bucket starts last.
    # The other has a trading date far from its timestamp.
    bars += [
        make_bar(MARKET_OPEN_TS + 430 * 60 + 1, 530.0, ct_minute_of_day=600),
        make_bar(MARKET_OPEN_TS + 1, trading_date_ct_int=20240607),
    ]
    request = (
        1,
        1,
        20250115,
        20250116,
        510,
        959,
        1020,
        509,
        "ANY",
        "up",
        None,
        "ALLOW_MISSING_UP_TO",
        1.0,
        1.0,
        5,
    )
    return write_tables(
        tmp_path_factory.mktemp("plain"),
        instruments=map(instrument, range(1, 9)),
        bars_1m=bars,
        chart_requests=[
            (1, 1, MARKET_OPEN_TS, MARKET_OPEN_TS + 600, 20250115, "RTH", None)
        ],
        analysis_requests=[request],
        window_specs=[(1, "RTH", 510, 959)],
    )


@pytest.fixture(scope="module")
def store(spark, plain_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")), shards=4)
    build_half_hours(Tables(spark, plain_dir).working_copy(store.location))
    for name in ("analysis_requests", "chart_requests", "window_specs"):
        pq.write_table(
            pq.read_table(f"{plain_dir}/{name}.parquet"),
            f"{store.location}/{name}.parquet",
        )
    return store


def scanned_partitions(df):
    """Return the (trading day, shard) partitions that the plan's single scan would read."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    file_partitions = scan.inputRDD().filePartitions().iterator()
    paths = []
    while file_partitions.hasNext():
        paths += [str(file.filePath()) for file in file_partitions.next().files()]
    return {
        tuple(map(int, re.search(r"trading_day=(\d+)/shard=(\d+)", path).groups()))
        for path in paths
    }


def shard_of(store, instrument_id):
    return (
        make_df(store.spark, "instrument_id bigint", [(instrument_id,)])
        .select(store.bars_1m.shard_of())
        .first()[0]
    )


def test_range_scans_prune_partitions_by_day_and_shard(spark, store):
    other_id = next(
        key for key in range(2, 9) if shard_of(store, key) != shard_of(store, 1)
    )
    ranges = make_df(
        spark,
        RANGES_SCHEMA,
        [
            (1, 20250120, 20250120),
            (other_id, 20250102, 20250104),
            (other_id, 20250103, 20250103),
        ],
    )
    expected = {(20250120, shard_of(store, 1))} | {
        (20250100 + day, shard_of(store, other_id)) for day in (2, 3, 4)
    }
    assert (
        scanned_partitions(ScanRange.of(ranges, store.bars_30m).scan(store.bars_30m))
        == expected
    )
    market = Tables(spark, store.location).market_for(ranges)
    assert scanned_partitions(market.bars_1m) == expected | {(0, shard_of(store, 1))}


@pytest.mark.parametrize(
    "plan",
    [
        requests.fetch_bars_by_instant,
        requests.fetch_bars_by_period,
        requests.intraday_window_slice,
    ],
)
def test_single_request_lists_only_relevant_day_partitions(spark, store, plan):
    days = set(
        re.findall(
            r"trading_day=(\d+)", " ".join(plan(spark, store.location).inputFiles())
        )
    )
    assert "20250115" in days and days <= {
        "0",
        "20240607",
        "20250114",
        "20250115",
        "20250116",
    }


def test_store_matches_plain_minute_bars_despite_inconsistent_calendar_columns(
    spark, plain_dir, store
):
    assert Tables(spark, store.location).market().bars_30m is not None
    gaps_df = gaps.gap_fill_daily(spark, store.location).where("included")
    assert collect_sorted_rows(gaps_df, "prev_close", "gap_size") == [(549, -9)]
    plans = [
        metrics.session_daily,
        metrics.window_metrics_auto_resolution,
        requests.pair_windows,
        requests.fetch_bars_by_instant,
        requests.fetch_half_hours_by_instant,
    ]
    assert all(
        run_in_parallel(
            lambda plan: have_same_rows(
                plan(spark, store.location), plan(spark, plain_dir)
            ),
            plans,
        )
    )
