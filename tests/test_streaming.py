from __future__ import annotations

import pytest

from barloom.jobs.derived import half_hour_view, session_view
from barloom.operators.merge import (
    filter_valid_rows,
    deduplicate_by_bar_key,
    with_reject_reason,
)
from barloom.operators.resample import half_hour_bars
from barloom.sources.store import Store
from barloom.sources.tables import Tables
from barloom.streaming.feed import (
    feed_changes,
    start_feed_merge,
    merge_live_rows,
    read_feed,
    read_streamed_bars,
)
from barloom.streaming.health import FeedMonitor, hourly_health
from barloom.streaming.signals import break_alert_view, live_gap_view
from tests.builders import make_bar, chicago, make_df, instrument, staged, write_tables
from tests.support import run_in_parallel, collect_sorted_rows, have_same_rows
from tests.test_physical_plans import get_physical_plan

MARKET_OPEN_TS = chicago("2025-01-03 08:30")


def test_alerts_are_emitted_updated_and_retracted_across_restarts(
    spark, store, tmp_path
):
    alert_view = break_alert_view(store)
    feed_dir = str(tmp_path / "feed")
    store.instruments.append(make_df(spark, "instruments", [instrument(1)]))

    def ingest_and_collect_alerts(first_stage_id, *bars):
        make_df(spark, "staged_bars", staged(bars, first_stage_id)).write.mode(
            "append"
        ).parquet(feed_dir)
        start_feed_merge(
            read_feed(spark, feed_dir),
            store,
            "overwrite",
            str(tmp_path / "checkpoint"),
            views=[alert_view],
        ).awaitTermination()
        return collect_sorted_rows(
            alert_view.table.read(), "direction", "level", "breach_ts_utc", "break_size"
        )

    assert ingest_and_collect_alerts(
        1,
        make_bar(MARKET_OPEN_TS - 60),
        make_bar(MARKET_OPEN_TS + 60, high=103.0),
        make_bar(MARKET_OPEN_TS, instrument_id=404),
    ) == [("up", 100, MARKET_OPEN_TS + 60, 3)]
    assert ingest_and_collect_alerts(
        10, make_bar(MARKET_OPEN_TS, high=101.0), make_bar(MARKET_OPEN_TS + 60)
    ) == [("up", 100, MARKET_OPEN_TS, 1)]
    assert (
        ingest_and_collect_alerts(20, make_bar(MARKET_OPEN_TS - 60, high=101.0)) == []
    )
    assert collect_sorted_rows(
        store.rejected_bars.read(), "stage_id", "reject_reason"
    ) == [(3, "known_instrument")]


def test_merge_result_is_independent_of_batching_order_and_replays(
    spark, odd_dir, tmp_path
):
    feed_df = Tables(spark, odd_dir)["staged_bars"]

    def compare_with_single_batch(policy):
        store = Store(spark, str(tmp_path / policy), shards=2)
        for batch_filter in ("stage_id % 2 = 0", "stage_id < 1500", "stage_id >= 1000"):
            merge_live_rows(
                store,
                feed_df.where(batch_filter),
                policy,
                views=[half_hour_view(store)],
                check_ids=False,
            )
        expected_df = deduplicate_by_bar_key(
            filter_valid_rows(with_reject_reason(feed_df)), latest=policy == "overwrite"
        )
        return have_same_rows(read_streamed_bars(store), expected_df), have_same_rows(
            store.bars_30m.read(), half_hour_bars(expected_df)
        )

    assert (
        run_in_parallel(compare_with_single_batch, ["skip", "overwrite"])
        == [(True, True)] * 2
    )


@pytest.mark.parametrize(("policy", "close"), [("skip", 1), ("overwrite", 2)])
def test_only_overwrite_policy_updates_non_streamed_bars(spark, store, policy, close):
    store.bars_1m.append(make_df(spark, "bars_1m", [make_bar(MARKET_OPEN_TS, 1.0)]))
    merge_live_rows(
        store,
        make_df(spark, "staged_bars", staged([make_bar(MARKET_OPEN_TS, 2.0)])),
        policy,
        check_ids=False,
    )
    assert collect_sorted_rows(store.bars_1m.read(), "close") == [(close,)]
    assert not store.half_hours_are_current()


def test_feed_scan_excludes_non_streamed_bars_with_predicate_pushdown(
    spark, store, tmp_path
):
    historical_bars = [
        make_bar(MARKET_OPEN_TS, 1.0),
        make_bar(MARKET_OPEN_TS + 60, 2.0),
    ]
    store.bars_1m.append(make_df(spark, "bars_1m", historical_bars))
    staged_rows = staged(
        [
            make_bar(MARKET_OPEN_TS, 3.0),
            make_bar(MARKET_OPEN_TS + 120, 4.0),
            make_bar(MARKET_OPEN_TS, instrument_id=None),
        ],
        first_id=0,
    )
    merge_live_rows(
        store,
        make_df(spark, "staged_bars", staged_rows * 2),
        "overwrite",
        check_ids=False,
    )
    changes_df = feed_changes(
        store, Tables(spark, write_tables(tmp_path, bars_1m=historical_bars))
    )
    assert collect_sorted_rows(
        changes_df, "close", "source_import_id", "was_stored"
    ) == [(3, None, True), (4, None, False)]
    assert "PushedFilters: [IsNotNull(stage_id)]" in get_physical_plan(
        read_streamed_bars(store)
    )


def test_late_arriving_opening_bar_updates_gap_and_session_views(
    spark, store, tmp_path
):
    historical_bars = [
        make_bar("2025-01-02 15:59", 100.0),
        make_bar("2025-01-02 16:30", 5.0),
        make_bar(MARKET_OPEN_TS, 7.0),
    ]
    gap_view = live_gap_view(store, write_tables(tmp_path, bars_1m=historical_bars))
    session_bars_view = session_view(store)
    for stage_id, bar, expected_gap in (
        (1, make_bar(MARKET_OPEN_TS + 60, 102.0), (2, None)),
        (2, make_bar(MARKET_OPEN_TS, 99.0), (-1, MARKET_OPEN_TS + 60)),
    ):
        batch_df = make_df(spark, "staged_bars", staged([bar], stage_id))
        merge_live_rows(
            store,
            batch_df,
            "skip",
            views=[gap_view, session_bars_view],
            check_ids=False,
        )
        assert collect_sorted_rows(
            gap_view.table.read(), "prev_trading_date", "gap_size", "fill_ts_utc"
        ) == [(20250102, *expected_gap)]
    assert collect_sorted_rows(
        session_bars_view.table.read(),
        "session",
        "open",
        "close",
        "bar_count",
        "is_complete",
    ) == [("RTH", 99, 102, 2, False)]


def test_live_gap_view_uses_closes_stored_after_view_creation(spark, store):
    store.bars_1m.append(
        make_df(
            spark,
            "bars_1m",
            [make_bar("2024-11-01 15:59", 100.0, instrument_id=n) for n in (1, 2)],
        )
    )
    gap_view = live_gap_view(store)
    store.bars_1m.append(
        make_df(spark, "bars_1m", [make_bar("2025-01-02 15:59", 110.0)])
    )
    opening_bars_df = make_df(
        spark,
        "staged_bars",
        staged(make_bar(MARKET_OPEN_TS, 111.0, instrument_id=n) for n in (1, 2, 3)),
    )
    merge_live_rows(store, opening_bars_df, "skip", views=[gap_view], check_ids=False)
    assert collect_sorted_rows(gap_view.table.read(), "instrument_id", "gap_size") == [
        (1, 1),
        (2, 11),
    ]


def test_monitor_counts_replayed_batch_once(spark, odd_dir, tmp_path):
    feed_df = Tables(spark, odd_dir)["staged_bars"]
    feed_dir = str(tmp_path / "feed")
    monitor = FeedMonitor(spark, str(tmp_path / "health"))
    for batch_df in (feed_df.where("stage_id < 700"), feed_df.where("stage_id >= 700")):
        batch_df.write.mode("append").parquet(feed_dir)
        monitor.start(read_feed(spark, feed_dir)).awaitTermination()
    monitor.add_batch(batch_df, 1)
    assert have_same_rows(monitor.report(), hourly_health(feed_df))


def test_bar_is_late_when_staged_over_five_minutes_after_its_end(spark):
    bars = [
        make_bar(3600, staged_at_utc=3960),
        make_bar(3600, staged_at_utc=3961),
        make_bar(0, staged_at_utc=7199, volume=-1),
    ]
    assert collect_sorted_rows(
        hourly_health(make_df(spark, "staged_bars", staged(bars)))
    ) == [(1, 3600, 3, 1, 1, 301)]
