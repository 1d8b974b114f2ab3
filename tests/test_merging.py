from __future__ import annotations

import pytest

from barloom.jobs.daily import publish_core_stats
from barloom.jobs.derived import (
    RebuildCounts,
    half_hour_view,
    rebuild_half_hours,
    session_view,
)
from barloom.jobs.merging import merge_backlog, merge_batch, quarantine_invalid_rows
from barloom.jobs.reconciling import reconcile_half_hours
from barloom.jobs.registry import close_runs
from barloom.jobs.upsert import MergeCounts, Upsert
from barloom.operators.merge import with_reject_reason
from barloom.operators.resample import half_hour_bars
from barloom.plans import metrics
from barloom.schemas import BATCH_OUTCOMES, RUN_COUNT_COLUMNS
from barloom.sources.tables import Tables
from barloom.streaming.feed import merge_live_rows
from tests.builders import (
    make_bar,
    chicago,
    make_df,
    instrument,
    make_minute_bars,
    run,
    staged,
)
from tests.support import collect_sorted_rows, have_same_rows

MARKET_OPEN_TS = chicago("2025-01-02 08:30")


@pytest.fixture
def store(spark, store):
    store.instruments.append(make_df(spark, "instruments", [instrument(1)]))
    store.imports.append(
        make_df(
            spark,
            "imports",
            [run(1), run(2, merge_policy="overwrite"), run(3, started_at_utc=5)],
        )
    )
    return store


def merge(store, bars, policy, **options):
    return merge_batch(
        store, make_df(store.spark, "staged_bars", staged(bars)), policy, **options
    )


def stop(*_):
    raise InterruptedError


def populate_store(store, bars):
    store.bars_1m.append(make_df(store.spark, "bars_1m", bars))
    store.bars_30m.overwrite(half_hour_bars(store.bars_1m.read()))


def test_skip_inserts_once_and_overwrite_replaces_all_columns(store):
    original = make_bar(MARKET_OPEN_TS, source_import_id=1)
    corrected = make_bar(MARKET_OPEN_TS, close=9.9, trades_count=99)
    assert merge(
        store, [original, corrected], "skip", rebuild_30m=False
    ).bars_1m == MergeCounts(2, 0, 1, 0)
    assert merge(store, [corrected], "skip", rebuild_30m=False).bars_1m == MergeCounts(
        0, 0, 0, 0
    )
    assert collect_sorted_rows(
        store.bars_1m.read(), "close", "trades_count", "source_import_id"
    ) == [(100, 2, 1)]
    assert merge(
        store, [corrected], "overwrite", rebuild_30m=False
    ).bars_1m == MergeCounts(0, 1, 0, 1)
    assert collect_sorted_rows(
        store.bars_1m.read(), "close", "trades_count", "source_import_id"
    ) == [(9.9, 99, None)]
    assert not store.half_hours_are_current()


def test_unknown_policy_is_rejected_before_any_write(store):
    with pytest.raises(ValueError, match="replace"):
        merge(
            store,
            [make_bar(MARKET_OPEN_TS), make_bar(MARKET_OPEN_TS, volume=-1)],
            "replace",
        )
    assert not store.bars_1m.exists() and not store.rejected_bars.exists()


def test_invalid_rows_are_quarantined_with_reject_reason(store):
    overrides_by_reason = {
        "required_columns": {"open": None, "volume": -1},
        "minute_range": {"ct_minute_of_day": 1440},
        "trades_non_negative": {"trades_count": -1},
        "high_ge_low": {"high": 99.0},
        "ohlc_envelope": {"close": 101.0},
        "known_instrument": {"instrument_id": 404},
        "known_import": {"source_import_id": 404},
    }
    report = merge(
        store,
        [
            make_bar(MARKET_OPEN_TS, **overrides)
            for overrides in overrides_by_reason.values()
        ],
        "skip",
        require_envelope=True,
    )
    assert (report.bars_1m, report.bars_30m) == (
        MergeCounts(0, 0, 0, 0),
        RebuildCounts(0, 0),
    )
    assert collect_sorted_rows(
        store.rejected_bars.read(), "stage_id", "reject_reason"
    ) == list(enumerate(overrides_by_reason, 1))


def test_quarantine_accumulates_across_batches_and_is_idempotent(spark, store):
    for volume in (-1, -2, -2):
        quarantine_invalid_rows(
            store,
            with_reject_reason(
                make_df(
                    spark,
                    "staged_bars",
                    staged([make_bar(MARKET_OPEN_TS, volume=volume)]),
                )
            ),
        )
    assert collect_sorted_rows(store.rejected_bars.read(), "stage_id", "volume") == [
        (1, -2),
        (1, -1),
    ]


def test_only_partitions_with_replaced_bars_are_rewritten(store):
    populate_store(store, [make_bar(f"2025-02-0{day} 08:30") for day in (3, 4, 5)])
    files_before = set(store.bars_1m.scan().inputFiles())
    merge(
        store,
        [make_bar("2025-02-04 08:30", 5.0), make_bar("2025-02-05 08:31")],
        "overwrite",
        rebuild_30m=False,
    )
    (removed_file,) = files_before - set(store.bars_1m.scan().inputFiles())
    assert "trading_day=20250204" in removed_file
    assert store.bars_1m.read().count() == 4


def test_backfilling_first_minute_updates_bucket_start(store):
    populate_store(
        store,
        [*make_minute_bars(MARKET_OPEN_TS + 300, 25), make_bar("2025-01-03 08:30")],
    )
    assert merge(
        store, make_minute_bars(MARKET_OPEN_TS, 5, source_import_id=1), "skip"
    ).bars_30m == RebuildCounts(deleted=1, inserted=1)
    assert collect_sorted_rows(
        store.bars_30m.read(),
        "bucket_start_utc",
        "is_complete",
        "derived_from_import_id",
    ) == [
        (MARKET_OPEN_TS, 1, 1),
        (chicago("2025-01-03 08:30"), 0, None),
    ]


def test_trading_date_change_leaves_no_stale_rows_after_retry(store, monkeypatch):
    populate_store(store, [make_bar(MARKET_OPEN_TS, trading_date_ct_int=20240607)])
    sessions = session_view(store)
    sessions.build(store.bars_1m.read())

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Upsert, "write", stop)
        merge(store, [make_bar(MARKET_OPEN_TS)], "overwrite", views=[sessions])
    merge(store, [make_bar(MARKET_OPEN_TS)], "overwrite", views=[sessions])
    for table in (store.bars_1m, store.bars_30m, sessions.table):
        assert collect_sorted_rows(table.read(), "trading_date_ct_int") == [(20250102,)]


def test_rebuild_records_max_import_id_of_covering_ranges(spark, store):
    populate_store(
        store,
        [
            make_bar(f"2025-01-0{day} 08:30", instrument_id=instrument_id)
            for day in (2, 3, 6)
            for instrument_id in (1, 2)
        ],
    )
    ranges = [
        (1, 20250102, 20250103, 7),
        (1, 20250103, 20250105, 9),
        (3, 0, 99_999_999, 11),
    ]
    counts = rebuild_half_hours(
        store,
        make_df(
            spark,
            "instrument_id bigint, td_min int, td_max int, import_id bigint",
            ranges,
        ),
    )
    assert counts == RebuildCounts(2, 2)
    lineage_rows = collect_sorted_rows(
        store.bars_30m.read(),
        "instrument_id",
        "trading_date_ct_int",
        "derived_from_import_id",
    )
    assert [row[2] for row in lineage_rows] == [7, 9, None, None, None, None]


def test_backlog_merge_applies_in_run_order_closes_runs_and_is_idempotent(spark, store):
    populate_store(
        store, [make_bar(MARKET_OPEN_TS, 0.0), make_bar(MARKET_OPEN_TS + 60, 0.0)]
    )
    offsets_by_run = {1: [0, 60, 120, 180], 2: [60, 180, 180], 3: [120]}
    rows = [
        make_bar(MARKET_OPEN_TS + offset, float(run_id), source_import_id=run_id)
        for run_id, offsets in offsets_by_run.items()
        for offset in offsets
    ]
    backlog = make_df(spark, "staged_bars", staged(rows))

    outcomes = collect_sorted_rows(
        merge_backlog(store, backlog, clock=lambda: 77),
        "ct_minute_of_day",
        "close",
        "outcome",
    )
    assert outcomes == [
        (510, 0, "kept"),
        (511, 2, "replaced"),
        (512, 3, "inserted"),
        (513, 2, "inserted"),
    ]
    audit_columns = [
        "import_id",
        "status",
        "finished_at_utc",
        "row_count_read",
        "row_count_inserted",
        "row_count_updated",
        "ts_min_utc",
    ]
    assert collect_sorted_rows(store.imports.read(), *audit_columns) == [
        (1, "success", 77, 4, 1, 0, MARKET_OPEN_TS),
        (2, "success", 77, 3, 0, 3, MARKET_OPEN_TS + 60),
        (3, "success", 77, 1, 1, 0, MARKET_OPEN_TS + 120),
    ]
    assert have_same_rows(
        store.bars_30m.read().drop("derived_from_import_id"),
        half_hour_bars(store.bars_1m.read()),
    )

    snapshot = collect_sorted_rows(store.bars_1m.read()), collect_sorted_rows(
        store.imports.read()
    )
    merge_backlog(store, backlog, rebuild_30m=False)
    assert (
        collect_sorted_rows(store.bars_1m.read()),
        collect_sorted_rows(store.imports.read()),
    ) == snapshot


def test_backlog_retry_counts_already_written_bars_as_inserted(
    spark, store, monkeypatch
):
    backlog = make_df(
        spark,
        "staged_bars",
        staged(make_minute_bars(MARKET_OPEN_TS, 3, source_import_id=2)),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("barloom.jobs.merging.close_runs", stop)
        merge_backlog(store, backlog, rebuild_30m=False)
    merge_backlog(store, backlog, rebuild_30m=False)
    assert collect_sorted_rows(
        store.imports.read().where("import_id = 2"),
        "row_count_inserted",
        "row_count_updated",
    ) == [(3, 0)]


def test_audit_counts_above_int32_max_do_not_overflow(spark, store):
    counts = dict.fromkeys(RUN_COUNT_COLUMNS, 3_000_000_000)
    outcome = make_df(
        spark, BATCH_OUTCOMES.toDDL(), [{"import_id": 1, "status": "success", **counts}]
    )
    close_runs(store, outcome, 77)
    assert collect_sorted_rows(
        Tables(spark, store.location)["imports"].where("import_id = 1"), *counts
    ) == [(3_000_000_000,) * 4]


@pytest.mark.parametrize("live", [False, True])
def test_interrupted_merge_exposes_no_uncommitted_bars_and_recovers_on_retry(
    spark, store, monkeypatch, live
):
    batch = make_df(spark, "staged_bars", staged(make_minute_bars(MARKET_OPEN_TS, 60)))

    def run_merge():
        if live:
            merge_live_rows(store, batch, "skip", views=[half_hour_view(store)])
        else:
            merge_batch(store, batch, "skip")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Upsert, "write", stop)
        run_merge()
    assert metrics.window_metrics_daily(spark, store.location).isEmpty()
    run_merge()
    assert store.half_hours_are_current()
    assert collect_sorted_rows(
        metrics.window_metrics_daily(spark, store.location), "bar_count"
    ) == [(60,)]


def test_reconciliation_detects_and_repairs_only_mismatched_days(store):
    misdated_bar = make_bar("2025-01-06 08:30", trading_date_ct_int=20250107)
    populate_store(
        store,
        [
            make_bar(MARKET_OPEN_TS + 60),
            make_bar(MARKET_OPEN_TS + 1800),
            misdated_bar,
            make_bar("2025-01-08 08:30", float("nan")),
        ],
    )
    merge(
        store,
        [
            make_bar(MARKET_OPEN_TS),
            make_bar(MARKET_OPEN_TS + 1800),
            make_bar("2025-01-06 08:30"),
        ],
        "overwrite",
        rebuild_30m=False,
    )
    unaffected_files = {
        path for path in store.bars_30m.scan().inputFiles() if "20250108" in path
    }

    assert collect_sorted_rows(
        reconcile_half_hours(store),
        "bucket_start_utc",
        "trading_date_ct_int",
        "finding",
    ) == [
        (MARKET_OPEN_TS, 20250102, "missing"),
        (MARKET_OPEN_TS + 60, 20250102, "orphan"),
        (misdated_bar["ts_start_utc"], 20250106, "stale"),
    ]
    assert store.half_hours_are_current() and unaffected_files <= set(
        store.bars_30m.scan().inputFiles()
    )
    assert have_same_rows(store.bars_30m.read(), half_hour_bars(store.bars_1m.read()))
    assert (
        reconcile_half_hours(store).isEmpty()
        and store.report("bars_30m_findings").read().isEmpty()
    )


def test_daily_job_overwrites_report(spark, store):
    bars = [
        *make_minute_bars("2025-01-01 17:00", 1380),
        *make_minute_bars("2025-01-02 17:00", 1380, 103.0),
    ]
    batch = make_df(spark, "staged_bars", staged(bars))
    first_run_rows = collect_sorted_rows(publish_core_stats(store, batch))
    publish_core_stats(store, batch)
    report = store.report("core_stats").read()
    assert collect_sorted_rows(report) == first_run_rows
    assert collect_sorted_rows(
        report, "symbol", "last_trading_date", "total_days_evaluated", "gap_up_avg"
    ) == [("SYM1", 20250103, 2, 3)]
