from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from barloom import Scope
from barloom.jobs.derived import build_half_hours
from barloom.jobs.registry import register_symbols
from barloom.plans import breaks, gaps, periods, quality, requests, staging, storage
from barloom.sources.scratch import ScratchDirectory, checkpoint_root
from barloom.sources.store import Store
from barloom.sources.tables import SCHEMAS, Tables
from tests.builders import make_bar, chicago, make_df, instrument
from tests.support import run_in_parallel, collect_sorted_rows, have_same_rows


def test_core_tables_are_created_empty_and_readable_as_plain_parquet(spark, store):
    for table_name in store.create_tables().core_tables:
        table_df = spark.read.parquet(store.path(table_name))
        assert table_df.select(SCHEMAS[table_name].names).schema == SCHEMAS[table_name]
        assert table_df.isEmpty()


def test_init_store_is_idempotent(spark, odd_dir, tmp_path):
    storage.init_store(spark, odd_dir, store_location=str(tmp_path))
    column_stats_df = storage.init_store(spark, odd_dir, store_location=str(tmp_path))
    expected = [
        ("bars_30m", field.name, field.dataType.simpleString(), 0)
        for field in SCHEMAS["bars_30m"]
    ]
    for table_name in ("instruments", "imports", "bars_1m"):
        source_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        expected += [
            (
                table_name,
                field.name,
                field.dataType.simpleString(),
                len(source_table[field.name].drop_null()),
            )
            for field in SCHEMAS[table_name]
        ]
    assert collect_sorted_rows(column_stats_df) == sorted(expected)


def test_shard_count_is_persisted_and_validated(spark, store, tmp_path):
    assert Store(spark, store.location, shards=99).shards == 4
    with pytest.raises(ValueError, match="shards"):
        Store(spark, str(tmp_path / "other"), shards=0)


def test_store_rejects_unmanaged_table_directories(spark, tmp_path):
    (tmp_path / "bars_30m").mkdir()
    with pytest.raises(ValueError, match="no store"):
        Store(spark, str(tmp_path))


def test_rerunning_bars_30m_overwrites_table(spark, odd_dir, empty_dir, tmp_path):
    counts = [
        storage.bars_30m(spark, input_dir, store_location=str(tmp_path)).count()
        for input_dir in (odd_dir, odd_dir, empty_dir)
    ]
    assert counts[0] == counts[1] > counts[2] == 0


def test_symbol_registration_uses_exact_match_and_is_idempotent(spark, store):
    store.instruments.append(make_df(spark, "instruments", [instrument(7, "ES")]))
    symbols_df = make_df(spark, "symbol string", [("ES",), ("es",), ("ES ",), ("es",)])
    for _ in range(2):
        register_symbols(store, symbols_df)
        assert collect_sorted_rows(
            store.instruments.read(), "instrument_id", "symbol"
        ) == [(7, "ES"), (8, "ES "), (9, "es")]


def test_registry_report_distinguishes_new_and_existing_symbols(spark, odd_dir):
    registry_df = storage.register_instruments(spark, odd_dir)
    assert collect_sorted_rows(
        registry_df.where("is_new"), "symbol", "instrument_id"
    ) == [("EMPTY", 9), ("NEW", 10), ("REFUSED", 11)]
    assert collect_sorted_rows(
        registry_df.where("NOT is_new"), "instrument_id", "previous_id"
    ) == [(n, n) for n in range(1, 9)]


def test_scan_keys_matches_any_trading_date_and_prunes_distant_partitions(spark, store):
    dates = [20250131, 20250201, 20241231, 20250315, 20190101, 99, -5]
    bars = [
        make_bar(chicago("2025-01-31 16:00") + n, trading_date_ct_int=date)
        for n, date in enumerate(dates)
    ]
    month_end_bars = [
        make_bar(chicago(f"2024-{month:02}-01") + offset)
        for month in (3, 4)
        for offset in (-30_000, -60, 0)
    ]
    extreme_ts_bars = [make_bar(0, ts_start_utc=ts) for ts in (-(2**63), 2**63 - 1)]
    store.bars_1m.append(
        make_df(spark, "bars_1m", bars + month_end_bars + extreme_ts_bars)
    )

    matched_df = store.bars_1m.scan_keys(make_df(spark, "bars_1m", bars))
    assert collect_sorted_rows(matched_df, "trading_date_ct_int") == [
        (date,) for date in sorted(dates)
    ]
    assert not [path for path in matched_df.inputFiles() if "trading_day=2024" in path]
    assert (
        store.bars_1m.scan_keys(
            make_df(spark, "bars_1m", month_end_bars + extreme_ts_bars)
        ).count()
        == 8
    )


def test_compaction_merges_files_and_preserves_rows(spark, store):
    for minute in range(3):
        store.bars_1m.append(
            make_df(
                spark, "bars_1m", [make_bar(f"2025-01-02 08:3{minute}")]
            ).withColumn("stage_id", lit(minute))
        )
    assert store.bars_1m.compact(max_files=2) == 1
    assert len(store.bars_1m.scan().inputFiles()) == 1
    assert collect_sorted_rows(
        store.bars_1m.scan(), "ct_minute_of_day", "stage_id"
    ) == [(510, 0), (511, 1), (512, 2)]


def test_scratch_directory_is_under_checkpoint_root_and_deletes_only_itself(spark):
    with ScratchDirectory(spark) as outer:
        with ScratchDirectory(spark) as inner:
            inner.keep(spark.range(1))
            materialized_df = outer.keep(spark.range(3))
        assert inner.folder.startswith(checkpoint_root(spark))
        assert not Path(inner.folder.removeprefix("file:")).exists()
        assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def full_store(spark, sample_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")), shards=4)
    Tables(spark, sample_dir).working_copy(store.location)
    assert Tables(spark, store.location).market().bars_30m is None
    build_half_hours(store)
    for table_name in (
        "analysis_requests",
        "chart_requests",
        "gap_requests",
        "staged_bars",
    ):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table_name}.parquet"),
            f"{store.location}/{table_name}.parquet",
        )
    return store


def test_plan_results_match_with_and_without_stored_30m_bars(
    spark, sample_dir, full_store
):
    plans = [
        breaks.breakout_retrace,
        gaps.gap_days_to_fill,
        periods.period_breach_matrix,
        quality.dataset_overview,
        requests.pair_windows,
        requests.fetch_bars_by_period,
        requests.fetch_bars_by_instant,
        requests.fetch_half_hours_by_instant,
        requests.intraday_window_slice,
        requests.gap_fill_requests,
        staging.merge_counts,
    ]
    assert all(
        run_in_parallel(
            lambda plan: have_same_rows(
                plan(spark, full_store.location), plan(spark, sample_dir)
            ),
            plans,
        )
    )


def test_scoped_analysis_reads_only_matching_bars_30m_partitions(
    spark, sample_dir, full_store
):
    symbol = (
        Tables(spark, sample_dir)["instruments"]
        .where("instrument_id = 1")
        .first()["symbol"]
    )
    scope = Scope([symbol], 20241104, 20241106)
    daily_df = breaks.range_break_daily(spark, full_store.location, scope=scope)
    assert {Path(path).parts[-4:-2] for path in daily_df.inputFiles()} == {
        ("bars_30m", f"trading_day={date}") for date in (20241104, 20241105, 20241106)
    }
    assert daily_df.count() == 3
    assert have_same_rows(
        daily_df, breaks.range_break_daily(spark, sample_dir, scope=scope)
    )
