"""Test that imports and merges limit data movement and memory use. All rows and files are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import DataFrameWriter

from barloom.jobs import derived, merging
from barloom.jobs.daily import publish_core_stats
from barloom.jobs.merging import merge_backlog, merge_batch
from barloom.jobs.reconciling import reconcile_half_hours
from barloom.operators import merge
from barloom.plans import quality
from barloom.sources import key_sets, parquet, tuning
from barloom.sources.scratch import keep
from barloom.sources.store import Store
from barloom.sources.tuning import SPLIT_BYTES, limit_task_size
from barloom.streaming.feed import merge_live_rows
from tests.builders import (
    HEADER,
    make_bar,
    make_csv_lines,
    make_df,
    instrument,
    make_minute_bars,
    run,
    staged,
    write_tables,
)
from tests.support import collect_sorted_rows, have_same_rows, settings
from tests.test_physical_plans import NO_BROADCASTS, get_physical_plan

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def test_overlapping_jobs_restore_session_config(spark):
    original_conf = spark.conf.getAll
    first = limit_task_size(spark)
    second = limit_task_size(spark, split_bytes=1000)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_CONF) == "1000"
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("most", [0, 1000])
def test_bar_key_bitmap_is_exact_with_and_without_broadcast(spark, monkeypatch, most):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_ROWS", most)
    timestamps = [
        -(2**63),
        1 - 2**63,
        *range(-70_000, 70_000, 20),
        2**63 - 2,
        2**63 - 1,
    ]
    all_keys = [(key, ts) for key in (1, 2) for ts in timestamps]
    schema = "instrument_id bigint, ts_start_utc bigint"
    selected_keys = [*all_keys[::7], all_keys[-1]]
    bitmap = key_sets.BarKeyBitmap(
        make_df(spark, schema, [*selected_keys, *selected_keys, (None, 0), (1, None)]),
        keep,
    )
    assert collect_sorted_rows(
        bitmap.matching(make_df(spark, schema, all_keys))
    ) == sorted(set(selected_keys))
    assert collect_sorted_rows(
        bitmap.others(make_df(spark, schema, all_keys))
    ) == sorted(set(all_keys) - set(selected_keys))


def test_compressed_bulk_load_preserves_all_rows(spark, store, monkeypatch, tmp_path):
    monkeypatch.setattr(parquet, "_BULK_BYTES", 1)
    bars = [
        *make_minute_bars("2025-01-02 08:30", 3000),
        make_bar(0, float("nan"), trading_date_ct_int=-5, source_import_id=7),
    ]
    source_df = spark.read.parquet(
        f"{write_tables(tmp_path, bars_1m=bars)}/bars_1m.parquet"
    )
    store.load(
        make_df(spark, "instruments", []), make_df(spark, "imports", []), source_df
    )
    assert (
        have_same_rows(store.bars_1m.read(), source_df)
        and len(store.bars_1m.scan().inputFiles()) == 4
    )


@pytest.fixture
def filled(spark, store):
    bars = [
        row
        for key in (1, 2, 3)
        for row in make_minute_bars("2025-01-02 08:30", 40, instrument_id=key)
    ]
    registry = make_df(spark, "instruments", map(instrument, (1, 2, 3)))
    derived.build_half_hours(
        store.load(
            registry,
            make_df(spark, "imports", [run(1)]),
            make_df(spark, "bars_1m", bars),
        )
    )
    return store


@pytest.fixture
def correction(spark):
    return make_df(
        spark,
        "staged_bars",
        staged([make_bar("2025-01-02 08:31", 5.0, source_import_id=1)]),
    )


def test_unchanged_bars_are_not_shuffled_and_repeated_merge_rewrites_no_files(
    filled, correction, monkeypatch
):
    monkeypatch.setattr(parquet, "_TINY_FILE", 0)
    files_before = filled.bars_1m.scan().inputFiles()
    merge_batch(filled, correction, "overwrite", rebuild_30m=False)
    files_after = set(filled.bars_1m.scan().inputFiles())
    assert len(files_after) == len(files_before) + 1
    assert (
        merge_batch(filled, correction, "overwrite", rebuild_30m=False).bars_1m.updated
        == 1
    )
    assert set(filled.bars_1m.scan().inputFiles()) == files_after
    assert collect_sorted_rows(filled.bars_1m.read().groupBy("close").count()) == [
        (5, 1),
        (100, 119),
    ]


def test_moving_a_bar_out_of_a_partition_preserves_remaining_rows(
    spark, filled, monkeypatch
):
    monkeypatch.setattr(parquet, "_TINY_FILE", 0)
    moved_bars = staged([make_bar("2025-01-02 08:31", trading_date_ct_int=20250103)])
    merge_batch(
        filled,
        make_df(spark, "staged_bars", moved_bars),
        "overwrite",
        rebuild_30m=False,
    )
    assert collect_sorted_rows(
        filled.bars_1m.read().groupBy("trading_date_ct_int").count()
    ) == [(20250102, 119), (20250103, 1)]


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the path, physical plan and session config of every Parquet write."""
    calls = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        calls.append((path, get_physical_plan(writer._df), spark.conf.getAll))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return calls


def find_shuffled_filter_joins(writes):
    """Return the sort-merge semi and anti joins, which shuffle bars or buckets only to filter them."""
    return re.findall(
        r"SortMergeJoin \[instrument_id.*Left(?:Semi|Anti)",
        "".join(plan for _, plan, _ in writes),
    )


def test_daily_job_rewrites_bars_in_small_tasks_without_shuffling_them(
    spark, filled, correction, writes
):
    with settings(spark, NO_BROADCASTS):
        assert publish_core_stats(filled, correction).count() == 3
    assert {
        conf.get(MAX_PARTITION_BYTES_CONF)
        for path, _, conf in writes
        if "core_stats" not in path
    } == {str(SPLIT_BYTES)}
    assert not find_shuffled_filter_joins(writes)


def test_rebuild_resamples_only_requested_instruments(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path), shards=1)
    input_rows = []
    resample = derived.half_hour_bars
    store.bars_1m.append(
        make_df(
            spark,
            "bars_1m",
            [make_bar("2025-01-02 08:30", instrument_id=key) for key in (1, 2, 3)],
        )
    )
    monkeypatch.setattr(
        derived,
        "half_hour_bars",
        lambda bars: input_rows.extend(bars.collect()) or resample(bars),
    )
    schema = "instrument_id bigint, td_min int, td_max int, import_id bigint"
    derived.rebuild_half_hours(
        store, make_df(spark, schema, [(key, 20250101, 20250103, 1) for key in (1, 3)])
    )
    assert sorted(row.instrument_id for row in input_rows) == [1, 3]
    assert collect_sorted_rows(store.bars_30m.read(), "instrument_id") == [(1,), (3,)]


def test_computing_date_ranges_shuffles_batch_rows_once(spark, filled, monkeypatch):
    later_date = {"trading_date_ct_int": 20250106}
    bars = [
        make_bar("2025-01-02 08:31", source_import_id=1),
        make_bar("2025-01-02 08:31", **later_date),
        make_bar("2025-01-02 08:31", instrument_id=2, source_import_id=1, **later_date),
        make_bar("2025-01-02 08:31", instrument_id=3),
        make_bar("2025-01-03 08:31", instrument_id=3, source_import_id=1),
        make_bar("2025-01-07 08:31", instrument_id=None),
    ]
    captured = []
    original_ranges_per_run = merging._ranges_per_run

    def record_ranges(*args):
        ranges = original_ranges_per_run(*args)
        captured.extend([get_physical_plan(ranges), collect_sorted_rows(ranges)])
        return ranges

    monkeypatch.setattr(merging, "_ranges_per_run", record_ranges)
    with settings(spark, NO_BROADCASTS):
        merge_batch(
            filled,
            make_df(spark, "staged_bars", [*staged(bars), *staged(bars)[:2]]),
            "overwrite",
        )
    plan, ranges = captured
    assert ranges == [
        (1, None, 20250102, 20250106),
        (1, 1, 20250102, 20250102),
        (2, 1, 20250102, 20250106),
        (3, None, 20250102, 20250102),
        (3, 1, 20250103, 20250103),
    ]
    assert plan.count("Exchange") == 3


def test_view_refresh_selects_affected_bars_without_shuffle(
    spark, filled, correction, writes
):
    view = derived.session_view(filled)
    view.build(filled.bars_1m.read())
    with settings(spark, NO_BROADCASTS):
        merge_batch(filled, correction, "overwrite", rebuild_30m=False, views=[view])
    assert collect_sorted_rows(view.table.read(), "low", "refreshed") == [
        (5, True),
        (100, False),
        (100, False),
    ]
    assert not find_shuffled_filter_joins(writes)


def test_version_resolution_uses_single_shuffle_unless_skewed(spark, monkeypatch):
    bars = staged(
        row
        for version in (1, 2, 3)
        for row in make_minute_bars(0, 300, float(version), source_import_id=version)
    )
    versions_df = make_df(spark, "staged_bars", bars).selectExpr(
        "*", "source_import_id AS turn", "close = 2 AS overwrites"
    )
    resolved_df = merge.resolve_bar_versions(
        merge.repartition_unless_skewed(versions_df), "stage_id"
    )
    assert get_physical_plan(resolved_df).count("Exchange") == 1
    assert have_same_rows(
        merge.resolve_bar_versions(versions_df, "stage_id"), resolved_df
    )
    monkeypatch.setattr(merge, "MAX_STRETCH_ROWS", 500)
    assert merge.repartition_unless_skewed(versions_df) is versions_df


@pytest.mark.parametrize("most", [0, 1000])
def test_backlog_merge_reads_back_only_matching_bars(
    filled, correction, monkeypatch, most
):
    monkeypatch.setattr(merge, "MAX_STRETCH_ROWS", most)
    outcomes = merge_backlog(filled, correction, rebuild_30m=False)
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(outcomes))
    assert collect_sorted_rows(outcomes, "close", "outcome") == [(100, "kept")]


def test_micro_batch_merges_in_small_tasks_without_shuffling_stored_bars(
    spark, filled, correction, writes
):
    with settings(spark, NO_BROADCASTS):
        assert merge_live_rows(filled, correction, "overwrite").updated == 1
    assert {conf.get(MAX_PARTITION_BYTES_CONF) for *_, conf in writes} == {
        str(SPLIT_BYTES)
    } and not find_shuffled_filter_joins(writes)


@pytest.fixture
def delivery(spark, tmp_path):
    (tmp_path / "fix.csv").write_text(
        "\n".join([HEADER, *make_csv_lines("2025-01-02 08:30", 3, 7)])
    )
    return make_df(
        spark, "import_files", [(1, "fix.csv", "SYM1", None, "overwrite", 0)]
    )


def test_repair_selects_stale_buckets_without_shuffle(
    spark, filled, correction, writes
):
    with settings(spark, NO_BROADCASTS):
        merge_batch(filled, correction, "overwrite", rebuild_30m=False)
        assert collect_sorted_rows(
            reconcile_half_hours(filled), "instrument_id", "finding"
        ) == [(1, "stale")]
    assert reconcile_half_hours(
        filled, repair=False
    ).isEmpty() and not find_shuffled_filter_joins(writes)


def test_reconcile_repair_and_resample_parallelism_scales_with_store_size(
    filled, correction, writes, monkeypatch
):
    merge_batch(filled, correction, "overwrite", rebuild_30m=False)
    writes.clear()
    monkeypatch.setattr(tuning, "known_bytes", lambda _: 10 * SPLIT_BYTES)
    assert collect_sorted_rows(
        reconcile_half_hours(filled), "instrument_id", "finding"
    ) == [(1, "stale")]
    derived.build_half_hours(filled)
    write_confs = [conf for path, _, conf in writes if path.startswith(filled.location)]
    assert [conf.get(MAX_PARTITION_BYTES_CONF) for conf in write_confs] == [
        str(SPLIT_BYTES)
    ] * 3
    assert (
        min(
            int(conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"])
            for conf in write_confs
        )
        >= 40
    )


def test_merge_scratch_tables_use_store_compression_codec(filled, correction, writes):
    merge_batch(filled, correction, "overwrite", rebuild_30m=False)
    assert {conf.get("spark.sql.parquet.compression.codec") for *_, conf in writes} == {
        "zstd"
    }


def test_unique_key_check_parallelism_scales_with_key_count(
    spark, tmp_path_factory, monkeypatch, writes
):
    monkeypatch.setattr(quality, "SPLIT_BYTES", 16_000)
    for num_bars in (3000, 12_000):
        bars = make_minute_bars(0, num_bars)
        data_dir = write_tables(
            tmp_path_factory.mktemp("keys"),
            bars_1m=bars,
            staged_bars=staged(bars[:2] * 3),
        )
        counts = (
            quality.check_unique_keys(spark, data_dir)
            .where("key_name = 'bar_key'")
            .drop("key_name")
        )
        assert collect_sorted_rows(counts) == [
            ("bars_1m", num_bars, num_bars, 0, 1),
            ("staged_bars", 6, 2, 2, 3),
        ]
    small_parallelism, large_parallelism = (
        int(conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"])
        for *_, conf in writes
    )
    assert large_parallelism > 2 * small_parallelism and {
        conf[MAX_PARTITION_BYTES_CONF] for *_, conf in writes
    } == {"8000"}
