"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

from __future__ import annotations

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from barloom import Scope
from barloom.analyses.gaps import _fill_days
from barloom.operators.components import (
    _large_star,
    _small_star,
    find_connected_components,
)
from barloom.operators.merge import deduplicate_by_bar_key, with_reject_reason
from barloom.plans import (
    breaks,
    gaps,
    ingest,
    metrics,
    models,
    periods,
    quality,
    requests,
    staging,
)
from barloom.sources.tables import Tables
from tests.builders import make_df
from tests.support import run_in_parallel, collect_sorted_rows, have_same_rows, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_BROADCASTS_OR_AQE = NO_BROADCASTS | {"spark.sql.adaptive.enabled": False}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (metrics.session_daily, 1),
        (breaks.range_break_daily, 1),
        (gaps.gap_fill_summary, 2),
        (gaps.range_break_by_gap, 2),
    ],
)
def test_daily_analyses_use_single_scan_no_joins_and_partial_aggregation(
    spark, odd_dir, plan, shuffles
):
    plan_text = get_physical_plan(plan(spark, odd_dir))
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange"),
        plan_text.count("Join"),
    ) == (1, shuffles, 0)
    assert re.search(r"HashAggregate.*partial_", plan_text.rpartition("Exchange")[2])


def test_scope_filters_are_pushed_down_to_scan(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan_text = get_physical_plan(
            breaks.range_break_daily(
                spark, odd_dir, scope=Scope(["SYM1", "SYM2"], 20241101)
            )
        )
    assert (
        "In(instrument_id, [1,2])" in plan_text
        and "GreaterThanOrEqual(trading_date_ct_int,20241101)" in plan_text
    )


@pytest.mark.parametrize(
    ("plan", "values"),
    [
        (breaks.range_break_daily, {"high", "low"}),
        (breaks.exclusion_reasons, set()),
        (metrics.window_coverage, set()),
        (metrics.session_summary, {"high", "low", "volume", "trades_count"}),
    ],
)
def test_scan_prunes_unused_columns(spark, odd_dir, plan, values):
    (columns,) = re.findall(
        r"FileScan parquet \[(instrument_id.*?)\]",
        get_physical_plan(plan(spark, odd_dir)),
    )
    assert set(re.findall(r"(\w+)#", columns)) == {
        "instrument_id",
        "trading_date_ct_int",
        "ct_minute_of_day",
        *values,
    }


def test_plans_avoid_cross_joins_and_row_wise_python_udfs(spark, odd_dir):
    plans = [
        breaks.tolerance_sweep,
        gaps.gap_days_to_fill,
        ingest.reject_sample,
        metrics.window_coverage,
        models.breach_peers,
        models.similar_overnight_days,
        periods.period_breach_matrix,
        quality.bucket_completeness,
        requests.fetch_bars_by_instant,
        requests.intraday_window_slice,
    ]
    with settings(spark, NO_BROADCASTS):
        plan_texts = run_in_parallel(
            lambda plan: get_physical_plan(plan(spark, odd_dir)), plans
        )
    assert not [
        plan.__name__
        for plan, text in zip(plans, plan_texts)
        if re.search("Cartesian|NestedLoop|BatchEvalPython", text)
    ]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, odd_dir):
    plan_text = get_physical_plan(
        deduplicate_by_bar_key(Tables(spark, odd_dir)["staged_bars"])
    )
    assert "partial_min_by" in plan_text and not re.search("Sort|Window", plan_text)


def count_rows_per_partition(df) -> list[int]:
    return [
        count
        for _, count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def test_skewed_instrument_is_salted_when_registry_is_too_large_to_broadcast(
    spark, odd_dir
):
    tables = Tables(spark, odd_dir)
    inputs = (
        tables["staged_bars"].where("instrument_id = 1"),
        tables["instruments"],
        tables["imports"],
    )
    broadcast_df = with_reject_reason(*inputs)
    with settings(spark, NO_BROADCASTS_OR_AQE):
        salted_df = with_reject_reason(*inputs)
        partition_sizes = count_rows_per_partition(
            salted_df.where("reject_reason IS NULL")
        )
        assert max(partition_sizes) < sum(partition_sizes) / 4 and have_same_rows(
            salted_df, broadcast_df
        )


def test_hub_edges_are_salted_whether_hub_id_is_high_or_low(spark):
    hub = 1000
    edges = make_df(
        spark,
        "node bigint, root bigint",
        [(max(n, hub), min(n, hub)) for n in range(2000) if n != hub],
    )
    with settings(spark, NO_BROADCASTS_OR_AQE):
        for step in (_large_star, _small_star):
            assert (
                "salt" in re.search(r"Join \[.*?\]", get_physical_plan(step(edges)))[0]
            )
        assert collect_sorted_rows(find_connected_components(edges)) == [
            (node, 0) for node in range(1, 2000)
        ]


@pytest.mark.parametrize("plan", [breaks.breakout_retrace, gaps.gap_stats_1m])
def test_excluded_days_are_filtered_before_shuffle_when_days_can_be_broadcast(
    spark, odd_dir, plan
):
    assert "SortMergeJoin" not in get_physical_plan(plan(spark, odd_dir))
    with settings(spark, NO_BROADCASTS):
        post_join_plan, join, _ = get_physical_plan(plan(spark, odd_dir)).partition(
            "SortMergeJoin"
        )
    assert join and "Exchange" not in post_join_plan


def test_batch_timestamp_range_is_pushed_down_to_stored_bars_scan(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "GreaterThanOrEqual(ts_start_utc" in get_physical_plan(
            staging.merge_counts(spark, odd_dir)
        )


def test_task_functions_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'barloom' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(_fill_days),
        cwd=tmp_path,
        check=True,
    )
