from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from barloom.operators.quality import stored_bucket_violations, count_violations
from barloom.operators.resample import half_hour_bars, resample_to_intervals
from barloom.plans.quality import check_bars_30m
from tests.builders import make_bar, chicago, make_df, make_minute_bars
from tests.support import collect_sorted_rows


def test_full_and_partial_buckets(spark):
    rising_bars = [
        make_bar(
            chicago("2025-01-02 08:30") + 60 * n,
            100.0 + n,
            high=101.0 + n,
            close=100.5 + n,
        )
        for n in range(40)
    ]
    buckets = half_hour_bars(make_df(spark, "bars_1m", reversed(rising_bars)))
    columns = [
        "bucket_ct_minute_of_day",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trades_count",
        "bar_count_1m",
        "is_complete",
    ]
    assert collect_sorted_rows(buckets, *columns) == [
        (510, 100, 130, 100, 129.5, 300, 60, 30, 1),
        (540, 130, 140, 130, 139.5, 100, 20, 10, 0),
    ]


def test_period_labels_continue_across_midnight_and_past_z(spark):
    buckets = half_hour_bars(
        make_df(spark, "bars_1m", make_minute_bars("2025-01-01 17:00", 1440))
    )
    labels = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            buckets, "bucket_ct_minute_of_day", "session", "period_index", "tpo"
        )
    }
    assert [
        labels[minute] for minute in (1020, 0, 330, 360, 480, 510, 930, 960, 990)
    ] == [
        *(
            ("ON", *label)
            for label in ((0, "a"), (14, "o"), (25, "z"), (26, "aa"), (30, "ae"))
        ),
        ("RTH", 0, "A"),
        ("RTH", 14, "O"),
        *[(None, None, None)] * 2,
    ]


def test_repeated_dst_hour_gets_separate_buckets(spark):
    bars = make_df(spark, "bars_1m", make_minute_bars("2025-11-02 00:00", 240))
    assert collect_sorted_rows(
        half_hour_bars(bars), "bucket_ct_minute_of_day", "bar_count_1m"
    ) == [(minute, 30) for minute in (0, 30, 60, 60, 90, 90, 120, 150)]
    counts = (
        resample_to_intervals(bars, [15, 20, 60])
        .groupBy("interval_minutes", "is_complete")
        .count()
    )
    assert collect_sorted_rows(counts) == [(15, 1, 16), (20, 1, 12), (60, 1, 4)]


def test_resampling_uses_stored_calendar_columns(spark):
    bars = [
        make_bar(
            1_700_000_000 + 60 * n,
            trading_date_ct_int=20250101,
            ct_minute_of_day=510 + n,
        )
        for n in range(30)
    ]
    buckets = half_hour_bars(make_df(spark, "bars_1m", bars))
    assert collect_sorted_rows(
        buckets, "bucket_start_utc", "trading_date_ct_int", "is_complete"
    ) == [(1_700_000_000, 20250101, 1)]


@pytest.mark.parametrize("intervals", [[], [0], [7], [5, 120]])
def test_intervals_must_divide_the_hour(spark, intervals):
    with pytest.raises(ValueError, match="divide the hour"):
        resample_to_intervals(make_df(spark, "bars_1m", []), intervals)


def test_misaligned_bucket_violates_quality_rules(spark):
    buckets = half_hour_bars(
        make_df(spark, "bars_1m", make_minute_bars("2025-01-02 08:30", 30))
    )
    counts = count_violations(
        "bars_30m",
        buckets.withColumn("bucket_ct_minute_of_day", lit(1)),
        stored_bucket_violations(),
    )
    assert collect_sorted_rows(counts.where("violations > 0"), "rule") == [
        ("minute_aligned",),
        ("session_matches_minute",),
    ]


def test_oversized_bucket_is_the_only_violation_in_edge_case_data(spark, odd_dir):
    assert collect_sorted_rows(
        check_bars_30m(spark, odd_dir).where("violations > 0"), "rule", "violations"
    ) == [("bar_count_range", 1)]
