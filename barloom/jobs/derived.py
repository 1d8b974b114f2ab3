"""Full builds and incremental per-day refreshes of the tables derived from the 1-minute bars."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, when, zeroifnull

from barloom.functions.columns import alias_columns
from barloom.functions.ohlc import ohlc_aggregates
from barloom.functions.sessions import in_window, session_minutes, session_of
from barloom.jobs.upsert import Upsert
from barloom.operators.joins import explode_ranges_to_days
from barloom.operators.resample import half_hour_bars, resample_to_intervals
from barloom.schemas import (
    BARS_N_MINUTES,
    DATE_COL,
    DAY_KEY,
    INSTRUMENT_COL,
    SESSION_METRICS,
)
from barloom.sources.key_sets import DateRangeFilter, KeySet
from barloom.sources.parquet import DatePartitionedTable
from barloom.sources.reach import ScanRange
from barloom.sources.scratch import ScratchDirectory
from barloom.sources.store import Store
from barloom.sources.tuning import limit_task_size
from barloom.specs import FULL_DAY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildCounts:
    deleted: int
    inserted: int


def build_half_hours(store: Store) -> None:
    """Overwrite the entire 30-minute table by resampling the stored 1-minute bars."""
    store.mark_half_hours(current=False)
    with limit_task_size(store.spark):
        bars = store.bars_1m.read()
    with limit_task_size(store.spark, bars):
        store.bars_30m.overwrite(half_hour_bars(bars))
    store.mark_half_hours(current=True)


def build_interval_bars(
    store: Store, bars: DataFrame, intervals: Sequence[int]
) -> DatePartitionedTable:
    """Overwrite the store's ``bars_n_minutes`` table with ``bars`` resampled to each interval."""
    table = store.dated_table(
        "bars_n_minutes",
        BARS_N_MINUTES,
        ["interval_minutes", INSTRUMENT_COL, "bucket_start_utc"],
    )
    table.overwrite(resample_to_intervals(bars, intervals))
    return table


def rebuild_half_hours(
    store: Store, ranges: DataFrame, pending_upsert: Upsert | None = None
) -> RebuildCounts:
    """Delete the stored 30-minute bars within ``ranges`` and recompute them from all 1-minute bars in those ranges.

    ``ranges`` has ``instrument_id``, the inclusive trading dates ``td_min`` and ``td_max``, and ``import_id``. Each
    rebuilt bucket is tagged with the highest import ID whose range covers it. Whole days are replaced rather than
    individual keys, because backfilling a bucket's first minute changes its key. If ``pending_upsert`` is given, the
    bars are read as if it had already been written. ``ranges`` is evaluated twice, so it should be cheap to compute.

    The affected partitions are scanned once, and their bars are prefiltered and aggregated immediately. Only the
    aggregated results are joined to the ranges.
    """
    table = store.bars_30m
    scan_range = ScanRange.of(ranges, table)
    if not scan_range.spans:
        return RebuildCounts(0, 0)
    with limit_task_size(store.spark):
        bars, existing_buckets = scan_range.scan(store.bars_1m), scan_range.scan(
            table
        ).selectExpr(*DAY_KEY, "false AS new")
    if pending_upsert:
        bars = pending_upsert.applied_to(bars)
    ranges = ranges.select(INSTRUMENT_COL, "td_min", "td_max", "import_id")
    with limit_task_size(store.spark, bars, existing_buckets), ScratchDirectory(
        store.spark
    ) as scratch:
        prefilter = DateRangeFilter(ranges, scratch.keep)
        if not prefilter.is_broadcast:
            prefilter = KeySet(ranges.select(INSTRUMENT_COL), scratch.keep)
        if prefilter.is_broadcast:
            bars, existing_buckets = prefilter.matching(bars), prefilter.matching(
                existing_buckets
            )
        new_buckets = scratch.keep(half_hour_bars(bars).drop("derived_from_import_id"))
        daily_counts = (
            existing_buckets.union(new_buckets.selectExpr(*DAY_KEY, "true AS new"))
            .groupBy(DAY_KEY)
            .agg(
                expr("count_if(NOT new) AS deleted"), expr("count_if(new) AS inserted")
            )
        )
        daily_counts = scratch.keep(daily_counts)
        affected_days = scratch.keep(
            explode_ranges_to_days(
                ranges,
                daily_counts,
                INSTRUMENT_COL,
                DATE_COL,
                "td_min",
                "td_max",
                scratch.keep,
            )
            .groupBy(DAY_KEY)
            .agg(F.max("import_id").alias("derived_from_import_id"))
            .join(daily_counts, DAY_KEY)
        )
        partition = table.partition_of()
        deleted, inserted, affected_partitions, nonempty_partitions = affected_days.agg(
            *(zeroifnull(F.sum(name)) for name in ("deleted", "inserted")),
            collect_set(partition),
            collect_set(when(col("inserted") > 0, partition)),
        ).first()
        stale_keys = KeySet(affected_days.select(DAY_KEY), scratch.keep)
        table.replace_rows(
            affected_partitions,
            stale_keys,
            new_buckets.join(affected_days, DAY_KEY),
            nonempty_partitions,
        )
    counts = RebuildCounts(deleted, inserted)
    log.info("rebuilt 30-minute bars: %s", counts)
    return counts


@dataclass(frozen=True)
class DailyView:
    """A materialized view whose rows for an instrument and trading date depend only on that day's bars.

    If the table has a ``refreshed`` column, it marks the rows recomputed since the last full build.
    ``covers_every_day`` guarantees a row for every day that has bars. ``derive`` may use the scratch directory passed
    to it.
    """

    table: DatePartitionedTable
    derive: Callable[[DataFrame, ScratchDirectory], DataFrame]
    covers_every_day: bool = False

    def build(self, bars: DataFrame) -> None:
        with ScratchDirectory(self.table.spark) as scratch:
            self.table.overwrite(
                self.derive(bars, scratch).withColumn("refreshed", lit(False))
            )

    def refresh(self, pending_upsert: Upsert) -> None:
        """Recompute the days affected by an upsert.

        Call this before writing the upsert. After the write, a retry could no longer tell which days had bars changed
        or moved to another date.
        """
        nonempty_partitions = (
            pending_upsert.receiving_days if self.covers_every_day else ()
        )
        with ScratchDirectory(self.table.spark) as scratch:
            affected_days = KeySet(pending_upsert.touched_days(), scratch.keep)
            rows = self.derive(
                affected_days.matching(pending_upsert.bars_afterwards()), scratch
            )
            # If a partition may end up empty, the rows are read twice, so materialize them.
            rows = rows if self.covers_every_day else scratch.keep(rows)
            self.table.replace_rows(
                pending_upsert.day_partitions,
                affected_days,
                rows.withColumn("refreshed", lit(True)),
                nonempty_partitions,
            )


def half_hour_view(store: Store) -> DailyView:
    """Return the view backed by the store's 30-minute table."""
    return DailyView(
        store.bars_30m, lambda bars, _: half_hour_bars(bars), covers_every_day=True
    )


def session_view(store: Store) -> DailyView:
    """Return the ``session_metrics`` view: one aggregated bar per non-empty overnight or regular session."""
    return DailyView(
        store.dated_table("session_metrics", SESSION_METRICS),
        lambda bars, _: _compute_session_metrics(bars),
    )


def _compute_session_metrics(bars: DataFrame) -> DataFrame:
    return (
        bars.where(in_window(FULL_DAY))
        .groupBy(*DAY_KEY, session_of().alias("session"))
        .agg(*alias_columns(ohlc_aggregates()), count("*").alias("bar_count"))
        .withColumn("is_complete", col("bar_count") >= session_minutes())
    )
