"""Merge the live feed into a store and incrementally refresh derived tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from barloom.jobs.derived import DailyView
from barloom.jobs.merging import prepare_upsert
from barloom.jobs.upsert import MergeCounts
from barloom.operators.merge import (
    repartition_unless_skewed,
    filter_valid_rows,
    deduplicate_by_bar_key,
    with_reject_reason,
)
from barloom.schemas import BAR_COLUMNS, BAR_KEY, STAGED_BARS
from barloom.sources.scratch import ScratchDirectory
from barloom.sources.store import Store
from barloom.sources.tables import Tables
from barloom.sources.tuning import limit_task_size
from barloom.specs import MergePolicy

log = logging.getLogger(__name__)

BATCHES_PER_COMPACTION = 32


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream staged bars from the Parquet files in ``path``. Any stream with the same schema can serve as a feed."""
    return (
        spark.readStream.schema(STAGED_BARS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that runs every ``trigger_interval`` (e.g. ``"1 minute"``).

    Without an interval, the query processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def start_feed_merge(
    feed_df: DataFrame,
    store: Store,
    policy: MergePolicy | str,
    checkpoint_dir: str,
    *,
    views: Sequence[DailyView] = (),
    check_ids: bool = True,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch of ``feed_df`` into the store with ``merge_live_rows``."""
    policy = MergePolicy(policy)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact = (batch_id + 1) % BATCHES_PER_COMPACTION == 0
        merge_live_rows(
            store, batch_df, policy, views=views, check_ids=check_ids, compact=compact
        )

    return for_each_batch(feed_df, merge_batch, checkpoint_dir, trigger_interval)


def merge_live_rows(
    store: Store,
    batch_df: DataFrame,
    policy: MergePolicy | str,
    *,
    views: Sequence[DailyView] = (),
    check_ids: bool = True,
    compact: bool = False,
) -> MergeCounts:
    """Upsert a batch of feed rows and refresh ``views`` for the days that change.

    ``skip`` keeps the feed's first valid version of a bar and preserves bars loaded from other sources.
    ``overwrite`` keeps the feed's latest version. Bars are stored with their ``stage_id``, so the result does not
    depend on batch boundaries, arrival order or replays. Invalid rows go to ``rejected_bars``, including rows with an
    unregistered instrument or import run unless ``check_ids`` is false. With ``compact``, small files are compacted
    for the days written to.
    """
    keep_latest = MergePolicy(policy) is MergePolicy.OVERWRITE
    update_condition = expr(
        "stored_stage_id IS NULL OR stage_id > stored_stage_id"
        if keep_latest
        else "stage_id < stored_stage_id"
    )
    reference_dfs = (
        (store.instruments.read(), store.imports.originals()) if check_ids else ()
    )
    validated_df = with_reject_reason(batch_df, *reference_dfs)
    refreshes_30m_bars = any(view.table.path == store.bars_30m.path for view in views)
    # A micro-batch DataFrame has its own SparkSession, so tune both sessions.
    with limit_task_size(store.spark, batch_df), limit_task_size(
        batch_df.sparkSession, batch_df
    ), ScratchDirectory(store.spark) as scratch:
        deduplicated_df = deduplicate_by_bar_key(
            repartition_unless_skewed(filter_valid_rows(validated_df)),
            latest=keep_latest,
        )
        upsert = prepare_upsert(
            store, validated_df, batch_df, deduplicated_df, update_condition, scratch
        )
        with store.half_hours_catching_up(
            f"feed under {policy} {upsert.digest}", refreshes_30m_bars
        ):
            for view in views:
                view.refresh(upsert)
            upsert.write()
    if compact:
        store.bars_1m.compact(among=upsert.receiving)
    log.info("feed merged into %s: %s", store.location, upsert.counts)
    return upsert.counts


def read_streamed_bars(store: Store) -> DataFrame:
    """Return the stored bars that came from the feed, with their ``stage_id``."""
    # Unlike ``dropna``, this predicate is pushed down to Parquet, which skips row groups with no streamed bars.
    return (
        store.bars_1m.scan()
        .where("stage_id IS NOT NULL")
        .select(*BAR_COLUMNS, "stage_id")
    )


def feed_changes(store: Store, baseline: Tables) -> DataFrame:
    """Return the stored bars from the feed, with ``was_stored`` flagging those that replaced a bar in ``baseline``."""
    streamed_df = read_streamed_bars(store).drop("stage_id")
    baseline_keys_df = baseline.bars_near(streamed_df).select(
        *BAR_KEY, lit(True).alias("was_stored")
    )
    return streamed_df.join(baseline_keys_df, BAR_KEY, "left").fillna(
        {"was_stored": False}
    )
