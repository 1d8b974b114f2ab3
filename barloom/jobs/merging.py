"""Jobs that merge staged bars into a store."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from barloom.jobs.derived import DailyView, RebuildCounts, rebuild_half_hours
from barloom.jobs.registry import close_runs
from barloom.jobs.upsert import MergeCounts, Upsert
from barloom.operators.audit import backlog_outcomes
from barloom.operators.merge import (
    LINEAGE_COL,
    repartition_unless_skewed,
    with_import_order,
    count_inserts_per_run,
    filter_valid_rows,
    deduplicate_by_bar_key,
    resolve_bar_versions,
    with_reject_reason,
)
from barloom.schemas import BAR_COLUMNS, BAR_KEY, DATE_COL, INSTRUMENT_COL
from barloom.sources.actions import run_concurrently
from barloom.sources.scratch import ScratchDirectory, keep
from barloom.sources.store import Store
from barloom.sources.tuning import limit_task_size
from barloom.specs import MergePolicy

log = logging.getLogger(__name__)

_BATCH_KEY = ["import_id", "rows_digest"]


@dataclass(frozen=True)
class MergeReport:
    bars_1m: MergeCounts
    bars_30m: RebuildCounts | None


def merge_batch(
    store: Store,
    staged: DataFrame,
    policy: MergePolicy | str,
    *,
    rebuild_30m: bool = True,
    views: Sequence[DailyView] = (),
    require_envelope: bool = False,
) -> MergeReport:
    """Merge staged rows as a single batch, deduplicated to the first valid row per key.

    Rows that fail validation are quarantined in ``rejected_bars``. New keys are inserted, and existing bars are
    replaced only under the ``overwrite`` policy. The 30-minute bars are rebuilt for each import run's date range, and
    ``views`` are refreshed for the days that change.
    """
    should_overwrite = MergePolicy(policy) is MergePolicy.OVERWRITE
    checked_rows = with_reject_reason(
        staged,
        store.instruments.read(),
        store.imports.originals(),
        require_envelope=require_envelope,
    )
    with limit_task_size(store.spark, staged), ScratchDirectory(store.spark) as scratch:
        checked_rows = scratch.keep(checked_rows)
        valid = filter_valid_rows(checked_rows)
        deduplicated = deduplicate_by_bar_key(repartition_unless_skewed(valid)).drop(
            "stage_id"
        )
        upsert = prepare_upsert(
            store, checked_rows, valid, deduplicated, lit(should_overwrite), scratch
        )
        return _apply_upsert(
            store, upsert, valid, rebuild_30m, views, f"merge under {policy}"
        )


def merge_backlog(
    store: Store,
    staged: DataFrame,
    *,
    rebuild_30m: bool = True,
    views: Sequence[DailyView] = (),
    clock: Callable[[], float] = time.time,
) -> DataFrame:
    """Merge the batches of multiple import runs in one pass, as if applied in run order, each with its own policy.

    The runs are then closed in the audit log. Their outcomes are persisted before any bars are written, because a
    retry would otherwise count its own inserts as existing bars. Returns the final bar for every key in the batches,
    with its ``outcome``: inserted, replaced or kept.
    """
    imports = store.imports.originals()
    with limit_task_size(store.spark, staged), ScratchDirectory(store.spark) as scratch:
        checked_rows = scratch.keep(
            with_reject_reason(
                staged, store.instruments.read(), imports, require_lineage=True
            )
        )
        valid = filter_valid_rows(checked_rows)
        deduplicated = resolve_bar_versions(
            repartition_unless_skewed(with_import_order(valid, imports)), "stage_id"
        )
        upsert = prepare_upsert(
            store, checked_rows, valid, deduplicated, col("overwrites"), scratch
        )
        insert_counts = count_inserts_per_run(upsert.rows.where("NOT was_stored"))
        batch_outcomes = scratch.keep(
            backlog_outcomes(checked_rows, imports, insert_counts)
        )
        store.batch_outcomes.append_new(batch_outcomes, _BATCH_KEY)
        _apply_upsert(store, upsert, valid, rebuild_30m, views, "backlog")
        close_runs(
            store,
            store.batch_outcomes.read().join(batch_outcomes, _BATCH_KEY, "left_semi"),
            int(clock()),
        )

        outcome = (
            when(~col("was_stored"), "inserted")
            .when(col("replaces"), "replaced")
            .otherwise("kept")
        )
        bar_outcomes = keep(upsert.rows.select(*BAR_KEY, outcome.alias("outcome")))
        return (
            store.bars_1m.scan_keys(bar_outcomes)
            .join(bar_outcomes, BAR_KEY)
            .select(*BAR_COLUMNS, "outcome")
        )


def audit_backlog(
    store: Store,
    staged: DataFrame,
    instruments: DataFrame,
    existing_bars: DataFrame,
    clock: Callable[[], float] = time.time,
) -> None:
    """Close the staged batches' runs as ``merge_backlog`` would, given the pre-merge bars, without writing any bars."""
    imports = store.imports.originals()
    checked_rows = with_reject_reason(
        staged, instruments, imports, require_lineage=True
    )
    deduplicated = resolve_bar_versions(
        with_import_order(filter_valid_rows(checked_rows), imports), "stage_id"
    )
    insert_counts = count_inserts_per_run(
        deduplicated.join(existing_bars, BAR_KEY, "left_anti")
    )
    with ScratchDirectory(store.spark) as scratch:
        close_runs(
            store,
            scratch.keep(backlog_outcomes(checked_rows, imports, insert_counts)),
            int(clock()),
        )


def prepare_upsert(
    store: Store,
    checked_rows: DataFrame,
    keys: DataFrame,
    deduplicated: DataFrame,
    update_condition: Column,
    scratch: ScratchDirectory,
) -> Upsert:
    """Build the ``Upsert`` for a deduplicated batch while concurrently quarantining the rejects in ``checked_rows``."""
    upsert, _ = run_concurrently(
        store.spark,
        lambda: Upsert(store.bars_1m, keys, deduplicated, update_condition, scratch),
        lambda: quarantine_invalid_rows(store, checked_rows),
    )
    return upsert


def quarantine_invalid_rows(store: Store, checked_rows: DataFrame) -> None:
    """Append the rejected rows, with their reject reason, to ``rejected_bars``."""
    store.rejected_bars.append(
        checked_rows.where("reject_reason IS NOT NULL").hint("rebalance")
    )


def _apply_upsert(
    store: Store,
    upsert: Upsert,
    valid: DataFrame,
    rebuild_30m: bool,
    views: Sequence[DailyView],
    job_name: str,
) -> MergeReport:
    """Update the derived tables first and write the bars last, so a retry still sees the bars' original dates."""
    rebuild_counts = None
    with store.half_hours_catching_up(
        f"{job_name} {upsert.digest}", rebuilds=rebuild_30m
    ):
        if rebuild_30m:
            with ScratchDirectory(store.spark) as scratch:
                rebuild_counts = rebuild_half_hours(
                    store, scratch.keep(_ranges_per_run(valid, upsert)), upsert
                )
        for view in views:
            view.refresh(upsert)
        upsert.write()
    log.info("merged into %s: %s", store.location, upsert.counts)
    return MergeReport(upsert.counts, rebuild_counts)


def _ranges_per_run(valid: DataFrame, upsert: Upsert) -> DataFrame:
    """Return the trading date range per import run and instrument, including the dates of matched existing bars.

    An existing bar can widen a range only if a staged row has the same key but a different date, so keys with a single
    row and an unchanged date are skipped. The rows feed directly into the join, which lets Spark split partitions
    skewed by heavily duplicated keys.
    """
    date_change_candidates = upsert.rows.where(
        f"was_stored AND (row_count > 1 OR stored_date != {DATE_COL})"
    )
    return (
        valid.join(
            date_change_candidates.select(*BAR_KEY, "stored_date"), BAR_KEY, "left"
        )
        .groupBy(INSTRUMENT_COL, col(LINEAGE_COL).alias("import_id"))
        .agg(
            F.min(least(DATE_COL, "stored_date")).alias("td_min"),
            F.max(greatest(DATE_COL, "stored_date")).alias("td_max"),
        )
    )
