"""Plans that write: each loads tables from ``data_dir`` into a store, runs a job on it and returns the result.

To run the same jobs on an existing store, call ``barloom.jobs`` directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.jobs.daily import publish_core_stats
from barloom.jobs.derived import build_half_hours, build_interval_bars, session_view
from barloom.jobs.merging import audit_backlog, merge_backlog, merge_batch
from barloom.jobs.reconciling import reconcile_half_hours
from barloom.jobs.registry import register_symbols
from barloom.operators.quality import count_non_nulls, union_reports
from barloom.operators.resample import half_hour_bars
from barloom.schemas import INSTRUMENT_COL, RUN_BOUND_COLUMNS, RUN_COUNT_COLUMNS
from barloom.sources.tables import Tables
from barloom.specs import MergePolicy


def init_store(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Create a store's four tables, load the data from ``data_dir`` and return each column's non-null count.

    The store is reopened before counting, as it is by every later job, to confirm that reopening preserves all rows.
    """
    tables = Tables(spark, data_dir)
    location = tables.new_store(store_location).create_tables().location
    tables.working_copy(location)
    reopened_store = tables.new_store(location).create_tables()
    return union_reports(
        count_non_nulls(name, table.read())
        for name, table in reopened_store.core_tables.items()
    )


def register_instruments(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Register the symbols in ``import_files`` and return the instrument registry with new entries flagged."""
    tables = Tables(spark, data_dir)
    store = tables.new_store(store_location)
    store.instruments.append_new(tables["instruments"], [INSTRUMENT_COL])
    register_symbols(store, tables["import_files"])
    previous_ids = tables["instruments"].select(
        "symbol", col(INSTRUMENT_COL).alias("previous_id")
    )
    return (
        store.instruments.read()
        .join(previous_ids, "symbol", "left")
        .selectExpr(
            "symbol",
            INSTRUMENT_COL,
            "previous_id",
            "description",
            "tz_exchange",
            "previous_id IS NULL AS is_new",
        )
    )


def bars_30m(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Write and return the table of session-labelled 30-minute bars, overwriting any existing one."""
    tables = Tables(spark, data_dir)
    table = tables.new_store(store_location).bars_30m
    table.overwrite(half_hour_bars(tables["bars_1m"]))
    return table.read()


def bars_n_minutes(
    spark: SparkSession,
    data_dir: str,
    *,
    intervals: Sequence[int] = (5, 60),
    store_location: str | None = None,
) -> DataFrame:
    """Write and return clock-aligned bars per interval. Session labels are omitted because hourly bars span 08:30."""
    tables = Tables(spark, data_dir)
    return build_interval_bars(
        tables.new_store(store_location), tables["bars_1m"], intervals
    ).read()


def merge_skip(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Insert staged bars with new keys and return the 1-minute table. Existing bars are left unchanged."""
    return _merged(Tables(spark, data_dir), MergePolicy.SKIP, store_location)


def merge_overwrite(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Upsert the staged bars and return the 1-minute table."""
    return _merged(Tables(spark, data_dir), MergePolicy.OVERWRITE, store_location)


def merge_batches_by_policy(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Merge each staged batch using its import run's policy and return the outcome for each of its keys."""
    tables = Tables(spark, data_dir)
    return merge_backlog(
        tables.working_copy(store_location), tables["staged_bars"], rebuild_30m=False
    )


def import_audit(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Finalize the staged batches' import runs with status, row counts and time bounds, and return the audit table."""
    tables = Tables(spark, data_dir)
    store = tables.new_store(store_location)
    store.imports.append_new(tables["imports"], ["import_id"])
    audit_backlog(
        store,
        tables["staged_bars"],
        tables["instruments"],
        tables.bars_near(tables["staged_bars"]),
    )
    return store.imports.exact().select(
        "import_id", "status", *RUN_COUNT_COLUMNS, *RUN_BOUND_COLUMNS
    )


def rebuild_30m_range(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Upsert the staged bars and return the 30-minute table, rebuilt only for each import run's date range."""
    tables = Tables(spark, data_dir)
    store = tables.working_copy(store_location)
    build_half_hours(store)
    merge_batch(store, tables["staged_bars"], MergePolicy.OVERWRITE)
    return store.bars_30m.read()


def session_metrics_refresh(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Upsert the staged bars and return the stored session metrics, refreshed only for the affected days."""
    tables = Tables(spark, data_dir)
    store = tables.working_copy(store_location)
    metrics_view = session_view(store)
    metrics_view.build(store.bars_1m.read())
    merge_batch(
        store,
        tables["staged_bars"],
        MergePolicy.OVERWRITE,
        rebuild_30m=False,
        views=[metrics_view],
    )
    return metrics_view.table.read().drop("is_complete")


def core_stats_report(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Run the full daily job: merge the staged bars and publish each symbol's range, break and gap statistics."""
    tables = Tables(spark, data_dir)
    store = tables.working_copy(store_location)
    build_half_hours(store)
    return publish_core_stats(store, tables["staged_bars"])


def reconcile_bars_30m(
    spark: SparkSession, data_dir: str, *, store_location: str | None = None
) -> DataFrame:
    """Merge without a rebuild, then report and repair the missing, orphaned or stale 30-minute bars."""
    tables = Tables(spark, data_dir)
    store = tables.working_copy(store_location)
    build_half_hours(store)
    merge_batch(store, tables["staged_bars"], MergePolicy.OVERWRITE, rebuild_30m=False)
    return reconcile_half_hours(store).drop("stored_date")


def _merged(
    tables: Tables, policy: MergePolicy, store_location: str | None
) -> DataFrame:
    store = tables.working_copy(store_location)
    merge_batch(store, tables["staged_bars"], policy, rebuild_30m=False)
    return store.bars_1m.read()
