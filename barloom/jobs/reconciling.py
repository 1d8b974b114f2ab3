"""Validate the stored 30-minute bars against the 1-minute bars and repair days with mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, struct

from barloom.functions.columns import first_true_name
from barloom.jobs.derived import rebuild_half_hours
from barloom.operators.resample import half_hour_bars
from barloom.schemas import BARS_30M, DATE_COL, INSTRUMENT_COL
from barloom.sources.store import Store
from barloom.sources.tuning import limit_task_size

_BUCKET_KEY = [INSTRUMENT_COL, "bucket_start_utc"]
_COMPARED_COLUMNS = [
    name
    for name in BARS_30M.fieldNames()
    if name not in (*_BUCKET_KEY, "derived_from_import_id")
]
_REPORTED_COLUMNS = ("close", "volume", "bar_count_1m")
# Metadata-only mismatch: it needs a repair but is not returned as a finding.
_UNSEEN = "unseen"


def diff_half_hours(stored_30m: DataFrame, bars_1m: DataFrame) -> DataFrame:
    """Return one row per bucket key where ``stored_30m`` differs from the resampled ``bars_1m``, ignoring lineage.

    ``finding`` is missing (expected only), orphan (stored only), stale or unseen (metadata-only mismatch). The trading
    date comes from the expected bar if there is one, so it can differ from ``stored_date``.
    """

    def select_for_comparison(buckets: DataFrame, name: str) -> DataFrame:
        last_bar = col("last_bar_utc").alias(f"{name}_end")
        return buckets.select(
            *_BUCKET_KEY, struct(*_COMPARED_COLUMNS).alias(name), last_bar
        )

    finding_conditions = {
        "missing": isnull("stored"),
        "orphan": isnull("expected"),
        "stale": col("stored") != col("expected"),
        _UNSEEN: ~col("stored_end").eqNullSafe(col("expected_end")),
    }
    return (
        select_for_comparison(stored_30m, "stored")
        .join(
            select_for_comparison(half_hour_bars(bars_1m), "expected"),
            _BUCKET_KEY,
            "full",
        )
        .select(
            *_BUCKET_KEY,
            coalesce(f"expected.{DATE_COL}", f"stored.{DATE_COL}").alias(DATE_COL),
            first_true_name(finding_conditions).alias("finding"),
            *(
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in _REPORTED_COLUMNS
                for side in ("stored", "expected")
            ),
            col(f"stored.{DATE_COL}").alias("stored_date"),
        )
        .dropna(subset="finding")
    )


def reconcile_half_hours(store: Store, repair: bool = True) -> DataFrame:
    """Publish the mismatches to the store's ``bars_30m_findings`` report and return the findings.

    If ``repair`` is set, rebuild only the affected instruments and dates, then mark the table as current.
    """
    with limit_task_size(store.spark):
        stored_30m = store.bars_30m.scan()
        bars_1m = store.bars_1m.read()
    # The join fully sorts both sides, which spills unless the task count scales with the size of the store.
    with limit_task_size(store.spark, stored_30m, bars_1m):
        findings = store.report("bars_30m_findings").publish(
            diff_half_hours(stored_30m, bars_1m)
        )
    if repair:
        affected_days = findings.select(
            INSTRUMENT_COL, explode(array(DATE_COL, "stored_date")).alias("td_min")
        ).distinct()
        rebuild_half_hours(
            store,
            affected_days.selectExpr(
                "*", "td_min AS td_max", "bigint(NULL) AS import_id"
            ),
        )
        store.mark_half_hours(current=True)
    return findings.where(col("finding") != _UNSEEN)
