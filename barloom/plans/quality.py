"""Data quality and completeness reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.analyses.sketches import estimate_distinct_counts
from barloom.operators import audit, completeness, quality
from barloom.operators.merge import LINEAGE_COL, bar_violations
from barloom.operators.resample import buckets
from barloom.operators.sequences import timestamp_delta_histogram
from barloom.schemas import BAR_KEY, DATE_COL, TIMESTAMP_COL, INSTRUMENT_COL
from barloom.sources.scratch import keep
from barloom.sources.tables import Tables
from barloom.sources.tuning import SPLIT_BYTES, limit_task_size
from barloom.specs import FULL_SCOPE, Scope

_BAR_TABLES = ("staged_bars", "bars_1m")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and value constraint violations in staged, stored and 30-minute bars and the import audit."""
    tables = Tables(spark, data_dir)
    bar_rules = bar_violations()
    return quality.union_reports(
        [
            *(
                quality.count_violations(name, tables[name], bar_rules)
                for name in _BAR_TABLES
            ),
            quality.count_violations(
                "imports", tables["imports"], quality.import_violations()
            ),
            quality.count_violations(
                "bars_30m", buckets(tables["bars_1m"]), quality.bucket_violations()
            ),
        ]
    )


def check_bars_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the 30-minute table, deriving it from 1-minute bars if ``data_dir`` has none."""
    market = Tables(spark, data_dir).market()
    return quality.count_violations(
        "bars_30m", market.half_hours(), quality.stored_bucket_violations()
    )


def check_ohlc_envelope(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find stored bars whose open or close is outside their high-low range. The store does not reject these."""
    return quality.find_ohlc_violations(Tables(spark, data_dir).market(scope).bars_1m)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows that reference a nonexistent instrument or import run."""
    tables = Tables(spark, data_dir)
    instrument_ids = tables["instruments"].select(INSTRUMENT_COL)
    import_ids = tables["imports"].select("import_id")
    return quality.union_reports(
        [
            *(
                quality.count_orphans(
                    name, tables[name], INSTRUMENT_COL, instrument_ids
                )
                for name in ("imports", *_BAR_TABLES)
            ),
            *(
                quality.count_orphans(name, tables[name], LINEAGE_COL, import_ids)
                for name in _BAR_TABLES
            ),
        ]
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate IDs, symbols and bar keys, including duplicates among the staged bars."""
    tables = Tables(spark, data_dir)
    key_specs = [
        ("instruments", INSTRUMENT_COL, [INSTRUMENT_COL]),
        ("instruments", "symbol", ["symbol"]),
        ("imports", "import_id", ["import_id"]),
        *((name, "bar_key", BAR_KEY) for name in _BAR_TABLES),
    ]
    counts = quality.union_reports(
        quality.count_duplicate_keys(name, tables[name], key_name, key_cols)
        for name, key_name, key_cols in key_specs
    )
    # Limit task size: each task holds all of its distinct keys in memory, both before and after the shuffle.
    with limit_task_size(
        spark, *(tables[name] for name in _BAR_TABLES), split_bytes=SPLIT_BYTES // 2
    ):
        return keep(counts)


def check_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged and stored bars whose trading date or minute of day is inconsistent with their timestamp."""
    tables = Tables(spark, data_dir)
    return quality.union_reports(
        quality.find_calendar_mismatches(name, tables[name]) for name in _BAR_TABLES
    )


def latest_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest import run, its last successful run and the number of runs since."""
    return audit.latest_runs(Tables(spark, data_dir)["imports"])


def lineage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each import run's written row count with the stored bars that still reference it."""
    tables = Tables(spark, data_dir)
    return audit.reconciled_lineage(tables["imports"], tables["bars_1m"])


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's date range, bar count, share of complete 30-minute buckets and latest import."""
    tables = Tables(spark, data_dir)
    return completeness.summarize_instrument_coverage(
        tables["instruments"], tables["imports"], tables.market().half_hours()
    )


def bucket_completeness(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report which 30-minute buckets of the day are complete, partial or missing over each instrument's history."""
    return completeness.half_hour_completeness(
        Tables(spark, data_dir).market(scope).half_hours()
    )


def bar_deltas(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Build a histogram of timestamp deltas between each instrument's consecutive bars, flagging the median."""
    bars = Tables(spark, data_dir).market(scope).bars_1m
    return timestamp_delta_histogram(bars, INSTRUMENT_COL, TIMESTAMP_COL).dropna(
        subset=["delta_seconds"]
    )


def missing_bar_runs(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find runs of consecutive missing minutes within sessions, for backfilling."""
    return completeness.find_missing_minute_runs(
        Tables(spark, data_dir).market(scope).bars_1m
    )


def missing_trading_days(
    spark: SparkSession, data_dir: str, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find expected trading weekdays on which an instrument has no bars, and count the instruments that did trade."""
    tables = Tables(spark, data_dir)
    return completeness.find_missing_trading_days(
        tables.market(scope).bars_1m, tables["market_calendar"]
    )


def calendar_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = FULL_SCOPE,
    tolerance: float = 0.1,
) -> DataFrame:
    """Compute session completeness, adjusted so that holidays and early closes do not count as missing data."""
    tables = Tables(spark, data_dir)
    return completeness.session_coverage_by_calendar(
        tables.market(scope).bars_1m, tables["market_calendar"], tolerance
    )


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instrument and bar counts across stored and staged bars combined, per month and overall."""
    tables = Tables(spark, data_dir)
    return estimate_distinct_counts(
        quality.union_reports(
            tables[name].select(*BAR_KEY, DATE_COL) for name in _BAR_TABLES
        )
    )
