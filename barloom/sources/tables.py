"""Read a data directory containing either a store or plain tables named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit

from barloom import schemas
from barloom.functions.trading_time import (
    int_to_date,
    date_to_int,
    estimate_trading_date,
)
from barloom.operators.joins import prune_to_batch_days
from barloom.operators.windows import MarketData
from barloom.schemas import BAR_COLUMNS, DATE_COL, TIMESTAMP_COL, INSTRUMENT_COL
from barloom.sources.files import HadoopPath, spread
from barloom.sources.parquet import ODD_DAY, is_one_of
from barloom.sources.reach import ScanRange
from barloom.sources.scratch import ScratchDirectory, keep
from barloom.sources.store import Store, estimate_shard_count
from barloom.specs import FULL_SCOPE, Scope

SCHEMAS = {
    "instruments": schemas.INSTRUMENTS,
    "imports": schemas.IMPORTS,
    "bars_1m": schemas.BARS_1M,
    "bars_30m": schemas.BARS_30M,
    "staged_bars": schemas.STAGED_BARS,
    "import_files": schemas.IMPORT_FILES,
    "import_lines": schemas.IMPORT_LINES,
    "analysis_requests": schemas.ANALYSIS_REQUESTS,
    "gap_requests": schemas.GAP_REQUESTS,
    "chart_requests": schemas.CHART_REQUESTS,
    "window_specs": schemas.WINDOW_SPECS,
    "market_calendar": schemas.MARKET_CALENDAR,
}

_NO_EARLIER, _NO_LATER = -(2**31), 2**31 - 1
# The previous trading day is almost always within this many calendar days.
_LOOK_BACK_DAYS = 7


class Tables:
    """Read-only access to the tables in a directory. A store directory may also contain plain tables."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        if self._store and name == "imports":
            return self._store.imports.exact().select(schemas.IMPORTS.fieldNames())
        if self._store and name in self._store.core_tables:
            return self._store.core_tables[name].read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def spread(self, name: str, *key_cols: str) -> DataFrame:
        """Read a table partitioned across all cores, even if it is small, for expensive per-row processing."""
        return spread(self[name], self._path(name), *key_cols)

    def market(self, scope: Scope = FULL_SCOPE) -> MarketData:
        """Return the bars within ``scope`` at every available resolution."""
        start = _NO_EARLIER if scope.start_date is None else scope.start_date
        market = self._market_of(
            scope, [(start, _NO_LATER if scope.end_date is None else scope.end_date)]
        )
        return (
            market if scope.start_date is None else market.where(col(DATE_COL) >= start)
        )

    def market_with_eve(self, scope: Scope = FULL_SCOPE) -> MarketData:
        """Return ``market`` plus each instrument's last trading day before ``scope``, for day-over-day analyses."""
        start = scope.start_date
        if start is None:
            return self.market(scope)
        start_ranges_df = (
            self.market(scope)
            .days()
            .withColumns({"td_min": lit(start), "td_max": lit(start)})
        )
        prior_days_df = (
            self.with_history(start_ranges_df)
            .where(col(DATE_COL) < start)
            .groupBy(INSTRUMENT_COL)
            .agg(F.max(DATE_COL).alias(DATE_COL))
        )
        prior_dates = [
            row[0] for row in prior_days_df.select(DATE_COL).distinct().collect()
        ]
        spans = [
            (start, _NO_LATER if scope.end_date is None else scope.end_date),
            *zip(prior_dates, prior_dates),
        ]
        market = self._market_of(scope, spans).where(
            (col(DATE_COL) >= start) | is_one_of(DATE_COL, prior_dates)
        )
        return replace(market, first_date=start)

    def market_for(self, ranges_df: DataFrame) -> MarketData:
        """Return a superset of the bars in ``ranges_df`` (``instrument_id``, ``td_min``, ``td_max``).

        Only partitions that may overlap the ranges are scanned.
        """
        scan_range = ScanRange.of(ranges_df, self._store and self._store.bars_30m)
        return self._scanned(scan_range.spans).where(scan_range.bounds)

    def market_between(self, ranges_df: DataFrame) -> MarketData:
        """Return at least the full days with a bar in ``ranges_df`` (``instrument_id``, ``from_utc``, ``to_utc``).

        Days can be pruned only for a store, since plain tables do not track bars dated far from their timestamp.
        """
        if not self._store:
            return self.market()
        ranges_df = ranges_df.where("from_utc <= to_utc")
        estimated_ranges_df = ranges_df.select(
            INSTRUMENT_COL,
            estimate_trading_date("from_utc", -1),
            estimate_trading_date("to_utc", 1),
        )
        bounds_df = ranges_df.groupBy(INSTRUMENT_COL).agg(
            F.min("from_utc").alias("first"), F.max("to_utc").alias("last")
        )
        misdated_df = self._store.bars_1m.scan([ODD_DAY]).join(
            bounds_df, INSTRUMENT_COL
        )
        misdated_ranges_df = misdated_df.where(
            f"{TIMESTAMP_COL} BETWEEN first AND last"
        ).select(INSTRUMENT_COL, DATE_COL, DATE_COL)
        return self.market_for(
            estimated_ranges_df.union(misdated_ranges_df).toDF(
                INSTRUMENT_COL, "td_min", "td_max"
            )
        )

    def with_history(
        self,
        ranges_df: DataFrame,
        aggregate_daily: Callable[[MarketData], DataFrame] = MarketData.days,
        materialize: Callable[[DataFrame], DataFrame] = keep,
    ) -> DataFrame:
        """Return all daily rows for each instrument, from before its first range through the end of its last.

        The initial scan includes a one-week lookback. Older history is read only for instruments with no rows that week.
        """
        lookback_start = date_to_int(date_sub(int_to_date("opening"), _LOOK_BACK_DAYS))
        spans_df = materialize(
            ranges_df.groupBy(INSTRUMENT_COL)
            .agg(F.min("td_min").alias("opening"), F.max("td_max").alias("td_max"))
            .withColumn("td_min", coalesce(lookback_start, "opening"))
        )

        def read_daily_rows(bounds_df: DataFrame) -> DataFrame:
            daily_df = aggregate_daily(self.market_for(bounds_df)).join(
                bounds_df, INSTRUMENT_COL
            )
            return daily_df.where(f"{DATE_COL} BETWEEN td_min AND td_max").drop(
                "td_min", "td_max"
            )

        recent_df = materialize(read_daily_rows(spans_df))
        unmatched_df = spans_df.join(
            recent_df.where(f"{DATE_COL} < opening"), INSTRUMENT_COL, "left_anti"
        )
        older_spans_df = unmatched_df.withColumns(
            {"td_min": lit(_NO_EARLIER), "td_max": col("td_min").cast("bigint") - 1}
        )
        return recent_df.union(read_daily_rows(older_spans_df)).drop("opening")

    def bars_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored 1-minute bars that may share a key with ``batch_df``."""
        existing_df = (
            self._store.bars_1m.scan_near(batch_df).select(BAR_COLUMNS)
            if self._store
            else self["bars_1m"]
        )
        return prune_to_batch_days(existing_df, batch_df)

    def new_store(
        self, location: str | None = None, sizing_table: str = "bars_1m"
    ) -> Store:
        """Open a store at ``location`` or in scratch space, with a shard count based on the size of ``sizing_table``."""
        size_bytes = HadoopPath(self.spark, self._path(sizing_table)).size_in_bytes()
        return Store(
            self.spark,
            location or ScratchDirectory(self.spark).folder,
            estimate_shard_count(size_bytes),
        )

    def working_copy(self, location: str | None = None) -> Store:
        """Copy this directory's instruments, imports and 1-minute bars into a store that jobs can modify."""
        return self.new_store(location).load(
            self["instruments"], self["imports"], self["bars_1m"]
        )

    @cached_property
    def _store(self) -> Store | None:
        return (
            Store(self.spark, self.folder)
            if Store.is_at(self.spark, self.folder)
            else None
        )

    def _path(self, name: str) -> str:
        if self._store and name in self._store.core_tables:
            return self._store.path(name)
        return f"{self.folder}/{name}.parquet"

    def _market_of(
        self, scope: Scope, date_ranges: list[tuple[int, int]]
    ) -> MarketData:
        """Return bars for the scope's symbols up to its end date, covering at least ``date_ranges``.

        Collects one row per symbol to the driver.
        """
        shards, shard_by_instrument = (
            range(self._store.shards if self._store else 1),
            None,
        )
        if scope.symbols is not None:
            shard = self._store.bars_1m.shard_of() if self._store else lit(0)
            instruments_df = self["instruments"].where(
                col("symbol").isin(list(scope.symbols))
            )
            shard_by_instrument = dict(
                instruments_df.select(INSTRUMENT_COL, shard).collect()
            )
            shards = set(shard_by_instrument.values())
        market = self._scanned(
            [(shard, start, end) for shard in shards for start, end in date_ranges]
        )
        if shard_by_instrument is not None:
            market = market.where(is_one_of(INSTRUMENT_COL, shard_by_instrument))
        return (
            market
            if scope.end_date is None
            else market.where(col(DATE_COL) <= scope.end_date)
        )

    def _scanned(self, spans: list[tuple[int, int, int]]) -> MarketData:
        """Scan the bars for ``spans``, including 30-minute bars if they are up to date.

        A plain directory has no partitions to prune and no freshness marker, so it returns all 1-minute bars only.
        """
        if not self._store:
            return MarketData(self["bars_1m"])
        bars_30m = (
            self._store.bars_30m.scan_spans(spans)
            if self._store.half_hours_are_current()
            else None
        )
        return MarketData(self._store.bars_1m.scan_spans(spans), bars_30m)
