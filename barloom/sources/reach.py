"""Derive partition pruning spans and pushdown filters from a table of date ranges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barloom.schemas import DATE_COL, INSTRUMENT_COL
from barloom.sources.parquet import DatePartitionedTable


@dataclass(frozen=True)
class ScanRange:
    """Holds ``spans`` for ``DatePartitionedTable.scan_spans`` and pushdown ``bounds`` on instrument and date."""

    spans: list[tuple[int, int, int]]
    bounds: Column

    @classmethod
    def of(cls, ranges_df: DataFrame, table: DatePartitionedTable | None) -> ScanRange:
        """Build a scan range from rows of ``instrument_id`` and inclusive trading dates ``td_min`` and ``td_max``.

        Collects at most one row per partition of ``table``, or at most one row in total if ``table`` is None.
        """
        shard, day = (
            (table.shard_of(), table.day_of("td_min")) if table else (lit(0), lit(0))
        )
        partition_bounds = (
            ranges_df.where(f"{INSTRUMENT_COL} IS NOT NULL AND td_min <= td_max")
            .groupBy(shard.alias("shard"), day.alias("day"))
            .agg(
                F.min("td_min"),
                F.max("td_max"),
                F.min(INSTRUMENT_COL),
                F.max(INSTRUMENT_COL),
            )
            .collect()
        )
        if not partition_bounds:
            return cls([], lit(False))
        shards, _, min_dates, max_dates, min_ids, max_ids = zip(*partition_bounds)
        bounds = col(DATE_COL).between(min(min_dates), max(max_dates)) & col(
            INSTRUMENT_COL
        ).between(min(min_ids), max(max_ids))
        return cls(list(zip(shards, min_dates, max_dates)), bounds)

    def scan(self, table: DatePartitionedTable) -> DataFrame:
        """Return a superset of the rows in ``table`` that fall within the ranges."""
        return table.scan_spans(self.spans).where(self.bounds)
