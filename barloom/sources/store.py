"""The store: a directory of Parquet tables written by import, merge and streaming jobs.

Parquet has no multi-table transactions, so a store supports one writer at a time. Every job orders its writes so
that rerunning it after an interruption produces the same final state.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.schemas import BAR_KEY, BIGINT, DAY_KEY, INSTRUMENT_COL, schema
from barloom.sources.actions import run_concurrently
from barloom.sources.files import HadoopPath
from barloom.sources.parquet import (
    DAY,
    MAX_SHARDS,
    AuditLog,
    BarTable,
    DatePartitionedTable,
    AppendOnlyTable,
    SnapshotTable,
    Table,
)

DEFAULT_SHARDS = 4

_LAYOUT_FILE = "_layout.json"
_BARS_30M_STATE_FILE = "_bars_30m_state"
_CURRENT, _BEHIND = "current", "behind"
_BYTES_PER_SHARD = 2**40


def estimate_shard_count(table_bytes: int) -> int:
    """Return a shard count that gives partitions of about 200 MB, assuming the table holds twenty years of bars."""
    return min(max(math.ceil(table_bytes / _BYTES_PER_SHARD), 1), MAX_SHARDS)


class Store:
    """Open or create the store at ``location``. ``shards`` is ignored if the store already exists."""

    def __init__(
        self, spark: SparkSession, location: str, shards: int = DEFAULT_SHARDS
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._half_hours_state = HadoopPath(spark, self.path(_BARS_30M_STATE_FILE))
        self.shards = self._settle_layout(shards)

        self.instruments = Table(spark, self.path("instruments"), schemas.INSTRUMENTS)
        self.imports = AuditLog(spark, self.path("imports"))
        self.bars_1m = BarTable(spark, self.path("bars_1m"), self.shards)
        # Buckets can overlap in time, so the last bar's timestamp is needed to tell which one closes a window.
        self.bars_30m = DatePartitionedTable(
            spark,
            self.path("bars_30m"),
            schemas.BARS_30M,
            self.shards,
            order=[INSTRUMENT_COL, "bucket_start_utc"],
            bookkeeping=schema(last_bar_utc=BIGINT),
        )

        self.file_outcomes = Table(
            spark, self.path("file_outcomes"), schemas.FILE_OUTCOMES
        )
        self.batch_outcomes = Table(
            spark, self.path("batch_outcomes"), schemas.BATCH_OUTCOMES
        )
        self.rejected_lines = AppendOnlyTable(
            spark,
            self.path("rejected_lines"),
            schemas.REJECTED_LINES,
            ["file_id", "line_no"],
        )
        self.rejected_bars = AppendOnlyTable(
            spark,
            self.path("rejected_bars"),
            schemas.REJECTED_BARS,
            schemas.REJECTED_BARS.names,
        )

    @staticmethod
    def is_at(spark: SparkSession, location: str) -> bool:
        return HadoopPath(spark, f"{location}/{_LAYOUT_FILE}").exists()

    @property
    def core_tables(self) -> dict[str, Table]:
        return {
            "instruments": self.instruments,
            "imports": self.imports,
            "bars_1m": self.bars_1m,
            "bars_30m": self.bars_30m,
        }

    def path(self, table_name: str) -> str:
        return f"{self.location}/{table_name}"

    def dated_table(
        self, name: str, columns: StructType, sort_cols: Sequence[str] = DAY_KEY
    ) -> DatePartitionedTable:
        """Return a table in this store with the same partitioning as the bar tables."""
        return DatePartitionedTable(
            self.spark, self.path(name), columns, self.shards, sort_cols
        )

    def report(self, name: str) -> SnapshotTable:
        """Return a snapshot table in this store, which each run fully replaces."""
        return SnapshotTable(self.spark, self.path(name))

    def create_tables(self) -> Store:
        """Create any of the four core tables that are missing, leaving existing ones unchanged."""
        for table in self.core_tables.values():
            table.create()
        return self

    def load(
        self, instruments: DataFrame, imports: DataFrame, bars_1m: DataFrame
    ) -> Store:
        """Load existing tables into the store as is. Keys already stored are skipped, so the load is idempotent."""
        self.mark_half_hours(current=False)
        run_concurrently(
            self.spark,
            lambda: self.bars_1m.load(bars_1m, BAR_KEY),
            lambda: self.instruments.append_new(instruments, [INSTRUMENT_COL]),
            lambda: self.imports.append_new(imports, ["import_id"]),
        )
        return self

    def half_hours_are_current(self) -> bool:
        """Return whether ``bars_30m`` is up to date with ``bars_1m``. Analyses do not read it while it is stale."""
        return self._half_hours_state.read_text() == _CURRENT

    def mark_half_hours(self, *, current: bool) -> None:
        self._half_hours_state.write_text(_CURRENT if current else _BEHIND)

    @contextmanager
    def half_hours_catching_up(
        self, job_name: str, rebuilds: bool = True
    ) -> Iterator[None]:
        """Mark ``bars_30m`` as stale until the job has written its bars and rebuilt it, even across restarts.

        It remains stale if ``rebuilds`` is False, or if another job was interrupted and never completed.
        """
        pending_state = f"waiting for {job_name}"
        current_on_success = rebuilds and self._half_hours_state.read_text() in (
            _CURRENT,
            pending_state,
        )
        self._half_hours_state.write_text(
            pending_state if current_on_success else _BEHIND
        )
        yield
        self.mark_half_hours(current=current_on_success)

    def _settle_layout(self, shards: int) -> int:
        layout_file = HadoopPath(self.spark, self.path(_LAYOUT_FILE))
        if layout_file.exists():
            layout = json.loads(layout_file.read_text())
            if layout.get("partitions") != DAY:
                raise ValueError(
                    f"{self.location} is not partitioned by day; load its tables into a new store"
                )
            return layout["shards"]
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(f"a store has 1 to {MAX_SHARDS} shards, not {shards}")
        # Jobs overwrite a store's tables, so reject locations with unrelated directories that could be overwritten.
        root_dir = HadoopPath(self.spark, self.location)
        if root_dir.exists() and any(
            "." not in name and name != _BARS_30M_STATE_FILE
            for name in root_dir.child_names()
        ):
            raise ValueError(
                f"{self.location} is no store, and holds entries that could be taken for its tables"
            )
        self.mark_half_hours(current=True)
        layout_file.write_text(json.dumps({"partitions": DAY, "shards": shards}))
        return shards
