"""Parquet tables with a declared schema: plain, append-only, snapshot, and partitioned by trading day."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date as Date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from barloom.functions.trading_time import DAY_SECONDS
from barloom.schemas import (
    BAR_KEY,
    BARS_1M,
    BIGINT,
    DATE_COL,
    IMPORTS,
    TIMESTAMP_COL,
    INSTRUMENT_COL,
    INT,
    RUN_COUNT_COLUMNS,
    schema,
)
from barloom.sources.encoding import encoded
from barloom.sources.files import HadoopPath
from barloom.sources.key_sets import BarKeyBitmap, KeySet
from barloom.sources.parcels import rebalance_as_arrow_blobs
from barloom.sources.scratch import ScratchDirectory, keep
from barloom.sources.tuning import (
    SPLIT_BYTES,
    limit_task_size,
    known_bytes,
    disable_arrow_batch_byte_limit,
)

DAY, SHARD = "trading_day", "shard"
MAX_SHARDS = 256
FIRST_DAY = 19000101
LAST_DAY = 21991231
ODD_DAY = 0

_SMALL_FILE_BYTES = 8 * 2**20
_TINY_FILE = 64 * 2**10
_BULK_BYTES = 64 * 2**20
_EMPTY_SCHEMA = schema()
_PARTITION_ID_EXPR = f"bigint({DAY}) * {MAX_SHARDS} + {SHARD}"
# Days since the Unix epoch, clamped to bounds well outside the partitioned date range.
_UTC_DAY_EXPR = (
    f"least(greatest(floor({TIMESTAMP_COL} / {DAY_SECONDS}D), -30000), 90000)"
)


def is_one_of(expression: str, values: Collection[int]) -> Column:
    """Build ``expression IN (values)`` as a single SQL string, since the list may be long."""
    return (
        expr(f"({expression}) IN ({', '.join(map(str, sorted(values)))})")
        if values
        else lit(False)
    )


class Table:
    """A table backed by a Parquet directory. A missing directory reads as an empty table.

    ``bookkeeping`` defines metadata columns that are stored with the declared ones. ``scan`` includes them and
    ``read`` does not.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        bookkeeping: StructType = _EMPTY_SCHEMA,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self._location = HadoopPath(spark, path)
        self._optional = set(bookkeeping.fieldNames())
        self._stored = StructType([*columns, *bookkeeping])

    def exists(self) -> bool:
        return self._location.exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._no_rows(self._stored).write.parquet(self.path)

    def scan(self) -> DataFrame:
        if not self.exists():
            return self._no_rows(self._stored)
        return self.spark.read.schema(self._stored).parquet(self.path)

    def read(self) -> DataFrame:
        return self.scan().selectExpr(self.columns.fieldNames())

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only rows whose key is not already stored, making the write idempotent."""
        self.append(
            df.join(self.scan().select(*key), list(key), "left_anti")
            if self.exists()
            else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._conformed(df).write

    def _conformed(self, df: DataFrame) -> DataFrame:
        missing_cols = self._optional - set(df.columns)
        return df.selectExpr(*_cast_expressions(self._stored, missing_cols))

    def _no_rows(self, columns: StructType) -> DataFrame:
        return (
            self.spark.range(1)
            .selectExpr(*_cast_expressions(columns, columns.fieldNames()))
            .limit(0)
        )


def _cast_expressions(columns: StructType, null_cols: Collection[str]) -> list[str]:
    return [
        f"CAST({'NULL' if field.name in null_cols else field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in columns
    ]


class AppendOnlyTable(Table):
    """An append-only table. Reads return the row with the highest ``revision`` for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        key: Sequence[str],
        bookkeeping: StructType = _EMPTY_SCHEMA,
    ) -> None:
        super().__init__(
            spark, path, columns, StructType([*bookkeeping, *schema(revision=INT)])
        )
        self._key = key

    def originals(self) -> DataFrame:
        """Return rows as first written (null ``revision``). Avoids a shuffle when only immutable columns are needed."""
        return self.scan().where("revision IS NULL")

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, including metadata columns, optionally limited to the keys in ``among``."""
        df = (
            self.scan()
            if among is None
            else self.scan().join(among, list(self._key), "left_semi")
        )
        revision_window = Window.partitionBy(*self._key).orderBy(
            desc_nulls_last("revision")
        )
        return (
            df.withColumn("age", row_number().over(revision_window))
            .where("age = 1")
            .drop("age")
        )

    def read(self) -> DataFrame:
        return self.current().selectExpr(self.columns.fieldNames())


class AuditLog(AppendOnlyTable):
    """Audit log of import runs. Declared counts are capped at the 32-bit maximum; ``exact`` returns them uncapped."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        metadata_schema = schema(
            file_id=BIGINT, **{f"exact_{name}": BIGINT for name in RUN_COUNT_COLUMNS}
        )
        super().__init__(spark, path, IMPORTS, ["import_id"], metadata_schema)

    def exact(self, among: DataFrame | None = None) -> DataFrame:
        """Return the same rows as ``current``, with exact 64-bit counts."""
        counts = {name: col(f"exact_{name}") for name in RUN_COUNT_COLUMNS}
        return (
            self.current(among)
            .withColumns(counts)
            .drop(*(f"exact_{name}" for name in RUN_COUNT_COLUMNS))
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        exact = {f"exact_{name}": col(name) for name in RUN_COUNT_COLUMNS}
        capped = {
            name: when(col(name) >= 2**31, 2**31 - 1).otherwise(col(name))
            for name in RUN_COUNT_COLUMNS
        }
        return super()._conformed(df.withColumns(exact | capped))


class SnapshotTable:
    """A table fully replaced by each run. Each snapshot gets a new directory, so readers never see a partial write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the latest snapshot and return a DataFrame that reads it back."""
        snapshot_path = f"{self.path}/edition={max(self._editions(), default=0) + 1}"
        df.write.parquet(snapshot_path)
        return self.spark.read.schema(df.schema).parquet(snapshot_path)

    def read(self) -> DataFrame:
        """Read the latest successfully committed snapshot."""
        for version in sorted(self._editions(), reverse=True):
            if HadoopPath(
                self.spark, f"{self.path}/edition={version}/_SUCCESS"
            ).exists():
                return self.spark.read.parquet(f"{self.path}/edition={version}")
        raise FileNotFoundError(f"{self.path} has not been published yet")

    def _editions(self) -> list[int]:
        return _list_partition_values(HadoopPath(self.spark, self.path), "edition")


class DatePartitionedTable(Table):
    """A table partitioned by trading day and a hash shard of the instrument ID.

    Partitioning by instrument would create millions of tiny directories for one-day series, while partitioning by day
    alone would make a single-symbol backfill rewrite everything. Invalid dates and dates outside 1900-2199 fall back
    to ``ODD_DAY``. This bounds the partition count, so jobs can safely collect the IDs of the partitions they touch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        shards: int,
        order: Sequence[str],
        bookkeeping: StructType = _EMPTY_SCHEMA,
    ) -> None:
        super().__init__(spark, path, columns, bookkeeping)
        self._shards, self._order = shards, order
        self._scanned = StructType([*self._stored, *schema(trading_day=INT, shard=INT)])

    def day_of(self, date_col: str = DATE_COL) -> Column:
        """Return the day partition value for ``date_col``, or ``ODD_DAY`` if it is invalid or out of range."""
        is_valid = (
            f"{date_col} BETWEEN {FIRST_DAY} AND {LAST_DAY} AND {date_col} div 100 % 100 BETWEEN 1 AND 12"
            f" AND {date_col} % 100 BETWEEN 1 AND 31"
        )
        return expr(f"int(if({is_valid}, {date_col}, {ODD_DAY}))")

    def shard_of(self) -> Column:
        return expr(f"int(pmod(xxhash64(bigint({INSTRUMENT_COL})), {self._shards}))")

    def partition_of(self, date_col: str = DATE_COL) -> Column:
        """Return the partition ID for a row's instrument and the date in ``date_col``."""
        return self._numbered(self.day_of(date_col))

    def create(self) -> None:
        if not self.exists():
            self._no_rows(self._stored).write.parquet(
                self._folder(ODD_DAY * MAX_SHARDS)
            )

    def scan(self, days: Collection[int] | None = None) -> DataFrame:
        """Scan all stored columns. If ``days`` is given, files are listed only for those days."""
        if days is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [f"{self.path}/{DAY}={day}" for day in self._days() if day in days]
        if not paths:
            return self._no_rows(self._scanned)
        return (
            self.spark.read.schema(self._scanned)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def scan_partitions(self, partitions: Collection[int]) -> DataFrame:
        shards_per_day = Counter(partition // MAX_SHARDS for partition in partitions)
        full_days = {
            day
            for day, shard_count in shards_per_day.items()
            if shard_count == self._shards
        }
        remaining = [
            partition
            for partition in partitions
            if partition // MAX_SHARDS not in full_days
        ]
        df = self.scan(shards_per_day)
        return (
            df.where(
                is_one_of(DAY, full_days) | is_one_of(_PARTITION_ID_EXPR, remaining)
            )
            if remaining
            else df
        )

    def scan_spans(self, spans: Iterable[tuple[int, int, int]]) -> DataFrame:
        """Scan only the partitions that may overlap the inclusive ``(shard, start_date, end_date)`` spans."""
        days = self._days()
        partitions = set()
        end_by_shard = {}
        for shard, start_date, end_date in sorted(spans):
            start, end = max(
                bisect_left(days, start_date), end_by_shard.get(shard, 0)
            ), bisect_right(days, end_date)
            partitions.update(
                day * MAX_SHARDS + shard for day in (ODD_DAY, *days[start:end])
            )
            end_by_shard[shard] = max(end_by_shard.get(shard, 0), end)
        return self.scan_partitions(partitions)

    def load(self, df: DataFrame, key: Sequence[str]) -> None:
        """Bulk load historical data, skipping existing keys like ``append_new``.

        Every row must be shuffled to its partition, so large initial loads are shuffled as compressed Arrow blobs.
        """
        with limit_task_size(self.spark, df, split_bytes=SPLIT_BYTES // 2):
            if self.exists() or known_bytes(df) < _BULK_BYTES:
                self.append_new(df, key)
            else:
                missing_cols = self._optional - set(df.columns)
                rebalanced_df = rebalance_as_arrow_blobs(
                    self._conformed(df).drop(*missing_cols), self.partition_of()
                ).selectExpr(
                    *_cast_expressions(self._stored, missing_cols),
                    f"int(`group` div {MAX_SHARDS}) AS {DAY}",
                    f"int(`group` % {MAX_SHARDS}) AS {SHARD}",
                )
                with disable_arrow_batch_byte_limit(self.spark):
                    self._grouped_writer(rebalanced_df).mode("append").parquet(
                        self.path
                    )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``. Existing rows are preserved if the job fails."""
        if self._days() and (
            existing_partitions := _distinct_values(
                self.scan(), expr(_PARTITION_ID_EXPR)
            )
        ):
            with ScratchDirectory(self.spark) as scratch:
                self.replace_partitions(scratch.keep(df), doubtful=existing_partitions)
        else:
            self.append(df)

    def replace_partitions(
        self,
        df: DataFrame,
        doubtful: Collection[int] = (),
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, which may itself be derived from those partitions.

        Dynamic partition overwrite commits only after all tasks succeed, and only for partitions that receive rows.
        ``doubtful`` lists partitions that must be replaced but may receive none; any that do not are truncated.
        ``retained_df`` holds extra rows read directly from this table, already grouped by day, that skip the shuffle.
        """
        existing_days = set(self._days()) if doubtful else ()
        if to_truncate := {
            partition
            for partition in doubtful
            if partition // MAX_SHARDS in existing_days
        }:
            to_truncate -= _distinct_values(df, self.partition_of())
        if to_truncate and retained_df is not None:
            to_truncate -= _distinct_values(
                retained_df.where(is_one_of(_PARTITION_ID_EXPR, to_truncate)),
                expr(_PARTITION_ID_EXPR),
            )
        with limit_task_size(self.spark):
            self._writer(df, retained_df).mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
        for partition in to_truncate:
            self._no_rows(self._stored).write.mode("overwrite").parquet(
                self._folder(partition)
            )

    def replace_rows(
        self,
        partitions: Collection[int],
        stale_keys: KeySet,
        df: DataFrame,
        nonempty_partitions: Collection[int] = (),
    ) -> None:
        """Delete the rows matching ``stale_keys`` from ``partitions`` and insert ``df``.

        ``nonempty_partitions`` are known to receive rows from ``df`` and skip the empty-partition check. If none of
        the target days exist yet, ``df`` is simply appended. Retained rows are rewritten without a shuffle, except
        for those in tiny files, which are shuffled with the new rows to compact them.
        """
        if not partitions:
            return
        if {partition // MAX_SHARDS for partition in partitions}.isdisjoint(
            self._days()
        ):
            self.append(df)
        else:
            existing_df = self.scan_partitions(partitions)
            is_tiny_file = col("_metadata.file_size") < _TINY_FILE
            shuffle_df = self._conformed(
                stale_keys.others(existing_df.where(is_tiny_file))
            ).union(self._conformed(df))
            retained_df = stale_keys.others(existing_df.where(~is_tiny_file))
            self.replace_partitions(
                shuffle_df, set(partitions).difference(nonempty_partitions), retained_df
            )

    def compact(self, max_files: int = 16, among: Collection[int] | None = None) -> int:
        """Compact partitions with more than ``max_files`` files of small average size. Return the number compacted."""
        df = self.scan() if among is None else self.scan_partitions(among)
        if df.isEmpty():
            return 0
        files_df = df.selectExpr(
            f"{_PARTITION_ID_EXPR} AS number",
            "_metadata.file_name",
            "_metadata.file_size",
        ).distinct()
        stats_df = files_df.groupBy("number").agg(
            count("*").alias("files"), avg("file_size").alias("size")
        )
        if to_compact := _distinct_values(
            stats_df.where(f"files > {max_files} AND size < {_SMALL_FILE_BYTES}"),
            col("number"),
        ):
            self.replace_partitions(self.scan_partitions(to_compact))
        return len(to_compact)

    def _writer(
        self, df: DataFrame, retained_df: DataFrame | None = None
    ) -> DataFrameWriter:
        # Unlike repartition, rebalance splits skewed partitions across tasks and coalesces small ones.
        rebalanced_df = self._placed(df).hint("rebalance", DAY, SHARD)
        return self._grouped_writer(
            rebalanced_df
            if retained_df is None
            else rebalanced_df.union(retained_df.select(rebalanced_df.columns))
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return self._conformed(df).withColumns(
            {DAY: self.day_of(), SHARD: self.shard_of()}
        )

    def _grouped_writer(self, rebalanced_df: DataFrame) -> DataFrameWriter:
        sorted_df = rebalanced_df.sortWithinPartitions(DAY, SHARD, *self._order)
        return encoded(sorted_df).partitionBy(DAY, SHARD).option("compression", "zstd")

    def _days(self) -> list[int]:
        return _list_partition_values(self._location, DAY)

    def _numbered(self, day: Column) -> Column:
        return day.cast("bigint") * MAX_SHARDS + self.shard_of()

    def _folder(self, partition: int) -> str:
        day, shard = divmod(partition, MAX_SHARDS)
        return f"{self.path}/{DAY}={day}/{SHARD}={shard}"


class BarTable(DatePartitionedTable):
    """The 1-minute bar table, which supports lookups by trading date and by key.

    A bar's trading date is not guaranteed to match its timestamp, so a key could belong to any day. Bars dated more
    than one day from their UTC date are therefore stored under ``ODD_DAY``. Both lookups then scan only a few days,
    regardless of history length. Bars from the live feed also store their ``stage_id``, so that an older version
    cannot overwrite them.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int) -> None:
        super().__init__(spark, path, BARS_1M, shards, BAR_KEY, schema(stage_id=BIGINT))

    def day_of(self, date_col: str = DATE_COL) -> Column:
        epoch_day = f"unix_date(make_date(int({date_col} div 10000), int({date_col} div 100 % 100), 1)) + {date_col} % 100 - 1"
        partition_day = expr(
            f"if(abs({epoch_day} - {_UTC_DAY_EXPR}) <= 1, {date_col}, {ODD_DAY})"
        )
        return when(super().day_of(date_col) != ODD_DAY, partition_day).otherwise(
            ODD_DAY
        )

    def day_partition_of(self, date_col: str = DATE_COL) -> Column:
        """Return the partition ID of a bar's trading day in derived tables."""
        return self._numbered(super().day_of(date_col))

    def scan_days(self, day_partitions: Collection[int]) -> DataFrame:
        """Scan ``day_partitions`` and their shards' ``ODD_DAY`` partitions, which may hold bars for the same days."""
        fallback_partitions = {
            ODD_DAY * MAX_SHARDS + partition % MAX_SHARDS
            for partition in day_partitions
        }
        return self.scan_partitions(fallback_partitions.union(day_partitions))

    def scan_near(self, keys_df: DataFrame) -> DataFrame:
        """Scan the partitions that may contain the given keys, filtered to the keys' timestamp range."""
        if not self.exists():
            return self.scan()
        group_key = expr(_UTC_DAY_EXPR) * MAX_SHARDS + self.shard_of()
        bounds = (
            keys_df.select(BAR_KEY)
            .dropna()
            .groupBy(group_key)
            .agg(F.min(TIMESTAMP_COL), F.max(TIMESTAMP_COL))
            .collect()
        )
        shards_by_day = defaultdict(set)
        for utc_day, shard in (divmod(row[0], MAX_SHARDS) for row in bounds):
            for offset in (-1, 0, 1):
                shards_by_day[utc_day + offset].add(shard)
        partitions = {
            day * MAX_SHARDS + shard
            for day in self._days()
            if day
            for shard in shards_by_day[_to_epoch_days(day)]
        }
        partitions.update(ODD_DAY * MAX_SHARDS + row[0] % MAX_SHARDS for row in bounds)
        min_ts = min((row[1] for row in bounds), default=0)
        max_ts = max((row[2] for row in bounds), default=0)
        return self.scan_partitions(partitions).where(
            col(TIMESTAMP_COL).between(min_ts, max_ts)
        )

    def scan_keys(
        self, keys_df: DataFrame, materialize: Callable[[DataFrame], DataFrame] = keep
    ) -> DataFrame:
        """Return the stored bars matching ``keys_df``, using ``materialize`` to persist the key bitmaps."""
        return (
            BarKeyBitmap(keys_df, materialize).matching(self.scan_near(keys_df))
            if self.exists()
            else self.scan()
        )


def _to_epoch_days(day: int) -> int:
    """Convert a YYYYMMDD partition value to days since the Unix epoch. The day may be past the end of its month."""
    return (
        (Date(day // 10_000, day // 100 % 100, 1) - Date(1970, 1, 1)).days
        + day % 100
        - 1
    )


def _list_partition_values(directory: HadoopPath, name: str) -> list[int]:
    """Return the integer values of the ``<name>=N`` subdirectories in ascending order."""
    children = directory.child_names() if directory.exists() else []
    return sorted(
        int(child.removeprefix(f"{name}="))
        for child in children
        if child.startswith(f"{name}=")
    )


def _distinct_values(df: DataFrame, value: Column) -> set[int]:
    return {row[0] for row in df.select(value).distinct().collect()}
