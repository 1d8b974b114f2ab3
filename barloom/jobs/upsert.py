"""The single write path into the 1-minute bar table, shared by imports, batch merges and streams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from barloom.functions.columns import any_of
from barloom.functions.numeric import floor_div
from barloom.functions.trading_time import DAY_SECONDS
from barloom.operators.merge import (
    TIME_BLOCK_COL,
    repartition_by_time_block,
    key_columns,
)
from barloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_PAYLOAD_COLUMNS,
    DATE_COL,
    DAY_KEY,
    TIMESTAMP_COL,
    INSTRUMENT_COL,
    PRICE_COLUMNS,
)
from barloom.sources.key_sets import BarKeyBitmap
from barloom.sources.parquet import BarTable, is_one_of
from barloom.sources.scratch import ScratchDirectory
from barloom.sources.tuning import (
    allow_co_partitioned_joins,
    use_small_shuffle_partitions,
)


@dataclass(frozen=True)
class MergeCounts:
    """``inserted`` and ``updated`` count incoming rows, including duplicates. The other fields count distinct keys."""

    inserted: int
    updated: int
    new_keys: int
    replaced_keys: int


class Upsert:
    """A batch matched against the stored bars, ready to be written.

    ``source`` is the deduplicated batch: one row per bar key, with its ``row_count``. ``keys`` must contain at least
    those keys and should be cheap to read. ``update_condition`` determines whether a source row replaces a stored bar,
    and may reference ``stored_stage_id``.

    After initialization, ``rows`` holds the source rows with ``stored_date``, ``was_stored`` and ``replaces`` added.
    ``moved_bars`` counts the bars whose date changes. ``day_partitions`` holds the derived-table partitions of the
    affected days; those in ``receiving_days`` are guaranteed to have bars after the write. ``digest`` is a checksum
    that is stable across reruns of the same batch. A bar that replaces an identical one is counted as replaced but is
    not rewritten.
    """

    def __init__(
        self,
        table: BarTable,
        keys: DataFrame,
        source: DataFrame,
        update_condition: Column,
        scratch_dir: ScratchDirectory,
    ) -> None:
        matched = table.scan_keys(keys, scratch_dir.keep)
        stored_values_expr = (
            f"struct({', '.join(BAR_PAYLOAD_COLUMNS)}) AS stored_values"
        )
        stored = matched.selectExpr(
            *BAR_KEY,
            f"{DATE_COL} AS stored_date",
            "stage_id AS stored_stage_id",
            stored_values_expr,
        )
        joined = (
            source.join(
                (
                    repartition_by_time_block(stored)
                    if TIME_BLOCK_COL in source.columns
                    else stored
                ),
                key_columns(source),
                "left",
            )
            .withColumn("was_stored", isnotnull("stored_date"))
            .withColumn(
                "replaces", col("was_stored") & coalesce(update_condition, lit(False))
            )
            .withColumn("alters", col("replaces") & _differs_from_stored(source))
            .drop("stored_values", TIME_BLOCK_COL)
        )
        with allow_co_partitioned_joins(
            joined.sparkSession
        ), use_small_shuffle_partitions(joined.sparkSession):
            self.rows = scratch_dir.keep(joined)
        self._table = table
        self._changes = self.rows.where("replaces OR NOT was_stored")
        is_upserted = expr("replaces OR NOT was_stored")
        is_update = col("replaces")
        needs_write = expr("alters OR NOT was_stored")
        is_modified = col("alters")
        self._written = self.rows.where(needs_write)
        summary = (
            _count_by_outcome_and_partition(self.rows)
            .agg(
                expr(
                    "coalesce(sum(row_count) FILTER (WHERE NOT was_stored), 0) AS inserted"
                ),
                expr("coalesce(sum(row_count) FILTER (WHERE replaces), 0) AS updated"),
                expr(
                    "coalesce(sum(keys) FILTER (WHERE NOT was_stored), 0) AS new_keys"
                ),
                expr("coalesce(sum(keys) FILTER (WHERE replaces), 0) AS replaced_keys"),
                expr(
                    f"coalesce(sum(keys) FILTER (WHERE replaces AND stored_date != {DATE_COL}), 0) AS moved"
                ),
                bit_xor("digest").alias("digest"),
                collect_set(when(needs_write, table.partition_of())).alias("receiving"),
                collect_set(when(is_upserted, table.day_partition_of())).alias(
                    "receiving_days"
                ),
                collect_set(when(is_modified, table.partition_of("stored_date"))).alias(
                    "losing"
                ),
                collect_set(
                    when(is_update, table.day_partition_of("stored_date"))
                ).alias("losing_days"),
            )
            .first()
        )
        self.counts = MergeCounts(
            summary.inserted, summary.updated, summary.new_keys, summary.replaced_keys
        )
        self.moved_bars: int = summary.moved
        self.digest: int | None = summary.digest
        self.receiving_days = set(summary.receiving_days)
        self.day_partitions = self.receiving_days.union(summary.losing_days)
        self.receiving = set(summary.receiving)
        self._rewritten = set(summary.losing)
        self._replaced = (
            BarKeyBitmap(self.rows.where(is_modified), scratch_dir.keep)
            if self._rewritten
            else None
        )

    def touched_days(self) -> DataFrame:
        """Return instrument-days with an added, updated or removed bar. A correction can move a bar to another date."""
        new_and_old_date = explode(array(DATE_COL, "stored_date")).alias(DATE_COL)
        return (
            self._changes.select(INSTRUMENT_COL, new_and_old_date).dropna().distinct()
        )

    def applied_to(self, stored: DataFrame) -> DataFrame:
        """Apply the upsert to a subset of stored bars: drop those that ``write`` replaces and add all that it writes."""
        unchanged = self._replaced.others(stored) if self._replaced else stored
        return unchanged.select(BAR_COLUMNS).union(self._written.select(BAR_COLUMNS))

    def bars_afterwards(self) -> DataFrame:
        """Return the bars as they will be after ``write``, covering at least all affected days."""
        return self.applied_to(self._table.scan_days(self.day_partitions))

    def write(self) -> None:
        """Rewrite only the partitions that contain a modified bar, and append to the others."""
        with_partition = self._written.withColumn(
            "partition", self._table.partition_of()
        )
        needs_rewrite = is_one_of("partition", self._rewritten)
        if self._replaced:
            self._table.replace_rows(
                self._rewritten,
                self._replaced,
                with_partition.where(needs_rewrite),
                self.receiving,
            )
        if self.receiving - self._rewritten:
            self._table.append(with_partition.where(~needs_rewrite))


def _differs_from_stored(source: DataFrame) -> Column:
    """Flag rows that differ from the stored bar. Zero prices are always flagged, since 0.0 and -0.0 compare equal."""
    stage_id = col("stage_id") if "stage_id" in source.columns else lit(None)
    is_unchanged = struct(*BAR_PAYLOAD_COLUMNS).eqNullSafe(
        col("stored_values")
    ) & stage_id.eqNullSafe(col("stored_stage_id"))
    return ~is_unchanged | any_of(col(name).eqNullSafe(0) for name in PRICE_COLUMNS)


def _count_by_outcome_and_partition(matched: DataFrame) -> DataFrame:
    """Pre-aggregate bars with the same merge outcome and partitions, as computing partitions per bar is expensive."""
    outcome_columns = ["was_stored", "replaces", "alters"]
    return matched.groupBy(
        *DAY_KEY, "stored_date", floor_div(TIMESTAMP_COL, DAY_SECONDS), *outcome_columns
    ).agg(
        F.min(TIMESTAMP_COL).alias(TIMESTAMP_COL),
        F.sum("row_count").alias("row_count"),
        count("*").alias("keys"),
        bit_xor(xxhash64(*BAR_COLUMNS)).alias("digest"),
    )
