"""Health metrics for the live feed, by instrument and arrival hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, try_subtract, when
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.numeric import floor_to
from barloom.operators.merge import with_reject_reason
from barloom.schemas import BIGINT, FEED_HEALTH, TIMESTAMP_COL, INSTRUMENT_COL, schema
from barloom.sources.parquet import AppendOnlyTable
from barloom.specs import BAR_SECONDS
from barloom.streaming.feed import for_each_batch

LATE_AFTER_SECONDS = 300

_HOUR_KEY = [INSTRUMENT_COL, "hour_start_utc"]


def hourly_health(
    feed_df: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Aggregate received, invalid and late row counts and the maximum delay by instrument and arrival hour.

    Delay is measured from the end of a bar to its arrival, for valid rows only.
    """
    delay = when(
        isnull("reject_reason"),
        try_subtract(col("staged_at_utc") - BAR_SECONDS, TIMESTAMP_COL),
    )
    return (
        with_reject_reason(feed_df)
        .groupBy(
            INSTRUMENT_COL, floor_to("staged_at_utc", 3600).alias("hour_start_utc")
        )
        .agg(
            count("*").alias("rows_received"),
            count("reject_reason").alias("invalid_rows"),
            count_if(delay > late_after_seconds).alias("late_rows"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


class FeedMonitor:
    """Stores one feed's health metrics and streaming checkpoint under ``output_dir``.

    Each micro-batch appends partial aggregates keyed by batch ID, and the report combines them, deduplicating
    replayed batches. Hourly windows therefore never need to be finalized, and late data is never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        late_after_seconds: int = LATE_AFTER_SECONDS,
    ) -> None:
        self._checkpoint = f"{output_dir}/checkpoint"
        self._late_after_seconds = late_after_seconds
        self._tallies = AppendOnlyTable(
            spark,
            f"{output_dir}/tallies",
            FEED_HEALTH,
            [*_HOUR_KEY, "batch_id"],
            schema(batch_id=BIGINT),
        )

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            feed_df, self.add_batch, self._checkpoint, trigger_interval
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tallies.append(
            hourly_health(batch_df, self._late_after_seconds).withColumn(
                "batch_id", lit(batch_id)
            )
        )

    def report(self) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("rows_received", "invalid_rows", "late_rows")
        )
        return (
            self._tallies.read()
            .groupBy(_HOUR_KEY)
            .agg(*sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds"))
        )
