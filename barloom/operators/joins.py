"""Skew-resistant joins that scale linearly and keep partitions balanced when a hot key dominates both sides."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from barloom.functions.numeric import as_column, floor_div
from barloom.functions.trading_time import DAY_SECONDS
from barloom.schemas import TIMESTAMP_COL, INSTRUMENT_COL
from barloom.sources.scratch import keep
from barloom.sources.tuning import estimated_bytes

REQUESTS_PER_SALT_BUCKET = 128
NUM_SALT_BUCKETS = 4096


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that tolerates key skew in ``df``.

    ``lookup`` is broadcast if its estimated size is within the broadcast threshold. Otherwise ``df`` is salted by row
    hash, and each lookup row is replicated only to the salts that occur for its key, which scans ``df`` a second time.
    """
    if (
        estimated_bytes(lookup)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    ):
        return df.join(broadcast(lookup), list(join_keys), how)
    salted = df.withColumn("salt", pmod(xxhash64(*df.columns), lit(NUM_SALT_BUCKETS)))
    replicated_lookup = (
        salted.select(*join_keys, "salt")
        .distinct()
        .join(lookup, list(join_keys))
        .repartition(*join_keys, "salt")
    )
    return salted.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def explode_ranges_to_days(
    ranges: DataFrame,
    df: DataFrame,
    key_col: str,
    day_col: str,
    first_day: Column | str,
    last_day: Column | str,
    materialize: Callable[[DataFrame], DataFrame] = keep,
) -> DataFrame:
    """Explode each range into one row per day from ``first_day`` to ``last_day`` that exists for its key in ``df``.

    This turns a range join into an equi-join on (key, day), which spreads a hot key over its days and never compares
    a range with the bars outside it. A key's list of days is bounded by the calendar, and an open-ended range expands
    only to the days that exist. The lists are materialized first so that their size is known.
    """
    days_by_key = materialize(
        df.select(key_col, day_col)
        .distinct()
        .groupBy(key_col)
        .agg(collect_list(day_col).alias("known_days"))
    )
    days_in_range = F.filter(
        "known_days", lambda day: day.between(as_column(first_day), as_column(last_day))
    )
    return (
        skew_safe_join(ranges, days_by_key, [key_col])
        .withColumn(day_col, explode(days_in_range))
        .drop("known_days")
    )


def join_bars_to_requests(
    bars: DataFrame, requests: DataFrame, day_key: Sequence[str], request_id_col: str
) -> DataFrame:
    """Join each bar to every request for its day. ``requests`` is read twice, so it should be cheap to evaluate.

    Each day's requests are salted into enough buckets to keep each bucket small, and its bars are replicated to every
    bucket. This bounds the output rows per join key, however many requests target the same day.
    """
    bucket_counts = keep(
        requests.groupBy(*day_key).agg(
            ceil(count("*") / REQUESTS_PER_SALT_BUCKET).alias("lanes")
        )
    )
    salted_requests = requests.join(bucket_counts, list(day_key)).withColumn(
        "lane", pmod(xxhash64(request_id_col), "lanes")
    )
    replicated_bars = bars.join(bucket_counts, list(day_key)).withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    # A broadcast join would produce all of a hot day's output in the single task that reads its bars.
    return replicated_bars.join(
        salted_requests.hint("merge"), [*day_key, "lanes", "lane"]
    ).drop("lanes", "lane")


def prune_to_batch_days(stored_bars: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter stored bars to those that could share a key with the batch, matching on instrument and UTC day.

    The batch's timestamp range is pushed down to the scan. Its days are materialized first so that Spark knows their
    size and can broadcast them when small enough.
    """
    utc_day = floor_div(TIMESTAMP_COL, DAY_SECONDS).alias("utc_day")
    batch_days = keep(
        batch.groupBy(INSTRUMENT_COL, utc_day).agg(
            F.min(TIMESTAMP_COL).alias("first"), F.max(TIMESTAMP_COL).alias("last")
        )
    )
    bars_in_range = stored_bars.where(
        col(TIMESTAMP_COL).between(
            *batch_days.agg(F.min("first"), F.max("last")).first()
        )
    )
    return (
        bars_in_range.select("*", utc_day)
        .join(batch_days, [INSTRUMENT_COL, "utc_day"], "left_semi")
        .select(stored_bars.columns)
    )
