"""Order-dependent operations on groups that may be too large for one task.

A window partitioned by file or instrument would move the whole group into a single task. These operators split each
group into blocks of bounded size, process the blocks independently, and sort only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    expr,
    lead,
    monotonically_increasing_id,
    row_number,
    sort_array,
)

from barloom.functions.numeric import as_column, floor_div
from barloom.functions.trading_time import DAY_SECONDS


def timestamp_delta_histogram(
    df: DataFrame, key_col: str, timestamp_col: Column | str
) -> DataFrame:
    """Build a histogram of the deltas between consecutive distinct timestamps per key, ignoring null timestamps.

    Returns the key, ``delta_seconds``, ``step_count``, ``first_from_utc`` and ``is_median``, which marks the upper
    median. A key's last timestamp has no successor and is counted under a null ``delta_seconds``, so the counts sum to
    the number of distinct timestamps. Each block is one UTC day, or at most 86,400 timestamps; duplicates are removed
    by partial aggregation before the shuffle.
    """
    daily_df = (
        df.select(key_col, as_column(timestamp_col).alias("instant"))
        .groupBy(key_col, floor_div("instant", DAY_SECONDS).alias("day"))
        .agg(sort_array(collect_set("instant")).alias("instants"))
    )
    intraday_pairs = daily_df.select(
        key_col,
        expr(
            "inline(arrays_zip(instants, slice(instants, 2, size(instants)))) AS (since, until)"
        ),
    )
    day_bounds = daily_df.selectExpr(
        key_col, "get(instants, 0) AS first", "try_element_at(instants, -1) AS since"
    )
    cross_day_pairs = day_bounds.select(
        key_col,
        "since",
        lead("first").over(Window.partitionBy(key_col).orderBy("first")).alias("until"),
    )
    histogram = (
        intraday_pairs.dropna(subset=["until"])
        .union(cross_day_pairs.dropna(subset=["since"]))
        .groupBy(key_col, (col("until") - col("since")).alias("delta_seconds"))
        .agg(count("*").alias("step_count"), F.min("since").alias("first_from_utc"))
    )
    # A key's distinct deltas sum to at most its time span, so this window stays small: under 80,000 rows for a century.
    key_window = Window.partitionBy(key_col)
    running_count = F.sum("step_count").over(
        key_window.orderBy(asc_nulls_last("delta_seconds"))
    )
    median_index = floor_div(F.sum("step_count").over(key_window) - 1, 2)
    return histogram.withColumn(
        "is_median",
        (running_count - col("step_count") <= median_index)
        & (median_index < running_count),
    )


def with_row_number(
    df: DataFrame, key_col: str, order_col: str, block_width: int, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by the integer ``order_col``, which must be unique within a key."""
    blocks = df.withColumn("block", floor_div(order_col, block_width))
    block_sizes = blocks.groupBy(key_col, "block").count()
    block_offset = F.sum("count").over(
        Window.partitionBy(key_col).orderBy("block")
    ) - col("count")
    block_row_number = row_number().over(
        Window.partitionBy(key_col, "block").orderBy(order_col)
    )
    return (
        blocks.join(
            block_sizes.select(key_col, "block", block_offset.alias("before")),
            [key_col, "block"],
        )
        .withColumn(output_col, col("before") + block_row_number)
        .drop("block", "before")
    )


def with_increasing_ids(
    df: DataFrame, order_cols: Sequence[str], output_col: str, above: Column | int = 0
) -> DataFrame:
    """Add IDs that are greater than ``above`` and increase with ``order_cols``, which must define a total order.

    As with a database sequence, the IDs may have gaps: they are consecutive only within a sorted partition.
    """
    return df.orderBy(*order_cols).withColumn(
        output_col, monotonically_increasing_id() + above + 1
    )
