"""Data quality reports for constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from barloom.functions.columns import any_null, explode_structs, build_struct
from barloom.functions.sessions import is_minute_of_day, session_of
from barloom.functions.trading_time import utc_to_local, minute_of_day, trading_date
from barloom.operators.merge import LINEAGE_COL, is_outside_high_low
from barloom.operators.resample import BUCKET_MINUTE_COL
from barloom.schemas import (
    BAR_KEY,
    DATE_COL,
    DAY_KEY,
    TIMESTAMP_COL,
    MINUTE_COL,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
)
from barloom.specs import BAR_SECONDS, PERIOD_MINUTES, MergePolicy

_START_OF_9999 = 253_370_764_800


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def import_violations() -> dict[str, Column]:
    return {
        "merge_policy_known": ~col("merge_policy").isin(
            [policy.value for policy in MergePolicy]
        ),
        "status_known": ~col("status").isin("success", "failed"),
    }


def bucket_violations() -> dict[str, Column]:
    """Return the violation conditions that malformed 1-minute bars can trigger in a newly derived bucket."""
    return {
        "bar_count_range": ~col("bar_count_1m").between(0, PERIOD_MINUTES),
        "minute_range": ~is_minute_of_day(BUCKET_MINUTE_COL),
    }


def stored_bucket_violations() -> dict[str, Column]:
    """Return all violation conditions for the 30-minute table, which may have been written externally."""
    required_cols = [
        *DAY_KEY,
        "bucket_start_utc",
        BUCKET_MINUTE_COL,
        *VALUE_COLUMNS,
        "bar_count_1m",
        "is_complete",
    ]
    return {
        "required_columns": any_null(required_cols),
        **bucket_violations(),
        "minute_aligned": col(BUCKET_MINUTE_COL) % PERIOD_MINUTES != 0,
        "session_matches_minute": ~col("session").eqNullSafe(
            session_of(BUCKET_MINUTE_COL)
        ),
        "complete_flag": col("is_complete")
        != (col("bar_count_1m") == PERIOD_MINUTES).cast("int"),
        "volume_non_negative": col("volume") < 0,
        "trades_non_negative": col("trades_count") < 0,
        "high_ge_low": col("high") < col("low"),
    }


def count_violations(
    table_name: str, df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Count violations in a single pass over the table and return one row per rule."""
    counts = df.agg(
        count("*").alias("rows"),
        *(count_if(condition).alias(rule) for rule, condition in violations.items()),
    )
    return counts.select(
        explode_structs(
            build_struct(
                table_name=table_name,
                rule=rule,
                rows_checked=col("rows"),
                violations=col(rule),
            )
            for rule in violations
        )
    )


def count_orphans(
    table_name: str, df: DataFrame, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    """Count the rows whose foreign key is missing from the single-column ``parent_ids``.

    Rows are aggregated by key before the join to avoid skew from hot keys.
    """
    has_key = isnotnull(foreign_key)
    is_orphan = isnotnull(foreign_key) & isnull("parent_id")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return (
        df.groupBy(foreign_key)
        .count()
        .join(
            parent_ids.toDF("parent_id"), col(foreign_key) == col("parent_id"), "left"
        )
        .agg(
            lit(table_name).alias("table_name"),
            lit(foreign_key).alias("column_name"),
            count_rows_where(~has_key).alias("null_rows"),
            count_rows_where(has_key).alias("rows_checked"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def count_duplicate_keys(
    table_name: str, df: DataFrame, key_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Count the distinct and duplicate values of ``key_cols``, ignoring rows with a null in any key column."""
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .count()
        .agg(
            lit(table_name).alias("table_name"),
            lit(key_name).alias("key_name"),
            coalesce(F.sum("count"), lit(0)).alias("rows_checked"),
            count("*").alias("distinct_keys"),
            count_if(col("count") > 1).alias("repeated_keys"),
            coalesce(F.max("count"), lit(0)).alias("max_copies"),
        )
    )


def count_non_nulls(table_name: str, df: DataFrame) -> DataFrame:
    """Return the data type and non-null count of each column."""
    column_stats_sql = ", ".join(
        f"('{name}', '{data_type}', count({name}))" for name, data_type in df.dtypes
    )
    return df.selectExpr(f"array({column_stats_sql}) AS columns").select(
        lit(table_name).alias("table_name"),
        inline("columns").alias("column_name", "data_type", "filled_count"),
    )


def find_ohlc_violations(bars: DataFrame) -> DataFrame:
    """Return the bars whose open or close is outside the high-low range, with the larger distance as ``excess``."""
    high, low = col("high"), col("low")
    distances = [
        when(price > high, price - high).when(price < low, low - price)
        for price in (col("open"), col("close"))
    ]
    return bars.select(
        *BAR_KEY,
        *PRICE_COLUMNS,
        LINEAGE_COL,
        is_outside_high_low("open").alias("open_outside"),
        is_outside_high_low("close").alias("close_outside"),
        greatest(*distances).alias("excess"),
    ).where("open_outside OR close_outside")


def find_calendar_mismatches(table_name: str, bars: DataFrame) -> DataFrame:
    """Return the bars that are not minute-aligned or whose trading date or minute does not match their timestamp."""
    required_cols = [*BAR_KEY, DATE_COL, MINUTE_COL]
    return (
        bars.dropna(subset=required_cols)
        .where(col(TIMESTAMP_COL).between(0, _START_OF_9999 - 1))
        # explode() stops Spark from inlining the expensive time zone conversion into every term of the filter below.
        .withColumn("clock", explode(array(utc_to_local(TIMESTAMP_COL))))
        .select(
            lit(table_name).alias("table_name"),
            *required_cols,
            trading_date("clock").alias("expected_trading_date"),
            minute_of_day("clock").alias("expected_minute"),
            (col(TIMESTAMP_COL) % BAR_SECONDS != 0).alias("off_minute"),
        )
        .where(
            f"off_minute OR {DATE_COL} != expected_trading_date OR {MINUTE_COL} != expected_minute"
        )
        .distinct()
    )
