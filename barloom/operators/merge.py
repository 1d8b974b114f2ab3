"""Merge operators: validate staged rows, resolve conflicting versions of a bar and compute the resulting changes.

Deduplication uses aggregates instead of window functions, so duplicate keys are partially aggregated before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from barloom.functions.columns import (
    any_null,
    first_true_name,
    explode_structs,
    build_struct,
)
from barloom.functions.numeric import floor_div
from barloom.functions.sessions import is_minute_of_day
from barloom.operators.joins import skew_safe_join
from barloom.operators.sequences import with_increasing_ids
from barloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_PAYLOAD_COLUMNS,
    DATE_COL,
    TIMESTAMP_COL,
    INSTRUMENT_COL,
    MINUTE_COL,
    VALUE_COLUMNS,
)
from barloom.specs import MergePolicy

LINEAGE_COL = "source_import_id"
TIME_BLOCK_COL = "stretch"
MAX_STRETCH_ROWS = 500_000

_TIME_BLOCK_SECONDS = 4 * 3600


def bar_violations() -> dict[str, Column]:
    """Return the violation condition for each 1-minute bar rule. Nulls violate only ``required_columns``."""
    return {
        "required_columns": any_null(
            name for name in BAR_COLUMNS if name != LINEAGE_COL
        ),
        "minute_range": ~is_minute_of_day(MINUTE_COL),
        "volume_non_negative": col("volume") < 0,
        "trades_non_negative": col("trades_count") < 0,
        "high_ge_low": col("high") < col("low"),
    }


def is_outside_high_low(price_col: str) -> Column:
    return ~col(price_col).between(col("low"), col("high"))


def with_reject_reason(
    staged_df: DataFrame,
    instruments: DataFrame | None = None,
    imports: DataFrame | None = None,
    *,
    require_lineage: bool = False,
    require_envelope: bool = False,
) -> DataFrame:
    """Add ``reject_reason``: the first rule that a staged row violates, or null if the row is valid.

    Foreign keys are checked against ``instruments`` and ``imports`` when provided. ``require_lineage`` also rejects
    rows without an import ID, and ``require_envelope`` rejects rows whose open or close is outside the high-low range.
    """
    df, violations = staged_df, bar_violations()
    if require_lineage:
        violations["required_columns"] |= isnull(LINEAGE_COL)
    if require_envelope:
        violations["ohlc_envelope"] = is_outside_high_low("open") | is_outside_high_low(
            "close"
        )
    foreign_keys = {
        "known_instrument": (INSTRUMENT_COL, instruments, INSTRUMENT_COL),
        "known_import": (LINEAGE_COL, imports, "import_id"),
    }
    for rule, (foreign_key, parent_df, parent_key) in foreign_keys.items():
        if parent_df is not None:
            lookup_df = parent_df.selectExpr(
                f"{parent_key} AS {foreign_key}", f"true AS {rule}"
            )
            df = skew_safe_join(df, lookup_df, [foreign_key], "left")
            violations[rule] = isnotnull(foreign_key) & isnull(rule)
    return df.select(
        *staged_df.columns, first_true_name(violations).alias("reject_reason")
    )


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.where("reject_reason IS NULL").drop("reject_reason")


def repartition_by_time_block(df: DataFrame) -> DataFrame:
    """Repartition bars by instrument and time block, keeping adjacent bars together so that they compress well."""
    return df.withColumn(
        TIME_BLOCK_COL, floor_div(TIMESTAMP_COL, _TIME_BLOCK_SECONDS)
    ).repartition(INSTRUMENT_COL, TIME_BLOCK_COL)


def repartition_unless_skewed(df: DataFrame) -> DataFrame:
    """Apply ``repartition_by_time_block`` so that deduplication and the subsequent join need no further shuffle.

    If any block is too large for one task, return ``df`` unchanged and rely on partial aggregation to reduce
    duplicates before each shuffle. ``df`` is evaluated twice, so it should be cheap to compute.
    """
    block_sizes = df.groupBy(
        INSTRUMENT_COL, floor_div(TIMESTAMP_COL, _TIME_BLOCK_SECONDS)
    ).count()
    return (
        repartition_by_time_block(df)
        if block_sizes.where(col("count") > MAX_STRETCH_ROWS).isEmpty()
        else df
    )


def key_columns(df: DataFrame) -> list[str]:
    """Return the bar key columns, plus the derived time block column if ``df`` has one."""
    return [*BAR_KEY, TIME_BLOCK_COL] if TIME_BLOCK_COL in df.columns else BAR_KEY


def deduplicate_by_bar_key(valid_df: DataFrame, *, latest: bool = False) -> DataFrame:
    """Keep the row with the lowest ``stage_id`` (highest if ``latest``) per bar key, with the key's ``row_count``."""
    value_agg, stage_id_agg = (max_by, F.max) if latest else (min_by, F.min)
    return valid_df.groupBy(key_columns(valid_df)).agg(
        *(value_agg(name, "stage_id").alias(name) for name in BAR_PAYLOAD_COLUMNS),
        stage_id_agg("stage_id").alias("stage_id"),
        F.count("*").alias("row_count"),
    )


def with_import_order(valid_df: DataFrame, imports: DataFrame) -> DataFrame:
    """Add the start-time order (``turn``) and merge policy (``overwrites``) of each staged row's import run."""
    order_cols = ["started_at_utc", "import_id"]
    import_order = with_increasing_ids(
        imports.select(*order_cols, "merge_policy"), order_cols, "turn"
    ).select(
        col("import_id").alias(LINEAGE_COL),
        "turn",
        (col("merge_policy") == MergePolicy.OVERWRITE.value).alias("overwrites"),
    )
    return skew_safe_join(valid_df, import_order, [LINEAGE_COL])


def resolve_bar_versions(df: DataFrame, order_col: str) -> DataFrame:
    """Resolve the final version of each bar in one pass, as if the batches had been merged sequentially.

    ``turn`` (positive) orders the batches and ``overwrites`` is their merge policy. Within a batch, the row with the
    lowest ``order_col`` is kept. Across batches, the last overwriting batch takes precedence, or the first batch if
    none overwrites. In the result, ``overwrites`` indicates whether the row may replace a stored bar.
    ``first_import_id`` is the batch that would insert the key if it is new, and ``first_rows`` is that batch's row
    count for the key.
    """
    per_batch = df.groupBy(*key_columns(df), "turn", "overwrites").agg(
        *(min_by(name, order_col).alias(name) for name in BAR_PAYLOAD_COLUMNS),
        F.count("*").alias("row_count"),
    )
    precedence = when(col("overwrites"), col("turn")).otherwise(-col("turn"))
    return per_batch.groupBy(key_columns(df)).agg(
        *(max_by(name, precedence).alias(name) for name in BAR_PAYLOAD_COLUMNS),
        bool_or("overwrites").alias("overwrites"),
        min_by(LINEAGE_COL, "turn").alias("first_import_id"),
        min_by("row_count", "turn").alias("first_rows"),
        F.sum("row_count").alias("row_count"),
    )


def count_inserts_per_run(new_keys: DataFrame) -> DataFrame:
    """Compute ``row_count_inserted`` per ``import_id`` from the ``resolve_bar_versions`` rows with new keys."""
    return new_keys.groupBy(col("first_import_id").alias("import_id")).agg(
        F.sum("first_rows").alias("row_count_inserted")
    )


def deduplicate_within_batches(staged_df: DataFrame) -> DataFrame:
    """Keep the first row per batch and bar key, with the key's row count and number of distinct versions."""
    group_cols = [LINEAGE_COL, *BAR_KEY]
    calendar_cols = [DATE_COL, MINUTE_COL]

    def build_first_row_aggs() -> list[Column]:
        return [
            F.min("stage_id").alias("stage_id"),
            *(
                min_by(name, "stage_id").alias(name)
                for name in calendar_cols + VALUE_COLUMNS
            ),
        ]

    versions = (
        staged_df.dropna(subset=BAR_KEY)
        .groupBy(
            *group_cols, *(col(name).alias(f"version_{name}") for name in VALUE_COLUMNS)
        )
        .agg(*build_first_row_aggs(), F.count("*").alias("row_count"))
    )
    return (
        versions.groupBy(group_cols)
        .agg(
            *build_first_row_aggs(),
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("version_count"),
        )
        .select(
            "stage_id",
            *group_cols,
            *calendar_cols,
            *VALUE_COLUMNS,
            "row_count",
            "version_count",
        )
    )


def compute_expected_merge_counts(
    valid_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Count the rows that a merge would insert and update, per instrument and policy. Only key columns are read."""
    is_matched = isnotnull("matched")
    totals = (
        valid_df.groupBy(BAR_KEY)
        .count()
        .join(target_df.select(*BAR_KEY, lit(True).alias("matched")), BAR_KEY, "left")
        .groupBy(INSTRUMENT_COL)
        .agg(
            F.sum(when(is_matched, 0).otherwise(col("count"))).alias("new_rows"),
            F.sum(when(is_matched, col("count")).otherwise(0)).alias("matched_rows"),
            count_if(~is_matched).alias("new_keys"),
            count_if(is_matched).alias("matched_keys"),
            F.sum(col("count") - 1).alias("repeated_rows"),
        )
    )
    update_counts = {
        MergePolicy.SKIP: lit(0).cast("bigint"),
        MergePolicy.OVERWRITE: col("matched_rows"),
    }
    policy_counts = explode_structs(
        build_struct(merge_policy=policy.value, inserted=col("new_rows"), updated=count)
        for policy, count in update_counts.items()
    )
    return totals.select(
        INSTRUMENT_COL, policy_counts, "new_keys", "matched_keys", "repeated_rows"
    )


def find_corrections(deduplicated_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the stored bars whose prices or counts an overwrite would change, with their old and new values."""
    old_df = target_df.selectExpr(
        *BAR_KEY, *(f"{name} AS old_{name}" for name in VALUE_COLUMNS)
    )
    new_df = deduplicated_df.selectExpr(
        *BAR_KEY, "stage_id", *(f"{name} AS new_{name}" for name in VALUE_COLUMNS)
    )
    changed_fields = concat_ws(
        ",",
        *(
            when(col(f"old_{name}") != col(f"new_{name}"), name)
            for name in VALUE_COLUMNS
        ),
    )
    return (
        new_df.join(old_df, BAR_KEY)
        .withColumn("changed_fields", changed_fields)
        .where("changed_fields != ''")
        .select(
            *BAR_KEY,
            "stage_id",
            "changed_fields",
            *(
                f"{prefix}_{name}"
                for name in VALUE_COLUMNS
                for prefix in ("old", "new")
            ),
        )
    )
