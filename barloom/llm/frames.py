"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barloom.llm.batches import iter_slices

NUM_SALTS = 1024


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Spark would otherwise recompute it inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of each batch of texts."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(texts):
        chunks = [
            func(texts[row_slice]).cast(arrow_type) for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply_to_slices, spark_type)


def hash_fold(key: Column | str, num_folds: int) -> Column:
    """Return the key string's CRC-32 modulo ``num_folds``, a split other tools can reproduce. Null keys give null."""
    return (
        crc32((col(key) if isinstance(key, str) else key).cast("string").cast("binary"))
        % num_folds
    )


def deterministic_uniform(*key_cols: Column | str, seed: int = 0) -> Column:
    """Hash the key and seed to a pseudorandom number in [0, 1), so that task retries produce the same value."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def sample_texts(
    df: DataFrame,
    text_col: str,
    fraction: Column | float,
    max_rows: int,
    *cols: Column | str,
) -> DataFrame:
    """Sample ``cols`` from about ``fraction`` of the rows, up to ``max_rows``, ordered deterministically by text hash.

    Rows with the same text are sampled together and deduplicated if their ``cols`` match, so duplicates cannot fill
    the sample. If more than ``max_rows`` are sampled, all fractions are scaled down by the same factor, so no single
    stratum absorbs the whole reduction.
    """
    priority_col = temp_column_name()
    sort_col = temp_column_name()
    candidates = df.where(deterministic_uniform(text_col) < fraction).select(
        (deterministic_uniform(text_col) / fraction).alias(priority_col),
        deterministic_uniform(text_col).alias(sort_col),
        *cols,
    )
    sample = (
        candidates.distinct()
        .orderBy(*candidates.columns)
        .limit(max_rows)
        .drop(priority_col)
    )
    return sample.orderBy(*sample.columns).drop(sort_col)


def round_robin_salt() -> Column:
    """Assign one of ``NUM_SALTS`` salts to each row, round-robin. The column must be materialized before use.

    Each key's aggregate lists the salts the key occurs with and is joined back on key and salt. This spreads a hot key
    across many tasks without replicating the aggregates of rare keys.
    """
    return pmod(
        monotonically_increasing_id() + spark_partition_id(), lit(NUM_SALTS)
    ).cast("short")
