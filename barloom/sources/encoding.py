"""Parquet encoding options for bar data."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import NumericType

from barloom.schemas import PRICE_COLUMNS

# The v2 writer supports delta encoding. Size statistics add per-value overhead, and Spark never reads them.
_OPTIONS = {"parquet.writer.version": "v2", "parquet.size.statistics.enabled": False}


def encoded(df: DataFrame) -> DataFrameWriter:
    """Return a writer for bars that disables dictionary encoding on numeric columns and delta-encodes integers.

    Timestamps increase at regular intervals and price cardinality is too high for dictionary encoding to help, so the
    files are smaller and faster to write. DataFrames without all the price columns use Spark's defaults.
    """
    if not set(PRICE_COLUMNS) <= set(df.columns):
        return df.write
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.write.options(
        **_OPTIONS,
        **{f"parquet.enable.dictionary#{name}": False for name in numeric_cols},
    )
