"""Shuffle large numeric datasets as compressed Arrow blobs, which are much smaller than the equivalent rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

_BUFFER_BYTES = 48 * 2**20


def rebalance_as_arrow_blobs(df: DataFrame, group_key: Column) -> DataFrame:
    """Add ``group_key``, a non-null integer, as the ``group`` column and rebalance by it.

    This is worthwhile when each task holds many rows per group.
    """
    keyed_df = df.withColumn("group", group_key.cast("bigint"))
    blobs_df = keyed_df.mapInArrow(_packed, "group bigint, parcel binary")
    return blobs_df.hint("rebalance", "group").mapInArrow(
        _deserialize_groups, keyed_df.schema.toNullable()
    )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield _serialize_groups(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield _serialize_groups(pa.Table.from_batches(buffer))


def _serialize_groups(table: pa.Table) -> pa.RecordBatch:
    group_keys = table["group"].to_numpy()
    sort_indices = np.argsort(group_keys, kind="stable")
    group_keys = group_keys[sort_indices]
    table = table.drop_columns("group").take(sort_indices)
    group_offsets = np.flatnonzero(np.r_[True, group_keys[1:] != group_keys[:-1]])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blobs = []
    for start, end in pairwise([*group_offsets, len(table)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table.slice(start, end - start))
        blobs.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"group": group_keys[group_offsets], "parcel": pa.array(blobs, pa.binary())}
    )


def _deserialize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for group_key, blob in zip(batch["group"], batch["parcel"]):
            for group_batch in pa.ipc.open_stream(blob.as_py(), options=options):
                yield group_batch.append_column(
                    "group", pa.repeat(group_key, len(group_batch))
                )
