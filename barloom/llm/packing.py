"""Sequence packing: concatenate all documents into one stream of token ids and split it into fixed-length sequences.

The first pass tokenizes and sums the lengths within each partition. Prefix sums over the partition totals then give
each document its global offset, and the second pass splits documents at sequence boundaries. Token ids are never sorted
or shuffled, and only the final sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from barloom.llm.batches import to_binary_array, to_utf8_buffer, iter_slices
from barloom.llm.frames import make_text_udf
from barloom.llm.tokenizing import BroadcastTokenizer
from barloom.sources.scratch import keep

ID_BYTES = 4


def pack_pieces(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    sequence_length: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, producing one row per piece.

    Returns ``key``, ``start`` (token offset within the document), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (within the sequence) and ``ids`` (little-endian unsigned 32-bit integers). Every document ends with
    ``end_id``, so a null or empty text is one token. Rows are not deduplicated. The stream follows the input's
    partition order; to shuffle the documents, repartition the input by a hash first.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        running_offset = 0
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                ids, offsets = tokenizer.encode(batch["text"][rows], end_id)
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows],
                        "part": pa.repeat(partition_id, len(offsets) - 1),
                        "before": running_offset + offsets[:-1],
                        "doc_tokens": offsets[1:] - offsets[:-1],
                        "ids": to_binary_array(
                            ids.astype("<u4", copy=False), offsets
                        ).cast(pa.binary()),
                    }
                )
                running_offset += offsets[-1]

    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    schema = (
        f"key {texts.dtypes[0][1]}, part int, before long, doc_tokens long, ids binary"
    )
    # Materialize once for both passes, so totals and offsets agree even if a retried task sees a different row order.
    encoded = keep(texts.mapInArrow(tokenize, schema))

    # The unpartitioned window is safe: one row per partition is less than the driver already tracks for each task.
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    base_offsets = totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("base"),
    )
    with_offsets = encoded.join(broadcast(base_offsets), "part").withColumn(
        "first", col("base") + col("before")
    )

    sequence_ids = expr(
        f"sequence(first div {sequence_length}, (first + doc_tokens - 1) div {sequence_length})"
    )

    def build_piece(sequence_id):
        sequence_start = sequence_id * sequence_length
        start = greatest(sequence_start - col("first"), lit(0))
        length = (
            least(sequence_start + sequence_length - col("first"), col("doc_tokens"))
            - start
        )
        return struct(
            start.alias("start"),
            length.alias("length"),
            col("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (col("first") + start - sequence_start).alias("offset"),
            substring(
                "ids",
                (ID_BYTES * start + 1).cast("int"),
                (ID_BYTES * length).cast("int"),
            ).alias("ids"),
        )

    return with_offsets.select(
        col("key").alias(key), inline(transform(sequence_ids, build_piece))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048, key: str = "doc_id"
) -> DataFrame:
    """Assemble pieces into training rows: ``sequence_id``, ``n_tokens``, ``input_ids`` and ordered ``boundaries``.

    A short sequence is padded to ``sequence_length`` unless its length is a power of two. Each aggregation group holds
    a single sequence.
    """

    def unpack_ids(values: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(values)
        return pa.LargeListArray.from_arrays(offsets // ID_BYTES, data.view("<i4"))

    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "length", key, "start", "ids"))).alias(
            "pieces"
        ),
    )
    ids = make_text_udf(unpack_ids, "array<int>")(
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - col("n_tokens"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(ids, array_repeat(lit(pad_id), pad_length)).alias("input_ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )
