"""Read and write a corpus as bit-packed token files, in ascending order of document id.

The folder contains ``tokens/*.bin`` (see ``bit_packing``) and two Parquet tables. ``index`` maps each document to its
file and offset, and ``files`` maps each file to its offset in the global token stream. File names are unique to each
task attempt, and only files listed in the committed index are read, so task retries are safe. ``files`` is written
last and marks the corpus as complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from barloom.llm.batches import (
    MAX_SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    iter_slices,
)
from barloom.llm.bit_packing import TokenFile, min_bit_width, write_ids
from barloom.llm.tokenizing import BroadcastTokenizer
from barloom.sources.files import HadoopPath

_TOKENS_PER_READ = 2**18
_FILES_PER_TASK = 8


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    file_tokens: int = 2**23,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids at the minimum bit width for the vocabulary.

    A null or empty text produces only ``end_id``. Null keys sort last. Rows with duplicate keys are all written,
    ordered by text hash, and are distributed across tasks like any other rows. A file rolls over once it reaches
    ``file_tokens`` ids, and documents never span files. Fails if the folder already contains a corpus.
    """
    spark = docs.sparkSession
    bit_width = min_bit_width(max(tokenizer.vocabulary_size, end_id + 1))
    tokens_uri = _resolve_path(spark, f"{folder}/tokens")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _open(tokens_uri)
        file_system.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for file_index, (keys, ids, lengths) in enumerate(
            _iter_file_batches(batches, tokenizer, end_id, file_tokens)
        ):
            file_name = f"{partition_id:07d}-{file_index:05d}-{attempt_id}.bin"
            with file_system.open_output_stream(f"{path}/{file_name}") as file:
                write_ids(file, ids, bit_width)
            yield pa.record_batch(
                {
                    "key": keys,
                    "part": np.full(len(keys), partition_id, np.int32),
                    "file": pa.repeat(file_name, len(keys)),
                    "offset": lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                }
            )

    texts = docs.select(col(key_col).alias("key"), col(text_col).alias("text"))
    sort_keys = [asc_nulls_last("key"), "digest", "origin"]
    sorted_texts = (
        texts.withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("key", "text")
    )
    schema = (
        f"key {texts.dtypes[0][1]}, part int, file string, offset long, n_tokens long"
    )
    sorted_texts.mapInArrow(write_partition, schema).write.parquet(f"{folder}/index")

    # Use a two-level prefix sum so the only unpartitioned window processes one row per write task.
    files = (
        spark.read.parquet(f"{folder}/index")
        .groupBy("part", "file")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    parts = files.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    part_offsets = parts.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("base"),
    )
    local_offset = F.sum("tokens").over(
        Window.partitionBy("part").orderBy("file")
    ) - col("tokens")
    manifest = files.join(part_offsets, "part").select(
        "file", (col("base") + local_offset).alias("first"), "tokens"
    )
    manifest.write.parquet(f"{folder}/files")


def read_token_index(
    spark: SparkSession, folder: str, key_col: str = "doc_id"
) -> DataFrame:
    """Return each document's key, ``start`` (global token offset), ``n_tokens``, ``file`` and ``offset``."""
    index = spark.read.parquet(f"{folder}/index").join(
        spark.read.parquet(f"{folder}/files"), "file"
    )
    start = (col("first") + col("offset")).alias("start")
    return index.select(col("key").alias(key_col), start, "n_tokens", "file", "offset")


def read_tokens(entries: DataFrame, folder: str) -> DataFrame:
    """Add an ``ids`` column (little-endian unsigned 32-bit integers) to any rows from ``read_token_index``.

    Only the blocks containing these documents are fetched, and reads of adjacent documents are coalesced.
    """
    spark = entries.sparkSession
    tokens_uri = _resolve_path(spark, f"{folder}/tokens")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _open(tokens_uri)
        for batch in batches:
            for file_name in batch["file"].unique():
                file_entries = batch.filter(pc.equal(batch["file"], file_name))
                with file_system.open_input_file(f"{path}/{file_name}") as file:
                    token_file = TokenFile(file)
                    for chunk in _split_contiguous_ranges(file_entries):
                        offsets = lengths_to_offsets(chunk["n_tokens"].to_numpy())
                        ids = token_file.ids(
                            chunk["offset"][0].as_py(), int(offsets[-1])
                        ).astype("<u4", copy=False)
                        yield chunk.append_column(
                            "ids", to_binary_array(ids, offsets).cast(pa.binary())
                        )

    # The index is much smaller than the token data it references, so base the task count on the number of files.
    num_files = spark.read.parquet(f"{folder}/files").count()
    num_tasks = max(spark.sparkContext.defaultParallelism, num_files // _FILES_PER_TASK)
    by_file = (
        entries.drop("ids")
        .repartition(num_tasks, "file")
        .sortWithinPartitions("file", "offset")
    )
    return by_file.mapInArrow(
        read_partition, by_file.withColumn("ids", lit(None).cast("binary")).schema
    )


def _iter_file_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BroadcastTokenizer,
    end_id: int,
    file_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document keys, token ids and document lengths for each output file."""

    def concat_chunks(chunks: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        keys, ids, lengths = zip(*chunks)
        return pa.concat_arrays(keys), np.concatenate(ids), np.concatenate(lengths)

    buffer, num_tokens = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], min(MAX_SLICE_BYTES, file_tokens)):
            ids, offsets = tokenizer.encode(batch["text"][row_slice], end_id)
            # Copy the keys, since a slice would keep its whole batch of texts in memory.
            buffer.append(
                (pa.concat_arrays([batch["key"][row_slice]]), ids, np.diff(offsets))
            )
            if (num_tokens := num_tokens + len(ids)) >= file_tokens:
                yield concat_chunks(buffer)
                buffer, num_tokens = [], 0
    if buffer:
        yield concat_chunks(buffer)


def _split_contiguous_ranges(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split one file's sorted index entries at each gap and every ``_TOKENS_PER_READ`` tokens."""
    starts = entries["offset"].to_numpy()
    lengths = entries["n_tokens"].to_numpy()
    is_boundary = (starts[1:] != starts[:-1] + lengths[:-1]) | (
        np.diff(starts // _TOKENS_PER_READ) > 0
    )
    bounds = [0, *(np.flatnonzero(is_boundary) + 1), len(entries)]
    return (entries[begin:end] for begin, end in zip(bounds, bounds[1:]))


def _resolve_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI as qualified by Spark, so tasks do not resolve it against their own working directory."""
    location = HadoopPath(spark, folder)
    return location.file_system.makeQualified(location.path).toUri().toASCIIString()


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
