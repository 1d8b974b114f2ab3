"""Near-duplicate text detection using SimHash, with no false negatives in the candidate search.

The search uses covering locality-sensitive hashing (Pagh, "Locality-sensitive hashing without false negatives", 2016).
Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector ``v`` defines one hash table,
whose mask selects the positions whose vector is not orthogonal to ``v``. Any ``radius`` vectors are all orthogonal to
some ``v``, so two fingerprints within the radius match under some mask, even though a mask selects half of the bits.

Identical fingerprints are deduplicated first. Buckets too large for one task are split by applying the same scheme to
their unmasked bits, which preserves the guarantee. Each bucket emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from barloom.llm.batches import Words, lengths_to_offsets, offsets_to_segment_ids
from barloom.llm.frames import round_robin_salt, make_text_udf, temp_column_name
from barloom.llm.graph import UnionFind, with_component_ids
from barloom.sources.scratch import keep

_HASH_SEED = 42
_HASHES_PER_BATCH = 2**18
_NUM_SALTS = 256


@dataclass(frozen=True)
class SimHash:
    """Finds near-duplicate texts, whose fingerprints are within a Hamming distance of ``radius``.

    The search uses ``2 ** (radius + 1) - 1`` hash tables. ``bucket_limit`` caps the number of fingerprints compared
    pairwise in one bucket; it does not affect the result.
    """

    shingle_words: int = 4
    radius: int = 4
    bucket_limit: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= 10:
            raise ValueError(
                "a shingle needs a word, and the radius must be from 0 to 10"
            )
        if self.bucket_limit < 2**self.radius:
            raise ValueError(
                "a bucket of up to 2 ** radius fingerprints may be impossible to split"
            )

    def fingerprint(self, text_col: Column | str) -> Column:
        """Compute the bitwise majority of the XXH64 hashes of a text's shingles, including repeats. Ties give 0.

        A-Z are lowercased. A text shorter than a shingle counts as one shingle; a null or wordless text returns zero.
        """
        return make_text_udf(
            lambda texts: pa.array(
                _compute_fingerprints(Words.of(texts), self.shingle_words)
            ),
            "long",
        )(text_col)

    def components(
        self, docs: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's key, ``fingerprint`` and ``component_id`` (the minimum key in its connected component).

        Each row is matched on its own text, even if its key is duplicated or null. The minimum ignores null keys.
        """
        fingerprinted, groups = self._classes(docs, key_col, text_col)
        labels = groups.select(
            col("node").alias("fingerprint"),
            explode("lanes").alias("lane"),
            "component_id",
        )
        labelled = fingerprinted.join(labels, ["fingerprint", "lane"])
        return labelled.select(col("key").alias(key_col), "fingerprint", "component_id")

    def deduplicate(
        self, docs: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep exactly one unmodified row with the minimum key per component. Texts are shuffled only once."""
        _, groups = self._classes(docs, key_col, text_col)
        join_keys = [temp_column_name(), temp_column_name()]
        representatives = groups.groupBy("root").agg(F.min("best").alias("best"))
        retained_keys = representatives.select(
            xxhash64("best.key"), "best.digest"
        ).toDF(*join_keys)
        keyed_docs = docs.withColumns(
            dict(zip(join_keys, [xxhash64(key_col), xxhash64(text_col)]))
        )
        return (
            keyed_docs.dropDuplicates(join_keys)
            .join(retained_keys, join_keys)
            .drop(*join_keys)
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough edges (``node``, ``root``) to connect all distinct fingerprints (``node``) within the radius."""
        radius, forests = self.radius, []

        @arrow_udf("array<long>")
        def refine_masks(masks):
            masks = masks.dictionary_encode()
            child_masks = [
                build_covering_masks(radius, mask)
                for mask in masks.dictionary.to_pylist()
            ]
            return pa.array(child_masks, pa.list_(pa.int64())).take(masks.indices)

        initial_masks = array(
            *(lit(mask).cast("long") for mask in build_covering_masks(radius))
        )
        entries = fingerprints.select("node", explode(initial_masks).alias("mask"))
        while True:
            entries = entries.withColumn("bucket", expr("xxhash64(mask, node & mask)"))
            bucket_sizes = entries.groupBy("bucket", "mask").count()
            oversized_buckets = keep(
                bucket_sizes.where(col("count") > self.bucket_limit).drop("count")
            )
            if oversized_buckets.isEmpty():
                return keep(
                    reduce(
                        DataFrame.union, [*forests, self._forests(entries)]
                    ).distinct()
                )
            forests.append(
                self._forests(_salted_join(entries, oversized_buckets, "left_anti"))
            )
            to_split = _salted_join(
                entries,
                oversized_buckets.withColumn("masks", refine_masks("mask")),
                "inner",
            )
            entries = keep(
                to_split.select("node", explode("masks").alias("mask")).distinct()
            )

    def _forests(self, entries: DataFrame) -> DataFrame:
        radius = self.radius
        buckets = (
            entries.select("bucket", "node")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        return buckets.mapInArrow(
            lambda batches: _iter_bucket_spanning_forests(batches, radius),
            "node long, root long",
        )

    def _classes(
        self, docs: DataFrame, key_col: str, text_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the per-row fingerprints, and one row per distinct fingerprint with its connected component."""
        columns = (
            col(key_col),
            xxhash64(text_col),
            self.fingerprint(text_col),
            round_robin_salt(),
        )
        fingerprinted = keep(
            docs.select(*columns).toDF("key", "digest", "fingerprint", "lane")
        )
        groups = keep(
            fingerprinted.groupBy(col("fingerprint").alias("node")).agg(
                F.min("key").alias("lowest_id"),
                F.min(struct(isnull("key").alias("nameless"), "key", "digest")).alias(
                    "best"
                ),
                collect_set("lane").alias("lanes"),
            )
        )
        return fingerprinted, with_component_ids(groups, self.links(groups))


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks extending ``base_mask``. Near duplicates that match under it match under one of them.

    The first free bits are assigned the unit vectors, so every mask gains a bit while more than ``radius`` are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not base_mask & bit
    ]
    return [
        base_mask
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _salted_join(
    entries: DataFrame, oversized_buckets: DataFrame, how: str
) -> DataFrame:
    """Join entries to oversized buckets, salting the join key to avoid partition skew."""
    salted = entries.withColumn("salt", pmod(F.hash("node"), lit(_NUM_SALTS)))
    replicated = oversized_buckets.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    return salted.join(replicated, ["bucket", "mask", "salt"], how)


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    offsets = lengths_to_offsets(counts)
    text_ids = offsets_to_segment_ids(offsets)
    first = np.arange(offsets[-1]) + (words.first[:-1] - offsets[:-1])[text_ids]
    begins = words.starts[first]
    ends = (
        words.starts[np.minimum(first + shingle_words, words.first[1:][text_ids])] - 1
    )

    # Count set bits one byte at a time: multiply each text's histogram of byte values by the bits of each value.
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    data = words.data.tobytes()
    bit_counts = np.zeros((len(counts), 8, 8))
    for start in range(0, len(text_ids), _HASHES_PER_BATCH):
        batch_slice = slice(start, start + _HASHES_PER_BATCH)
        spans = zip(begins[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [xxh64_intdigest(data[begin:end], _HASH_SEED) for begin, end in spans],
            "<u8",
        )
        bin_offsets = text_ids[batch_slice] * 256
        for i, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            bit_counts[:, i] += (
                np.bincount(bin_offsets + values, minlength=256 * len(counts)).reshape(
                    -1, 256
                )
                @ bits
            )
    majority = 2 * bit_counts.reshape(-1, 64) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _iter_bucket_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield forests from entries sorted by bucket, buffering each batch's last bucket since it may span batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["node"].to_numpy()]]
        )
        last_bucket_start = np.searchsorted(entries[0], entries[0, -1])
        yield _build_spanning_forest(*entries[:, :last_bucket_start], radius)
        pending = entries[:, last_bucket_start:]
    yield _build_spanning_forest(*pending, radius)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build a spanning forest of near duplicates by comparing each entry with every later entry in its bucket."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    forest = UnionFind(len(nodes))
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    active, step = np.arange(len(buckets)), 1
    while len(active := active[active + step < bucket_ends[active]]):
        matches = active[np.bitwise_count(bits[active] ^ bits[active + step]) <= radius]
        forest.link(node_indices[matches], node_indices[matches + step])
        step += 1
    return forest.links(nodes)
