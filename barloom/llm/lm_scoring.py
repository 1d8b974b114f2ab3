"""Score documents with a byte-level model (``ppm``) pretrained on the corpus, and with a word unigram baseline.

1. The first scan counts all n-grams and words, pre-aggregating within each task before the shuffle. Nothing is pruned.
2. The context trie is partitioned into subtrees. Each subtree's n-gram code lengths are computed in a single task.
3. The second scan sums code lengths per document. The most frequent n-grams and words are broadcast, up to a size
   limit in bytes. The rest are joined, and since they are rare by construction, that join has no hot keys.

Each text is encoded as its words (with A-Z lower-cased), each followed by one space, and then an end marker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from barloom.llm import ppm
from barloom.llm.batches import Words, sum_segments, iter_slices
from barloom.sources.scratch import keep

SMOOTHING = 0.1
_MAX_COUNTER_BYTES = 48 * 2**20
_NGRAMS_PER_TASK = 2**18
# Words are never empty, so the empty string is a safe end-of-text marker.
_END_TOKEN = b""
_COUNTS_SCHEMA = pa.schema(
    {"gram": pa.int64(), "word": pa.binary(), "trained": pa.int64(), "seen": pa.int64()}
)


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 5,
    key: str = "doc_id",
    text: str = "text",
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Score every row using models trained on the rows where ``training`` is true (null is treated as false).

    Returns ``key``, ``n_tokens`` (words plus the end marker), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-0.1 unigrams), ``score`` (log10 probability under PPM with contexts of
    up to ``order`` bytes), ``n_bytes`` (encoded length, including the end marker) and ``bits_per_byte``. A null or
    empty text is scored as just the end marker. Duplicate rows are counted and scored separately. With no training
    rows, all bytes are equally likely. ``broadcast_bytes`` limits the size of each of the two broadcast tables and
    does not affect the result.
    """
    if not 1 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {ppm.MAX_ORDER}")
    texts = docs.select(key, text, coalesce(training, lit(False))).toDF(
        "key", "text", "training"
    )
    partial_counts = texts.drop("key").mapInArrow(
        lambda batches: _count(batches, order),
        "gram long, word binary, trained long, seen long",
    )
    counts = keep(
        partial_counts.groupBy("gram", "word").agg(
            F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
        )
    )
    ngrams = keep(
        _compute_ngram_log_probs(counts.where("gram IS NOT NULL").drop("word"), order)
    )

    words = counts.where("word IS NOT NULL")
    train_tokens, vocab_size = words.agg(
        coalesce(F.sum("trained"), lit(0)), count_if(col("trained") > 0)
    ).first()
    word_prob = (col("trained") + SMOOTHING) / (
        train_tokens + SMOOTHING * (vocab_size + 1)
    )
    words = words.select(
        "word",
        "seen",
        log10(word_prob).alias("log10"),
        (col("trained") > 0).alias("known"),
    )

    lookups = docs.sparkSession.sparkContext.broadcast(
        (
            _collect_most_frequent(ngrams, lit(16), broadcast_bytes),
            _collect_most_frequent(words, length("word") + 16, broadcast_bytes),
        )
    )
    schema = (
        f"key {texts.dtypes[0][1]}, n_bytes long, n_tokens long, n_known long, base_score double, score double,"
        "rare_grams array<long>, rare_words array<binary>"
    )
    scored = texts.drop("training").mapInArrow(
        lambda batches: _score_batches(batches, order, *lookups.value), schema
    )
    scored = keep(scored.withColumn("row", monotonically_increasing_id()))

    rare_ngrams = scored.select("row", explode("rare_grams").alias("gram")).join(
        ngrams, "gram"
    )
    rare_words = scored.select("row", explode("rare_words").alias("word")).join(
        words, "word"
    )
    rare_scores = rare_ngrams.selectExpr(
        "row", "log10 AS more_score", "0D AS more_base", "false AS known"
    ).union(rare_words.selectExpr("row", "0D", "log10", "known"))
    rare_totals = rare_scores.groupBy("row").agg(
        F.sum("more_score").alias("more_score"),
        F.sum("more_base").alias("more_base"),
        count_if("known").alias("more_known"),
    )
    score = col("score") + zeroifnull("more_score")
    return scored.join(rare_totals, "row", "left").select(
        col("key").alias(key),
        "n_tokens",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + zeroifnull("more_base")).alias("base_score"),
        score.alias("score"),
        "n_bytes",
        (-score * float(np.log2(10)) / col("n_bytes")).alias("bits_per_byte"),
    )


class _BoundedCounter:
    """A memory-bounded counter that pre-aggregates one key column within a task."""

    def __init__(self, key: str) -> None:
        self._key, self._parts = key, []

    def add(
        self, keys: np.ndarray | pa.Array, counts: np.ndarray, training: bool
    ) -> Iterator[pa.RecordBatch]:
        self._parts.append(
            pa.table({self._key: keys, "trained": counts * training, "seen": counts})
        )
        if sum(part.nbytes for part in self._parts) > _MAX_COUNTER_BYTES:
            self._parts = [self._merged()]
            if self._parts[0].nbytes > _MAX_COUNTER_BYTES / 2:
                yield from self.drain()

    def drain(self) -> Iterator[pa.RecordBatch]:
        if self._parts:
            merged = pa.concat_tables(
                [_COUNTS_SCHEMA.empty_table(), self._merged()],
                promote_options="default",
            )
            self._parts = []
            yield from merged.to_batches(2**16)

    def _merged(self) -> pa.Table:
        grouped = pa.concat_tables(self._parts).group_by(self._key, use_threads=False)
        return grouped.aggregate([("trained", "sum"), ("seen", "sum")]).rename_columns(
            [self._key, "trained", "seen"]
        )


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    ngram_counter = _BoundedCounter("gram")
    word_counter = _BoundedCounter("word")
    for batch in batches:
        for training in (True, False):
            texts = batch["text"].filter(
                batch["training"].to_numpy(zero_copy_only=False) == training
            )
            for rows in iter_slices(texts, 2 * 2**20):
                words = Words.of(texts[rows])
                yield from ngram_counter.add(
                    *np.unique(ppm.extract_ngrams(words, order)[0], return_counts=True),
                    training,
                )
                token_ids, vocab, _ = _dictionary_encode_tokens(words)
                yield from word_counter.add(vocab, np.bincount(token_ids), training)
    yield from ngram_counter.drain()
    yield from word_counter.drain()


def _dictionary_encode_tokens(words: Words) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Dictionary-encode words and end markers, returning the token ids, vocabulary and per-text offsets."""
    word_ids, vocab = words.encoded()
    return (
        np.insert(word_ids, words.first[1:], len(vocab)),
        pa.concat_arrays([vocab.cast(pa.binary()), pa.array([_END_TOKEN])]),
        words.first + np.arange(len(words.first)),
    )


def _compute_ngram_log_probs(counts: DataFrame, order: int) -> DataFrame:
    """Compute the log10 probability of each n-gram.

    Neither a subtree nor the broadcast top of the trie can exceed 256 ** 3 n-grams.
    """
    spark, depth = counts.sparkSession, min(order, 3)
    top_ngram = shiftright("gram", 8 * (order - depth + 1))
    top_counts = counts.groupBy(top_ngram).agg(F.sum("trained")).toArrow()
    top_levels = spark.sparkContext.broadcast(
        [column.to_numpy() for column in top_counts.columns]
    )

    def score_subtrees(subtrees: pa.Table) -> pa.Table:
        ngrams = subtrees["gram"].to_numpy()
        levels = ppm.TrieLevel.of(
            order, ngrams, subtrees["trained"].to_numpy()
        ).down_to(depth)
        levels += ppm.TrieLevel.of(depth - 1, *top_levels.value).down_to(0)
        return pa.table(
            {
                "gram": ngrams,
                "seen": subtrees["seen"],
                "log10": ppm.log10_probabilities(levels, ngrams),
            }
        )

    subtree_key = shiftright("gram", 8 * (order - depth)) % 256**depth
    num_buckets = max(
        spark.sparkContext.defaultParallelism, counts.count() // _NGRAMS_PER_TASK
    )
    bucketed = counts.withColumn("share", pmod(xxhash64(subtree_key), lit(num_buckets)))
    return bucketed.groupBy("share").applyInArrow(
        score_subtrees, "gram long, seen long, log10 double"
    )


def _collect_most_frequent(
    df: DataFrame, row_bytes: Column, max_bytes: int
) -> pa.Table:
    """Collect the most frequent rows that fit in ``max_bytes``, using a histogram of up to 512 bins for the cutoff."""
    frequency_bin = floor(8 * log2("seen"))
    histogram = sorted(
        df.groupBy(frequency_bin).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    within_limit = np.cumsum([size for _, size in histogram]) <= max_bytes
    min_bin = min(
        (bin_id for (bin_id, _), fits in zip(histogram, within_limit) if fits),
        default=512,
    )
    return df.where(frequency_bin >= min_bin).drop("seen").toArrow().combine_chunks()


def _score_batches(
    batches: Iterator[pa.RecordBatch], order: int, ngrams: pa.Table, words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores from the broadcast tables and list the unmatched n-grams and words.

    A lookup miss returns index -1, which selects the zero appended to each value array.
    """
    ngram_index = pd.Index(ngrams["gram"].to_numpy())
    ngram_log_probs = np.append(ngrams["log10"].to_numpy(), 0.0)
    word_index = pd.Index(words["word"].to_numpy())
    word_log_probs = np.append(words["log10"].to_numpy(), 0.0)
    is_known = np.append(words["known"].to_numpy(), False)
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            text_words = Words.of(batch["text"][rows])
            text_ngrams, ngram_offsets = ppm.extract_ngrams(text_words, order)
            ngram_positions = ngram_index.get_indexer(text_ngrams)
            token_ids, vocab, token_offsets = _dictionary_encode_tokens(text_words)
            word_positions = word_index.get_indexer(
                vocab.to_numpy(zero_copy_only=False)
            )[token_ids]
            rare_ngrams = np.flatnonzero(ngram_positions < 0)
            rare_words = np.flatnonzero(word_positions < 0)
            yield pa.record_batch(
                {
                    "key": batch["key"][rows],
                    "n_bytes": np.diff(ngram_offsets),
                    "n_tokens": np.diff(token_offsets),
                    "n_known": sum_segments(
                        is_known[word_positions], token_offsets, np.int64
                    ),
                    "base_score": sum_segments(
                        word_log_probs[word_positions], token_offsets
                    ),
                    "score": sum_segments(
                        ngram_log_probs[ngram_positions], ngram_offsets
                    ),
                    "rare_grams": _to_list_array(
                        text_ngrams[rare_ngrams],
                        np.searchsorted(rare_ngrams, ngram_offsets),
                    ),
                    "rare_words": _to_list_array(
                        vocab.take(token_ids[rare_words]),
                        np.searchsorted(rare_words, token_offsets),
                    ),
                }
            )


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
