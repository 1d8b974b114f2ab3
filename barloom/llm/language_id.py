"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are lower-cased, and all characters except letters and combining marks are replaced with spaces. The 1-, 2- and
3-grams are hashed into a fixed number of buckets, which bounds the model size for any corpus. Weights are trained using
FTRL-Proximal with L1 and L2 penalties (McMahan et al., "Ad click prediction: a view from the trenches", 2013), which
leaves most of them at exactly zero. Probabilities are then calibrated by temperature scaling on a holdout set.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    substring,
    try_element_at,
    xxhash64,
)

from barloom.llm.batches import (
    SPACE_BYTE,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    iter_slices,
)
from barloom.llm.frames import (
    deterministic_uniform,
    make_text_udf,
    sample_texts,
    with_struct_fields,
)

UNDETERMINED = "und"
_BUCKET_BITS = 18
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
# Each sampled text is augmented with excerpts of these lengths, so that the model is calibrated for short texts.
_EXCERPT_CHARS = (16, 80)


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class _NgramMatrix:
    """A sparse matrix in CSR format, with one row per text and one column per hash bucket."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> _NgramMatrix:
        """Convert counts to TF-IDF, with sublinear term frequencies and L2-normalised rows."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.buckets]
        norms = np.sqrt(sum_segments(values * values, self.offsets)).astype(np.float32)
        return _NgramMatrix(
            self.buckets, values / np.repeat(norms, np.diff(self.offsets)), self.offsets
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one row per language and one column per ``active`` bucket. All other buckets have zero weight.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its probability, ``score``. Ties go to the language that sorts first.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        return with_struct_fields(docs, self._prediction(text), ["lang_pred", "score"])

    def filter(
        self,
        docs: DataFrame,
        text: str = "text",
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the documents classified as one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
        """
        prediction = self._prediction(text)
        allowed_languages = list(self.languages if languages is None else languages)
        return docs.where(
            prediction.lang_pred.isin(allowed_languages)
            & (prediction.score >= min_score)
        )

    def _prediction(self, text: str) -> Column:
        return make_text_udf(self._predict, "lang_pred string, score double")(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            ngrams = _count_ngrams(texts)
            has_ngrams = np.diff(ngrams.offsets) > 0
            probs = _softmax(
                self._logits(ngrams.tf_idf(self.idf))[has_ngrams] / self.temperature
            )
            labels[has_ngrams], scores[has_ngrams] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predicted_languages, scores], ["lang_pred", "score"]
        )

    def _logits(self, rows: _NgramMatrix) -> np.ndarray:
        columns = np.full(_NUM_BUCKETS, -1, np.int32)
        columns[self.active] = np.arange(len(self.active))
        hits = np.flatnonzero(columns[rows.buckets] >= 0)
        columns, values, offsets = (
            columns[rows.buckets[hits]],
            rows.values[hits],
            np.searchsorted(hits, rows.offsets),
        )
        return np.column_stack(
            [
                sum_segments(weights[columns] * values, offsets)
                for weights in self.weights
            ]
        )


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_size: int = 4000,
    max_languages: int = 256,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the rows whose ``language`` is neither null nor ``und``.

    Document frequencies are computed over all of these rows. The weights are fitted on at most ``sample_size`` distinct
    texts, sampled about equally from the top ``max_languages`` languages by distinct text count. Duplicates are not
    counted, so they cannot lower a language's sampling fraction. A fifth of the sample is held out for calibration.
    """
    df = labelled.select(text, col(language).cast("string")).toDF("text", "lang")
    df = df.where(col("lang") != UNDETERMINED)
    counts_df = df.groupBy("lang").agg(
        approx_count_distinct(xxhash64("text")).alias("texts")
    )
    text_counts = dict(
        counts_df.orderBy(desc("texts"), "lang").limit(max_languages).collect()
    )
    idf = _compute_idf(df)
    if not text_counts:
        return LanguageModel((), idf, np.empty(0, int), np.empty((0, 0)))
    languages = tuple(sorted(text_counts))
    fractions = {
        lang: sample_size / len(text_counts) / count
        for lang, count in text_counts.items()
    }
    examples, labels, is_holdout = _sample_training_examples(
        df, languages, fractions, sample_size
    )
    examples = examples.tf_idf(idf)
    has_ngrams = np.diff(examples.offsets) > 0
    model = LanguageModel(
        languages,
        idf,
        *_fit_ftrl(
            examples, labels, has_ngrams & ~is_holdout, len(languages), optimiser
        ),
    )
    temperature = _fit_temperature(
        model._logits(examples)[has_ngrams & is_holdout],
        labels[has_ngrams & is_holdout],
    )
    return LanguageModel(languages, idf, model.active, model.weights, temperature)


def _count_ngrams(texts: pa.Array) -> _NgramMatrix:
    """Count n-grams per hash bucket for each text. A text with no letters produces an empty row."""
    padded = [
        f" {raw.decode(errors='replace')} "
        for raw in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    char_map = np.full(codepoints.max() + 1, SPACE_BYTE, np.uint32)
    is_letter = np.zeros(codepoints.max() + 1, bool)
    for codepoint in np.flatnonzero(np.bincount(codepoints)):
        if (category := unicodedata.category(chr(codepoint))[0]) in "LM":
            char_map[codepoint], is_letter[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )
    has_letters = np.logical_or.reduceat(is_letter.take(codepoints), offsets[:-1])
    codepoints = char_map.take(codepoints)
    row_bits = (offsets_to_segment_ids(offsets) << _BUCKET_BITS).astype(np.uint32)

    # An n-gram may begin or end with a space but never spans one, so it cannot cross a text boundary.
    keys, hashes, non_space = (
        [],
        np.zeros(len(codepoints) + 1, np.uint32),
        codepoints != SPACE_BYTE,
    )
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ codepoints[size - 1 :]) * np.uint32(
            0x9E3779B1
        )
        masks = [non_space[i : i + len(hashes)] for i in range(size)]
        is_valid = (
            np.logical_and.reduce(masks[1:-1])
            if size > 2
            else np.logical_or.reduce(masks)
        )
        keys.append((row_bits[: len(hashes)] | hashes >> 32 - _BUCKET_BITS)[is_valid])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    keep_mask = has_letters[keys >> _BUCKET_BITS]
    keys, counts = keys[keep_mask], counts[keep_mask]
    return _NgramMatrix(
        keys % _NUM_BUCKETS,
        counts,
        np.searchsorted(keys >> _BUCKET_BITS, np.arange(len(offsets))),
    )


def _compute_idf(df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task emits one count per bucket; an extra last bucket holds the number of texts."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for rows in iter_slices(batch["text"]):
                totals[:-1] += np.bincount(
                    _count_ngrams(batch["text"][rows]).buckets, minlength=_NUM_BUCKETS
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    freqs = (
        df.select("text")
        .mapInArrow(count_doc_freqs, "bucket long, texts long")
        .groupBy("bucket")
        .sum("texts")
        .toArrow()
    )
    totals = np.zeros(_NUM_BUCKETS + 1)
    totals[freqs[0].to_numpy()] = freqs[1].to_numpy()
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_training_examples(
    df: DataFrame,
    languages: tuple[str, ...],
    fractions: dict[str, float],
    sample_size: int,
) -> tuple[_NgramMatrix, np.ndarray, np.ndarray]:
    """Return the n-gram counts, label indices and holdout mask for a sample of texts and their excerpts."""

    def encode_ngram_counts(texts: pa.Array) -> pa.Array:
        ngrams = _count_ngrams(texts)
        pairs = np.column_stack([ngrams.buckets, ngrams.values]).astype(np.int32)
        return pa.LargeListArray.from_arrays(2 * ngrams.offsets, pairs.ravel())

    ngram_udf = make_text_udf(encode_ngram_counts, "array<int>")
    variants = [col("text")]
    for size in _EXCERPT_CHARS:
        start = deterministic_uniform("text", seed=size) * greatest(
            length("text") - size, lit(0)
        )
        variants.append(substring("text", start.cast("int") + 1, size))
    fraction = try_element_at(
        create_map(*(lit(x) for item in fractions.items() for x in item)), col("lang")
    )
    ngrams = array(*map(ngram_udf, variants)).alias("grams")
    sample = sample_texts(df, "text", fraction, sample_size, "lang", ngrams).toArrow()

    labels = np.array(
        [languages.index(lang) for lang in sample["lang"].to_pylist()], int
    )
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(labels == label)[4::5]] = True
    ngram_lists = sample["grams"].combine_chunks().flatten()
    pairs = ngram_lists.flatten().to_numpy().reshape(-1, 2)
    examples = _NgramMatrix(
        pairs[:, 0],
        pairs[:, 1],
        lengths_to_offsets(ngram_lists.value_lengths().to_numpy() // 2),
    )
    return (
        examples,
        np.repeat(labels, len(variants)),
        np.repeat(is_holdout, len(variants)),
    )


def _fit_ftrl(
    examples: _NgramMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    num_classes: int,
    optimiser: Ftrl,
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the buckets that have a non-zero weight, along with their weights.

    Updates are sparse: each touches only the buckets present in its example.
    """
    buckets = np.flatnonzero(np.bincount(examples.buckets))
    bucket_to_index = np.zeros(_NUM_BUCKETS, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    linear_sums, squared_sums = np.zeros((2, len(buckets), num_classes), np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - optimiser.l1, 0)
        return -thresholded / (
            (optimiser.beta + np.sqrt(n)) / optimiser.alpha + optimiser.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(optimiser.epochs):
        for i in rng.permutation(np.flatnonzero(train_mask)):
            span = slice(*examples.offsets[i : i + 2])
            indices = bucket_to_index[examples.buckets[span]]
            values = examples.values[span]
            z, n = linear_sums[indices], squared_sums[indices]
            weights = compute_weights(z, n)
            errors = _softmax(values @ weights)
            errors[labels[i]] -= 1
            gradient = np.outer(values, errors)
            squared_sums[indices] = new_n = n + gradient**2
            linear_sums[indices] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / optimiser.alpha * weights
            )
    weights = compute_weights(linear_sums, squared_sums)
    active = weights.any(axis=1)
    return buckets[active], np.ascontiguousarray(weights[active].T)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy by grid search.

    Targets are smoothed as in Platt scaling, so a perfectly classified sample cannot drive the temperature to zero.
    """
    if not len(labels) or logits.shape[1] == 1:
        return 1.0
    targets = (np.eye(logits.shape[1])[labels] * len(labels) + 1) / (
        len(labels) + logits.shape[1]
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(
            np.sum(
                targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
            )
        )

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
