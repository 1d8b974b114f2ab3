"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled texts with no negative examples.

Unlabelled text is a mixture of positives, with proportion ``prior``, and negatives. The loss on negatives can therefore
be estimated as the loss on unlabelled text minus ``prior`` times the loss on positives. The estimate is clamped at zero
to prevent overfitting (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017). The class
prior comes from best-bin estimation (Garg et al., "Mixture proportion estimation and PU learning", 2021).

The model is linear in two kinds of document-level features: how far text statistics fall above or below their typical
range in the positives, and word frequencies hashed to a fixed number of buckets.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from barloom.llm.batches import (
    Words,
    to_utf8_buffer,
    offsets_to_segment_ids,
    sum_segments,
)
from barloom.llm.frames import deterministic_uniform, make_text_udf, sample_texts

_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
    "=+^~@\\/_{}[]`",
    "\n",
]
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_NUM_WORD_BUCKETS = 256
_NUM_FEATURES = _NUM_STATISTICS + _NUM_WORD_BUCKETS
_RIDGE, _WORD_RIDGE = 2e-4, 0.5


@dataclass(frozen=True)
class QualityModel:
    """A linear quality classifier. ``prior`` is the estimated fraction of positives in the unlabelled data."""

    prior: float
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, higher for text that resembles the positives. Null text is treated as empty."""
        return make_text_udf(
            lambda texts: pa.array(self.score_features(extract_text_features(texts))),
            "double",
        )(text)

    def score_features(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            (
                _build_design_matrix(features, self.centre, self.spread) * self.weights
            ).sum(axis=1)
        )


def train_quality_model(
    docs: DataFrame,
    trusted_keys: DataFrame,
    text: str = "text",
    prior: float | None = None,
    sample_size: int = 20_000,
) -> QualityModel:
    """Train a model with all ``docs`` as unlabelled data and those matching ``trusted_keys`` as positives.

    The model is fitted on at most ``sample_size`` distinct texts from each set. At most that many keys are broadcast,
    and only features are collected. The prior is estimated unless given. With no positives, every text scores 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            extract_text_features(texts).ravel(), _NUM_FEATURES
        )

    def sample_features(df: DataFrame, fraction: float) -> np.ndarray:
        features = make_text_udf(featurize, "array<float>")(text).alias("features")
        table = sample_texts(df, text, fraction, sample_size, features).toArrow()
        return (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_FEATURES)
        )

    join_keys = trusted_keys.columns
    sampled_keys = (
        trusted_keys.distinct()
        .orderBy(deterministic_uniform(*join_keys), *join_keys)
        .limit(sample_size)
    )
    positives = sample_features(
        docs.join(broadcast(sampled_keys), join_keys, "left_semi"), 1.0
    )
    return fit(
        positives, sample_features(docs, sample_size / max(docs.count(), 1)), prior
    )


def fit(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Minimise the non-negative PU risk under the sigmoid loss, given one feature row per text."""
    if not len(positives) or not len(unlabelled):
        ones = np.ones(positives.shape[1])
        zero_weights = np.zeros(_build_design_matrix(positives, ones, ones).shape[1])
        return QualityModel(0.5 if prior is None else prior, ones, ones, zero_weights)
    low, centre, high = np.quantile(positives, [0.05, 0.5, 0.95], axis=0).astype(
        np.float32
    )
    spread = (high - low) / 2 + 0.02
    x_positive = _build_design_matrix(positives, centre, spread)
    x_unlabelled = _build_design_matrix(unlabelled, centre, spread)
    # Word features can separate any two small samples, so their regularisation decreases only as the samples grow.
    is_word_feature = np.arange(x_positive.shape[1]) > 2 * _NUM_STATISTICS
    penalties = _RIDGE + is_word_feature * _WORD_RIDGE / min(
        len(x_positive), len(x_unlabelled)
    )
    prior = (
        _estimate_prior(x_positive, x_unlabelled, penalties) if prior is None else prior
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores = _sigmoid(x_positive @ weights)
        unlabelled_scores = _sigmoid(x_unlabelled @ weights)
        positive_grad = (
            prior
            * (positive_scores * (1 - positive_scores))
            @ x_positive
            / len(x_positive)
        )
        negative_grad = (
            unlabelled_scores * (1 - unlabelled_scores)
        ) @ x_unlabelled / len(x_unlabelled) - positive_grad
        negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
        return negative_grad - positive_grad if negative_risk >= 0 else -positive_grad

    return QualityModel(
        prior, centre, spread, _minimize_with_adam(gradient, penalties * prior)
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return each text's byte-class fractions, word count, word length statistics and three repetition metrics.

    These are followed by the square roots of its hashed word frequencies.
    """
    data, offsets = to_utf8_buffer(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_segment_ids(offsets) * num_classes + byte_to_class[data],
        minlength=len(texts) * num_classes,
    )
    byte_fractions = (
        class_counts.reshape(-1, num_classes)[:, 1:]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = Words.of(texts)
    word_ids, vocabulary = words.encoded()
    text_ids = offsets_to_segment_ids(words.first)
    vocab_size = max(len(vocabulary), 1)
    num_words = np.maximum(words.counts, 1)
    text_word_keys, codes, counts = np.unique(
        text_ids * vocab_size + word_ids, return_inverse=True, return_counts=True
    )
    bigrams = (codes[:-1] * len(text_word_keys) + codes[1:])[
        text_ids[:-1] == text_ids[1:]
    ]
    bigrams.sort()
    repeated = bigrams[1:][bigrams[1:] == bigrams[:-1]] // max(len(text_word_keys), 1)
    buckets = (
        np.fromiter(map(zlib.crc32, vocabulary.to_numpy(zero_copy_only=False)), int)
        % _NUM_WORD_BUCKETS
    )
    bucket_counts = np.bincount(
        text_ids * _NUM_WORD_BUCKETS + buckets[word_ids],
        minlength=len(texts) * _NUM_WORD_BUCKETS,
    )
    return np.column_stack(
        [
            np.sqrt(byte_fractions),
            np.log1p(words.counts),
            np.log1p(sum_segments(words.lengths, words.first) / num_words),
            sum_segments(words.lengths <= 3, words.first) / num_words,
            np.log1p(np.bincount(text_word_keys // vocab_size, minlength=len(texts)))
            / np.log1p(num_words),
            np.sqrt(
                np.bincount(
                    text_word_keys // vocab_size, counts * (counts - 1.0), len(texts)
                )
            )
            / num_words,
            np.bincount(text_word_keys[repeated] // vocab_size, minlength=len(texts))
            / num_words,
            np.sqrt(bucket_counts.reshape(-1, _NUM_WORD_BUCKETS) / num_words[:, None]),
        ]
    ).astype(np.float32)


def _build_design_matrix(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Stack an intercept, each statistic's excess above and below its typical range, and centred word frequencies."""
    statistics, word_features = np.split(features - centre, [_NUM_STATISTICS], axis=1)
    scaled = statistics / spread[:_NUM_STATISTICS]
    excess = np.log1p(np.maximum(np.hstack([scaled, -scaled]) - 1, 0))
    return np.hstack(
        [np.ones((len(features), 1)), excess, word_features], dtype=np.float32
    )


def _estimate_prior(
    x_positive: np.ndarray, x_unlabelled: np.ndarray, penalties: np.ndarray
) -> float:
    """Estimate the class prior from the out-of-fold scores of a positive-versus-unlabelled classifier.

    There are two folds, and identical texts share a fold. Above a threshold that only positives pass, the ratio of the
    unlabelled to the positive pass rate is the prior. The chosen threshold minimises that ratio's upper confidence bound.
    """

    def fit_classifier(
        positive_fold: np.ndarray, unlabelled_fold: np.ndarray
    ) -> np.ndarray:
        def gradient(weights: np.ndarray) -> np.ndarray:
            positive_grad = (
                _sigmoid(-(positive_fold @ weights))
                @ positive_fold
                / max(len(positive_fold), 1)
            )
            return (
                _sigmoid(unlabelled_fold @ weights)
                @ unlabelled_fold
                / max(len(unlabelled_fold), 1)
                - positive_grad
            )

        return _minimize_with_adam(gradient, penalties)

    def split_folds(rows: np.ndarray) -> list[np.ndarray]:
        has_odd_hash = np.array([zlib.crc32(row) % 2 for row in rows], bool)
        return [rows[has_odd_hash], rows[~has_odd_hash]]

    models = list(
        map(fit_classifier, split_folds(x_positive), split_folds(x_unlabelled))
    )[::-1]
    thresholds, scores = (
        np.sort(np.concatenate(list(map(np.matmul, split_folds(rows), models))))
        for rows in (x_positive, x_unlabelled)
    )
    positive_pass_rate = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_pass_rate = 1 - np.searchsorted(scores, thresholds) / len(scores)
    margin = sum(
        np.sqrt(np.log(40) / (2 * len(sample))) for sample in (x_positive, x_unlabelled)
    )
    best = np.argmin((unlabelled_pass_rate + margin) / positive_pass_rate)
    return float(
        np.clip(unlabelled_pass_rate[best] / positive_pass_rate[best], 0.01, 1)
    )


def _minimize_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray],
    penalties: np.ndarray,
    steps: int = 300,
) -> np.ndarray:
    """Run full-batch Adam with a per-weight ridge penalty."""
    weights, first_moment, second_moment = np.zeros((3, len(penalties)))
    for step in range(1, steps + 1):
        grad = gradient(weights.astype(np.float32)) + penalties * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        weights = weights - 0.1 * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
