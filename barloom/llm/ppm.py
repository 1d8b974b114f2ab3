"""Prediction by partial matching (Cleary and Witten, 1984) with escape method C and symbol exclusion.

A byte is coded in the longest context in which it was observed. Every longer context that exists costs an escape, whose
count is the number of distinct bytes still possible there. Those bytes are then excluded from all shorter contexts, and
below the empty context all remaining bytes are equally likely.

An n-gram is a byte with its context, packed into an integer with the oldest byte least significant. Dropping the oldest
byte is a right shift and gives the parent in the context trie. With fixed counts a byte's code length depends only on
its n-gram, so it needs to be computed only once per distinct n-gram in a corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barloom.llm.batches import Words

MAX_ORDER = 5
# Words never contain a line feed, so it can serve as both start-of-text padding and the end-of-text marker.
BOUNDARY_BYTE = 0x0A


def extract_ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and end-of-text marker, and each text's offset into those n-grams."""
    offsets = words.starts[words.first]
    stream = np.pad(np.insert(words.data, offsets[1:], BOUNDARY_BYTE), (order, 8))
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], "<i8", stream, strides=(1,)) & _low_bytes_mask(
        order + 1
    )
    for position in range(order):
        pad_indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[pad_indices] = ngrams[pad_indices] & ~_low_bytes_mask(
            order - position
        ) | int.from_bytes([BOUNDARY_BYTE] * (order - position))
    return ngrams, offsets


@dataclass(frozen=True)
class TrieLevel:
    """The nodes at one depth of the context trie or a subtree, stored as sorted n-grams with their counts."""

    order: int
    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, order: int, ngrams: np.ndarray, counts: np.ndarray) -> TrieLevel:
        unique_ngrams, inverse = np.unique(ngrams[counts > 0], return_inverse=True)
        return cls(
            order,
            unique_ngrams,
            np.bincount(inverse, counts[counts > 0], len(unique_ngrams)),
        )

    def down_to(self, order: int) -> list[TrieLevel]:
        """Return this level and its ancestors down to ``order``, longest context first."""
        if self.order == order:
            return [self]
        return [
            self,
            *TrieLevel.of(self.order - 1, self.grams >> 8, self.counts).down_to(order),
        ]

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        return _lookup_sorted(self.grams, self.counts, ngrams)

    def node_sums(self, values: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one row per n-gram of this level) by context and look up the sums for each of ``ngrams``."""
        contexts, inverse = np.unique(
            self.grams & _low_bytes_mask(self.order), return_inverse=True
        )
        sums = np.column_stack(
            [np.bincount(inverse, column, len(contexts)) for column in values.T]
        )
        return _lookup_sorted(contexts, sums, ngrams & _low_bytes_mask(self.order))


def log10_probabilities(levels: Sequence[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte given its context.

    ``levels`` must run from the n-grams' order down to zero. Any byte that follows a context also follows its parent,
    so only the bytes of the most recent escape need to be excluded.
    """
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_bytes, excluded_count = np.zeros((2, len(ngrams)))
    for level, parent in zip(levels, [*levels[1:], None]):
        parent_counts = parent.count(level.grams >> 8) if parent else level.counts
        columns = np.column_stack(
            [level.counts, np.ones(len(level.grams)), parent_counts]
        )
        total, distinct_bytes, parent_total = level.node_sums(columns, ngrams).T
        count = level.count(ngrams)
        escape_count = distinct_bytes - excluded_bytes
        has_symbols = escape_count > 0
        probability = (
            np.where(count > 0, count, escape_count)[has_symbols]
            / (total - excluded_count + escape_count)[has_symbols]
        )
        log_probs[pending[has_symbols]] += np.log10(probability)
        unseen = count == 0
        pending = pending[unseen]
        ngrams = ngrams[unseen] >> 8
        excluded_bytes = distinct_bytes[unseen]
        excluded_count = parent_total[unseen]
    log_probs[pending] -= np.log10(256 - excluded_bytes)
    return log_probs


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Look up ``queries`` in the sorted ``keys``, returning zeros for missing keys."""
    indices = np.searchsorted(keys, queries)
    present = np.append(keys, -1)[indices] == queries
    result = np.zeros((len(queries), *values.shape[1:]))
    result[present] = values[indices[present]]
    return result
