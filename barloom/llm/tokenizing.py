"""Encode texts as token ids using a ``tokenizers`` definition file.

Most tokenization time is spent on repeated words, so texts are split into pieces at boundaries that no token can span,
and only pieces missing from the worker's cache are encoded. The resulting ids match those of the unsplit text.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barloom.llm.batches import to_binary_array, to_utf8_buffer, lengths_to_offsets

# The cache uses about 90 MB per worker.
_SLOT_BITS = 21
_KEY_WORDS = 3
_MEMO_IDS = 2**23
_ENCODE_BATCH_SIZE = 256

_WHITESPACE_BYTES = b" \t\n\v\f\r"
# Final UTF-8 bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LAST_BYTES = {*range(0x80, 0x8F), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}
_PROBE_TEXT = "The cat's hat, and  the\tdog.\n\nIt was 12 345 café au lait!\r\n (x) e.g. self.name a_b-c/d\u00a0 end \n"


class BroadcastTokenizer:
    """A tokenizer that is broadcast once, so executors do not need access to its definition file.

    A relative ``path`` is resolved against ``TOKENIZER_DIR``. With ``split_special_tokens``, special token strings in
    the input are encoded as ordinary text; otherwise they map to their special token ids, which is the library default.
    """

    def __init__(
        self, spark: SparkSession, path: str, split_special_tokens: bool = False
    ) -> None:
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self.vocabulary_size = (
            max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._plain_specials = split_special_tokens
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_id`` after each text, and the per-text offsets. For use inside tasks."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _PieceEncoder(state["definition"], self._plain_specials)
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _PieceEncoder:
    """Encodes texts in pieces with a bounded cache. Splitting is disabled if it changes the ids of a probe text."""

    def __init__(self, definition: str, split_special_tokens: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = split_special_tokens
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = _PieceCache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts = _build_split_table(added_tokens)
        probe = " a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        if (
            self.encode(pa.array([probe]))[0].tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            self._cuts[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, bounds).dictionary_encode()
        ids, piece_offsets = to_utf8_buffer(
            self._memo.ids_of(pieces.dictionary, self._encode_anew).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(bounds, text_offsets)] // 4,
        )

    def _encode_anew(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        id_lists = [
            encoding.ids
            for batch in batched(decoded, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )


class _PieceCache:
    """A fixed-size, direct-mapped cache of token ids for short pieces. A collision evicts the existing entry.

    Each key stores the piece's bytes with its length in the last byte, so lookups are exact.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(
            2**_SLOT_BITS,
            [("key", "<u8", _KEY_WORDS), ("start", "<u4"), ("count", "<u2")],
        )
        self._ids = np.empty(_MEMO_IDS, np.uint32)
        self._used = 0

    def ids_of(
        self,
        pieces: pa.Array,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> pa.Array:
        """Return token ids as bytes for distinct ``pieces``. ``encode`` supplies ids and counts for cache misses."""
        keys, cacheable = _build_cache_keys(pieces)
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = (hashes ^ hashes >> 29 ^ word) * np.uint64(0x9E3779B97F4A7C15)
        slot_indices = (hashes >> 64 - _SLOT_BITS).astype(np.intp)
        slots = self._slots.take(slot_indices)
        hits = cacheable & (slots["key"] == keys).all(axis=1)

        cached_offsets = lengths_to_offsets(cached_counts := slots["count"][hits])
        shifts = np.repeat(slots["start"][hits] - cached_offsets[:-1], cached_counts)
        new_ids, new_counts = encode(pieces.filter(~hits))
        ids = np.concatenate([self._ids[shifts + np.arange(len(shifts))], new_ids])
        admit = cacheable[~hits]
        self._remember(
            slot_indices[~hits][admit],
            keys[~hits][admit],
            new_ids[admit.repeat(new_counts)],
            new_counts[admit],
        )
        order = np.where(hits, np.cumsum(hits), hits.sum() + np.cumsum(~hits)) - 1
        return to_binary_array(
            ids, lengths_to_offsets(np.concatenate([cached_counts, new_counts]))
        ).take(order)

    def _remember(
        self,
        slot_indices: np.ndarray,
        keys: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        if len(ids) > len(self._ids):
            return
        if self._used + len(ids) > len(self._ids):
            self._slots["key"], self._used = 0, 0
        entries = np.empty(len(slot_indices), self._slots.dtype)
        entries["key"], entries["start"], entries["count"] = (
            keys,
            self._used + lengths_to_offsets(counts)[:-1],
            counts,
        )
        self._slots[slot_indices] = entries
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)


def _build_cache_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a cache key for each piece, and a mask of the pieces that fit in a key without truncation."""
    data, offsets = to_utf8_buffer(pieces)
    width, lengths = 8 * _KEY_WORDS, np.diff(offsets)
    keys = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    keys *= np.tri(width + 1, width, -1, np.uint8)[np.minimum(lengths, width)]
    keys[:, -1] = np.minimum(lengths, width)
    return keys.view("<u8"), lengths < width


def _build_split_table(added_tokens: list[str]) -> np.ndarray:
    """Build a byte-pair lookup table of split points: where whitespace starts or punctuation follows a letter."""
    split_table = np.zeros((256, 256), bool)
    visible_bytes = [
        *range(0x21, 0x7F),
        *(set(range(0x80, 0xC0)) - _UNICODE_SPACE_LAST_BYTES),
    ]
    split_table[np.ix_(visible_bytes, list(_WHITESPACE_BYTES))] = True
    split_table[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in map(str.encode, added_tokens):
        split_table[list(token[:-1]), list(token[1:])] = False
    return split_table.ravel()
