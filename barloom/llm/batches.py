"""Arrow and NumPy views of a batch of texts, for the work that happens inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2**20
MAX_SLICE_ROWS = 4096
SPACE_BYTE = 0x20

_NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)


def iter_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Cuts a batch into runs of whole texts, so that working memory does not depend on the batch's size.

    A run has at most ``SLICE_ROWS`` texts and ``max_bytes`` bytes; a longer text is a run of its own.
    """
    bounds = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(fitting, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each run of values; zero for an empty run."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def to_utf8_buffer(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by ``suffix``, and the texts' offsets. Null texts are empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if suffix:
        values = pc.binary_join_element_wise(
            values, pa.scalar(b"", values.type), pa.scalar(suffix, values.type)
        )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Each run of a contiguous array as one binary value, without copying the data."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of some texts, split at ASCII white space and with A-Z in lower case.

    ``data`` holds every word followed by one space, so a run of words is one slice of it. Word ``i`` starts at byte
    ``starts[i]``, and text ``t`` at word ``first[t]``; both arrays end with the total.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        raw, offsets = to_utf8_buffer(texts, suffix=b" ")
        data = np.frombuffer(raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
        inside = data != SPACE_BYTE
        closing = np.zeros_like(inside)
        closing[1:] = inside[:-1] & ~inside[1:]
        data = data[inside | closing]
        starts = np.concatenate(([0], np.flatnonzero(data == SPACE_BYTE) + 1))
        return cls(data, starts, np.searchsorted(np.flatnonzero(closing), offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes of each word."""
        return np.diff(self.starts) - 1

    def encoded(self, chosen: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array]:
        """Each word's place in a list of the distinct words, and that list; given a mask, of the chosen words only."""
        words = to_binary_array(self.data, self.starts)
        words = (words if chosen is None else words.filter(chosen)).dictionary_encode()
        return words.indices.to_numpy(), pc.binary_slice(words.dictionary, 0, -1)
