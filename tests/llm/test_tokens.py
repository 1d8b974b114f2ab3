"""Exact round-trip tests for tokenization, token files and packing, with whole-text tokenization as the reference."""

from __future__ import annotations

import io
import os
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, pre_tokenizers

from barloom.llm.bit_packing import TokenFile, pack, min_bit_width, write_ids
from barloom.llm.packing import assemble_sequences, pack_pieces
from barloom.llm.plans import bit_packed_tokens, packed_pieces
from barloom.llm.token_files import read_tokens, read_token_index, write_token_files
from barloom.llm.tokenizing import BroadcastTokenizer
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    make_text_df,
)
from tests.support import collect_sorted_rows
from tests.support import settings as spark_settings

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
_FRAGMENTS = [
    *" \t\n\r \u0085 　\x1c.,'<=aAsΣéà1中̸́",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]


@cache
def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name, text, end_id):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def shared(spark):
    return {name: BroadcastTokenizer(spark, name) for name in (WORDS, BYTES)}


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=400, deadline=None, database=None)
@given(
    batch=strategies.lists(
        strategies.lists(strategies.sampled_from(_FRAGMENTS)).map("".join)
        | strategies.text()
    )
)
def test_chunked_encoding_matches_whole_text_encoding(shared, name, batch):
    ids, offsets = shared[name].encode(pa.array(batch, pa.string()), end_id=2)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        reference_token_ids(name, text, 2) for text in batch
    ]


def test_full_cache_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr("barloom.llm.tokenizing._SLOT_BITS", 4)
    monkeypatch.setattr("barloom.llm.tokenizing._MEMO_IDS", 300)
    tokenizer = BroadcastTokenizer(spark, BYTES)
    shared_prefix_texts = [
        f"{'a' * length}{suffix}"
        for length in (21, 22, 23, 24)
        for suffix in ("", "\0", "b", "c")
    ]
    for text in [
        text for _, text, *_ in make_edge_case_documents(long_words=500)
    ] + shared_prefix_texts * 2:
        assert tokenizer.encode(pa.array([text], pa.string()), end_id=1)[
            0
        ].tolist() == reference_token_ids(BYTES, text, 1)


def test_boundary_sensitive_tokenizer_encodes_whole_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_str(library(BYTES).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    ids, _ = BroadcastTokenizer(spark, str(tmp_path / "prefixed.json")).encode(
        pa.array(["one,two\nthree"]), end_id=0
    )
    assert ids.tolist() == [*tokenizer.encode("one,two\nthree").ids, 0]


@pytest.mark.parametrize("width", range(1, 33))
def test_id_ranges_round_trip_at_every_bit_width(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 9001, np.uint32)
    assert pack(ids[:8], width) == sum(
        int(token_id) << width * i for i, token_id in enumerate(ids[:8])
    ).to_bytes(width, "little")
    write_ids(buffer := io.BytesIO(), ids, width)
    assert len(buffer.getvalue()) < len(ids) * width / 8 + 100
    for start, count in (
        (0, 9001),
        (4095, 2),
        (4096, 4096),
        (9000, 1),
        (9001, 0),
        (0, 0),
    ):
        assert np.array_equal(
            TokenFile(buffer).ids(start, count), ids[start : start + count]
        )


def test_bit_width_is_minimal_and_overflow_or_truncation_raises():
    assert [
        min_bit_width(vocab_size) for vocab_size in (1, 2, 3, 32_768, 32_769, 49_408)
    ] == [1, 1, 2, 15, 16, 16]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)
    write_ids(buffer := io.BytesIO(), np.arange(100), 7)
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(io.BytesIO(buffer.getvalue()[:-1])).ids(0, 100)


def test_token_files_contain_all_documents_sorted_by_doc_id(spark, odd_corpus):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = collect_sorted_rows(
            bit_packed_tokens(spark, odd_corpus),
            "start",
            "doc_id",
            "n_tokens",
            "ids_crc32",
        )
    expected = [
        (doc_id, reference_token_ids(WORDS, text, 2))
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert sort_rows([row[1:] for row in actual]) == sort_rows(
        [(doc_id, len(ids), zlib.crc32(as_bytes(ids))) for doc_id, ids in expected]
    )
    starts, doc_ids, lengths, _ = zip(*actual)
    assert list(starts) == [0, *accumulate(lengths)][:-1]
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]


def test_reads_selected_documents_from_small_files_and_ignores_orphan_files(
    spark, shared, tmp_path
):
    rows = make_edge_case_documents(long_words=10)[:20]
    output_dir = str(tmp_path / "a corpus")
    write_token_files(
        documents(spark, rows), output_dir, shared[WORDS], end_id=2, file_tokens=700
    )
    assert len(list(Path(output_dir, "tokens").iterdir())) > 2
    Path(output_dir, "tokens", "0000000-00000-lost-attempt.bin").write_bytes(b"BPK1")
    selected_df = read_tokens(
        read_token_index(spark, output_dir).where("doc_id % 3 != 1"), output_dir
    )
    assert collect_sorted_rows(selected_df, "doc_id", "ids") == [
        (doc_id, as_bytes(reference_token_ids(WORDS, text, 2)))
        for doc_id, text, *_ in rows
        if doc_id % 3 != 1
    ]
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, rows), output_dir, shared[WORDS], end_id=2)


def assert_packed(pieces, expected, sequence_length):
    """Assert that sequences are contiguous, all but the last are full, and the pieces reconstruct the documents."""
    position, actual = 0, []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, sequence_length
        ) and piece.offset + piece.length <= sequence_length
        if piece.start == 0:
            actual.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (actual[-1][0], len(actual[-1][1]))
        actual[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("length", [1, 64])
def test_each_token_is_packed_exactly_once(spark, shared, length):
    rows = make_edge_case_documents(long_words=300)
    pieces_df = pack_pieces(
        documents(spark, rows).repartition(5),
        shared[BYTES],
        end_id=1,
        sequence_length=length,
    )
    assert_packed(
        pieces_df.collect(),
        [(doc_id, reference_token_ids(BYTES, text, 1)) for doc_id, text, *_ in rows],
        length,
    )


def test_long_document_piece_checksums_match_reference(spark, odd_corpus):
    doc_id, text, *_ = max(
        make_edge_case_documents(), key=lambda row: len(row[1] or "")
    )
    ids = reference_token_ids(BYTES, text, 1)
    pieces = packed_pieces(spark, odd_corpus).where(f"doc_id = {doc_id}").collect()
    assert sum(piece.length for piece in pieces) == pieces[0].doc_tokens == len(ids)
    assert all(
        piece.ids_crc32 == zlib.crc32(as_bytes(ids[piece.start :][: piece.length]))
        for piece in pieces
    )


@pytest.mark.parametrize(
    ("count", "last"), [(10, [1, 1]), (11, [1, 1, 1, 0, 0, 0, 0, 0])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, shared, count, last
):
    pieces_df = pack_pieces(
        make_text_df(spark, [None] * count), shared[BYTES], end_id=1, sequence_length=8
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=0, sequence_length=8).collect()
    )
    assert [row.input_ids for row in sequences] == [[1] * 8, last]
    offsets = defaultdict(list)
    for row in sequences:
        offsets[row.sequence_id] += [boundary.offset for boundary in row.boundaries]
    assert offsets == {0: list(range(8)), 1: list(range(count - 8))}
