from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from barloom.llm import ppm
from barloom.llm.batches import Words
from barloom.llm.lm_scoring import score_documents
from barloom.llm.plans import ppm_scores
from barloom.llm.sql import UNIGRAM_SCORES_SQL
from tests.llm.corpus import (
    documents,
    lowercase_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    make_text_df,
)
from tests.support import diff_results, collect_sorted_rows


def context_byte_pairs(text, order):
    data = (
        b"\n" * order + b"".join(word + b" " for word in lowercase_words(text)) + b"\n"
    )
    return [(data[end - order : end], data[end]) for end in range(order, len(data))]


def reference_ppm_scores(training_texts, texts_to_score, order):
    """Compute reference PPM (method C) scores byte by byte, using an explicit exclusion set."""
    trie = defaultdict(Counter)
    for text in training_texts:
        for context, byte in context_byte_pairs(text, order):
            for start in range(order + 1):
                trie[context[start:]][byte] += 1

    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in trie[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * counts[byte] / (sum(counts.values()) + len(counts))
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return [
        sum(math.log10(probability(*pair)) for pair in context_byte_pairs(text, order))
        for text in texts_to_score
    ]


@pytest.mark.parametrize(("order", "broadcast_bytes"), [(5, 2**24), (4, 3000), (1, 0)])
def test_scores_match_reference_ppm_for_any_broadcast_limit(
    spark, order, broadcast_bytes
):
    rows = make_edge_case_documents(long_words=2000)
    training_texts = [
        text for doc_id, text, *_ in rows if doc_id is not None and doc_id % 2
    ]
    reference_scores = reference_ppm_scores(
        training_texts, [text for _, text, *_ in rows], order
    )
    vocab = {word for text in training_texts for word in lowercase_words(text)}
    expected = sort_rows(
        [
            (doc_id, 1 + sum(word in vocab for word in lowercase_words(text)), score)
            for (doc_id, text, *_), score in zip(rows, reference_scores)
        ]
    )
    scores_df = score_documents(
        documents(spark, rows),
        col("doc_id") % 2 != 0,
        order,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_sorted_rows(scores_df, "doc_id", "n_known", "score") == [
        (*row[:2], pytest.approx(row[2], 1e-9)) for row in expected
    ]


@pytest.mark.parametrize("context", [b"\n\n\n", b"ka ", b"zka", b"zzz"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams, _ = ppm.extract_ngrams(
        Words.of(pa.array([generate_text(random.Random(0), 500)])), 3
    )
    levels = ppm.TrieLevel.of(3, ngrams, np.ones(len(ngrams))).down_to(0)
    continuations = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    assert np.sum(
        10 ** ppm.log10_probabilities(levels, continuations)
    ) == pytest.approx(1)


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus", "empty_corpus"])
def test_unigram_baseline_matches_reference_sql(spark, request, corpus, tmp_path):
    corpus_dir = request.getfixturevalue(corpus)
    docs_table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    is_held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in docs_table["doc_id"].to_pylist()
    ]
    pq.write_table(
        docs_table.append_column("held_out", pa.array(is_held_out, pa.bool_())),
        tmp_path / "marked.parquet",
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE documents AS FROM '{tmp_path}/marked.parquet'"
        )
        expected = pa.table(connection.sql(UNIGRAM_SCORES_SQL))
    assert (
        diff_results(
            ppm_scores(spark, corpus_dir).select(expected.column_names).toArrow(),
            expected,
        )
        is None
    )


def test_unseen_in_domain_text_has_fewer_bits_per_byte_than_out_of_domain_text(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 200),
        generate_text(rng, 200)[::-1],
        generate_text(rng, 200, "bb"),
        generate_text(rng, 5000),
    ]
    in_domain_row, reversed_row, other_lang_row, _ = collect_sorted_rows(
        score_documents(make_text_df(spark, texts), col("doc_id") == 3)
    )
    assert in_domain_row[-1] < reversed_row[-1] < other_lang_row[-1]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(
        make_text_df(spark, [None, "two words"]), lit(None).cast("boolean")
    )
    assert collect_sorted_rows(scores_df, "n_bytes", "bits_per_byte") == [
        pytest.approx((1, 8)),
        pytest.approx((11, 8)),
    ]
