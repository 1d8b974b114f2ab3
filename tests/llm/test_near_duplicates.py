"""Tests for SimHash and the pivot index against brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from barloom.llm.graph import with_component_ids
from barloom.llm.pivot_index import PivotIndex
from barloom.llm.plans import embedding_components, simhash_components
from barloom.llm.simhash import SimHash, build_covering_masks
from tests.builders import make_df
from tests.llm.corpus import (
    documents,
    lowercase_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows


def fingerprint(text):
    words = lowercase_words(text)
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_radius(fingerprints, radius=4):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= radius


def reference_component_roots(keys, adjacency):
    """Return the minimum non-null key in each row's connected component."""
    reachable = adjacency | np.eye(len(keys), dtype=bool)
    while not np.array_equal(
        next_reachable := reachable.astype(np.float32) @ reachable > 0, reachable
    ):
        reachable = next_reachable
    return [
        min((keys[i] for i in np.flatnonzero(row) if keys[i] is not None), default=None)
        for row in reachable
    ]


@pytest.fixture(scope="module")
def edited_rows():
    """Return edge-case rows plus successive one-word edits of a text, so distant versions match only transitively."""
    rng = random.Random(1)
    rows = make_edge_case_documents(long_words=3000)
    words = generate_text(rng, 500).split()
    for doc_id in rng.sample(range(200, 300), 60):
        words[rng.randrange(500)] = "edited"
        rows.append((doc_id, " ".join(words), None, None))
    return [*rows, (None, "all alone", None, None), (None, "ALL  alone", None, None)]


def test_fingerprints_and_components_match_brute_force(spark, edited_rows, tmp_path):
    doc_ids = [row[0] for row in edited_rows]
    fingerprints = [fingerprint(row[1]) for row in edited_rows]
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        reference_component_roots(doc_ids, within_hamming_radius(fingerprints)),
    )
    assert collect_sorted_rows(
        simhash_components(spark, write_corpus(tmp_path, documents=edited_rows))
    ) == sort_rows(list(expected))


def test_deduplicate_keeps_one_row_per_component(spark, edited_rows):
    doc_ids = [row[0] for row in edited_rows]
    component_ids = reference_component_roots(
        range(len(doc_ids)),
        within_hamming_radius([fingerprint(row[1]) for row in edited_rows]),
    )
    min_id_by_component = dict(
        zip(
            component_ids,
            reference_component_roots(
                doc_ids, np.equal.outer(component_ids, component_ids)
            ),
        )
    )
    docs = with_clashing_columns(documents(spark, edited_rows))
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (component_ids[edited_rows.index(row[:4])], row[0])
        for row in collect_sorted_rows(deduplicated_df)
    ]
    assert sorted(actual) == sorted(min_id_by_component.items())


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_masks_cover_all_bit_differences_at_radius(radius):
    masks = np.array(build_covering_masks(radius)).view(np.uint64)
    differing_bits = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    assert len(masks) == 2 ** (radius + 1) - 1
    assert np.logical_or.reduce([differing_bits & mask == 0 for mask in masks]).all()


def test_components_are_exact_with_oversized_buckets_and_few_edges_per_task(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    nodes = sorted(
        {
            -centre ^ sum(1 << bit for bit in rng.sample(range(22), 3))
            for _ in range(150)
        }
    )
    nodes += [rng.getrandbits(63) for _ in range(20)]
    nodes_df = make_df(
        spark,
        "node bigint, lowest_id bigint",
        [(node, doc_id) for doc_id, node in enumerate(nodes)],
    )
    edges_df = SimHash(radius=2, bucket_limit=8).links(nodes_df)
    components_df = with_component_ids(nodes_df, edges_df, links_per_task=50)
    expected = reference_component_roots(
        range(len(nodes)), within_hamming_radius(nodes, 2)
    )
    assert collect_sorted_rows(components_df, "lowest_id", "component_id") == list(
        enumerate(expected)
    )


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(rng, count):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, vectors):
    return make_df(
        spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
    )


def test_recall_is_high_at_similarity_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(0)
    base = random_unit_vectors(rng, 2000)
    vectors = np.vstack(
        [
            base,
            7 * make_vectors_at_cosine(rng, base[:1000], 0.9501),
            make_vectors_at_cosine(rng, base[1000:], 0.9499),
        ]
    )
    neighbour_counts = np.array(
        collect_sorted_rows(PivotIndex().components(make_embeddings_df(spark, vectors)))
    )[:, 1].reshape(4, 1000)
    assert (
        neighbour_counts[0].mean() >= 0.97
        and np.array_equal(neighbour_counts[0], neighbour_counts[2])
        and neighbour_counts.max() == 1
    )
    assert not neighbour_counts[[1, 3]].any()


def test_large_cluster_neighbour_counts_are_exact_across_blocks(spark):
    rng = np.random.default_rng(1)
    background = random_unit_vectors(rng, 400)
    cluster = make_vectors_at_cosine(rng, np.repeat(background[:1], 200, axis=0), 0.995)
    vectors = np.vstack([background, cluster, np.repeat(cluster[:2], 20, axis=0)])
    adjacency = vectors @ vectors.T >= 0.95
    expected = zip(
        range(len(vectors)),
        adjacency.sum(axis=1) - 1,
        reference_component_roots(range(len(vectors)), adjacency),
    )
    assert collect_sorted_rows(
        PivotIndex(block_size=64).components(make_embeddings_df(spark, vectors))
    ) == list(expected)


def test_neighbours_are_not_overcounted_when_cluster_exceeds_ball_radius(spark):
    rng = np.random.default_rng(2)
    centres = np.repeat(random_unit_vectors(rng, 2), 100, axis=0)
    cluster_vectors = [
        make_vectors_at_cosine(rng, centres, cosine) for cosine in (0.995, 0.987, 0.97)
    ]
    vectors = np.vstack([random_unit_vectors(rng, 400), *cluster_vectors])
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    actual = np.array(
        collect_sorted_rows(
            PivotIndex(block_size=32).components(make_embeddings_df(spark, vectors))
        )
    )[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.999 * expected.sum()


def test_invalid_vectors_have_no_neighbours(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e30]),
        (None, [1e-40, 0.0]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (24, [0.0, 0.0, 2.0]),
        (25, [0.0, 0.0, 1.0]),
    ]
    assert collect_sorted_rows(
        embedding_components(spark, write_corpus(tmp_path, embeddings=rows))
    ) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]


def test_vector_with_null_element_is_not_duplicate_of_vector_without_it(spark):
    rows = enumerate([[1.0, None, 2.0], [1.0, 2.0], [1.0, 2.01], [None, 1.0, 2.0]])
    embeddings_df = make_df(spark, "vec_id bigint, embedding array<double>", rows)
    assert collect_sorted_rows(PivotIndex().components(embeddings_df)) == [
        (0, 0, 0),
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
    ]
