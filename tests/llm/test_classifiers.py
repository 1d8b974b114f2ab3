"""Tests for the quality classifier and language identification, evaluated by accuracy on held-out rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from barloom.llm import pu_quality
from barloom.llm.frames import sample_texts
from barloom.llm.language_id import Ftrl, train_language_model
from barloom.llm.plans import language_predictions, quality_scores
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    make_text_df,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows


def hash_fold(key, num_folds):
    return zlib.crc32(str(key).encode()) % num_folds


def test_predicts_quality_on_held_out_documents(spark, sample_corpus):
    scores = quality_scores(spark, sample_corpus).toPandas()
    assert (
        scores["held_out"]
        == (scores["doc_id"].map(lambda doc_id: hash_fold(doc_id, 4)) == 2)
    ).all()
    assert (scores["predicted"] == (scores["score"] >= 0.7)).all()
    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{sample_corpus}/labels.parquet")
    )
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9


def test_training_ignores_negative_and_held_out_labels(spark, odd_corpus, tmp_path):
    labels = [(n, 1) for n in range(112) if (n < 20) != (hash_fold(n, 4) == 2)] + [
        (3, 0)
    ]
    relabelled_corpus = write_corpus(
        tmp_path, documents=make_edge_case_documents(), labels=labels
    )
    scores = collect_sorted_rows(quality_scores(spark, odd_corpus), "doc_id", "score")
    assert scores == collect_sorted_rows(
        quality_scores(spark, relabelled_corpus), "doc_id", "score"
    )
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[100] == dict(scores)[101] < 0.7 < dict(scores)[0]


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_class_prior_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    unlabelled = rng.normal(size=(6000, 3)) + np.outer(~is_positive, [7, 0, -5])
    model = pu_quality.fit(rng.normal(size=(3000, 3)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert np.mean((model.score_features(unlabelled) >= 0.7) == is_positive) >= 0.98


def test_separates_texts_that_differ_only_in_vocabulary():
    rng = random.Random(1)

    def make_features(count, prefix):
        words = [f"{prefix}{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
        return pu_quality.extract_text_features(
            pa.array([" ".join(rng.choices(words, k=40)) for _ in range(count)])
        )

    model = pu_quality.fit(
        make_features(400, "good"),
        np.vstack([make_features(300, "good"), make_features(300, "spam")]),
    )
    assert (
        model.score_features(make_features(50, "spam")).max()
        < 0.7
        <= model.score_features(make_features(50, "good")).min()
    )


def test_features_are_independent_of_batching():
    texts = [text for _, text, *_ in make_edge_case_documents(long_words=100)]
    unbatched_features = np.vstack(
        [
            pu_quality.extract_text_features(pa.array([text], pa.string()))
            for text in texts
        ]
    )
    assert np.allclose(
        pu_quality.extract_text_features(pa.array(texts)), unbatched_features
    )


def test_scores_are_neutral_without_positive_labels(spark):
    docs = make_text_df(spark, ["some text", None])
    model = pu_quality.train_quality_model(docs, docs.select("doc_id").limit(0))
    assert collect_sorted_rows(docs.select(model.score("text"))) == [(0.5,), (0.5,)]


def test_predicts_language_on_held_out_documents(spark, sample_corpus):
    predictions = language_predictions(spark, sample_corpus).toPandas()
    assert (
        predictions["held_out"]
        == (predictions["doc_id"].map(lambda doc_id: hash_fold(doc_id, 3)) == 1)
    ).all()
    held_out = predictions[predictions["held_out"]].merge(
        pd.read_parquet(f"{sample_corpus}/documents.parquet")
    )
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus):
    predictions = collect_sorted_rows(
        language_predictions(spark, odd_corpus), "doc_id", "lang_pred", "score"
    )
    assert len(predictions) == len(make_edge_case_documents())
    assert [row for row in predictions if row[1] not in ("aa", "bb")] == [
        (doc_id, "und", 0) for doc_id in (100, 101, 102, 105)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    languages = ["aa"] * 600 + ["bb"] * 60 + ["cc"] * 15
    return documents(
        spark,
        [
            (n, generate_text(rng, 40, lang), lang, None)
            for n, lang in enumerate(languages)
        ],
    )


def test_learns_rare_language_and_rejects_unknown_script(spark, labelled):
    model = train_language_model(labelled, sample_size=150)
    rng = random.Random(4)
    text_with_misleading_prefix = (
        f"{generate_text(rng, 30, 'aa')} {generate_text(rng, 20_000, 'bb')}"
    )
    texts = [
        generate_text(rng, 10, "cc").upper(),
        text_with_misleading_prefix,
        "中文文本",
        "́ 12",
    ]
    docs = with_clashing_columns(make_text_df(spark, texts))
    assert collect_sorted_rows(
        model.identify(docs).where("score >= 0.5"), "doc_id", "lang_pred"
    ) == [(0, "cc"), (1, "bb")]
    assert collect_sorted_rows(
        model.filter(docs, languages=["cc"])
    ) == collect_sorted_rows(docs.where("doc_id = 0"))


def test_learns_language_dominated_by_duplicates(spark, labelled):
    rng = random.Random(6)
    duplicates_df = documents(
        spark, [(1000, generate_text(rng, 5, "cc"), "cc", None)] * 20_000
    )
    model = train_language_model(labelled.union(duplicates_df), sample_size=150)
    assert collect_sorted_rows(
        model.identify(make_text_df(spark, [generate_text(rng, 30, "cc")])), "lang_pred"
    ) == [("cc",)]


def test_sample_size_cap_preserves_class_balance(spark):
    df = spark.range(20_000).selectExpr("string(id) AS text", "id < 200 AS rare")
    sample_df = sample_texts(
        df, "text", expr("if(rare, 1, 0.01D)"), 200, "text", "rare"
    )
    assert sample_df.count() == 200 and 70 <= sample_df.where("rare").count() <= 130


def test_stronger_l1_penalty_increases_sparsity(labelled):
    dense, sparse = (
        train_language_model(labelled, optimiser=Ftrl(l1=l1)) for l1 in (0.0, 1.0)
    )
    assert 0 < len(sparse.active) < len(dense.active) / 2


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(5)

    def make_noisy_docs(count):
        true_langs = rng.choices(["aa", "bb"], k=count)
        labels = [
            lang if rng.random() < 0.8 else {"aa": "bb", "bb": "aa"}[lang]
            for lang in true_langs
        ]
        return documents(
            spark,
            [
                (0, generate_text(rng, 12, lang), label, None)
                for lang, label in zip(true_langs, labels)
            ],
        )

    predictions = (
        train_language_model(make_noisy_docs(2000))
        .identify(make_noisy_docs(1000))
        .toPandas()
    )
    assert predictions["score"].mean() == pytest.approx(
        (predictions["lang_pred"] == predictions["lang"]).mean(), abs=0.06
    )


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, [(1, "some text", None, None)])
    assert collect_sorted_rows(
        train_language_model(docs).identify(docs), "lang_pred", "score"
    ) == [("und", 0)]
