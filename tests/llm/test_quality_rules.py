"""Tests for the quality rule cascade. The low-quality texts are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error, when

from barloom.llm.plans import rule_verdicts
from barloom.llm.quality_rules import (
    REPETITIVE,
    STANDARD_RULES,
    TOO_SHORT,
    RuleCascade,
    Rule,
    CascadeStep,
    plan_cascade,
)
from barloom.llm.sql import RULE_VERDICTS_SQL
from tests.llm.corpus import generate_text, make_text_df, with_clashing_columns
from tests.support import diff_results, collect_sorted_rows


def make_fixed_order_cascade(rules):
    return RuleCascade(tuple(CascadeStep(rule, 1, 0) for rule in rules))


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus", "empty_corpus"])
def test_rule_verdicts_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE documents AS SELECT doc_id, text FROM '{corpus_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(RULE_VERDICTS_SQL))
    assert diff_results(rule_verdicts(spark, corpus_dir).toArrow(), expected) is None


def test_words_in_repeated_ngrams_are_counted_once(spark):
    ngram = "a b c d e f g h"
    texts = [ngram, f"{ngram} x {ngram}", f"{ngram} i y {ngram} i", "z " * 9]
    texts += ["z " * 8, f"{ngram} {ngram.upper()}", None]
    result_df = make_fixed_order_cascade([]).judge(
        make_text_df(spark, texts), report=["n_repeat_words"]
    )
    assert [
        count for _, count in collect_sorted_rows(result_df, "doc_id", "n_repeat_words")
    ] == [0, 16, 18, 9, 0, 0, 0]


def test_low_quality_texts_are_rejected_by_expected_rule(spark):
    words = generate_text(random.Random(1), 60).split()
    text_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:19]),
        "repetitive": " ".join(words + words[:20]),
        "symbol_heavy": "## ".join(words),
        "shouting": " ".join(words).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": "\nsame\nsame\n".join(
            " ".join(words[n : n + 6]) for n in range(0, 60, 6)
        ),
        "odd_word_length": " ".join(word * 12 for word in words),
        "no_letters": " ".join(map(str, range(100, 160))),
    }
    docs = with_clashing_columns(make_text_df(spark, list(text_by_rule.values())))
    cascade = make_fixed_order_cascade(STANDARD_RULES)
    assert collect_sorted_rows(cascade.judge(docs), "doc_id", "rejected_by") == list(
        enumerate(text_by_rule)
    )
    assert collect_sorted_rows(cascade.filter(docs)) == collect_sorted_rows(
        docs.where("doc_id = 0")
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda metrics: when(metrics["n_words"] < 20, raise_error("reached")).cast(
            "boolean"
        ),
    )
    docs = make_text_df(spark, ["short", generate_text(random.Random(1), 30)])
    assert collect_sorted_rows(
        make_fixed_order_cascade([TOO_SHORT, raising_rule]).judge(docs),
        "doc_id",
        "kept",
    ) == [(0, False), (1, True)]


def test_rules_are_ordered_by_rejection_rate_per_cost_on_remaining_rows(spark):
    rng = random.Random(2)
    docs = make_text_df(
        spark,
        [generate_text(rng, 300) if n % 2 else "spam " * 300 for n in range(60)]
        + ["eggs"] * 5,
    )
    spam_rule, eggs_rule, no_match_rule = (
        Rule(prefix, lambda metrics, prefix=prefix: metrics["text"].startswith(prefix))
        for prefix in ("spam", "eggs", "?")
    )
    steps = plan_cascade(docs, [no_match_rule, REPETITIVE, eggs_rule, spam_rule]).steps
    assert {step.rule.name for step in steps[:2]} == {"spam", "eggs"}
    assert [(step.rule.name, step.rejection_rate) for step in steps[2:]] == [
        ("?", 0),
        ("repetitive", 0),
    ]


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample_corpus):
    plan = (
        rule_verdicts(spark, sample_corpus)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
