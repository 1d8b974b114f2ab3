from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import create_map, lit

from barloom.llm.mixing import Margin, fit_mixture, with_tokens_and_topic
from barloom.llm.plans import raked_mixture
from barloom.llm.raking import Raking
from tests.builders import make_df
from tests.llm.corpus import (
    make_edge_case_documents,
    make_text_df,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, settings

TARGETS = {
    "source": {"hot": 0.4, "small": 0.4, None: 0.2},
    "lang": {"aa": 0.5, "bb": 0.5},
    "topic": {"0": 0.3, "1": 0.7},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents with a skewed source and correlated languages, so margins cannot be fitted independently."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["hot", "small", None, "unwanted"], [10, 3, 2, 1])[0]
        lang = "aa" if rng.random() < (0.8 if source == "hot" else 0.4) else "bb"
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(2),
                rng.choice([None, -1, *range(50, 150)]),
            )
        )
    return make_df(
        spark,
        "doc_id bigint, source string, lang string, topic int, n_tokens bigint",
        rows,
    )


def shares(df, column, weight_expr="greatest(n_tokens, 0)"):
    totals = dict(
        df.selectExpr(f"string({column}) AS level", f"{weight_expr} AS n")
        .groupBy("level")
        .sum("n")
        .collect()
    )
    return {
        level: total / sum(totals.values()) for level, total in totals.items() if total
    }


def get_report_values(mixture, metric, column="source"):
    return dict(
        mixture.report().where(f"column = '{column}'").select("value", metric).collect()
    )


def sampled_fraction(mixture):
    return sum(get_report_values(mixture, "expected").values()) / sum(
        get_report_values(mixture, "available").values()
    )


def test_mixture_meets_all_target_margins(docs):
    mixture = fit_mixture(
        docs,
        [Margin(column, weights) for column, weights in TARGETS.items()],
        token_share=0.3,
    )
    rates_df = mixture.with_rate(docs)
    sample_df = mixture.sample(docs)
    for column, weights in TARGETS.items():
        assert shares(
            rates_df, column, "greatest(n_tokens, 0) * rate"
        ) == pytest.approx(weights, abs=1e-6)
        assert shares(sample_df, column) == pytest.approx(weights, abs=0.02)
    assert sampled_fraction(mixture) == pytest.approx(0.3)
    assert (
        collect_sorted_rows(sample_df)
        == collect_sorted_rows(mixture.sample(docs.repartition(3)))
        != collect_sorted_rows(mixture.sample(docs, seed=1))
    )


def test_upsampling_is_capped_at_max_epochs_and_other_sources_fill_token_budget(docs):
    mixture = fit_mixture(
        docs,
        [Margin("source", {"hot": 1, "unwanted": 1})],
        token_share=0.5,
        max_epochs=3,
    )
    assert get_report_values(mixture, "expected")["unwanted"] == pytest.approx(
        3 * get_report_values(mixture, "available")["unwanted"]
    )
    assert sampled_fraction(mixture) == pytest.approx(0.5)
    input_df = with_clashing_columns(docs)
    sample_df = mixture.sample(input_df)
    assert sample_df.columns == input_df.columns
    assert collect_sorted_rows(
        sample_df.where("source = 'unwanted'")
        .groupBy("doc_id")
        .count()
        .select("count")
        .distinct()
    ) == [(3,)]


def test_high_cardinality_margin_meets_every_target(spark):
    sources = [None, "", *map(str, range(3000))]
    rows = [
        (source, lang, 1000 + n * scale)
        for n, source in enumerate(sources)
        for lang, scale in (("aa", 1), ("bb", 3))
    ]
    docs = make_df(spark, "source string, lang string, n_tokens int", rows)
    mixture = fit_mixture(
        docs,
        [Margin("source", exponent=0), Margin("lang", exponent=0)],
        token_share=0.1,
    )
    rates_df = mixture.with_rate(docs)
    assert shares(rates_df, "source", "n_tokens * rate") == pytest.approx(
        dict.fromkeys(sources, 1 / 3002), abs=1e-9
    )
    assert shares(rates_df, "lang", "n_tokens * rate") == pytest.approx(
        {"aa": 0.5, "bb": 0.5}
    )
    assert get_report_values(mixture, "target").keys() == set(sources)


def test_distributed_and_in_memory_raking_produce_same_sample(spark, docs):
    margins = [Margin("source", TARGETS["source"]), Margin("lang", exponent=0.5)]
    input_df = with_clashing_columns(docs)
    in_memory = fit_mixture(docs, margins, 0.6, raking=Raking(max_sweeps=2))
    expected = collect_sorted_rows(
        in_memory.sample(docs, rate_as="rate"), "doc_id", "rate"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        distributed = fit_mixture(
            docs, margins, 0.6, raking=Raking(max_sweeps=2, collected_cells=0)
        )
        actual = collect_sorted_rows(
            distributed.sample(input_df, rate_as="rate"), "doc_id", "rate"
        )
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        dict(expected), rel=1e-12
    )


def test_large_cells_avoid_shuffle_when_auto_broadcast_is_disabled(spark, docs):
    mixture = fit_mixture(docs, [Margin("source", exponent=0.5)], 0.5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = mixture.sample(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_sample_is_independent_of_broadcast_cell_limit(spark, docs):
    mixture = fit_mixture(
        docs, [Margin("source", exponent=0.5), Margin("lang", exponent=0.5)], 0.5
    )
    unknown_source_df = docs.where("doc_id <= 3").withColumn("source", lit("unknown"))
    input_df = with_clashing_columns(docs.union(unknown_source_df)).withColumn(
        "headers", create_map("lang", "source")
    )
    expected = collect_sorted_rows(
        mixture.sample(input_df, rate_as="rate"), "doc_id", "source", "rate"
    )
    assert expected and all(source != "unknown" for _, source, _ in expected)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for cell_limit in (0, 5):
            sample_df = replace(mixture, broadcast_cells=cell_limit).sample(
                input_df, rate_as="rate"
            )
            assert (
                collect_sorted_rows(sample_df, "doc_id", "source", "rate") == expected
            )
            assert all(
                row.headers == {row.lang: row.source} for row in sample_df.collect()
            )


def test_rows_in_unknown_cells_are_not_sampled(docs):
    mixture = fit_mixture(
        docs.where("source = 'hot'"), [Margin("source")], token_share=1
    )
    assert collect_sorted_rows(mixture.sample(docs)) == collect_sorted_rows(
        docs.where("source = 'hot'")
    )


def test_conflicting_margins_yield_finite_rates_and_report_unmet_targets(spark):
    docs = make_df(
        spark,
        "source string, lang string, n_tokens int",
        [("a", "x", 100), ("b", "y", 100)],
    )
    mixture = fit_mixture(
        docs,
        [Margin("source", {"a": 9, "b": 1}), Margin("lang", {"x": 1, "y": 9})],
        0.5,
    )
    assert get_report_values(mixture, "expected") != pytest.approx(
        get_report_values(mixture, "target"), rel=1e-5
    )
    assert sum(
        rate for (rate,) in collect_sorted_rows(mixture.with_rate(docs), "rate")
    ) == pytest.approx(1)


def test_texts_with_same_keyword_share_topic(spark):
    texts = [
        "the garden and the GARDEN of others",
        "garden flower",
        "flower garden",
        "all short",
        "",
        None,
    ]
    actual = collect_sorted_rows(
        with_tokens_and_topic(make_text_df(spark, texts), topics=1000),
        "doc_id",
        "n_tokens",
        "topic",
    )
    assert [row[1] for row in actual] == [8, 3, 3, 3, 1, 1]
    assert actual[0][2] == actual[1][2] != actual[2][2] and {
        row[2] for row in actual[3:]
    } == {None}


def test_sampling_handles_edge_case_rows(spark, odd_corpus):
    sampled_rows = raked_mixture(spark, odd_corpus).collect()
    assert sampled_rows and {row.doc_id for row in sampled_rows} <= {
        row[0] for row in make_edge_case_documents()
    }
    assert all(0 < row.probability <= 1 for row in sampled_rows)
