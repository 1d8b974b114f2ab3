from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from barloom.llm import plans
from barloom.sources.scratch import keep
from tests.support import run_in_parallel, collect_sorted_rows


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus"])
def test_filter_stages_return_subsets_and_final_stage_packs_all_remaining_documents(
    spark, request, corpus
):
    corpus_dir = request.getfixturevalue(corpus)
    docs = plans.read_table(spark, corpus_dir, "documents")
    row_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = keep(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes and Counter(
            collect_sorted_rows(output_df)
        ) <= Counter(collect_sorted_rows(docs))
        docs, row_counts[name] = output_df, output_df.count()
        if name == "simhash_near_dedup":
            assert docs.select("text").distinct().count() == row_counts[name]
    assert (
        row_counts["quality_rules"]
        == plans.rule_verdicts(spark, corpus_dir).where("kept").count()
    )
    assert row_counts["language_id"] >= 0.99 * row_counts["quality_rules"]
    assert (
        row_counts["language_id"]
        > row_counts["simhash_near_dedup"]
        >= row_counts["mixing"]
        > 0
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert collect_sorted_rows(
        pieces_df.where("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    all_plans = [
        corpus_pipeline.run,
        plans.quality_scores,
        plans.simhash_components,
        plans.bit_packed_tokens,
        plans.embedding_components,
        plans.raked_mixture,
        plans.page_texts,
        plans.language_predictions,
        plans.packed_pieces,
    ]
    assert run_in_parallel(
        lambda plan: plan(spark, empty_corpus).collect(), all_plans
    ) == [[]] * len(all_plans)
