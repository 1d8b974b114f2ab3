"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Any model or
statistic is fitted on the stage's own input. All stages but the last return unmodified rows of ``documents``. Cheap
filters run first to reduce the input to the stages that shuffle or tokenize.
"""

from __future__ import annotations

import argparse
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from barloom.llm.language_id import train_language_model
from barloom.llm.mixing import with_tokens_and_topic
from barloom.llm.plans import (
    NEAR_DUPLICATE_DETECTOR,
    read_table,
    fit_standard_mixture,
    standard_packing,
)
from barloom.llm.quality_rules import plan_cascade
from barloom.session import build_session
from barloom.sources.scratch import ScratchDirectory


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return plan_cascade(docs).filter(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents with no letters or no confident prediction.

    A null ``lang`` alone does not exclude a document, but if no document is labelled, all are dropped.
    """
    return train_language_model(docs).filter(docs, min_score=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact or near duplicates. Texts with no words form one group."""
    return NEAR_DUPLICATE_DETECTOR.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample without replacement to the target source, language and topic proportions. Null is its own category."""
    profiles_df = with_tokens_and_topic(
        docs.select("doc_id", "text", "source", "lang", struct("*").alias("document"))
    )
    return (
        fit_standard_mixture(profiles_df)
        .sample(profiles_df, key=["doc_id", "text"])
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split token IDs into segments of packed 2,048-token sequences. Null or empty text yields only the EOS token."""
    return standard_packing(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed segments.

    Each stage reads the previous stage's Parquet output, which is deleted once it has been consumed.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_scratch = nullcontext()
    for _, stage in STAGES:
        scratch = ScratchDirectory(spark)
        with previous_scratch:
            docs = scratch.keep(stage(spark, docs, data_dir))
        previous_scratch = scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
