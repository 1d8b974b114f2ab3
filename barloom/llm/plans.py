"""Query plans that apply each operator to a data directory using the production parameters.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html), each as ``<table>.parquet``. Plans that train a model hold out one fold
of the documents and flag it as ``held_out``, so that generalisation can be measured. A document with a null id belongs
to no fold: it is scored, but neither used for training nor flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from barloom.llm.frames import hash_fold
from barloom.llm.html_extraction import default_extractor
from barloom.llm.language_id import train_language_model
from barloom.llm.lm_scoring import score_documents
from barloom.llm.mixing import Margin, Mixture, fit_mixture, with_tokens_and_topic
from barloom.llm.packing import pack_pieces
from barloom.llm.pivot_index import PivotIndex
from barloom.llm.pu_quality import train_quality_model
from barloom.llm.quality_rules import REPETITIVE, TOO_SHORT, plan_cascade
from barloom.llm.simhash import SimHash
from barloom.llm.token_files import read_tokens, read_token_index, write_token_files
from barloom.llm.tokenizing import BroadcastTokenizer
from barloom.sources.scratch import ScratchDirectory, keep

NEAR_DUPLICATE_DETECTOR = SimHash(shingle_words=4, radius=4)
# The source distribution is flattened most. Sampling 60% of the tokens allows this without repeating any document.
MIX_MARGINS = (
    Margin("source", exponent=0.5),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.7),
)
MIX_TOKEN_SHARE = 0.6


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM byte and word unigram models trained on 9 of 10 folds."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), training=hash_fold("doc_id", 10) != 0
    )
    return scores.select("doc_id", _is_held_out(10, 0), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 3 of 4 folds, using no negative labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_training = hash_fold("doc_id", 4) != 2
    positive_labels = read_table(spark, data_dir, "labels").where(
        is_training & (col("quality") == 1)
    )
    model = train_quality_model(
        docs.where(is_training), trusted_keys=positive_labels.select("doc_id")
    )
    scored = docs.select(
        "doc_id", _is_held_out(4, 2), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.7).cast("int"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component."""
    components = NEAR_DUPLICATE_DETECTOR.components(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def bit_packed_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as token files to ``folder`` (default: scratch space) and checksum the stored tokens."""
    folder = folder or ScratchDirectory(spark).folder
    tokenizer = BroadcastTokenizer(spark, "word_bpe_49k.json")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer, end_id=2
    )
    stored = read_tokens(read_token_index(spark, folder), folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95, its component, and whether deduplication keeps it."""
    components = PivotIndex(threshold=0.95).components(
        read_table(spark, data_dir, "embeddings")
    )
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a document sample balanced by source, language and topic, with sampling probabilities."""
    docs = read_table(spark, data_dir, "documents")
    profiles = keep(
        with_tokens_and_topic(docs).select(
            "doc_id", "source", "lang", "topic", "n_tokens"
        )
    )
    return fit_standard_mixture(profiles).sample(profiles, rate_as="probability")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", default_extractor().main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = plan_cascade(docs).judge(docs, report=metric_names)
    metrics = {name: col(name) for name in metric_names}
    base_failed = TOO_SHORT.rejects(metrics) | REPETITIVE.rejects(metrics)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, using a model trained on 2 of 3 folds."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(hash_fold("doc_id", 3) != 1))
    return model.identify(docs.select("doc_id", "text")).select(
        "doc_id", _is_held_out(3, 1), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 2,048-token sequences, with a checksum in place of its token ids."""
    return standard_packing(read_table(spark, data_dir, "documents")).drop("ids")


def fit_standard_mixture(profiles: DataFrame) -> Mixture:
    """Fit the production mixture to rows with ``source``, ``lang``, ``topic`` and ``n_tokens``."""
    return fit_mixture(profiles, MIX_MARGINS, MIX_TOKEN_SHARE)


def standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents with the production settings and return each chunk with the CRC-32 of its token ids."""
    chunks = pack_pieces(
        docs,
        BroadcastTokenizer(docs.sparkSession, "byte_bpe_50k.json"),
        end_id=1,
        sequence_length=2048,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return hash_fold("doc_id", num_folds).eqNullSafe(held_out_fold).alias("held_out")
