"""Resample a corpus to target token shares on several margins at once, using iterative proportional fitting.

Tokens are summed per cell, such as one combination of source, language and topic. Every level of every margin gets its
own target, regardless of cardinality, and ``raking`` finds per-cell sampling rates that meet all targets. Documents are
then sampled by hash at their cell's rate. The rates of the largest cells are broadcast to avoid shuffling their texts.
Only the texts of the remaining cells go through a shuffle join, and none of those cells is large enough to be a
hot key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    crc32,
    create_map,
    desc,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sign,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from barloom.llm.batches import Words, offsets_to_segment_ids
from barloom.llm.frames import (
    deterministic_uniform,
    make_text_udf,
    temp_column_name,
    with_struct_fields,
)
from barloom.llm.raking import Raking
from barloom.operators.joins import skew_safe_join
from barloom.sources.scratch import ScratchDirectory, keep

MAX_BROADCAST_CELLS = 2**18
_MIN_KEYWORD_BYTES = 6


@dataclass(frozen=True)
class Margin:
    """The target shares of one column's values. Values are compared as strings, and null is a value of its own.

    If ``weights`` is set, shares are proportional to the weights, and values without a weight are excluded. Otherwise
    a value's share is proportional to its token count raised to ``exponent``: 1 preserves the corpus distribution and
    0 makes it uniform.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.weights is not None and not all(
            0 <= weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, level: Column, tokens: Column) -> Column:
        """Return the weight of a level, given its token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        entries = [
            expr
            for value, weight in self.weights.items()
            for expr in (_level_join_key(lit(value)), lit(weight))
        ]
        return try_element_at(create_map(*entries).cast("map<string, double>"), level)


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling rates for the margins in ``columns``. See ``raking`` for the schema of ``cells``.

    The top ``broadcast_cells`` cells by ``documents`` are broadcast, each as two hashes and a rate.
    This limit does not affect the result.
    """

    columns: tuple[str, ...]
    cells: DataFrame
    max_epochs: float
    broadcast_cells: int = MAX_BROADCAST_CELLS

    def with_rate(self, docs: DataFrame, name: str = "rate") -> DataFrame:
        """Add each row's sampling rate: its expected number of copies or, up to one epoch, its inclusion probability.

        The rate is zero for combinations of values that were not seen during fitting.
        """
        levels = _level_join_keys(self.columns)
        hashes = {"digest": xxhash64(*levels), "check": xxhash64(lit(1), *levels)}
        keyed_docs = (
            docs.select(struct("*"), *levels.values())
            .toDF("row", *levels)
            .withColumns(hashes)
        )
        cells = self.cells.withColumns(hashes).select(*hashes, "documents", "rate")
        largest_cells = cells.orderBy(desc("documents"), *hashes).limit(
            self.broadcast_cells
        )
        joined = keyed_docs.join(
            broadcast(largest_cells.drop("documents")), list(hashes), "left"
        )
        if cells.count() > self.broadcast_cells:
            remaining = (
                joined.where("rate IS NULL")
                .drop("rate")
                .join(cells.drop("documents"), list(hashes), "left")
            )
            joined = joined.where("rate IS NOT NULL").unionByName(remaining)
        rate = least(zeroifnull("rate"), lit(float(self.max_epochs)))
        temp_col = temp_column_name()
        return (
            joined.select("row.*", rate.alias(temp_col))
            .drop(name)
            .withColumnRenamed(temp_col, name)
        )

    def sample(
        self,
        docs: DataFrame,
        key: Sequence[str] = ("doc_id",),
        seed: int = 0,
        rate_as: str | None = None,
    ) -> DataFrame:
        """Sample rows at their cell's rate, repeating them where the rate exceeds one.

        Rows are unchanged unless ``rate_as`` names an output column for the rate. The random draw depends only on
        ``key`` and ``seed``, so rows with the same key, seed and cell are sampled the same number of times.
        """
        rate_col = rate_as or temp_column_name()
        num_copies = ceil(col(rate_col) - deterministic_uniform(*key, seed=seed)).cast(
            "int"
        )
        sampled = self.with_rate(docs, rate_col).where(num_copies > 0)
        if self.max_epochs > 1:
            sampled = sampled.select(inline(array_repeat(struct("*"), num_copies)))
        return sampled if rate_as else sampled.drop(rate_col)

    def report(self) -> DataFrame:
        """Return the ``available``, ``target`` and ``expected`` token counts per ``column`` and ``value``.

        Target and expected counts differ only where the margins conflict.
        """
        margins = (
            struct(
                lit(column).alias("column"),
                col(f"level{i}").alias("level"),
                col(f"target{i}").alias("aim"),
            )
            for i, column in enumerate(self.columns)
        )
        value = when(col("level") != "", substr("level", lit(2))).alias("value")
        return (
            self.cells.select(inline(array(*margins)), "tokens", "rate")
            .groupBy("column", value)
            .agg(
                F.sum("tokens").alias("available"),
                F.max("aim").alias("target"),
                F.sum(col("tokens") * col("rate")).alias("expected"),
            )
        )


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    tokens: str = "n_tokens",
    max_epochs: float = 1.0,
    raking: Raking = Raking(),
) -> Mixture:
    """Fit sampling rates so that the sample is expected to contain ``token_share`` of all tokens, in the target shares.

    A level that is too small for its target is capped at ``max_epochs`` epochs, and the shortfall is redistributed
    proportionally to the other levels of its margin. Null and negative token counts are treated as zero. The documents
    are scanned once.
    """
    if not margins or token_share <= 0 or max_epochs <= 0:
        raise ValueError(
            "a mixture needs a margin, and a positive share and number of epochs"
        )
    columns = tuple(margin.column for margin in margins)
    join_keys = _level_join_keys(columns)
    token_sum = F.sum(greatest(col(tokens), lit(0))).cast("double")
    weight = array(*(margin.weight(col("level"), col("tokens")) for margin in margins))[
        col("margin")
    ]
    with ScratchDirectory(docs.sparkSession) as scratch:
        cell_totals = docs.groupBy(*join_keys.values()).agg(token_sum, count("*"))
        cells = scratch.keep(cell_totals.toDF(*join_keys, "tokens", "documents"))
        levels = scratch.keep(
            cells.select(
                posexplode(array(*join_keys)).alias("margin", "level"), "tokens"
            )
            .groupBy("margin", "level")
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("weight", zeroifnull(when(col("tokens") > 0, weight)))
        )
        budget, target = _allocate_token_budget(
            levels, len(margins), token_share, max_epochs
        )
        for i, key in enumerate(join_keys):
            targets = (
                levels.where(col("margin") == i)
                .select("level", target)
                .toDF(key, f"target{i}")
            )
            cells = skew_safe_join(cells, targets, [key])
        cell_rates = raking.rates(scratch.keep(cells), len(margins), budget, max_epochs)
        return Mixture(columns, keep(cell_rates), max_epochs)


def with_tokens_and_topic(
    docs: DataFrame, text: str = "text", topics: int = 8
) -> DataFrame:
    """Add ``n_tokens`` (words plus one end marker) and a coarse ``topic`` to a corpus that has no topic labels.

    A text's keyword is its most frequent word of at least six bytes, with ties broken by first occurrence. Keywords are
    hashed into ``topics`` buckets. A text with no keyword, such as a null or empty text, gets a null topic.
    """
    profiled = with_struct_fields(
        docs,
        make_text_udf(_profile_texts, "n_tokens long, topic binary")(text),
        ["n_tokens", "topic"],
    )
    return profiled.withColumn("topic", (crc32("topic") % topics).cast("int"))


def _profile_texts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    is_candidate = words.lengths >= _MIN_KEYWORD_BYTES
    word_ids, vocab = words.encoded(is_candidate)
    text_ids = offsets_to_segment_ids(words.first)[is_candidate]
    _, inverse, counts = np.unique(
        text_ids * len(vocab) + word_ids, return_inverse=True, return_counts=True
    )
    max_counts = np.zeros(len(texts), int)
    np.maximum.at(max_counts, text_ids, counts[inverse])
    top_positions = np.flatnonzero(counts[inverse] == max_counts[text_ids])
    texts_with_keyword, first_indices = np.unique(
        text_ids[top_positions], return_index=True
    )
    keyword_ids = np.zeros(len(texts), int)
    keyword_ids[texts_with_keyword] = word_ids[top_positions[first_indices]]
    keywords = vocab.take(pa.array(keyword_ids, mask=max_counts == 0))
    return pa.StructArray.from_arrays(
        [words.counts + 1, keywords], ["n_tokens", "topic"]
    )


def _level_join_key(value: Column) -> Column:
    """Build a null-safe join key: the value as a string prefixed with ``=``, or the empty string for null."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def _level_join_keys(columns: Sequence[str]) -> dict[str, Column]:
    return {
        f"level{i}": _level_join_key(col(column)) for i, column in enumerate(columns)
    }


def _allocate_token_budget(
    levels: DataFrame, num_margins: int, token_share: float, max_epochs: float
) -> tuple[float, Column]:
    """Return the total token budget and each level's allocation, proportional to its weight and capped at its capacity.

    Each iteration redistributes the excess from saturated levels to the others, until no more levels reach capacity.
    It collects one row per margin to the driver.
    """
    capacity = max_epochs * col("tokens")
    scales = [0.0] * num_margins
    while True:
        allocation = col("weight") * lit(scales)[col("margin")]
        totals = levels.groupBy("margin").agg(
            least(
                token_share * F.sum("tokens"), F.sum(capacity * sign("weight"))
            ).alias("reachable"),
            F.sum(when(allocation >= capacity, capacity).otherwise(0)).alias("filled"),
            F.sum(when(allocation < capacity, col("weight"))).alias("open_weight"),
        )
        rows, previous_scales = totals.collect(), list(scales)
        budget = min((row.reachable for row in rows), default=0.0)
        for row in rows:
            if row.open_weight:
                scales[row.margin] = max(
                    scales[row.margin], (budget - row.filled) / row.open_weight
                )
        if np.allclose(scales, previous_scales, rtol=1e-12, atol=0):
            return budget, least(allocation, capacity)
