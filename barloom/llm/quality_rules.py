"""Quality rules, evaluated as a short-circuit cascade using only built-in Spark functions.

Each rule's cost and results are measured on a sample. The rules are then ordered by rejection rate per unit of cost and
compiled into one ``CASE`` expression, so evaluation stops at a document's first failure. The order affects the cost
and which rule is reported, never whether a document is kept. No text is shuffled.

Words are delimited by ASCII whitespace. A null or empty text has no words, and all its metrics are zero.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    reflect,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from barloom.llm.frames import let

WINDOW_WORDS = 8
_OTHER_WHITESPACE = "\t\n\v\f\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

type Measures = Mapping[str, Column]


def _replaced(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of ``characters``. Chained literal replacements are several times faster than one regex."""
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text


def _count_occurrences(text: Column, ascii_characters: str) -> Column:
    return octet_length(text) - octet_length(_replaced(text, ascii_characters, ""))


def _words(text: Column) -> Column:
    return array_remove(split(_replaced(text, _OTHER_WHITESPACE, " "), " "), "")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda array: size(array) - size(array_distinct(array)))


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions later, dropping elements that have none."""

    def combine_pairs(array: Column) -> Column:
        num_pairs = greatest(size(array) - offset, lit(0))
        return zip_with(
            F.slice(array, 1, num_pairs), F.slice(array, offset + 1, num_pairs), combine
        )

    return let(values, combine_pairs)


def _window_hashes(words: Column) -> Column:
    """Hash every eight-word window by hashing each word once, then doubling the span three times."""
    hashes = transform(words, lambda word: xxhash64(word.cast("binary")))
    for span in (1, 2, 4):
        hashes = _zip_with_offset(
            hashes, span, lambda first, second: xxhash64(first, second)
        )
    return hashes


def _duplicate_window_positions(ordered: Column) -> Column:
    """Return the ascending positions of duplicate windows, given a sorted array of windows."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return (window.words == get(ordered, index - 1).words) | (
            window.words == get(ordered, index + 1).words
        )

    return sort_array(F.filter(ordered, is_duplicate).place)


def _count_covered_words(places: Column) -> Column:
    """Count the words covered by windows at ascending positions. ``least`` skips the first window's null gap."""
    increments = transform(
        places,
        lambda position, index: least(
            position - get(places, index - 1), lit(WINDOW_WORDS)
        ),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. Windows are built and sorted only for texts with duplicate window hashes."""
    windows = transform(
        sequence(lit(1), size(words) - (WINDOW_WORDS - 1)),
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("place"),
        ),
    )
    exact_count = let(
        let(sort_array(windows), _duplicate_window_positions), _count_covered_words
    )
    return when(_count_duplicates(_window_hashes(words)) == 0, 0).otherwise(exact_count)


def text_metrics(text: Column) -> dict[str, Column]:
    """Return the metrics available to rules, keyed by name. A metric is computed only if it is used.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the non-blank
    lines, ``n_dup_lines`` those that duplicate an earlier one, and ``n_repeat_words`` the words in any eight-word window
    that occurs more than once. ``n_echoes`` counts the words that equal the previous word.
    """
    text = coalesce(text, lit(""))
    counts = {
        "n_words": size(_words(text)),
        "word_chars": length(text) - _count_occurrences(text, " " + _OTHER_WHITESPACE),
        "n_symbols": _count_occurrences(text, _SYMBOLS),
        "n_capitals": length(text) - length(regexp_replace(text, r"\p{Lu}+", "")),
        "n_lines": size(_non_blank_lines(text)),
        "n_dup_lines": _count_duplicates(_non_blank_lines(text)),
        "n_repeat_words": let(_words(text), _count_repeated_words),
        "n_echoes": size(
            array_remove(
                _zip_with_offset(
                    _words(text), 1, lambda word, next_word: word == next_word
                ),
                False,
            )
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


@dataclass(frozen=True)
class Rule:
    """A named predicate on a document's metrics and ``text``. True rejects the document; false and null do not."""

    name: str
    rejects: Callable[[Measures], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"])
STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbol_heavy", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("shouting", lambda m: m["n_capitals"] > 2 * m["n_words"]),
    Rule("stuttering", lambda m: 100 * m["n_echoes"] > 30 * m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule(
        "odd_word_length",
        lambda m: let(
            try_divide(m["word_chars"], m["n_words"]), lambda n: ~n.between(2, 20)
        ),
    ),
    Rule("no_letters", lambda m: ~m["text"].rlike(r"\p{L}")),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its mean time per sampled document, and its rejection rate among documents that passed earlier steps."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order."""

    steps: tuple[CascadeStep, ...]

    def judge(
        self, docs: DataFrame, text: str = "text", report: Sequence[str] = ()
    ) -> DataFrame:
        """Add the metrics named in ``report``, ``rejected_by`` (the first rule to fail, or null) and ``kept``.

        Reported metrics are computed once for every document; the others only when the cascade reaches them.
        """
        metrics = text_metrics(col(text))
        docs_with_metrics = docs.withColumns({name: metrics[name] for name in report})
        rejected_by = self._first_failure(
            col(text), {name: col(name) for name in report}
        )
        return docs_with_metrics.withColumn("rejected_by", rejected_by).withColumn(
            "kept", col("rejected_by").isNull()
        )

    def filter(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the documents that pass every rule, unchanged."""
        return docs.where(self._first_failure(col(text), {}).isNull())

    def _first_failure(self, text: Column, precomputed: Measures) -> Column:
        def build_case_expr(metrics: Measures) -> Column:
            case_expr = when(lit(False), lit(None).cast("string"))
            for step in self.steps:
                case_expr = case_expr.when(step.rule.rejects(metrics), step.rule.name)
            return case_expr

        return _bind_metrics(text, precomputed, build_case_expr)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    text: str = "text",
    sample_size: int = 2000,
) -> RuleCascade:
    """Profile every rule on about ``sample_size`` documents and order the rules by rejection rate per unit of cost.

    The ordering is greedy: a rule's rate counts only documents that passed the earlier rules, so two rules that reject
    the same documents do not both come early. Ties go to the cheaper rule, and an empty table keeps the given order.
    One row is collected per distinct combination of rule results.
    """
    sample = docs.select(text).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    timed_results = _bind_metrics(
        col(text),
        {},
        lambda metrics: F.array(
            *(_timed_predicate(rule.rejects(metrics)) for rule in rules)
        ),
    )
    outcomes = (
        sample.select(timed_results.alias("trials"))
        .groupBy(col("trials.rejected").alias("rejected"))
        .agg(
            F.count("*").alias("documents"),
            F.array(
                *(F.sum(col("trials")[i].nanoseconds) for i in range(len(rules)))
            ).alias("nanoseconds"),
        )
        .collect()
    )
    num_sampled = max(sum(outcome.documents for outcome in outcomes), 1)
    costs = {
        i: max(sum(outcome.nanoseconds[i] for outcome in outcomes) / num_sampled, 1.0)
        for i in range(len(rules))
    }
    steps = []
    while costs:
        num_remaining = max(sum(outcome.documents for outcome in outcomes), 1)
        rates = {
            i: sum(outcome.documents for outcome in outcomes if outcome.rejected[i])
            / num_remaining
            for i in costs
        }
        best = max(costs, key=lambda i: (rates[i] / costs[i], -costs[i]))
        steps.append(CascadeStep(rules[best], costs.pop(best), rates[best]))
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best]]
    return RuleCascade(tuple(steps))


def _bind_metrics(
    text: Column, precomputed: Measures, body: Callable[[Measures], Column]
) -> Column:
    """Call ``body`` with the text metrics, binding ``n_words`` once because nearly every rule uses it."""
    metrics = {**text_metrics(text), "text": coalesce(text, lit("")), **precomputed}
    return let(
        metrics["n_words"], lambda n_words: body({**metrics, "n_words": n_words})
    )


def _timed_predicate(predicate: Column) -> Column:
    """Return a predicate's result and its executor time. Timing one job per rule would mostly measure scheduling."""

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def evaluate(start_time: Column) -> Column:
        rejected = coalesce(predicate, lit(False))
        return let(
            rejected,
            lambda result: struct(
                result.alias("rejected"),
                (nano_time() - start_time).alias("nanoseconds"),
            ),
        )

    return let(nano_time(), evaluate)
