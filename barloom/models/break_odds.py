"""Markov chains of daily range breaks and confidence intervals for break rates, both computed in closed form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    expr,
    lead,
    lit,
    log,
    log1p,
    sequence,
    try_divide,
    when,
)

from barloom.functions.columns import explode_structs, build_struct
from barloom.operators.windows import instrument_history_window
from barloom.schemas import INSTRUMENT_COL
from barloom.specs import Direction

STATES = ("none", "up_only", "down_only", "both")


def compute_stationary_distribution(breaks: DataFrame) -> DataFrame:
    """Compute the stationary distribution of each instrument's four-state Markov chain over its included days.

    Add-one smoothing of the transition counts makes the stationary distribution unique. By the Markov chain tree
    theorem, a state's weight is the determinant of I - P with that state's row and column removed.
    """
    states = range(len(STATES))
    transitions = (
        breaks.where("included")
        .withColumn("now", expr("int(broke_up) + 2 * int(broke_down)"))
        .withColumn("following", lead("now").over(instrument_history_window()))
    )
    transition_probs = transitions.groupBy(INSTRUMENT_COL).agg(
        count("*").alias("days"),
        *(expr(f"count_if(now = {a}) AS days_{a}") for a in states),
        *(
            expr(
                f"(count_if(now = {a} AND following = {b}) + 1)"
                f" / (count_if(now = {a} AND following IS NOT NULL) + {len(STATES)}) AS p_{a}_{b}"
            )
            for a in states
            for b in states
        ),
    )
    minors = [
        [
            [f"({int(a == b)} - p_{a}_{b})" for b in states if b != root]
            for a in states
            if a != root
        ]
        for root in states
    ]
    weights = transition_probs.where("days >= 2").selectExpr(
        "*",
        *(
            f"{_determinant(minor)} AS weight_{state}"
            for state, minor in enumerate(minors)
        ),
    )
    total_weight = expr(" + ".join(f"weight_{state}" for state in states))
    state_rows = explode_structs(
        build_struct(
            state=name,
            day_count=col(f"days_{state}"),
            stay_probability=col(f"p_{state}_{state}"),
            long_run_share=col(f"weight_{state}") / total_weight,
        )
        for state, name in enumerate(STATES)
    )
    return weights.select(INSTRUMENT_COL, state_rows)


def _determinant(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"


def compute_break_rate_intervals(
    breaks: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute each instrument's break rates with percentile bootstrap confidence intervals.

    The number of breaks in n days sampled with replacement is binomial. Quantiles are computed directly from that
    distribution, which is the limit of infinite resampling, so there is no sampling noise.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"the confidence lies between 0 and 1, not {confidence}")
    totals = (
        breaks.where("included")
        .groupBy(INSTRUMENT_COL)
        .agg(
            count("*").alias("days"),
            *(count_if(f"broke_{side}").alias(f"{side}_days") for side in Direction),
        )
    )
    rates = explode_structs(
        build_struct(
            direction=side.value,
            day_count=col("days"),
            breach_rate=col(f"{side}_days") / col("days"),
        )
        for side in Direction
    )
    tail_prob = (1 - confidence) / 2
    return totals.select(INSTRUMENT_COL, rates).withColumns(
        {
            "rate_low": _binomial_rate_quantile(
                col("day_count"), col("breach_rate"), tail_prob
            ),
            "rate_high": _binomial_rate_quantile(
                col("day_count"), col("breach_rate"), 1 - tail_prob
            ),
        }
    )


def _binomial_rate_quantile(
    num_trials: Column, success_prob: Column, quantile: float
) -> Column:
    """Return the lowest success rate whose CDF reaches ``quantile``, using log probabilities to avoid underflow."""

    def accumulate_cdf(acc: Column, successes: Column) -> Column:
        cdf = acc["reached"] + exp(acc["log_term"])
        pmf_ratio = try_divide(
            (num_trials - successes) * success_prob,
            (successes + 1) * (1 - success_prob),
        )
        return build_struct(
            log_term=acc["log_term"] + log(pmf_ratio),
            reached=cdf,
            short=acc["short"] + (cdf < quantile).cast("int"),
        )

    initial = build_struct(
        log_term=num_trials * log1p(-success_prob), reached=0.0, short=0
    )
    successes_at_quantile = aggregate(
        sequence(lit(0), num_trials - 1), initial, accumulate_cdf
    )["short"]
    return when(success_prob.isin(0.0, 1.0), success_prob).otherwise(
        successes_at_quantile / num_trials
    )
