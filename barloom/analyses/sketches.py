"""Approximate statistics over the full history, using mergeable sketches to avoid shuffling raw bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from barloom.functions.columns import explode_structs, build_struct
from barloom.functions.numeric import floor_div, floor_to
from barloom.functions.sessions import in_window, period_index, session_of
from barloom.schemas import BAR_KEY, COUNT_COLUMNS, DATE_COL, INSTRUMENT_COL, MINUTE_COL
from barloom.specs import FULL_DAY, PERIOD_MINUTES

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_period_percentiles(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of bar range, volume and trade count per instrument and 30-minute period.

    The relative rank error is at most ``1 / accuracy``.
    """
    metrics = {"range": col("high") - col("low")} | {
        name: col(name).cast("double") for name in COUNT_COLUMNS
    }
    period_percentiles = (
        bars.where(in_window(FULL_DAY))
        .groupBy(INSTRUMENT_COL, floor_to(MINUTE_COL, PERIOD_MINUTES).alias(MINUTE_COL))
        .agg(
            count("*").alias("bar_count"),
            *(
                percentile_approx(value, list(_QUANTILES.values()), accuracy).alias(
                    name
                )
                for name, value in metrics.items()
            ),
        )
    )
    metric_rows = explode_structs(
        build_struct(
            metric=name,
            bar_count=col("bar_count"),
            **{label: col(name)[i] for i, label in enumerate(_QUANTILES)},
        )
        for name in metrics
    )
    return period_percentiles.select(
        INSTRUMENT_COL,
        session_of().alias("session"),
        period_index().alias("period_index"),
        metric_rows,
    )


def estimate_distinct_counts(bars: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct instruments and bar keys, per trading month and overall (scope ``ALL``).

    Uses HyperLogLog sketches with ``2 ** precision`` registers, which gives a 0.8 percent error by default.
    """
    keys = {
        "approx_instruments": col(INSTRUMENT_COL),
        "approx_bars": xxhash64(*BAR_KEY),
    }
    monthly_sketches = (
        bars.dropna(subset=[*BAR_KEY, DATE_COL])
        .groupBy(floor_div(DATE_COL, 100).alias("month"))
        .agg(
            count("*").alias("row_count"),
            *(hll_sketch_agg(key, precision).alias(name) for name, key in keys.items()),
        )
    )
    return (
        monthly_sketches.withColumn(
            "scope", explode(array(col("month").cast("string"), lit("ALL")))
        )
        .groupBy("scope")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys),
        )
    )
