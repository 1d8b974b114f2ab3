"""Classify trading days by intraday volume distribution and by volatility regime."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lag,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from barloom.analyses.gaps import compute_gaps_and_breaks
from barloom.functions.coverage import Coverage
from barloom.functions.numeric import is_finite
from barloom.models.forecasts import mean_bar_range
from barloom.operators.windows import MarketData, instrument_history_window
from barloom.schemas import DAY_KEY, INSTRUMENT_COL
from barloom.sources.scratch import keep
from barloom.specs import OPENING_GAP, OVERNIGHT_BREAK, RTH

CALM, TURBULENT = "calm", "turbulent"


def compute_volume_shapes(market: MarketData) -> DataFrame:
    """Return the 15 half-hour volume shares (``shape``) and peak period of each complete RTH session with volume."""
    volumes = [
        F.sum(when(col("period_index") == period, col("volume")).otherwise(0))
        for period in range(RTH.periods)
    ]
    return (
        market.periods(RTH)
        .groupBy(DAY_KEY)
        .agg(
            array(*volumes).alias("volumes"),
            F.sum("volume").alias("total"),
            F.sum("bar_count").alias("bar_count"),
        )
        .where((col("bar_count") >= RTH.minutes) & (col("total") > 0))
        .selectExpr(
            *DAY_KEY,
            "int(array_position(volumes, array_max(volumes)) - 1) AS peak_period",
            "transform(volumes, volume -> volume / total) AS shape",
        )
    )


def cluster_volume_shapes(
    shapes: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster days by volume shape using k-means, and return each day's cluster and distance to its centroid."""
    shapes = keep(shapes)
    if shapes.select("shape").distinct().limit(2).count() < 2:
        # Spark's k-means fails unless it can initialize at least two centroids.
        clustered = shapes.withColumn("cluster_id", lit(0))
    else:
        points = shapes.withColumn("features", array_to_vector("shape"))
        clustered = (
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=50,
                tol=1e-5,
                predictionCol="cluster_id",
            )
            .fit(points)
            .transform(points)
        )
    centroids = clustered.groupBy("cluster_id").agg(
        array(*(avg(col("shape")[period]) for period in range(RTH.periods))).alias(
            "mean_shape"
        )
    )
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Broadcast the centroids, since there is only one row per cluster.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        *DAY_KEY, "peak_period", "cluster_id", distance.alias("distance")
    )


def label_daily_regimes(
    bars: DataFrame,
    smoothing_days: int = 5,
    min_days: int = 10,
    min_volatility_ratio: float = 1.25,
) -> DataFrame:
    """Label each day with a nearly complete regular session as calm or turbulent, with its break and gap outcomes.

    Daily volatility is the mean 1-minute bar range. Its logarithm is smoothed over a centred ``smoothing_days`` window,
    so the labels use future data and are not forecasts. Each instrument's threshold minimizes the within-group variance
    of the smoothed values, which is an exact solution to 2-means. If an instrument has fewer than ``min_days`` days, or
    its two groups differ by a factor below ``min_volatility_ratio``, all of its days are labelled calm.
    """
    days = compute_gaps_and_breaks(
        MarketData(bars),
        OPENING_GAP,
        OVERNIGHT_BREAK,
        mean_bar_range(RTH).alias("bar_range"),
    )
    valid_days = days.where(
        Coverage.of("x", RTH, OVERNIGHT_BREAK.policy.x_tolerance).is_complete
        & (col("bar_range") > 0)
        & is_finite("bar_range")
    )
    smoothing_window = instrument_history_window().rowsBetween(
        -(smoothing_days // 2), smoothing_days // 2
    )
    instrument_window = Window.partitionBy(INSTRUMENT_COL)
    cumulative_window = instrument_window.orderBy("level")

    low_days = count("*").over(cumulative_window)
    total_days = count("*").over(instrument_window)
    low_sum = F.sum("level").over(cumulative_window)
    total_sum = F.sum("level").over(instrument_window)
    mean_diff = (
        try_divide(total_sum - low_sum, total_days - low_days) - low_sum / low_days
    )
    split_score = low_days * (total_days - low_days) * mean_diff * mean_diff
    split = struct(
        split_score.alias("explained"), col("level"), mean_diff.alias("contrast")
    )
    is_turbulent = (col("level") > col("best.level")) & (
        exp("best.contrast") >= min_volatility_ratio
    )
    return (
        valid_days.withColumn("level", avg(log("bar_range")).over(smoothing_window))
        .withColumn(
            "split", when((total_days >= min_days) & (low_days < total_days), split)
        )
        .withColumn("best", F.max("split").over(instrument_window))
        .withColumn("regime", when(is_turbulent, TURBULENT).otherwise(CALM))
        .withColumn(
            "begins",
            ~col("regime").eqNullSafe(lag("regime").over(instrument_history_window())),
        )
        .select(
            *DAY_KEY,
            "regime",
            count_if("begins").over(instrument_history_window()).alias("stretch_no"),
            "bar_range",
            "broke_either",
            when(col("gap_size") != 0, col("filled_in_rth")).alias("gap_filled"),
        )
    )


def summarize_regimes(regimes: DataFrame) -> DataFrame:
    """Aggregate day counts, consecutive runs, break rates and gap fill rates by instrument and regime."""

    def rate(col_name: str) -> Column:
        return avg(col(col_name).cast("double"))

    run_count = count_distinct("stretch_no")
    return regimes.groupBy(INSTRUMENT_COL, "regime").agg(
        count("*").alias("day_count"),
        run_count.alias("stretch_count"),
        (count("*") / run_count).alias("avg_stretch_days"),
        avg("bar_range").alias("avg_bar_range"),
        count("broke_either").alias("break_days_evaluated"),
        rate("broke_either").alias("break_rate"),
        count("gap_filled").alias("gaps_evaluated"),
        rate("gap_filled").alias("gap_fill_rate"),
    )
