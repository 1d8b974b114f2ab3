"""Daily forecasts from data available by the open, trained with Spark ML across all instruments.

Features are price ratios, so one model works for instruments of any price scale. Each model is trained on the earlier
dates and returns predictions only for the held-out test set, which is the latest 20% of dates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    exp,
    get,
    lag,
    lit,
    log,
    log1p,
    nanvl,
    size,
    sort_array,
    try_divide,
    when,
)

from barloom.analyses.gaps import with_gaps
from barloom.analyses.range_break import with_breaks
from barloom.functions.coverage import Coverage
from barloom.functions.numeric import clamp, is_finite
from barloom.functions.sessions import in_window
from barloom.operators.windows import MarketData, instrument_history_window
from barloom.schemas import DATE_COL, DAY_KEY
from barloom.sources.scratch import keep
from barloom.specs import ON, OPENING_GAP, OVERNIGHT_BREAK, RTH, IntradayWindow

_DATES_PER_TEST_DATE = 5
_RIDGE_PENALTY = 0.01
_FEATURE_LIMIT = 4.0
_BASELINE_DAYS = 20


def mean_bar_range(window: IntradayWindow) -> Column:
    """Average the bar ranges in ``window``, a much less noisy volatility measure than the window's overall range."""
    return avg(when(in_window(window), col("high") - col("low")))


def breach_probabilities(bars: DataFrame) -> DataFrame:
    """Predict, before the open, the probability that the regular session breaks the overnight high.

    The features are the overnight drift and the distance from the overnight close to that high, scaled both by the
    overnight range and by the expected session move at overnight volatility.
    """
    days = MarketData(bars).daily(
        OVERNIGHT_BREAK.windows, mean_bar_range(ON).alias("night_pace")
    )
    distance_to_high = col("y_high") - col("y_close")
    overnight_range = col("y_high") - col("y_low")
    features = {
        "distance_in_ranges": try_divide(distance_to_high, overnight_range),
        "distance_in_reach": try_divide(
            distance_to_high, _expected_session_move(col("night_pace"))
        ),
        "drift": try_divide(col("y_close") - col("y_open"), overnight_range),
    }
    return _fit_and_predict_probability(
        with_breaks(days, OVERNIGHT_BREAK).where("included"), ["broke_up"], features
    )


def gap_fill_probabilities(bars: DataFrame) -> DataFrame:
    """Predict, at the open, the probability that the gap fills in RTH from its size relative to recent volatility."""
    days = MarketData(bars).daily(
        OPENING_GAP.windows,
        mean_bar_range(ON).alias("night_pace"),
        mean_bar_range(RTH).alias("day_pace"),
    )
    gaps = with_gaps(
        days.withColumn("prev_pace", lag("day_pace").over(instrument_history_window())),
        OPENING_GAP,
    )
    scales = {
        "gap_in_ranges": col("prev_range"),
        "gap_in_prev_reach": _expected_session_move(col("prev_pace")),
        "gap_in_night_reach": _expected_session_move(
            coalesce("night_pace", "prev_pace")
        ),
    }
    features = {
        name: coalesce(log1p(try_divide(F.abs("gap_size"), scale)), lit(_FEATURE_LIMIT))
        for name, scale in scales.items()
    }
    return _fit_and_predict_probability(
        gaps.where("gap_size != 0"), ["gap_size", "filled_in_rth"], features
    )


def range_forecasts(bars: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Forecast the regular session's range before the open.

    The model predicts the deviation of the log range from the instrument's trailing 20-day mean. The features are the
    corresponding deviations of the previous day's range, the previous day's volatility and the overnight volatility.
    """
    days = MarketData(bars).daily(
        {"x": RTH},
        mean_bar_range(ON).alias("night_pace"),
        mean_bar_range(RTH).alias("day_pace"),
    )
    valid_days = days.withColumn("rth_range", col("x_high") - col("x_low")).where(
        Coverage.of("x", RTH, tolerance).is_complete
        & (col("rth_range") > 0)
        & is_finite("rth_range")
    )

    def trailing_log_mean(name: str) -> Column:
        return avg(when(is_finite(name), log(name))).over(
            instrument_history_window().rowsBetween(-_BASELINE_DAYS, -1)
        )

    examples = valid_days.withColumns(
        {
            "prev_range": lag("rth_range").over(instrument_history_window()),
            "usual_range": trailing_log_mean("rth_range"),
            "prev_surprise": log(lag("day_pace").over(instrument_history_window()))
            - trailing_log_mean("day_pace"),
            "night_surprise": log("night_pace") - trailing_log_mean("night_pace"),
        }
    ).where("prev_range IS NOT NULL")
    features = {
        "range_surprise": log("prev_range") - col("usual_range"),
        "prev_surprise": col("prev_surprise"),
        "night_surprise": col("night_surprise"),
    }
    training, test = _train_test_split(
        examples, ["rth_range", "prev_range", "usual_range"], features
    )
    forecast = col("prev_range")
    if not training.isEmpty():
        labelled = _to_labelled_features(
            training, _clip_feature(log("rth_range") - col("usual_range"))
        )
        model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(labelled)
        forecast = exp(
            col("usual_range")
            + _clip_feature(_linear_predictor(model.coefficients, model.intercept))
        )
    return test.select(
        *DAY_KEY, "rth_range", "prev_range", forecast.alias("predicted_range")
    )


def _expected_session_move(step_size: Column) -> Column:
    """Estimate the typical displacement of a random walk with this step size over one regular session."""
    return step_size * math.sqrt(RTH.minutes)


def _clip_feature(value: Column) -> Column:
    """Clip outliers so they do not dominate the fit, and impute null or NaN with a neutral zero."""
    return clamp(
        coalesce(nanvl(value, lit(0.0)), lit(0.0)), -_FEATURE_LIMIT, _FEATURE_LIMIT
    )


def _train_test_split(
    days: DataFrame, output_cols: list[str], features: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split the examples chronologically, holding out the latest 20% of distinct dates as the test set."""
    examples = keep(
        days.select(
            *DAY_KEY,
            *output_cols,
            array(*map(_clip_feature, features.values())).alias("inputs"),
        )
    )
    dates = sort_array(collect_set(DATE_COL), asc=False)
    first_test_date = examples.agg(
        get(dates, ((size(dates) - 1) / _DATES_PER_TEST_DATE).cast("int"))
    ).first()[0]
    return examples.where(col(DATE_COL) < first_test_date), examples.where(
        col(DATE_COL) >= first_test_date
    )


def _to_labelled_features(training: DataFrame, label: Column) -> DataFrame:
    return training.select(
        label.cast("double").alias("label"), array_to_vector("inputs").alias("features")
    )


def _linear_predictor(coefficients: Vector, intercept: float) -> Column:
    return sum(
        (col("inputs")[i] * float(weight) for i, weight in enumerate(coefficients)),
        lit(intercept),
    )


def _fit_and_predict_probability(
    days: DataFrame, output_cols: list[str], features: Mapping[str, Column]
) -> DataFrame:
    """Return the test set with the ``probability`` of label ``output_cols[-1]`` and its training rate, ``baseline``."""
    training, test = _train_test_split(days, output_cols, features)
    labelled = _to_labelled_features(training, col(output_cols[-1]))
    positive_rate = labelled.agg(avg("label")).first()[0]
    baseline = probability = lit(0.5 if positive_rate is None else positive_rate)
    if positive_rate not in (None, 0, 1):
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5).fit(labelled)
        probability = 1 / (
            1 + exp(-_linear_predictor(model.coefficients, model.intercept))
        )
    return test.select(
        *DAY_KEY,
        *output_cols,
        baseline.alias("baseline"),
        probability.alias("probability"),
    )
