"""Time price opportunity (TPO) profiles for regular trading hours: which half-hour periods traded at each price level.

A day's 15 periods split the price axis into at most 29 bands, each with the same TPO letters at every level. Both
analyses operate on these bands, so a spike spanning a million levels costs no more than a quiet day until the bands are
exploded into individual levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from barloom.functions.columns import build_struct
from barloom.functions.numeric import is_finite
from barloom.functions.sessions import in_window, period_in, rth_period_letter
from barloom.schemas import DAY_KEY
from barloom.specs import RTH

LEVELS_PER_POINT = 4

_LEVELS_PER_CHUNK = 4096


def compute_price_bands(
    bars: DataFrame, levels_per_point: int = LEVELS_PER_POINT
) -> DataFrame:
    """Compute each day's ``bands`` (``low``, ``width``, ``letters``), from the lowest to the highest traded level."""
    periods = (
        bars.where(in_window(RTH) & is_finite("high") & is_finite("low"))
        .groupBy(*DAY_KEY, period_in(RTH).alias("period"))
        .agg(
            floor(F.min("low") * levels_per_point).alias("low"),
            (floor(F.max("high") * levels_per_point) + 1).alias("end"),
        )
    )
    period_span = struct(rth_period_letter("period").alias("letter"), "low", "end")

    def build_band(low: Column, end: Column) -> Column:
        overlapping_spans = F.filter(
            "spans", lambda span: (span["low"] <= low) & (low < span["end"])
        )
        return build_struct(
            low=low,
            width=end - low,
            letters=array_join(overlapping_spans["letter"], ""),
        )

    band_count = size("cuts") - 1
    return (
        periods.groupBy(DAY_KEY)
        .agg(sort_array(collect_list(period_span)).alias("spans"))
        .withColumn("cuts", sort_array(array_union("spans.low", "spans.end")))
        .select(
            *DAY_KEY,
            zip_with(
                F.slice("cuts", 1, band_count),
                F.slice("cuts", 2, band_count),
                build_band,
            ).alias("bands"),
        )
    )


def compute_profile_levels(
    bars: DataFrame, levels_per_point: int = LEVELS_PER_POINT
) -> DataFrame:
    """Return one row per day and traded price level. Wide bands are chunked and repartitioned across all cores."""
    return (
        compute_price_bands(bars, levels_per_point)
        .select(*DAY_KEY, inline("bands"))
        .where("letters != ''")
        .withColumn(
            "chunk",
            expr(f"explode(sequence(low, low + width - 1, {_LEVELS_PER_CHUNK}))"),
        )
        .repartition(
            bars.sparkSession.sparkContext.defaultParallelism, *DAY_KEY, "chunk"
        )
        .withColumn(
            "price_level",
            expr(
                f"explode(sequence(chunk, least(chunk + {_LEVELS_PER_CHUNK}, low + width) - 1))"
            ),
        )
        .select(
            *DAY_KEY,
            "price_level",
            (col("price_level") / levels_per_point).alias("price"),
            length("letters").alias("tpo_count"),
            "letters",
        )
    )


def compute_value_areas(
    bars: DataFrame, area_percent: int = 70, levels_per_point: int = LEVELS_PER_POINT
) -> DataFrame:
    """Compute each day's point of control (POC) and the value area containing ``area_percent`` of the day's TPOs.

    The POC is the level with the most TPOs (the lowest on ties). The value area expands from it toward the adjacent
    level with more TPOs, upward on ties. TPO counts are constant within a band, so each step can add a whole band.
    """
    if not 0 < area_percent <= 100:
        raise ValueError(
            f"the value area holds more than 0 and at most 100 percent, not {area_percent}"
        )
    zero = lit(0).cast("bigint")

    def ceil_div(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend + divisor - 1, divisor)

    def expand_area(area: Column, _: Column) -> Column:
        remaining_tpos = col("needed_tpos") - area["tpos"]
        tpo_counts = {
            side: coalesce(get("counts", area[side]), lit(-1))
            for side in ("above", "below")
        }

        def expand_side(side: str, bound: str, sign: int) -> Column:
            width = get("bands", area[side])["width"]
            added_levels = least(
                width, ceil_div(remaining_tpos, nullif(tpo_counts[side], lit(0)))
            )
            updates = {
                side: area[side] + sign,
                bound: area[bound] + added_levels * sign,
                "tpos": area["tpos"] + added_levels * tpo_counts[side],
            }
            return build_struct(
                **{name: updates.get(name, area[name]) for name in initial_area}
            )

        expand_up = tpo_counts["above"] >= tpo_counts["below"]
        return (
            when(remaining_tpos <= 0, area)
            .when(expand_up, expand_side("above", "high", 1))
            .otherwise(expand_side("below", "low", -1))
        )

    poc_index = col("peak")
    poc_level = col("poc_level")
    initial_area = {
        "below": poc_index - 1,
        "above": poc_index,
        "low": poc_level,
        "high": poc_level - 1,
        "tpos": zero,
    }
    return (
        compute_price_bands(bars, levels_per_point)
        .withColumn("counts", transform("bands", lambda band: length(band["letters"])))
        .withColumns(
            {
                "peak": (array_position("counts", array_max("counts")) - 1).cast("int"),
                "total_tpos": aggregate(
                    "bands",
                    zero,
                    lambda total, band: total + band["width"] * length(band["letters"]),
                ),
            }
        )
        .withColumns(
            {
                "poc_level": get("bands", poc_index)["low"],
                "needed_tpos": ceil_div(col("total_tpos") * area_percent, lit(100)),
            }
        )
        .withColumn(
            "area", aggregate("counts", build_struct(**initial_area), expand_area)
        )
        .selectExpr(
            *DAY_KEY,
            "poc_level",
            "area.low AS value_low_level",
            "area.high AS value_high_level",
            "area.tpos AS area_tpos",
            "total_tpos",
        )
    )
