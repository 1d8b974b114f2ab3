"""Exact all-pairs comparison of the instruments' daily series, without materializing a row per pair.

Identical series are deduplicated first. The distinct series are sorted by start date and packed into tiles, with
booleans stored as single bits. Each task compares two tiles with overlapping dates using matrix multiplication and
returns a few rows per series. A date on which all instruments trade therefore does not become a hot key. Series that
are too short to qualify, such as one-day options, are filtered out beforehand.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barloom.functions.numeric import floor_div
from barloom.operators.sequences import with_increasing_ids
from barloom.schemas import DATE_COL, INSTRUMENT_COL
from barloom.sources.scratch import keep

MAX_TILE_SIZE = 1024
PAIRINGS_PER_TASK = 8

_MIN_TILE_SIZE = 128


@dataclass(frozen=True)
class Tile:
    """A matrix block with one row per series and one column per date.

    ``values`` has one layer per compared column and is zero where ``present`` is false. For each series, ``ids`` holds
    the lowest ID of the instruments that share it, and ``copies`` holds the number of those instruments.
    """

    ids: np.ndarray
    copies: np.ndarray
    dates: np.ndarray
    present: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, series_pdf: pd.DataFrame, columns: Sequence[str]) -> Tile:
        row_indices = np.repeat(
            np.arange(len(series_pdf)), series_pdf[DATE_COL].map(len)
        )
        dates, date_indices = np.unique(
            np.concatenate(series_pdf[DATE_COL].to_list()), return_inverse=True
        )
        flat_values = np.array(
            [np.concatenate(series_pdf[name].to_list()) for name in columns]
        )
        present = np.zeros((len(series_pdf), len(dates)), bool)
        values = np.zeros((len(columns), *present.shape), flat_values.dtype)
        present[row_indices, date_indices], values[:, row_indices, date_indices] = (
            True,
            flat_values,
        )
        return cls(
            series_pdf["series_id"].to_numpy(),
            series_pdf["copies"].to_numpy(),
            dates,
            present,
            values,
        )

    def packed(self) -> bytes:
        buffer = io.BytesIO()
        for array in (self.ids, self.copies, self.dates, self.present, self.values):
            np.save(
                buffer, np.packbits(array, axis=-1) if array.dtype == bool else array
            )
        return buffer.getvalue()

    @classmethod
    def unpacked(cls, packed: bytes) -> Tile:
        buffer = io.BytesIO(packed)
        ids, copies, dates, *arrays = (np.load(buffer) for _ in range(5))
        present, values = (
            (
                np.unpackbits(array, axis=-1, count=len(dates)).view(bool)
                if array.dtype == np.uint8
                else array
            )
            for array in arrays
        )
        return cls(ids, copies, dates, present, values)

    def on_dates_of(self, other: Tile) -> Tile:
        date_mask = np.isin(self.dates, other.dates)
        return Tile(
            self.ids,
            self.copies,
            self.dates[date_mask],
            self.present[:, date_mask],
            self.values[..., date_mask],
        )


class ComparisonResult(NamedTuple):
    """The comparison output (``found``) and the mapping of qualifying instruments to ``series_id`` (``members``)."""

    found: DataFrame
    members: DataFrame


def pairwise_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of each row of ``left`` with each row of ``right``.

    Two boolean inputs are multiplied in single precision, which is exact for any possible number of calendar dates.
    """
    dtype = np.float32 if left.dtype == right.dtype == bool else float
    return (left.astype(dtype, copy=False) @ right.astype(dtype, copy=False).T).astype(
        float, copy=False
    )


def compare_series(
    daily_df: DataFrame,
    columns: Sequence[str],
    min_days: int,
    compare: Callable[[Tile, Tile], pd.DataFrame],
    schema: str,
    max_tile_size: int = MAX_TILE_SIZE,
) -> ComparisonResult:
    """Run ``compare`` once per pair of tiles that share dates. A tile paired with itself is passed as both arguments.

    Each tile is shuffled once per pair, so tiles are made as large as possible while keeping all cores busy.
    """
    points = sort_array(collect_list(struct(DATE_COL, *columns)))
    series_df = keep(
        daily_df.groupBy(INSTRUMENT_COL)
        .agg(points.alias("points"))
        .where(size("points") >= min_days)
        .withColumn("digest", struct(xxhash64("points"), xxhash64(lit(1), "points")))
    )
    distinct_df = series_df.groupBy("digest").agg(
        F.min(INSTRUMENT_COL).alias("series_id"),
        count("*").alias("copies"),
        first("points").alias("points"),
    )
    date_range_df = distinct_df.withColumns(
        {
            "first": array_min(f"points.{DATE_COL}"),
            "last": array_max(f"points.{DATE_COL}"),
        }
    )
    indexed_df = keep(
        with_increasing_ids(
            date_range_df, ["first", "last", "series_id"], "place", above=-1
        )
    )
    parallelism = daily_df.sparkSession.sparkContext.defaultParallelism
    tile_size = min(
        max(math.ceil(indexed_df.count() / math.sqrt(4 * parallelism)), _MIN_TILE_SIZE),
        max_tile_size,
    )
    tiled_df = indexed_df.withColumn("tile", floor_div("place", tile_size))

    tile_ranges = tiled_df.groupBy("tile").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    years = explode(sequence(floor_div("first", 10_000), floor_div("last", 10_000)))
    left_tiles = tile_ranges.select(
        col("tile").alias("left_tile"), "last", years.alias("year")
    )
    right_tiles = tile_ranges.select(
        col("tile").alias("right_tile"),
        "first",
        floor_div("first", 10_000).alias("year"),
    )
    tile_pairs = left_tiles.join(right_tiles, "year").where(
        "left_tile <= right_tile AND first <= last"
    )

    def serialize_tile(series_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "tile": series_pdf["tile"][:1],
                "packed": [Tile.of(series_pdf, columns).packed()],
            }
        )

    def compare_tile_pair(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        left, *others = map(Tile.unpacked, pair_pdf.sort_values("tile")["packed"])
        if not others:
            return compare(left, left)
        left, right = left.on_dates_of(others[0]), others[0].on_dates_of(left)
        return compare(left, right) if len(left.dates) else pd.DataFrame()

    # Spark sizes partitions by bytes, a poor proxy for the compute cost here, so set the partition count explicitly.
    num_pairs = tile_pairs.count()
    result_df = (
        tiled_df.select(
            "tile",
            "series_id",
            "copies",
            *(f"points.{name}" for name in (DATE_COL, *columns)),
        )
        .groupBy("tile")
        .applyInPandas(serialize_tile, "tile bigint, packed binary")
        .join(
            tile_pairs.withColumn(
                "tile", expr("explode(array_distinct(array(left_tile, right_tile)))")
            ),
            "tile",
        )
        .repartition(
            max(
                min(num_pairs, parallelism), math.ceil(num_pairs / PAIRINGS_PER_TASK), 1
            ),
            "left_tile",
            "right_tile",
        )
        .groupBy("left_tile", "right_tile")
        .applyInPandas(compare_tile_pair, schema)
    )
    return ComparisonResult(
        result_df,
        series_df.join(indexed_df.drop("points"), "digest").select(
            INSTRUMENT_COL, "series_id"
        ),
    )
