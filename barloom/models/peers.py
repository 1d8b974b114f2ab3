"""Instrument similarity: peer rankings by break agreement and clustering by correlation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number, zeroifnull

from barloom.functions.coverage import Coverage
from barloom.operators.components import find_connected_components
from barloom.operators.tiles import (
    MAX_TILE_SIZE,
    Tile,
    compare_series,
    pairwise_dot_products,
)
from barloom.operators.windows import MarketData, with_inclusion_status
from barloom.schemas import DAY_KEY, INSTRUMENT_COL
from barloom.sources.scratch import keep
from barloom.specs import RTH

# A difference of sums below this fraction of its operands is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


def find_closest_peers(
    breaks: DataFrame,
    num_peers: int = 3,
    min_common_days: int = 5,
    tile_size: int = MAX_TILE_SIZE,
) -> DataFrame:
    """Return each instrument's top peers, ranked by the fraction of common days with matching up and down breaks.

    Instruments with identical series share one ranking, which holds one extra entry to allow for a self-match.
    """
    top_k = num_peers + 1

    def select_top_peers(
        ids: np.ndarray,
        peer_ids: np.ndarray,
        common_days: np.ndarray,
        agreeing_days: np.ndarray,
    ) -> pd.DataFrame:
        comparable = common_days >= max(min_common_days, 1)
        agreement = np.divide(
            agreeing_days,
            common_days,
            out=np.full(common_days.shape, -1.0),
            where=comparable,
        )
        cutoff_index = max(len(peer_ids) - top_k, 0)
        threshold = np.maximum(
            np.partition(agreement, cutoff_index)[:, cutoff_index], 0
        )
        row, column = np.nonzero(agreement >= threshold[:, None])
        order = np.lexsort(
            (peer_ids[column], -common_days[row, column], -agreement[row, column], row)
        )
        top_indices = order[np.arange(len(row)) - np.searchsorted(row, row) < top_k]
        pairs = row[top_indices], column[top_indices]
        counts = {
            "common_days": common_days[pairs].astype("int64"),
            "agreeing_days": agreeing_days[pairs].astype("int64"),
        }
        return pd.DataFrame(
            {"series_id": ids[pairs[0]], "peer_series": peer_ids[pairs[1]], **counts}
        )

    def one_hot_states(tile: Tile) -> np.ndarray:
        up, down = tile.values
        return np.hstack(
            [up & down, up & ~down, ~up & down, tile.present & ~up & ~down]
        )

    def compare_tiles(left: Tile, right: Tile) -> pd.DataFrame:
        common_days = pairwise_dot_products(left.present, right.present)
        agreeing_days = pairwise_dot_products(
            one_hot_states(left), one_hot_states(right)
        )
        left_peers = select_top_peers(left.ids, right.ids, common_days, agreeing_days)
        return (
            left_peers
            if left is right
            else pd.concat(
                [
                    left_peers,
                    select_top_peers(
                        right.ids, left.ids, common_days.T, agreeing_days.T
                    ),
                ]
            )
        )

    def top_n_per_group(
        df: DataFrame, n: int, partition_col: str, *order_by: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(partition_col).orderBy(*order_by))
        return df.withColumn("peer_rank", rank).where(col("peer_rank") <= n)

    schema = (
        "series_id bigint, peer_series bigint, common_days bigint, agreeing_days bigint"
    )
    flag_cols = ["broke_up", "broke_down"]
    pair_counts, members = compare_series(
        breaks.where("included"),
        flag_cols,
        min_common_days,
        compare_tiles,
        schema,
        tile_size,
    )
    lowest_id_members = top_n_per_group(
        members.toDF("peer_id", "peer_series"), top_k, "peer_series", "peer_id"
    )
    candidates = pair_counts.selectExpr(
        "*", "agreeing_days / common_days AS agreement"
    ).join(lowest_id_members, "peer_series")
    rankings = top_n_per_group(
        candidates,
        top_k,
        "series_id",
        desc("agreement"),
        desc("common_days"),
        "peer_id",
    )
    peers = members.join(rankings, "series_id").where(f"peer_id != {INSTRUMENT_COL}")
    return top_n_per_group(peers, num_peers, INSTRUMENT_COL, "peer_rank").select(
        INSTRUMENT_COL,
        "peer_rank",
        "peer_id",
        "common_days",
        "agreeing_days",
        "agreement",
    )


def compute_daily_moves(market: MarketData, tolerance: float) -> DataFrame:
    """Compute the open-to-close ``move`` over regular trading hours for days with sufficient bar coverage."""
    days = with_inclusion_status(
        market.daily({"x": RTH}), Coverage.of("x", RTH, tolerance)
    )
    return days.where("included").selectExpr(*DAY_KEY, "x_close - x_open AS move")


def find_correlated_groups(
    moves: DataFrame,
    min_correlation: float = 0.8,
    min_common_days: int = 10,
    tile_size: int = MAX_TILE_SIZE,
) -> DataFrame:
    """Group instruments into connected components, with an edge between each pair whose moves are strongly correlated.

    The edge count is quadratic when many instruments are similar, so tasks never emit the edges. For each series, a
    task emits only its local edge count and the minimum id reachable over those edges, which preserves the components.
    """

    def compare_tiles(left: Tile, right: Tile) -> pd.DataFrame:
        same_series = left.ids[:, None] == right.ids
        adjacency = (
            _pairwise_correlations(left, right, min_common_days) >= min_correlation
        )
        left_roots, right_roots = _find_component_ids(
            left.ids, right.ids, adjacency | same_series
        )
        left_degrees = adjacency @ right.copies - (adjacency & same_series).sum(axis=1)
        sides = [
            (left.ids, left_roots, left_degrees),
            (right.ids, right_roots, left.copies @ adjacency),
        ]
        results = [
            pd.DataFrame({"series_id": ids, "root": roots, "links": degrees})
            for ids, roots, degrees in sides
        ]
        return pd.concat(results[:1] if left is right else results).query("links > 0")

    moves = keep(moves)
    schema = "series_id bigint, root bigint, links bigint"
    comparison = compare_series(
        moves, ["move"], min_common_days, compare_tiles, schema, tile_size
    )
    local_components = keep(comparison.found)
    linked_series = (
        local_components.groupBy("series_id")
        .agg(F.sum("links").alias("links"))
        .join(
            find_connected_components(
                local_components.select("series_id", "root")
            ).toDF("series_id", "root"),
            "series_id",
            "left",
        )
    )
    members = (
        moves.select(INSTRUMENT_COL)
        .distinct()
        .join(
            comparison.members.join(linked_series, "series_id"), INSTRUMENT_COL, "left"
        )
        .select(
            INSTRUMENT_COL,
            coalesce("root", "series_id", INSTRUMENT_COL),
            zeroifnull("links"),
        )
        .toDF(INSTRUMENT_COL, "group_id", "link_count")
    )
    group_sizes = keep(members.groupBy("group_id").agg(count("*").alias("group_size")))
    return members.join(group_sizes, "group_id").select(
        INSTRUMENT_COL, "group_id", "group_size", "link_count"
    )


def _pairwise_correlations(left: Tile, right: Tile, min_common_days: int) -> np.ndarray:
    """Compute each pair's Pearson correlation over its common dates, or NaN if undefined or there are too few dates."""
    common_days = pairwise_dot_products(left.present, right.present)
    x_valid, y_valid = (
        tile.present & np.isfinite(tile.values[0]) for tile in (left, right)
    )
    x, y = np.where(x_valid, left.values[0], 0), np.where(y_valid, right.values[0], 0)
    valid_pairs = (common_days >= min_common_days) & (
        pairwise_dot_products(x_valid, y_valid) == common_days
    )
    with np.errstate(all="ignore"):
        # Shift each series by its first valid value so that a constant series becomes exactly zero.
        x, y = (
            np.where(
                valid,
                values
                - np.take_along_axis(values, valid.argmax(axis=1)[:, None], axis=1),
                0,
            )
            for values, valid in ((x, x_valid), (y, y_valid))
        )
        x_sum = pairwise_dot_products(x, y_valid)
        y_sum = pairwise_dot_products(x_valid, y)
        x_squares = common_days * pairwise_dot_products(x * x, y_valid)
        y_squares = common_days * pairwise_dot_products(x_valid, y * y)
        x_scaled_var = x_squares - x_sum**2
        y_scaled_var = y_squares - y_sum**2
        correlation = (
            common_days * pairwise_dot_products(x, y) - x_sum * y_sum
        ) / np.sqrt(x_scaled_var * y_scaled_var)
        unstable = (x_scaled_var < _CANCELLATION_TOLERANCE * x_squares) | (
            y_scaled_var < _CANCELLATION_TOLERANCE * y_squares
        )
        for row, column in zip(*np.nonzero(valid_pairs & unstable)):
            common_mask = x_valid[row] & y_valid[column]
            a, b = (
                left.values[0, row, common_mask],
                right.values[0, column, common_mask],
            )
            correlation[row, column] = np.corrcoef(a - a[0], b - b[0])[0, 1]
    return np.where(valid_pairs, correlation, np.nan)


def _find_component_ids(
    left_ids: np.ndarray, right_ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum reachable id for each row and column of ``adjacency``, using label propagation."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right_ids = np.minimum(
            right_ids, np.where(adjacency, left_ids[:, None], sentinel).min(axis=0)
        )
        next_left_ids = np.minimum(
            left_ids, np.where(adjacency, right_ids, sentinel).min(axis=1)
        )
        if np.array_equal(next_left_ids, left_ids):
            return left_ids, right_ids
        left_ids = next_left_ids
