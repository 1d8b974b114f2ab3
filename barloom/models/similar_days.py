"""Nearest-neighbour search for earlier days with similar overnight price paths.

Paths are recursively partitioned into small Voronoi cells, each holding the paths nearest to one pivot. Each query day
first probes the nearest cell with enough earlier days, which gives an upper bound on its match distances. It then
probes the cells whose pivot is within that bound, or whose boundary is within the bound divided by ``1 + slack``. No
other pruning is applied, so every match is at most ``1 + slack`` times as distant as the true neighbour of the same
rank, and a slack of 0 makes the search exact. This is a worst-case guarantee: on random walks, the default slack gives
distances less than one percent above the exact ones.

Pivots are stored as ordinary DataFrame rows. In a large cell, candidates are split into pages and queries into blocks
to bound the size of each comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from barloom.functions.numeric import clamp, is_finite
from barloom.operators.windows import MarketData
from barloom.schemas import (
    BIGINT,
    DATE_COL,
    DAY_KEY,
    DOUBLE,
    INSTRUMENT_COL,
    INT,
    schema,
)
from barloom.sources.scratch import keep
from barloom.specs import ON

DEFAULT_SLACK = 2.0
DEFAULT_CELL_SIZE = 1024
DEFAULT_FAN_OUT = 400

# A cell's id is its parent's id with three digits appended.
_ROOT, _MAX_CHILDREN = 1, 999
_SAMPLING_HASH_RANGE = 2**52
_MAX_DISTANCE = 1e100
_MATCHES_SCHEMA = schema(
    instrument_id=BIGINT,
    trading_date_ct_int=INT,
    match_instrument_id=BIGINT,
    match_trading_date=INT,
    distance=DOUBLE,
)

# Maps a cell's days, its children and their pairwise squared distances to a boolean day-by-child routing mask.
type _Choice = Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], np.ndarray]


def compute_overnight_paths(market: MarketData) -> DataFrame:
    """Return the 31 overnight closes, normalized as (close - open) / range, for days with a bar in every half hour."""
    closes = sort_array(collect_list(struct("period_index", "close")))["close"]
    return (
        market.periods(ON)
        .groupBy(DAY_KEY)
        .agg(
            closes.alias("closes"),
            min_by("open", "first_utc").alias("open"),
            (F.max("high") - F.min("low")).alias("range"),
        )
        .where((size("closes") == ON.periods) & (col("range") > 0) & is_finite("range"))
        .selectExpr(
            *DAY_KEY, "transform(closes, close -> (close - open) / range) AS path"
        )
    )


def find_nearest_earlier_days(
    paths: DataFrame,
    matches: int = 5,
    slack: float = DEFAULT_SLACK,
    cell_size: int = DEFAULT_CELL_SIZE,
    fan_out: int = DEFAULT_FAN_OUT,
) -> DataFrame:
    """Find each day's ``matches`` nearest neighbours among earlier trading dates, across all instruments.

    The same algorithm runs regardless of input size: exact if ``slack`` is 0, and approximate otherwise.
    """
    days = keep(paths.withColumn("cell", lit(_ROOT).cast("bigint")))
    # Among days with identical paths, only the earliest ``matches`` can appear in any result.
    candidates = keep(
        _top_n_per_group(days, matches, ["path"], [DATE_COL, INSTRUMENT_COL]).drop(
            "place"
        )
    )
    candidates, levels = _partition_into_cells(candidates, matches, cell_size, fan_out)

    def search_cells(probes: DataFrame) -> DataFrame:
        results = _compare_blocks_by_cell(
            probes,
            candidates,
            cell_size,
            partial(_find_nearest_in_page, matches=matches),
            _MATCHES_SCHEMA,
        )
        return results.fillna(math.nan, ["distance"])

    initial_probes = _route_to_cells(days, levels, _children_with_enough_candidates)
    initial_matches = keep(
        _rank_matches(
            search_cells(initial_probes.withColumn("bound", lit(math.inf))), matches
        )
    )
    kth_matches = initial_matches.where(
        (col("match_rank") == matches) & (col("distance") > 0)
    )
    bounded_queries = days.join(
        kth_matches.selectExpr(*DAY_KEY, "distance AS bound"), DAY_KEY
    )
    probes_within_bound = _route_to_cells(
        bounded_queries, levels, partial(_children_within_bound, slack=slack)
    )
    remaining_probes = probes_within_bound.join(
        initial_probes, [*DAY_KEY, "cell"], "left_anti"
    )
    return _rank_matches(
        initial_matches.drop("match_rank").unionByName(search_cells(remaining_probes)),
        matches,
    )


def _partition_into_cells(
    days: DataFrame, matches: int, cell_size: int, fan_out: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the days assigned to leaf cells, and a DataFrame of pivots for each tree level.

    Each pivot row holds its ``path``, the parent ``cell`` and the ``child`` it represents, along with that child's
    earliest date and the date on which its day count reached ``matches``.
    """
    levels = []
    sample_hash = pmod(xxhash64(*DAY_KEY, "cell"), lit(_SAMPLING_HASH_RANGE))
    for levels_left in range(
        math.ceil(math.log(max(days.count() / cell_size, 2), fan_out)), 0, -1
    ):
        num_children = clamp(
            ceil(F.pow(count("*") / cell_size, 1 / levels_left)), 2, _MAX_CHILDREN
        )
        # Rank only a hash sample of about twice the required size, to avoid shuffling a whole cell to one task.
        hash_threshold = greatest(
            F.min(sample_hash),
            (2 * num_children + 8) / count("*") * _SAMPLING_HASH_RANGE,
        )
        sampling_params = keep(
            days.groupBy("cell").agg(
                num_children.alias("children"), hash_threshold.alias("highest_lot")
            )
        )
        sampled_days = days.join(sampling_params, "cell").where(
            sample_hash <= col("highest_lot")
        )
        pivots = keep(
            _top_n_per_group(
                sampled_days, _MAX_CHILDREN, ["cell"], [sample_hash, *DAY_KEY]
            )
            .where("place <= children")
            .selectExpr("path", "cell", f"cell * {_MAX_CHILDREN + 1} + place AS child")
        )
        days = _route_to_cells(days, [pivots], _nearest_child)
        child_dates = (
            _top_n_per_group(
                days.select("cell", DATE_COL), matches, ["cell"], [DATE_COL]
            )
            .groupBy(col("cell").alias("child"))
            .agg(
                F.min(DATE_COL).alias("first_date"),
                when(count("*") == matches, F.max(DATE_COL)).alias("full_date"),
            )
        )
        levels.append(keep(pivots.join(child_dates, "child")))
    return days, levels


def _route_to_cells(
    days: DataFrame, levels: Sequence[DataFrame], select_children: _Choice
) -> DataFrame:
    """Route days down the tree using ``select_children``, returning one row per day and destination cell."""

    def route_block(block: pd.DataFrame, children: pd.DataFrame) -> pd.DataFrame:
        children = children.sort_values("child")
        day_idx, child_idx = np.nonzero(
            select_children(
                block,
                children,
                _squared_distances(_to_path_matrix(block), _to_path_matrix(children)),
            )
        )
        return block.iloc[day_idx].assign(cell=children["child"].to_numpy()[child_idx])

    for pivots in levels:
        days = keep(
            _compare_blocks_by_cell(
                days, pivots, _MAX_CHILDREN, route_block, days.schema
            )
        )
    return days


def _nearest_child(
    days: pd.DataFrame, children: pd.DataFrame, squares: np.ndarray
) -> np.ndarray:
    return np.arange(len(children)) == squares.argmin(axis=1)[:, None]


def _children_with_enough_candidates(
    days: pd.DataFrame, children: pd.DataFrame, squares: np.ndarray
) -> np.ndarray:
    """Select the nearest child with enough earlier days, falling back to all children with at least one."""
    has_enough = _earlier_date_mask(days, children["full_date"])
    nearest_eligible = _nearest_child(
        days, children, np.where(has_enough, squares, np.inf)
    )
    return np.where(
        has_enough.any(axis=1)[:, None],
        nearest_eligible,
        _earlier_date_mask(days, children["first_date"]),
    )


def _children_within_bound(
    days: pd.DataFrame, children: pd.DataFrame, squares: np.ndarray, slack: float
) -> np.ndarray:
    """Select children with earlier days and a pivot within ``bound`` or a boundary within ``bound / (1 + slack)``."""
    pivots = _to_path_matrix(children)
    bound = days["bound"].to_numpy()[:, None]
    pivot_distances = np.sqrt(_squared_distances(pivots, pivots))[
        squares.argmin(axis=1)
    ]
    # A day's distance to the bisector between its nearest pivot and another is (far^2 - near^2) / (2 * pivot distance).
    boundary_too_far = squares - squares.min(axis=1)[
        :, None
    ] > 2 * pivot_distances * bound / (1 + slack)
    return ~(boundary_too_far & (squares > bound**2)) & _earlier_date_mask(
        days, children["first_date"]
    )


def _find_nearest_in_page(
    days: pd.DataFrame, page: pd.DataFrame, matches: int
) -> pd.DataFrame:
    """Find each day's nearest earlier days in one page of candidates, limited to those within its ``bound``."""
    squares = _squared_distances(_to_path_matrix(days), _to_path_matrix(page))
    eligible = _earlier_date_mask(days, page[DATE_COL]) & ~(
        squares > days["bound"].to_numpy()[:, None] ** 2
    )
    matched_rows = np.flatnonzero(eligible.any(axis=1))
    nearest = np.argpartition(
        np.where(eligible[matched_rows], squares[matched_rows], np.inf),
        min(matches, len(page)) - 1,
    )
    row, column = np.nonzero(
        np.take_along_axis(eligible[matched_rows], nearest[:, :matches], axis=1)
    )
    day_idx = matched_rows[row]
    match_idx = nearest[row, column]
    return days.iloc[day_idx].assign(
        match_instrument_id=page[INSTRUMENT_COL].to_numpy()[match_idx],
        match_trading_date=page[DATE_COL].to_numpy()[match_idx],
        distance=np.linalg.norm(
            np.stack(days["path"])[day_idx] - np.stack(page["path"])[match_idx], axis=1
        ),
    )


def _compare_blocks_by_cell(
    queries: DataFrame,
    candidates: DataFrame,
    chunk_size: int,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    output_schema: StructType,
) -> DataFrame:
    """Apply ``compare`` to every pair of query block and candidate page in a cell, each about ``chunk_size`` rows."""
    keys = ["cell", "block", "page"]

    def count_chunks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / chunk_size).alias(count_col))

    chunk_counts = keep(
        count_chunks(queries, "blocks").join(count_chunks(candidates, "pages"), "cell")
    )

    def replicate_and_group(
        df: DataFrame, chunk_col: str, replica_col: str
    ) -> GroupedData:
        return (
            df.join(chunk_counts, "cell")
            .withColumn(
                chunk_col, pmod(xxhash64(*df.drop("path").columns), f"{chunk_col}s")
            )
            .withColumn(replica_col, expr(f"explode(sequence(0, {replica_col}s - 1))"))
            .drop("blocks", "pages")
            .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
            .groupBy(keys)
        )

    def compare_cogroup(block: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
        return (
            pd.DataFrame()
            if block.empty or page.empty
            else compare(block, page)[output_schema.names]
        )

    return (
        replicate_and_group(queries, "block", "page")
        .cogroup(replicate_and_group(candidates, "page", "block"))
        .applyInPandas(compare_cogroup, output_schema)
    )


def _top_n_per_group(
    df: DataFrame,
    n: int,
    partition_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank in ``place``. Spark limits each group before the shuffle."""
    rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= n)


def _rank_matches(candidates: DataFrame, matches: int) -> DataFrame:
    top_matches = _top_n_per_group(
        candidates,
        matches,
        DAY_KEY,
        ["distance", "match_trading_date", "match_instrument_id"],
    )
    return top_matches.selectExpr(
        *DAY_KEY,
        "place AS match_rank",
        "match_instrument_id",
        "match_trading_date",
        "distance",
    )


def _earlier_date_mask(days: pd.DataFrame, dates: pd.Series) -> np.ndarray:
    return dates.to_numpy() < days[DATE_COL].to_numpy()[:, None]


def _to_path_matrix(pdf: pd.DataFrame) -> np.ndarray:
    """Stack paths into a matrix. NaN prices become a large sentinel, placing those paths far from valid ones."""
    return np.clip(
        np.nan_to_num(np.stack(pdf["path"]), nan=_MAX_DISTANCE),
        -_MAX_DISTANCE,
        _MAX_DISTANCE,
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = left @ (-2 * right.T)
    squares += (left * left).sum(axis=1)[:, None]
    squares += (right * right).sum(axis=1)
    return np.maximum(squares, 0, out=squares)
