"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots, and similar vectors rank the pivots in nearly the same
order (Tellez et al., "Succinct nearest neighbor search", 2013). Every vector is added to the posting lists of its
first few pivots. Two members of a list are candidates if their signatures share enough pivots, and candidates are
verified by cosine similarity in double precision. False negatives are therefore possible, but false positives are not.

Identical vectors are deduplicated first. Where the pivot sample shows a dense cluster, the vectors within half the
threshold angle of its centroid form a *ball*. By the triangle inequality they are all linked, so they are just counted,
and compared only with vectors outside the ball. Long posting lists are split into blocks that are compared pairwise
(one *tile* per block pair), so no list is truncated. Each vector pair is assigned to the lowest-numbered list that
contains both, to avoid double counting. Tasks emit only neighbour counts and spanning forests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from barloom.llm.frames import (
    deterministic_uniform,
    round_robin_salt,
    with_struct_fields,
)
from barloom.llm.graph import UnionFind, with_component_ids
from barloom.operators.joins import skew_safe_join
from barloom.sources.scratch import keep

# Vectors are identified by two hashes. Hashing skips null elements, so the key also includes the size.
_VECTOR_KEY = ["digest", "check", "size"]
_NO_BALL = -1
_MIN_DENSE_CLUSTER_SAMPLES = 4
_ROWS_PER_BLOCK = 256
_MAX_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class PivotIndex:
    """Approximate cosine similarity index. Default recall is about 99% at exactly 0.95, and higher for closer pairs.

    The pivots are a sample of ``8 * sqrt(rows)`` vectors, capped at ``max_pivot_values`` elements in total, and pruned
    until no two have a similarity above ``separation``. Otherwise a large cluster of near duplicates would supply many
    pivots and its members would rank them inconsistently. ``block_size`` bounds task memory and does not affect results.
    """

    threshold: float = 0.95
    signature_length: int = 16
    posted: int = 5
    min_shared: int = 5
    separation: float = 0.6
    max_pivot_values: int = 2**23
    block_size: int = 8192

    def __post_init__(self) -> None:
        if not (
            1 <= self.posted <= self.signature_length < 256
            and self.min_shared <= self.signature_length
        ):
            raise ValueError(
                "posted and shared pivots must fit a signature, which has fewer than 256"
            )
        if not -1 <= self.threshold <= 1:
            raise ValueError("a cosine lies from -1 to 1")

    def components(
        self, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Return each row's ``key``, ``n_links`` (other rows with similarity >= ``threshold``) and ``component_id``.

        ``component_id`` is the minimum non-null key in the connected component. A vector that is null, empty or zero,
        or has a null or non-finite element, has no links, and vectors of different lengths never link. Each row counts
        separately, so duplicate rows link to each other. ``vectors`` is scanned three times rather than materialised,
        so it must be deterministic.
        """
        hashed = vectors.select(
            col(key).alias("key"), col(vector).alias("vector")
        ).withColumns(
            {
                "digest": xxhash64("vector"),
                "check": xxhash64(lit(1), "vector"),
                "size": array_size("vector"),
            }
        )
        rows = keep(
            hashed.withColumns(
                {"usable": _is_valid_vector(col("vector")), "lane": round_robin_salt()}
            ).drop("vector")
        )
        deduplicated = keep(
            rows.where("usable")
            .groupBy(_VECTOR_KEY)
            .agg(
                F.count("*").alias("copies"),
                F.min("key").alias("lowest_id"),
                collect_set("lane").alias("lanes"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        links = keep(self._search(deduplicated, hashed.drop("key")))

        neighbour_counts = links.groupBy("node").agg(
            F.sum("neighbours").alias("neighbours")
        )
        nodes = deduplicated.join(neighbour_counts, "node", "left")
        labels = with_component_ids(
            nodes, links.where("node != root").select("node", "root")
        )
        labelled = rows.where("usable").join(
            labels.withColumn("lane", explode("lanes")), [*_VECTOR_KEY, "lane"]
        )
        valid_rows = labelled.selectExpr(
            "key", "zeroifnull(neighbours) + copies - 1", "component_id"
        )
        invalid_rows = rows.where("NOT usable").selectExpr("key", "0L", "key")
        return valid_rows.union(invalid_rows).toDF(key, "n_links", "component_id")

    def _search(self, deduplicated: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return the neighbour count and local ``root`` of each ``node``, per ball or tile in which it has links."""
        num_vectors, modal_size = deduplicated.agg(
            F.count("*"), mode("size", deterministic=True)
        ).first()
        nodes = (
            vectors.dropDuplicates(_VECTOR_KEY)
            .join(deduplicated, _VECTOR_KEY)
            .select("node", "copies", "vector")
        )
        indexed = keep(
            with_struct_fields(
                nodes,
                self._description(vectors, num_vectors, modal_size or 1),
                ["signature", "ball"],
            )
        )

        # There is at most one ball per pivot, so the per-ball aggregates are small enough to broadcast.
        ball_members = indexed.where(col("ball") != _NO_BALL)
        balls = ball_members.groupBy("ball").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
        ball_links = ball_members.join(broadcast(balls), "ball").selectExpr(
            "node", "root", "rows - copies AS neighbours"
        )

        postings = indexed.withColumn(
            "pivot", explode(F.slice("signature", 1, self.posted))
        )
        tiles = self._tiles(
            postings, ball_block_size=min(math.isqrt(num_vectors) + 1, self.block_size)
        )
        tile_links = tiles.groupBy("pivot", "low", "high", "size").applyInArrow(
            lambda tile: self._link_tile(tile), "node long, root long, neighbours long"
        )
        return tile_links.union(ball_links)

    def _tiles(self, postings: DataFrame, ball_block_size: int) -> DataFrame:
        """Replicate each posting once per block of its list that its ``own`` block must be compared with.

        Blocks of the same ball are never compared, so they can be as short as a typical posting list at no extra cost.
        """
        in_ball = col("ball") != _NO_BALL
        num_blocks = ceil(
            F.count("*") / when(in_ball, ball_block_size).otherwise(self.block_size)
        )
        pivot_window = Window.partitionBy("pivot")
        layout = keep(
            postings.groupBy("pivot", "ball")
            .agg(num_blocks.alias("blocks"))
            .withColumn(
                "first",
                F.sum("blocks").over(pivot_window.orderBy("ball")) - col("blocks"),
            )
            .withColumn("skipped", when(in_ball, col("blocks")).otherwise(0))
            .withColumn("partners", F.sum("blocks").over(pivot_window) - col("skipped"))
            .where("partners > 0")
        )
        return (
            skew_safe_join(postings, layout, ["pivot", "ball"])
            .withColumn("own", expr("first + pmod(xxhash64(node), blocks)"))
            .withColumn("other", expr("explode(sequence(0, partners - 1))"))
            .withColumn("other", expr("if(other < first, other, other + skipped)"))
            .withColumns(
                {
                    "low": least("own", "other"),
                    "high": greatest("own", "other"),
                    "size": size("vector"),
                }
            )
            .select(
                "pivot",
                "low",
                "high",
                "size",
                "own",
                "node",
                "copies",
                "vector",
                "signature",
            )
        )

    def _description(self, vectors: DataFrame, num_vectors: int, dim: int) -> Column:
        """Compute ``signature`` and ``ball``. Vectors not of length ``dim`` are truncated or padded, and get no ball."""
        resized = F.slice(
            concat(col("vector").cast("array<double>"), array_repeat(lit(0.0), dim)),
            1,
            dim,
        )
        sample_size = max(
            min(8 * math.isqrt(num_vectors), self.max_pivot_values // dim), 1
        )
        oversampled = vectors.where(
            (deterministic_uniform("vector") * num_vectors < 2 * sample_size)
            & _is_valid_vector(col("vector"))
        )
        sample = (
            oversampled.select("vector")
            .distinct()
            .orderBy(deterministic_uniform("vector"))
            .limit(sample_size)
        )
        candidates = _normalize_rows(
            sample.select(resized).toArrow()[0].combine_chunks(), dim
        ).astype(np.float32)
        selected_pivots = _select_separated_pivots(candidates, self.separation)
        pivot_broadcast = vectors.sparkSession.sparkContext.broadcast(
            (
                selected_pivots,
                _compute_centroids(selected_pivots, candidates, self.threshold),
            )
        )
        signature_length = min(self.signature_length, len(selected_pivots))
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-9

        @arrow_udf("signature array<int>, ball int")
        def assign_signature_and_ball(batch):
            pivots, centroids = pivot_broadcast.value
            chunk_size = max(_MAX_MATRIX_CELLS // len(pivots), 1)
            signatures = np.empty((len(batch), signature_length), np.int32)
            in_ball = np.empty(len(batch), bool)
            for rows in (
                slice(start, start + chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                unit_vectors = _normalize_rows(batch[rows], dim)
                signatures[rows] = _argsort_smallest(
                    -unit_vectors.astype(np.float32) @ pivots.T, signature_length
                )
                centroid = centroids[signatures[rows, 0]].astype(np.float64)
                in_ball[rows] = np.vecdot(
                    unit_vectors, centroid
                ) > half_angle_cosine * np.linalg.norm(centroid, axis=1)
            signature_array = pa.FixedSizeListArray.from_arrays(
                signatures.ravel(), signature_length
            ).cast(pa.list_(pa.int32()))
            ball_ids = np.where(in_ball, signatures[:, 0], _NO_BALL)
            return pa.StructArray.from_arrays(
                [signature_array, ball_ids], ["signature", "ball"]
            )

        assignment = assign_signature_and_ball(resized)
        return assignment.withField(
            "ball", when(size("vector") == dim, assignment.ball).otherwise(_NO_BALL)
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors = _normalize_rows(
            tile["vector"].combine_chunks(), tile["size"][0].as_py()
        )
        forest = UnionFind(len(nodes))
        neighbour_counts = np.zeros(len(nodes), np.int64)
        for left, right, candidate_mask in self._candidates(tile):
            rows, columns = np.nonzero(
                candidate_mask
                & (unit_vectors[left] @ unit_vectors[right].T >= self.threshold)
            )
            rows, columns = left[rows], right[columns]
            np.add.at(neighbour_counts, rows, copies[columns])
            np.add.at(neighbour_counts, columns, copies[rows])
            forest.link(rows, columns)
        links = pa.table(
            {"node": nodes, "root": nodes[forest.roots], "neighbours": neighbour_counts}
        )
        return links.filter(neighbour_counts > 0)

    def _candidates(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per chunk, the left and right row indices that have a candidate, and a mask of candidate pairs."""
        pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
        signatures = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
        )
        left_block, right = (
            np.flatnonzero(tile["own"].to_numpy() == block) for block in (low, high)
        )
        prefixes = signatures[:, : self.posted]
        for start in range(0, len(left_block), _ROWS_PER_BLOCK):
            left = left_block[start : start + _ROWS_PER_BLOCK]
            candidate_mask = _shared(signatures[left], signatures[right]) >= min(
                self.min_shared, signatures.shape[1]
            )
            candidate_mask &= (
                _shared(
                    np.where(prefixes[left] < pivot, prefixes[left], -1),
                    prefixes[right],
                )
                == 0
            )
            if low == high:
                candidate_mask &= left[:, None] < right
            rows = candidate_mask.any(axis=1)
            columns = candidate_mask.any(axis=0)
            yield left[rows], right[columns], candidate_mask[rows][:, columns]


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return vector.isNotNull() & all_finite & exists(vector, lambda value: value != 0)


def _normalize_rows(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise each row, first scaling by its largest absolute value to avoid overflow and underflow."""
    rows = vectors.flatten().to_numpy().reshape(-1, dim).astype(np.float64)
    max_abs = np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.where(max_abs > 0, max_abs, 1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


def _select_separated_pivots(
    candidates: np.ndarray, max_similarity: float
) -> np.ndarray:
    pivots, count = np.empty_like(candidates), 0
    for candidate in candidates:
        if not (pivots[:count] @ candidate > max_similarity).any():
            pivots[count], count = candidate, count + 1
    return pivots[:count]


def _compute_centroids(
    pivots: np.ndarray, sample: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the mean of each pivot's neighbours in the sample, or zero if they are too few for a dense cluster."""
    centroids = np.zeros_like(pivots)
    for centroid, pivot in zip(centroids, pivots):
        if (
            len(neighbours := sample[sample @ pivot >= threshold])
            >= _MIN_DENSE_CLUSTER_SAMPLES
        ):
            centroid[:] = neighbours.mean(axis=0)
    return centroids


def _argsort_smallest(values: np.ndarray, k: int) -> np.ndarray:
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.argsort(np.take_along_axis(values, indices, axis=1), axis=1), axis=1
    )


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right signatures by summing posting-list bitmaps."""
    pivots, inverse = np.unique(left, return_inverse=True)
    pivot_indices = np.minimum(np.searchsorted(pivots, right), len(pivots) - 1)
    rows, columns = np.nonzero(pivots[pivot_indices] == right)
    bitmaps = np.zeros((len(pivots), len(right)), np.uint8)
    bitmaps[pivot_indices[rows, columns], rows] = 1
    return sum(bitmaps[column] for column in inverse.reshape(left.shape).T)
