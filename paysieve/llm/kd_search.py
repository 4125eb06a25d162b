"""Exact top-k vector search with one KD-tree per shard.

Each query first searches its home shard. Its k-th best score there is passed to all other shards as a threshold, so
their trees can prune every node that cannot reach that score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, least, lit, size, when

from paysieve.llm.documents import hash_partition_id, explode_range
from paysieve.llm.neighbours import (
    QUERY_KEY,
    TopKBuffer,
    top_k_per_query,
    deduplicate_queries,
    vectors_to_matrix,
    search_tiles,
    select_valid_vectors,
    most_common_dimension,
)
from paysieve.sources.scratch import stage, workspace


class Metric(NamedTuple):
    """A similarity score over the last axis (higher is closer), and each query's best-scoring point in a bounding box."""

    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_point: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...k,...k->...", left, right)


def _negative_squared_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left - right
    return -_inner_product(difference, difference)


INNER_PRODUCT = Metric(
    _inner_product, lambda queries, low, high: np.where(queries > 0, high, low)
)
EUCLIDEAN = Metric(_negative_squared_distance, np.clip)
# Larger components could produce scores that overflow a double.
_MAX_COMPONENT = 1e140
_MAX_LONG = np.iinfo(np.int64).max


def _make_saturating_metric(metric: Metric) -> Metric:
    """Wrap a metric so that integer scores are exact when they fit in a long and saturate otherwise."""

    def score(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        estimate = metric.score(left.astype(float), right.astype(float))
        in_range = np.abs(estimate) < 0.999 * _MAX_LONG
        return np.where(
            in_range,
            metric.score(left, right),
            np.sign(estimate).astype(np.int64) * _MAX_LONG,
        )

    return metric._replace(score=score)


class KDNode:
    """A KD-tree node: the minimum bounding box of its rows, split at the median of its widest dimension."""

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, rows: np.ndarray, leaf_size: int
    ):
        subset = points[rows]
        self.rows = rows
        self.low = subset.min(axis=0)
        self.high = subset.max(axis=0)
        self.lowest_id = ids[rows].min()
        self.halves = []
        if len(rows) > leaf_size:
            sorted_rows = rows[
                np.lexsort((ids[rows], subset[:, (self.high - self.low).argmax()]))
            ]
            self.halves = [
                KDNode(points, ids, child_rows, leaf_size)
                for child_rows in np.array_split(sorted_rows, 2)
            ]

    def leaves(self) -> list[KDNode]:
        """Return the leaf nodes of this subtree."""
        return [leaf for child in self.halves for leaf in child.leaves()] or [self]


def search_shard(
    shard: pa.Table, queries: pa.Table, k: int, metric: Metric, leaf_size: int
) -> TopKBuffer:
    """Run a best-first search for each group of nearby queries, pruning nodes that cannot improve a query's top k."""
    points = vectors_to_matrix(shard["vector"])
    ids = shard["id"].to_numpy()
    query_vectors = vectors_to_matrix(queries["vector"])
    min_score = -np.inf
    magnitude_bound = (
        np.abs(points, dtype=float).max() + np.abs(query_vectors, dtype=float).max()
    )
    if points.dtype == np.int64:
        min_score, metric = -_MAX_LONG, (
            metric
            if magnitude_bound**2 * points.shape[1] < 2**62
            else _make_saturating_metric(metric)
        )
    top_k = TopKBuffer(queries, k, queries["floor"].fill_null(min_score).to_numpy())
    tie_breaker = count()
    root = KDNode(points, ids, np.arange(len(points)), leaf_size)

    def make_heap_entry(node: KDNode, rows: np.ndarray) -> tuple:
        active_queries = query_vectors[rows]
        upper_bounds = metric.score(
            active_queries, metric.best_point(active_queries, node.low, node.high)
        )
        return -upper_bounds.max(), next(tie_breaker), node, rows, upper_bounds

    for query_group in KDNode(
        query_vectors, top_k.own_ids, np.arange(len(query_vectors)), leaf_size
    ).leaves():
        frontier = [make_heap_entry(root, query_group.rows)]
        while frontier:
            *_, node, rows, upper_bounds = heapq.heappop(frontier)
            rows = rows[top_k.admits(rows, node.lowest_id, upper_bounds[:, None])[:, 0]]
            if not len(rows):
                continue
            for child in node.halves:
                heapq.heappush(frontier, make_heap_entry(child, rows))
            if not node.halves:
                top_k.offer(
                    rows,
                    ids[node.rows],
                    metric.score(query_vectors[rows, None], points[node.rows]),
                )
    return top_k


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    metric: Metric = INNER_PRODUCT,
    shard_rows: int = 16_384,
    leaf_size: int = 128,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates, or all if fewer.

    Scores are doubles unless both inputs hold integers, in which case they are exact longs that saturate on overflow.
    See ``neighbours`` for which rows are valid; vectors with a component above 1e140 in magnitude are also excluded.
    ``shard_rows`` and ``leaf_size`` never affect the result.
    """
    if min(k, shard_rows, leaf_size) < 1:
        raise ValueError("k, shard_rows and leaf_size must be positive")
    valid_dfs = [
        select_valid_vectors(df, id_col, vector_col) for df in (candidates, queries)
    ]
    vector_type = dict(valid_dfs[0].union(valid_dfs[1]).dtypes)["vector"]
    in_range = forall("vector", lambda x: F.abs(x.cast("double")) <= _MAX_COMPONENT)
    entries, query_df = (
        df.where(in_range).withColumn("vector", col("vector").cast(vector_type))
        for df in valid_dfs
    )
    dimension, n_entries = most_common_dimension(entries)
    n_shards = max(math.ceil(n_entries / shard_rows), 1)

    with workspace(candidates.sparkSession) as materialize:
        # Cap duplicates at k: no more can appear in a result, and they would all hash to the same shard.
        entries = (
            entries.where(size("vector") == dimension).groupBy("id", "vector").count()
        )
        entries = entries.select(
            "id", "vector", explode_range(least("count", lit(k))).alias("copy")
        ).drop("copy")
        entries = materialize(
            entries.withColumn("shard", hash_partition_id(n_shards, "id", "vector"))
        )
        query_df = materialize(
            deduplicate_queries(query_df, dimension).withColumn(
                "home", hash_partition_id(n_shards, "id")
            )
        )

        def run_search(routed_queries: DataFrame) -> DataFrame:
            return search_tiles(
                entries,
                routed_queries,
                lambda *tile: search_shard(*tile, k, metric, leaf_size),
                materialize,
            )

        null_threshold = lit(None).cast(entries.schema["vector"].dataType.elementType)
        home_matches = materialize(
            run_search(
                query_df.withColumns({"shard": col("home"), "floor": null_threshold})
            )
        )
        thresholds = (
            home_matches.groupBy(*QUERY_KEY)
            .agg(when(F.count("*") == k, F.min("score")))
            .toDF("id", "variant", "floor")
        )
        fanout_df = query_df.join(thresholds, ["id", "variant"], "left").withColumn(
            "shard", explode_range(n_shards)
        )
        return stage(
            top_k_per_query(
                home_matches.union(run_search(fanout_df.where("shard != home"))), k
            ).drop("variant")
        )
