"""Shared helpers for exact and approximate vector search: vector validation, tiling, and top-k buffers.

Rows with a null id are excluded, as are vectors that are null, empty, not of the most common dimension, or that
contain a null or non-finite component. A query never matches a row with its own id. Duplicate candidate rows count
separately, queries are deduplicated, and ties go to the lower id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from paysieve.llm.arrays import ddl_to_arrow_schema, find_runs
from paysieve.llm.documents import NULL_ID_SENTINEL, hash_partition_id, explode_range
from paysieve.sources.scratch import Stage

QUERY_KEY = ("query_id", "variant")
QUERIES_PER_TILE = 2048


def is_finite(number: Column) -> Column:
    """Return a boolean column that is false for null, NaN and infinite values."""
    return coalesce(F.abs(number.cast("double")) < math.inf, lit(False))


def select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from valid rows, casting integer components to long and all others to double."""
    vectors = rows.select(col(id_col).cast("long"), col(vector_col)).toDF(
        "id", "vector"
    )
    element_type = (
        "long"
        if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    is_valid = (
        col("id").isNotNull() & (size("vector") > 0) & forall("vector", is_finite)
    )
    return vectors.where(is_valid).withColumn(
        "vector", col("vector").cast(f"array<{element_type}>")
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector dimension and the number of vectors that have it."""
    dimension_counts = vectors.groupBy(size("vector").alias("size")).count()
    return tuple(
        dimension_counts.orderBy(desc("count"), desc("size")).first() or (0, 0)
    )


def deduplicate_queries(vectors: DataFrame, length: int) -> DataFrame:
    """Return distinct queries of dimension ``length``, with a ``variant`` hash to distinguish vectors sharing an id."""
    return (
        vectors.where(size("vector") == length)
        .distinct()
        .withColumn("variant", xxhash64("vector"))
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


class TopKBuffer:
    """The running top ``k`` candidates for each query in a tile. Scores below a query's threshold are rejected."""

    def __init__(self, queries: pa.Table, k: int, thresholds: np.ndarray):
        self.queries = queries
        self.own_ids = queries["id"].to_numpy()
        self.ids = np.full((len(thresholds), k), NULL_ID_SENTINEL)
        self.scores = thresholds.repeat(k).reshape(-1, k)

    def admits(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the scores (one row per query, one column per id) that outrank the query's k-th entry."""
        kth_ids = self.ids[rows, -1:]
        kth_scores = self.scores[rows, -1:]
        return (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a block of scores into the top-k lists of the queries in ``rows``."""
        row_idx, col_idx = (
            self.admits(rows, ids, scores) & (ids != self.own_ids[rows, None])
        ).nonzero()
        if len(row_idx):
            updated_rows = np.unique(rows[row_idx])
            k = self.ids.shape[1]
            query_rows = np.concatenate([updated_rows.repeat(k), rows[row_idx]])
            ids = np.append(self.ids[updated_rows], ids[col_idx])
            scores = np.append(self.scores[updated_rows], scores[row_idx, col_idx])
            order = np.lexsort((ids, -scores, query_rows))
            top_idx = order[find_runs(query_rows[order])[0][:, None] + np.arange(k)]
            self.ids[updated_rows], self.scores[updated_rows] = (
                ids[top_idx],
                scores[top_idx],
            )

    def table(self) -> pa.Table:
        """Return an Arrow table with one row per buffered match."""
        is_filled = self.ids != NULL_ID_SENTINEL
        query_keys = self.queries.select(["id", "variant"]).take(is_filled.nonzero()[0])
        return pa.table(
            [*query_keys.columns, self.ids[is_filled], self.scores[is_filled]],
            [*QUERY_KEY, "vec_id", "score"],
        )


def search_tiles(
    entries: DataFrame,
    routed_queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], TopKBuffer],
    keep: Stage,
) -> DataFrame:
    """Call ``search_fn`` on the entries of each ``shard`` with each bounded block of the queries routed to it.

    The query set grows with the data, so it is shuffled to the shards and never broadcast. A shard is replicated once
    per block of its queries, and skipped if it has none.
    """
    n_blocks = col("n_blocks")
    block_counts = keep(
        routed_queries.groupBy("shard").agg(
            ceil(count("*") / QUERIES_PER_TILE).cast("int").alias("n_blocks")
        )
    )
    element_type = entries.schema["vector"].dataType.elementType.simpleString()
    schema = f"query_id long, variant long, vec_id long, score {element_type}"
    empty_result = ddl_to_arrow_schema(schema).empty_table()

    def search_tile(shard: pa.Table, queries: pa.Table) -> pa.Table:
        return (
            search_fn(shard, queries).table()
            if len(shard) and len(queries)
            else empty_result
        )

    def group_by_tile(rows: DataFrame, block: Column) -> GroupedData:
        tiled_df = (
            rows.join(block_counts, "shard").withColumn("block", block).drop("n_blocks")
        )
        return tiled_df.groupBy("shard", "block")

    tiles = group_by_tile(entries, explode_range(n_blocks)).cogroup(
        group_by_tile(routed_queries, hash_partition_id(n_blocks, "variant", "id"))
    )
    return tiles.applyInArrow(search_tile, schema)


def top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(*QUERY_KEY).orderBy(desc("score"), "vec_id")
    )
    return matches.select(*QUERY_KEY, rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
