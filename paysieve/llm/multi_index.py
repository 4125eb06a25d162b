"""Approximate cosine search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids is its *cell*. A query probes
cells from a heap in order of summed distance, and their entries are reranked by exact cosine similarity.

The number of probes needed depends on the data: a few if the vectors cluster, about half the cells if they do not. It
is therefore calibrated against a brute-force search on a bounded sample of the queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    exists,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from paysieve.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from paysieve.llm.documents import explode_range, sample_by_hash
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
from paysieve.sources.scratch import Stage, stage, workspace

# With this many centroids per half, the table of cell sizes that is collected and broadcast stays under 10 MB.
MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 16
_MIN_ENTRIES_PER_RESULT = 8
_LLOYD_STEPS = 12
_ROWS_AT_ONCE = 256
Codebooks = tuple[np.ndarray, np.ndarray]


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    points = vectors_to_matrix(vectors)
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, len(points) // 4096 + 1)
    return np.concatenate(
        [_centroid_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[np.random.default_rng(0).permutation(len(points))[:n_centroids]]
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centroids(points, centroids)
        order = labels.argsort(kind="stable")
        run_starts, sizes = find_runs(labels[order])
        centroids[labels[order[run_starts]]] = (
            np.add.reduceat(points[order], run_starts) / sizes[:, None]
        )
    return centroids


def _assign_cells(points: np.ndarray, codebooks: Codebooks) -> np.ndarray:
    first_codes, second_codes = map(
        _find_nearest_centroids, np.array_split(points, 2, axis=1), codebooks
    )
    return (first_codes * len(codebooks[1]) + second_codes).astype(np.int32)


def iter_cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield every cell ``i * len(second_dists) + j`` by ascending ``first_dists[i] + second_dists[j]``, summing lazily."""
    rows = first_dists.argsort().tolist()
    columns = second_dists.argsort().tolist()
    row_dists = np.sort(first_dists).tolist()
    column_dists = np.sort(second_dists).tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(columns):
            heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))


def _iter_probe_cells(point: np.ndarray, codebooks: Codebooks) -> Iterator[int]:
    return iter_cells_by_distance(
        *map(_centroid_distances, np.array_split(point, 2), codebooks)
    )


def _rerank(shard: pa.Table, queries: pa.Table, k: int) -> TopKBuffer:
    """Rank the entries in each query's ``cells`` by exact cosine, or the whole shard if that column is absent."""
    shard = shard.sort_by([("cell", "ascending"), ("id", "ascending")])
    points = _normalize_rows(shard["vector"])
    ids = shard["id"].to_numpy()
    query_vectors = _normalize_rows(queries["vector"])
    scans = [(np.arange(len(query_vectors)), 0, len(points))]
    if "cells" in queries.column_names:
        probe_cells = pc.list_flatten(queries["cells"]).to_numpy()
        cells = shard["cell"].to_numpy()
        order = probe_cells.argsort()
        run_starts, _ = find_runs(probe_cells[order])
        queries_by_cell = np.split(
            pc.list_parent_indices(queries["cells"].combine_chunks()).to_numpy()[order],
            run_starts[1:],
        )
        scans = zip(
            queries_by_cell,
            *(
                cells.searchsorted(probe_cells[order[run_starts]], side)
                for side in ("left", "right")
            ),
        )
    top_k = TopKBuffer(queries, k, np.full(len(query_vectors), -np.inf))
    for query_rows, start, end in scans:
        for offset in range(start, end, _ROWS_AT_ONCE):
            block = slice(offset, min(offset + _ROWS_AT_ONCE, end))
            # Unlike a matrix product, einsum sums every pair in the same order, so equal vectors tie exactly.
            top_k.offer(
                query_rows,
                ids[block],
                np.einsum("ik,jk->ij", query_vectors[query_rows], points[block]),
            )
    return top_k


def _select_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = select_valid_vectors(df, id_col, vector_col).where(
        exists("vector", lambda x: x != 0)
    )
    return vectors.withColumn("vector", col("vector").cast("array<double>"))


@dataclass(frozen=True)
class MultiIndex:
    """An index of valid rows, range-partitioned by cell into shards of ``shard_rows``. Large cells span several shards.

    See ``neighbours`` for which rows are valid. Zero vectors are also excluded because they have no direction.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int
    id_col: str
    vector_col: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        sample_rows: int = 20_000,
        shard_rows: int = 16_384,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> MultiIndex:
        """Fit the centroids on at most ``sample_rows`` distinct vectors, sampled by hash, and index all rows."""
        spark = df.sparkSession
        vectors = _select_nonzero_vectors(df, id_col, vector_col)
        dimension, n_rows = most_common_dimension(vectors)
        vectors = vectors.where(size("vector") == dimension)
        if not n_rows:
            entries = vectors.withColumns({"cell": lit(0), "shard": lit(0)})
            return cls(
                entries,
                (np.zeros((1, 0)),) * 2,
                np.zeros(1, int),
                shard_rows,
                id_col,
                vector_col,
            )

        with workspace(spark) as materialize:
            # Materialize the generated row ids before anything depends on them, so they stay stable.
            vectors = materialize(
                vectors.withColumn("row", monotonically_increasing_id())
            )
            distinct_keys = vectors.groupBy(xxhash64("vector").alias("hash")).agg(
                F.min("row").alias("row")
            )
            sampled_keys = sample_by_hash(
                distinct_keys, distinct_keys.count(), sample_rows, "hash"
            )
            sample = (
                vectors.join(broadcast(sampled_keys), "row")
                .select("hash", "vector")
                .toArrow()
                .sort_by("hash")
            )
            n_centroids = min(
                math.ceil(math.sqrt(n_rows / _ENTRIES_PER_CELL)),
                MAX_CENTROIDS,
                len(sample),
            )
            halves = np.array_split(_normalize_rows(sample["vector"]), 2, axis=1)
            codebooks = tuple(_fit_kmeans(half, n_centroids) for half in halves)

            @arrow_udf("int")
            def assign_cell(batch: pa.Array) -> pa.Array:
                return pa.array(_assign_cells(_normalize_rows(batch), codebooks))

            entries = materialize(vectors.withColumn("cell", assign_cell("vector")))
            counts = entries.groupBy("cell").count().toArrow().sort_by("cell")
            layout = spark.createDataFrame(
                counts.append_column(
                    "start", [lengths_to_offsets(counts["count"].to_numpy())[:-1]]
                )
            )
            shard = floor(
                (col("start") + pmod(xxhash64("row"), col("count"))) / shard_rows
            ).cast("int")
            entries = entries.join(broadcast(layout), "cell")
            entries = stage(
                entries.select("id", "vector", "cell", shard.alias("shard"))
            )
        cell_sizes = np.zeros(n_centroids**2, int)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(entries, codebooks, cell_sizes, shard_rows, id_col, vector_col)

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for the top ``k`` in each query's probed cells.

        Probing continues past ``n_probes`` cells until there are several times ``k`` candidates or no cells remain.
        """
        with workspace(queries.sparkSession) as materialize:
            return stage(
                self._probe(self._queries(queries), k, n_probes, materialize).drop(
                    "variant"
                )
            )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_queries: int = 256,
    ) -> int:
        """Return the minimum number of probes that reaches the target recall@k on a sample of the queries."""
        with workspace(queries.sparkSession) as materialize:
            sample = materialize(self._sample(queries, sample_queries, seed=0))
            ground_truth = self._brute_force(sample, k, materialize).join(
                sample.withColumnRenamed("id", "query_id"), list(QUERY_KEY)
            )
            cells = self.entries.select(col("id").alias("vec_id"), "cell").join(
                broadcast(ground_truth), "vec_id"
            )
            target_cells = (
                cells.groupBy(*QUERY_KEY, "rank", "vector")
                .agg(F.min("cell").alias("cell"))
                .toArrow()
            )
        if not len(target_cells):
            return 1
        first_dists, second_dists = map(
            _centroid_distances,
            np.array_split(_normalize_rows(target_cells["vector"]), 2, axis=1),
            self.codebooks,
        )
        cell_dists = (
            np.add.outer(first, second).ravel()
            for first, second in zip(first_dists, second_dists)
        )
        probe_counts = [
            np.count_nonzero(dists <= dists[cell])
            for dists, cell in zip(cell_dists, target_cells["cell"].to_pylist())
        ]
        return int(np.quantile(probe_counts, recall, method="higher"))

    def recall(
        self, queries: DataFrame, k: int, n_probes: int, sample_queries: int = 256
    ) -> float | None:
        """Estimate recall@k on a query sample drawn with a different seed from the one ``calibrate`` uses."""
        with workspace(queries.sparkSession) as materialize:
            sample = materialize(self._sample(queries, sample_queries, seed=1))
            matches = (
                self._probe(sample, k, n_probes, materialize)
                .select(*QUERY_KEY, "vec_id", lit(1).alias("hit"))
                .distinct()
            )
            joined = self._brute_force(sample, k, materialize).join(
                matches, [*QUERY_KEY, "vec_id"], "left"
            )
            return joined.agg(avg(coalesce("hit", lit(0)))).first()[0]

    def _queries(self, queries: DataFrame) -> DataFrame:
        dimension = sum(codebook.shape[1] for codebook in self.codebooks)
        return deduplicate_queries(
            _select_nonzero_vectors(queries, self.id_col, self.vector_col), dimension
        )

    def _sample(self, queries: DataFrame, limit: int, seed: int) -> DataFrame:
        query_df = self._queries(queries)
        return sample_by_hash(
            query_df, query_df.count(), limit, lit(seed), "id", "variant"
        )

    def _ranked(
        self, routed_queries: DataFrame, k: int, materialize: Stage
    ) -> DataFrame:
        return top_k_per_query(
            search_tiles(
                self.entries,
                routed_queries,
                lambda *tile: _rerank(*tile, k),
                materialize,
            ),
            k,
        )

    def _brute_force(self, queries: DataFrame, k: int, materialize: Stage) -> DataFrame:
        n_shards = max(math.ceil(self.cell_sizes.sum() / self.shard_rows), 1)
        return self._ranked(
            queries.withColumn("shard", explode_range(n_shards)), k, materialize
        )

    def _probe(
        self, queries: DataFrame, k: int, n_probes: int, materialize: Stage
    ) -> DataFrame:
        index_broadcast = queries.sparkSession.sparkContext.broadcast(
            (self.codebooks, self.cell_sizes)
        )
        shard_rows = self.shard_rows
        min_entries = _MIN_ENTRIES_PER_RESULT * k
        route_type = pa.struct([("shard", pa.int32()), ("cells", pa.list_(pa.int32()))])

        @arrow_udf("array<struct<shard: int, cells: array<int>>>")
        def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codebooks, cell_sizes = index_broadcast.value
            cell_offsets = lengths_to_offsets(cell_sizes)
            for batch in batches:
                for offset in range(0, len(batch), _ROWS_AT_ONCE):
                    cell_iters = (
                        _iter_probe_cells(point, codebooks)
                        for point in _normalize_rows(
                            batch[offset : offset + _ROWS_AT_ONCE]
                        )
                    )
                    probe_cells = (
                        _select_probe_cells(
                            cell_iter, cell_sizes, n_probes, min_entries
                        )
                        for cell_iter in cell_iters
                    )
                    yield pa.array(
                        [
                            _group_cells_by_shard(cells, cell_offsets, shard_rows)
                            for cells in probe_cells
                        ],
                        pa.list_(route_type),
                    )

        routed_queries = queries.withColumn(
            "stops", route_queries.asNondeterministic()("vector")
        ).select("*", inline("stops"))
        return self._ranked(materialize(routed_queries.drop("stops")), k, materialize)


def _select_probe_cells(
    cell_iter: Iterator[int], cell_sizes: np.ndarray, n_probes: int, min_entries: int
) -> np.ndarray:
    """Return the non-empty cells among the first ``n_probes``, probing further if needed to reach ``min_entries``."""
    cells = [cell for _, cell in zip(range(n_probes), cell_iter)]
    n_entries = cell_sizes[cells].sum()
    while n_entries < min_entries and (cell := next(cell_iter, None)) is not None:
        cells.append(cell)
        n_entries += cell_sizes[cell]
    return np.sort(np.array(cells)[cell_sizes[cells] > 0])


def _group_cells_by_shard(
    cells: np.ndarray, cell_offsets: np.ndarray, shard_rows: int
) -> list[tuple[int, np.ndarray]]:
    """Return a ``(shard, cells)`` pair for each shard that overlaps the given cells, which must be sorted."""
    first_shards = cell_offsets[cells] // shard_rows
    last_shards = (cell_offsets[cells + 1] - 1) // shard_rows
    shards = concat_ranges(first_shards, last_shards - first_shards + 1)
    cells = cells.repeat(last_shards - first_shards + 1).astype(np.int32)
    run_starts, _ = find_runs(shards)
    return list(zip(shards[run_starts].tolist(), np.split(cells, run_starts[1:])))
