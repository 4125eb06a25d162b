"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm import neighbours
from paysieve.llm.kd_search import EUCLIDEAN, INNER_PRODUCT, exact_top_k, search_shard
from paysieve.llm.multi_index import MultiIndex, iter_cells_by_distance
from paysieve.sources.tables import create_small_df
from tests.helpers import NAN, assert_same_rows
from tests.llm.brute_force import cosine, nearest_neighbours
from tests.llm.corpora import with_clashing_columns

INVALID_EMBEDDINGS = [
    (90, None),
    (91, []),
    (92, [1.0, None]),
    (93, [NAN, 1.0]),
    (94, [1.0, math.inf]),
]
INVALID_EMBEDDINGS += [(95, [9.0]), (None, [9.0, 9.0])]


def create_embeddings_df(spark, rows, element_type="double"):
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


@pytest.mark.parametrize(
    "metric, element, score",
    [
        (INNER_PRODUCT, "int", math.sumprod),
        (EUCLIDEAN, "float", lambda a, b: -sum((x - y) ** 2 for x, y in zip(a, b))),
    ],
)
def test_exact_search_with_many_ties_shards_and_query_blocks(
    spark, monkeypatch, metric, element, score
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 20)
    points = (
        np.random.default_rng(0).integers(-3, 4, (400, 4)).tolist()
        + [[3, 3, 3, 3]] * 200
    )
    df = create_embeddings_df(spark, enumerate(points), element)
    result_df = exact_top_k(
        df, df.where("vec_id % 10 = 0"), 7, metric, shard_rows=150, leaf_size=8
    )
    assert_same_rows(
        result_df,
        nearest_neighbours(dict(enumerate(points)), range(0, 600, 10), 7, score),
        tolerance=0,
    )


def test_bounding_boxes_and_score_lower_bound_prune_most_candidates():
    points = np.random.default_rng(1).random((4000, 2))
    batch_sizes = []
    counting_metric = EUCLIDEAN._replace(
        score=lambda a, b: batch_sizes.append(len(b)) or EUCLIDEAN.score(a, b)
    )
    shard = pa.table({"id": range(4000), "vector": points.tolist()})

    def count_score_evaluations(lower_bound):
        batch_sizes.clear()
        query = pa.table(
            {
                "id": [-1],
                "vector": [[2.0, 2.0]],
                "floor": pa.array([lower_bound], pa.float64()),
            }
        )
        search_shard(shard, query, 3, counting_metric, 16)
        return sum(batch_sizes)

    assert count_score_evaluations(-1.0) == 1 < count_score_evaluations(None) < 200


def test_exact_search_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0])]
    df = with_clashing_columns(
        create_embeddings_df(
            spark, [*valid_rows, *INVALID_EMBEDDINGS, (96, [1e200, 0.0])]
        )
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 0.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 0.0),
    ]
    assert_same_rows(exact_top_k(df, df.where("NOT vec_id <=> 3")), expected)
    assert (
        exact_top_k(df.limit(0), df).collect()
        == exact_top_k(df, df.limit(0)).collect()
        == []
    )


def test_large_integer_scores_are_exact_or_saturate(spark):
    df = create_embeddings_df(
        spark,
        enumerate([[2**31, 1], [2**31, 0], [2**31, 1], [2**40, 0], [-(2**63), 0]]),
        "bigint",
    )
    expected = [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**62 + 1),
        (0, 3, 1, 2**62),
        (0, 4, 4, 1 - 2**63),
    ]
    assert (
        sorted(exact_top_k(df, df.where("vec_id = 0"), leaf_size=1).collect())
        == expected
    )


def test_iterates_all_cells_in_order_of_summed_distance():
    first = np.random.default_rng(2).random(7)
    second = np.random.default_rng(3).random(5)
    assert (
        list(iter_cells_by_distance(first, second))
        == np.add.outer(first, second).ravel().argsort().tolist()
    )


def test_calibrated_search_meets_target_recall_and_splits_skewed_cell(spark):
    rng = np.random.default_rng(4)
    clusters = rng.normal(size=(40, 15))[
        rng.integers(40, size=1400)
    ] + 0.4 * rng.normal(size=(1400, 15))
    points = clusters.tolist() + [[1.0] * 15] * 700
    df = create_embeddings_df(spark, enumerate(points))
    index = MultiIndex.build(df, sample_rows=600, shard_rows=250)
    queries_df = df.where("vec_id % 25 = 0")
    shard_sizes = [size for _, size in index.entries.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 2100 and max(shard_sizes) < 330

    expected = list(
        nearest_neighbours(dict(enumerate(points)), range(0, 2100, 25), 5, cosine)
    )
    n_probes = index.calibrate(queries_df, 5)
    actual = index.search(queries_df, 5, n_probes).collect()
    recall = len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)
    assert n_probes < len(index.cell_sizes) / 4 and 0.97 <= recall == pytest.approx(
        index.recall(queries_df, 5, n_probes)
    )
    assert all(
        row.score
        == pytest.approx(cosine(points[row.query_id], points[row.vec_id]), abs=1e-14)
        for row in actual
    )
    assert_same_rows(index.search(queries_df, 5, len(index.cell_sizes)), expected)


def test_approximate_search_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (2, [0.0, 1e-200]),
        (3, [-2.0, 0.0]),
    ]
    df = with_clashing_columns(
        create_embeddings_df(
            spark, [*valid_rows, *INVALID_EMBEDDINGS, (96, [0.0, -0.0])]
        )
    )
    expected = [
        (1, 1, 2, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
    ]
    assert_same_rows(
        MultiIndex.build(df).search(df.where("NOT vec_id <=> 3"), 5, 1), expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_index_without_candidates_returns_no_results(spark, rows):
    df = create_embeddings_df(spark, rows)
    index = MultiIndex.build(df)
    assert (
        index.search(df, 5, index.calibrate(df, 5)).collect() == []
        and index.recall(df, 5, 1) is None
    )
