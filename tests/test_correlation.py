"""Tests for pairwise correlations against the standard library's exact arithmetic and DuckDB."""

import math
import random
import statistics
from itertools import combinations

import pytest

from paysieve.operators.correlation import correlations
from paysieve.plans.exploration import feature_correlation
from paysieve.sources.tables import create_small_df
from tests.helpers import NAN, assert_same_rows


def pearson(pairs):
    pairs = [
        pair
        for pair in pairs
        if all(value is not None and not math.isnan(value) for value in pair)
    ]
    has_variance = len(pairs) > 1 and all(
        len(set(column)) > 1 for column in zip(*pairs)
    )
    return len(pairs), statistics.correlation(*zip(*pairs)) if has_variance else None


@pytest.mark.parametrize("n_rows", [0, 1, 400])
def test_handles_missing_values_constants_and_large_offsets(spark, n_rows):
    rng = random.Random(5)
    generators = {
        "constant": lambda i: 0.1,
        "constant_beside_rare": lambda i: 0.7 if i % 10 == 0 else rng.random() * 1e6,
        "empty": lambda i: None,
        "gaps": lambda i: rng.choice([None, NAN, i + rng.random()]),
        "offset": lambda i: 1e9 + i,
        "quiet_beside_rare": lambda i: 1e7 + i / 1000 if i % 10 == 0 else 0.0,
        "rare": lambda i: float(i * i) if i % 10 == 0 else None,
    }
    values = {
        name: [generate(i) for i in range(n_rows)]
        for name, generate in generators.items()
    }
    df = create_small_df(
        spark, zip(*values.values()), ", ".join(f"{name} double" for name in values)
    )
    expected = [
        (a, b, *pearson(zip(values[a], values[b]))) for a, b in combinations(values, 2)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        assert_same_rows(
            correlations(df.repartition(3), list(values)), expected, tolerance=1e-7
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_feature_correlation_covers_all_pairs_and_matches_duckdb(spark, duck, tables):
    actual = feature_correlation(spark, tables).collect()
    column_names = sorted({name for row in actual for name in row[:2]})
    assert "isFraud" in column_names and sorted(row[:2] for row in actual) == list(
        combinations(column_names, 2)
    )
    joined_table = duck.sql(
        "FROM train_transaction LEFT JOIN train_identity USING (TransactionID)"
    ).to_arrow_table()
    for a, b, *stats in random.Random(1).sample(actual, 300):
        assert_same_rows(
            [stats],
            [pearson(zip(joined_table[a].to_pylist(), joined_table[b].to_pylist()))],
            tolerance=1e-7,
        )
