"""Tests for batched value counts and feature vectors against their non-vectorized Spark equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt

from paysieve.functions.matrices import as_bytes, take_cells
from paysieve.models.preprocessing import SLOTS_SCHEMA, Preprocessing
from paysieve.models.stock import to_mllib_pipeline
from paysieve.operators.packing import pack
from paysieve.sources.tables import create_small_df
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame that spans multiple matrix batches and produces both dense and sparse vectors."""
    return spark.range(5000, numPartitions=1).selectExpr(
        "id",
        "array(NULL, double('NaN'), -0D, 0D, 1.5D)[id % 5] AS x",
        "id % 3 AS n",
        "double(NULL) AS empty",
        "array(NULL, 'a', 'b', 'unseen')[id % 4] AS t",
    )


@pytest.fixture(scope="module")
def preprocessing(spark):
    slots = [
        (name, "numeric", "", fill_value)
        for name, fill_value in (("empty", 0.0), ("n", 1.0), ("x", 2.0))
    ]
    slots += [("t", "category", category, 0.0) for category in "ba"]
    return Preprocessing(
        create_small_df(
            spark, [(i, *slot) for i, slot in enumerate(slots)], SLOTS_SCHEMA
        )
    )


def test_value_counts_are_pre_aggregated_per_batch(table):
    packed = pack(table, ["x", "n", "empty"])
    partial_counts_df = packed.number_counts()
    totals_df = partial_counts_df.groupBy("position", "value").agg(F.sum("n"))
    assert_same_rows(
        totals_df, packed.number_cells().groupBy("position", "value").count()
    )
    assert partial_counts_df.count() < 30


def test_vector_representation_matches_mllib(table, preprocessing):
    actual = preprocessing.vectors(preprocessing.pack(table, ["id"]))
    expected = to_mllib_pipeline(preprocessing).transform(table)
    actual, expected = (
        dict(df.select("id", unwrap_udt("features")).collect())
        for df in (actual, expected)
    )
    assert actual == expected and {vector.type for vector in actual.values()} == {0, 1}


@pytest.mark.parametrize("numeric", [["x", "n", "empty"], []])
def test_compaction_preserves_values(table, numeric):
    packed = pack(table, numeric, ["t"], ["id"])
    compacted = packed.compacted()
    assert_same_rows(compacted.number_cells(), packed.number_cells())
    assert_same_rows(compacted.number_counts(), packed.number_counts())
    assert_same_rows(compacted.cells_of(numeric[::-2]), packed.cells_of(numeric[::-2]))


def test_nan_is_not_decoded_as_null():
    noncanonical_nan = (np.array([np.nan]).view(np.int64) | 1).view(np.float64).item()
    ((nan, null),) = take_cells(
        as_bytes(pa.array([[1.0, 2.0], [noncanonical_nan, None]]))[1:], [0, 1]
    ).to_pylist()
    assert np.isnan(nan) and null is None
