"""Tests for model scoring, explanations and persistence."""

import math

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import StructType

from paysieve.functions.vectors import fraud_entry
from paysieve.models import store
from paysieve.models.diagnostics import explain_flags
from paysieve.models.preprocessing import SLOTS_SCHEMA, Preprocessing
from paysieve.models.trees import NODES_SCHEMA, BoostedTrees
from paysieve.plans.inputs import score_side
from paysieve.plans.scoring import score_complete_rows
from paysieve.sources.tables import create_small_df
from tests.brute_force import TreeWalker
from tests.helpers import NAN, amount_model, assert_same_rows, physical_plan

SLOTS = [
    (0, "t", "category", "it's", 0.0),
    (1, "x", "numeric", "", 2.0),
    (2, "n", "numeric", "", -1.0),
]


def build_stump_model(spark, *splits):
    """Build a model with one decision stump per (slot, threshold, left value, right value) tuple."""
    nodes = []
    for tree, (slot, threshold, left, right) in enumerate(splits):
        nodes.append((tree, 0, 2, 1, slot, threshold, 0.0, 0.5))
        nodes += [
            (tree, node, -1, -1, -1, 0.0, value, 0.5)
            for node, value in ((2, left), (1, right))
        ]
    return BoostedTrees(
        Preprocessing(create_small_df(spark, SLOTS, SLOTS_SCHEMA)),
        create_small_df(spark, nodes, NODES_SCHEMA),
    )


def test_inlined_imputation_matches_feature_vector_scoring(spark):
    splits = [
        (slot, threshold)
        for slot in range(3)
        for threshold in (-1.0, 0.0, 0.5, 1.0, 2.0, 3.0)
    ] * 4
    model = build_stump_model(
        spark, *((*split, -0.01 * n, 0.001 * n * n) for n, split in enumerate(splits))
    )
    walker = TreeWalker(model.preprocessing.slots.collect(), model.nodes.collect())
    x_values = (None, NAN, -1.0, -0.0, 0.0, 2.0, math.nextafter(2, 3), 9.0)
    rows = [
        (t, x, n)
        for t in (None, "it's", "It's")
        for x in x_values
        for n in (None, -(2**63), 0, 3)
    ]
    df = create_small_df(spark, rows, "t string, x double, n bigint")
    scored_df = model.score(df, df.columns).drop("raw_score")
    assert_same_rows(
        scored_df,
        [(*row, walker.probability(row)) for row in df.collect()],
        tolerance=1e-13,
    )


def test_numeric_value_matches_no_category(spark):
    assert (
        build_stump_model(spark, (0, 0.5, -1.0, 1.0))
        .score(create_small_df(spark, [(1.0,)], "t double"), [])
        .first()[0]
        == -0.5
    )


def test_explanations_preserve_duplicate_rows_and_break_ties_by_name(spark):
    model = build_stump_model(
        spark,
        (1, 0.0, -9.0, 1.0),
        (1, 5.0, 0.0, 1.0),
        (2, 0.0, -0.5, 2.0),
        (0, 0.5, 0.0, 3.0),
    )
    rows = [
        (1, None, 9.0, 1),
        (1, None, 9.0, 1),
        (2, "it's", None, None),
        (3, None, -1.0, 1),
    ]
    df = create_small_df(
        spark, rows, "TransactionID bigint, t string, x double, n bigint"
    )
    reasons_df = explain_flags(df, model, 3)
    expected = [(1, 1, "n", 1.0), (1, 2, "x", 1.0)] * 2 + [
        (2, 1, "t", 1.5),
        (2, 2, "x", 0.5),
    ]
    assert_same_rows(reasons_df.drop("fraud_probability"), expected)


def test_score_complete_rows_rejects_missing_feature_columns(spark):
    df = create_small_df(spark, [], "TransactionID bigint, x double")
    with pytest.raises(ValueError, match=r"\['n', 't'\]"):
        score_complete_rows(df, build_stump_model(spark, (1, 0.0, -1.0, 1.0)))


def test_scoring_prunes_unused_columns_and_avoids_python_udfs(spark, tables):
    model = store.load_model(spark, tables)
    unused_cols = set(model.preprocessing.columns) - set(model.inputs)
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = physical_plan(
            score_side(spark, tables, "test").where("fraud_probability > 0.5")
        )
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert unused_cols and not any(f",{name}#" in plan for name in unused_cols)
    assert "Python" not in plan and plan.count("AS raw_score") == 1


def test_failed_save_preserves_previous_model_version(spark, tmp_path):
    def get_prediction_and_version():
        model, version = store.load_versioned_model(spark, str(tmp_path))
        return (
            model.score(
                create_small_df(spark, [(150.0,)], "TransactionAmt double"), []
            ).first()[1]
            > 0.5,
            version,
        )

    store.save_model(amount_model(spark), str(tmp_path))
    new_model = amount_model(spark, limit=200.0)
    with pytest.raises(Exception, match="disk full"):
        failing_nodes_df = new_model.nodes.where(
            "IF(node_no = 2, raise_error('disk full'), true)"
        )
        store.save_model(
            BoostedTrees(new_model.preprocessing, failing_nodes_df), str(tmp_path)
        )
    assert get_prediction_and_version() == (True, 1)
    store.save_model(new_model, str(tmp_path))
    assert get_prediction_and_version() == (False, 2)


def test_fraud_entry_is_null_for_null_and_short_vectors(spark):
    rows = [(None,), (Vectors.dense(1.0),), (Vectors.dense(0.75, 0.25),)]
    vectors_df = spark.createDataFrame(rows, StructType().add("v", VectorUDT()))
    assert_same_rows(vectors_df.select(fraud_entry("v")), [(None,), (None,), (0.25,)])
