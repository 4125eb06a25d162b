"""Test the factorization machine against its definition, and the quality classifier on held-out documents."""

from itertools import combinations, product

import numpy as np
import pytest

from paysieve.llm import quality
from paysieve.llm.factorization import FactorizationMachine, fit_machine
from paysieve.llm.quality import fit_quality_model
from paysieve.sources.tables import create_small_df
from tests.helpers import physical_plan
from tests.llm.corpora import (
    clashing_columns_preserved,
    create_documents_df,
    random_text,
    with_clashing_columns,
    words,
)

# Synthetic corruptions that turn a list of words into low-quality text.
TEXT_CORRUPTIONS = (
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: "### ".join(tokens),
    lambda tokens: " ".join(tokens[:3] * 30),
)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def is_good(doc_id):
    return int(doc_id % 4 > 0)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = (
        (
            random_text(i, 40 + i % 90)
            if is_good(i)
            else TEXT_CORRUPTIONS[i % 3](words(i, 40 + i % 90))
        )
        for i in range(600)
    )
    return create_documents_df(spark, enumerate(texts))


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(rng.normal(size=20), rng.normal(size=(20, 4)))
    indices = rng.permutation(20)[:9]
    values = rng.normal(size=9)
    pairwise_sum = sum(
        left @ right
        for left, right in combinations(model.factors[indices] * values[:, None], 2)
    )
    assert model.margin(indices, values) == pytest.approx(
        model.weights[indices] @ values + pairwise_sum
    )


def test_feature_interactions_learn_xor():
    cases = list(product((0, 1), repeat=2))
    rows = [(np.array([a, 2 + b]), np.ones(2)) for a, b in cases]
    model = fit_machine(
        rows, [a ^ b for a, b in cases], n_slots=4, rank=2, n_steps=3000
    )
    assert [model.probability(*row) for row in rows] == pytest.approx(
        [0, 1, 1, 0], abs=0.05
    )


def test_held_out_accuracy_is_robust_to_label_noise_and_partitioning(spark, corpus):
    labels_df = create_labels_df(
        spark, [(i, is_good(i) ^ (i % 25 == 1)) for i in range(300)]
    )
    scored_df = fit_quality_model(corpus, labels_df).score(corpus)
    rows = scored_df.collect()
    assert sum(row.predicted == is_good(row.doc_id) for row in rows[300:]) >= 297
    assert (
        fit_quality_model(corpus.repartition(5), labels_df.repartition(3))
        .score(corpus)
        .collect()
        == rows
    )
    assert "Exchange" not in physical_plan(scored_df)


def test_end_of_long_text_affects_score(spark, corpus):
    model = fit_quality_model(
        corpus, create_labels_df(spark, [(i, is_good(i)) for i in range(600)])
    )
    df = create_documents_df(
        spark,
        [
            (1, random_text(1, 120)),
            (2, f"{random_text(1, 120)} {TEXT_CORRUPTIONS[0](words(2, 100_000))}"),
        ],
    )
    assert [row.doc_id for row in model.keep_good(df).collect()] == [1]


def test_uses_metadata_features_and_caps_sample_size(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_machine",
        lambda rows, *args: sample_sizes.append(len(rows)) or fit_machine(rows, *args),
    )
    df = spark.range(900).selectExpr(
        "id % 300 AS doc_id", "'same text' AS text", "nullif(id % 2, 0) AS feed"
    )
    labels_df = create_labels_df(spark, [(i, i % 2) for i in range(900)])
    scored_df = fit_quality_model(
        df, labels_df, metadata=["feed"], max_examples=40
    ).score(df)
    assert sample_sizes == [40] and all(
        row.predicted == row.doc_id % 2 for row in scored_df.collect()
    )


def test_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "\U0001f600\0"),
    ]
    df = with_clashing_columns(create_documents_df(spark, edge_cases)).selectExpr(
        "*", "'old' AS score", "0 AS label"
    )
    labels_df = create_labels_df(
        spark, [(1, 0), (3, 1), (3, 0), (4, None), (4, 7), (None, 1), (99, 1)]
    )
    actual = fit_quality_model(df, labels_df).score(df).collect()
    assert (
        len(actual) == 6
        and all(0 <= row.score <= 1 for row in actual)
        and clashing_columns_preserved(actual)
    )
    assert actual[0].score == actual[1].score < 0.1 and actual[
        2
    ].score == pytest.approx(0.5, abs=0.05)


def test_model_fit_on_empty_data_keeps_all_documents(spark, corpus):
    model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert {row.score for row in model.score(corpus).collect()} == {
        0.5
    } and model.keep_good(corpus).count() == 600
