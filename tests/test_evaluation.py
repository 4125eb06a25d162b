"""Tests for evaluation metrics, card aggregates and review queues on small inputs with ties and missing values."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from paysieve.fields import FIELD_GROUPS, RECORD_FIELDS
from paysieve.functions.scores import prediction
from paysieve.operators import cards, evaluation, review
from paysieve.plans import quality
from paysieve.sources.tables import create_small_df
from tests.brute_force import left_join, pairwise_auc
from tests.helpers import NAN, assert_same_rows, read_stored_rows

SCORED_SCHEMA = "isFraud int, fraud_probability double"


def test_auc_and_f1_match_brute_force_and_mllib(spark, many_partitions):
    rng = random.Random(5)
    rows = [
        (int(rng.random() < score), score)
        for score in (round(rng.random() ** 2, 2) for _ in range(800))
    ]
    scored_df = create_small_df(spark, rows, SCORED_SCHEMA).select("*", prediction())
    metrics = evaluation.evaluate(scored_df).first()
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol="isFraud", numBins=0
    )
    assert metrics.auc == pytest.approx(pairwise_auc(rows), abs=1e-12)
    assert metrics.auc == pytest.approx(auc_evaluator.evaluate(scored_df), abs=1e-12)
    assert metrics.f1 == pytest.approx(
        MulticlassClassificationEvaluator(labelCol="isFraud").evaluate(scored_df),
        abs=1e-12,
    )


def test_evaluate_handles_tied_single_class_and_unlabelled_groups(spark):
    rows = [
        (1, 0.3, "tied"),
        (0, 0.3, "tied"),
        (None, 0.9, "tied"),
        (0, 0.2, None),
        (None, 0.6, "unlabelled"),
    ]
    metrics_df = evaluation.evaluate(
        create_small_df(spark, rows, f"{SCORED_SCHEMA}, g string"), ["g"]
    )
    expected = [
        ("tied", 3, 1, 0.5, 1 / 3),
        (None, 1, 0, None, 1.0),
        ("unlabelled", 1, 1, None, None),
    ]
    assert_same_rows(
        metrics_df.select("g", "n_rows", "n_flagged", "auc", "f1"), expected
    )


def test_all_negative_predictions_have_high_weighted_f1_on_imbalanced_data(spark):
    scored_df = create_small_df(
        spark, [(int(n < 35), 0.5) for n in range(1000)], SCORED_SCHEMA
    )
    expected = [(0, 965, 1000, 965, 0.982188, 0.947812), (1, 35, 0, 0, 0.0, 0.947812)]
    assert_same_rows(evaluation.f1_by_class(scored_df), expected, tolerance=1e-6)


def test_score_equal_to_cutoff_is_not_flagged(spark):
    rows = [(1, pct / 100, NAN if pct == 100 else 1.0) for pct in range(101)]
    sweep_df = evaluation.sweep_cutoffs(
        create_small_df(spark, rows, f"{SCORED_SCHEMA}, TransactionAmt double")
    )
    expected = [(pct, 100 - pct, pct + 1, 99.0 - pct) for pct in range(1, 100)]
    assert_same_rows(
        sweep_df.select("cutoff_pct", "tp", "fn", "caught_amount"), expected
    )


def test_boundary_score_falls_in_lower_calibration_band(spark):
    bands_df = evaluation.calibration(
        create_small_df(spark, [(0, 0.0), (1, 0.1), (0, 0.5), (1, 1.0)], SCORED_SCHEMA)
    )
    expected = [
        (1, 2, 0.405),
        (2, 0, None),
        (3, 1, 0.25),
        (4, 0, None),
        (5, 0, None),
        (6, 1, 0.0),
    ]
    assert_same_rows(bands_df.select("band", "n_rows", "brier"), expected)


def test_roc_curve_repeats_cutoffs_for_small_inputs(spark):
    roc_df = evaluation.roc_points(
        create_small_df(spark, [(1, 0.9), (0, 0.4), (1, 0.4)], SCORED_SCHEMA), 4
    )
    assert_same_rows(
        roc_df,
        [(1, 3, 0.9, 0.5, 0.0), *((point, 3, 0.4, 1.0, 1.0) for point in (2, 3, 4))],
    )


def test_peak_velocity_counts_payments_less_than_a_day_apart(spark, many_partitions):
    rng = random.Random(9)
    times_by_card = {
        1: [0, 86400],
        2: [0, 86399, 86399],
        3: [rng.randrange(40) * 21600 for _ in range(300)],
    }
    payments_df = create_small_df(
        spark,
        [(card, t) for card in times_by_card for t in times_by_card[card]],
        "card1 int, TransactionDT bigint",
    )
    expected = [
        (card, max(sum(0 <= t - start < 86400 for t in times) for start in times))
        for card, times in times_by_card.items()
    ]
    assert_same_rows(cards.compute_peak_velocity(payments_df, 86400), expected)


def test_recent_activity_counts_earlier_payments_only(spark, many_partitions):
    rng = random.Random(4)
    rows = [
        (txn_id, rng.choice([1, 1, 2, None]), rng.randrange(60), 0)
        for txn_id in range(400)
    ]
    payments_df = create_small_df(
        spark,
        rows,
        "TransactionID bigint, card1 bigint, TransactionDT bigint, isFraud int",
    )
    expected = [
        (
            txn_id,
            card,
            time,
            label,
            sum(
                other_card == card and 0 < time - other_time <= 10
                for _, other_card, other_time, _ in rows
            ),
        )
        for txn_id, card, time, label in rows
        if card
    ]
    assert_same_rows(cards.count_recent_payments(payments_df, 10), expected)


def test_card_history_handles_missing_amounts_and_no_fraud(spark):
    rows = [
        (1, 1, 5, NAN),
        (1, 0, 5, None),
        (1, 0, 6, NAN),
        (2, 0, 1, 4.0),
        (2, 0, 2, 2.0),
        (None, 1, 0, 1.0),
    ]
    payments_df = create_small_df(
        spark,
        rows,
        "card1 bigint, isFraud int, TransactionDT bigint, TransactionAmt double",
    )
    expected = [(1, 3, 1, None, None, 0.0, 5, 1), (2, 2, 0, 3.0, 2.0, 0.0, None, 0)]
    assert_same_rows(cards.summarize_fraud_history(payments_df), expected)


def test_review_queue_breaks_ties_by_lowest_id(spark):
    rows = [(3, 0, 0.5), (2, 1, 0.5), (1, 2, 0.1), (4, 86400, 0.0)]
    scored_df = create_small_df(
        spark,
        rows,
        "TransactionID bigint, TransactionDT bigint, fraud_probability double",
    )
    queue_df = review.daily_queue(scored_df, 2).select(
        "day_no", "queue_rank", "TransactionID"
    )
    assert_same_rows(queue_df, [(0, 1, 2), (0, 2, 3), (1, 1, 4)])


def test_feature_group_ablation_matches_brute_force(spark, tables, walker):
    rows = left_join(
        read_stored_rows(tables, "train_transaction"),
        read_stored_rows(tables, "train_identity"),
    )
    baseline_scores = [walker.probability(row) for row in rows]
    expected = []
    for group, field_names in {
        "none": (),
        **FIELD_GROUPS,
        "form": set(RECORD_FIELDS) - {"TransactionAmt"},
    }.items():
        defaults = {name: RECORD_FIELDS[name].default for name in field_names}
        scores = [walker.probability(row | defaults) for row in rows]
        n_flipped = sum((p > 0.5) != (q > 0.5) for p, q in zip(scores, baseline_scores))
        auc = pairwise_auc([(row["isFraud"], p) for row, p in zip(rows, scores)])
        expected.append(
            (
                group,
                sum(scores) / len(scores),
                sum(p > 0.5 for p in scores),
                n_flipped,
                auc,
            )
        )
    assert_same_rows(quality.absent_family_impact(spark, tables), expected)
