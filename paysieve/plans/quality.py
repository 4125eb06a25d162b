"""Evaluation reports for the deployed model: overall metrics, segment performance and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from paysieve.fields import (
    AMOUNT,
    REFERENCE_DATE,
    FIELD_GROUPS,
    FIELD_NAMES,
    KEY,
    LABEL,
    PROBABILITY,
    TIME,
)
from paysieve.functions.scores import is_flagged, week_index
from paysieve.models import diagnostics
from paysieve.models.store import load_model
from paysieve.operators import evaluation
from paysieve.operators.identity import attach_identity
from paysieve.operators.labels import label_delays
from paysieve.operators.rows import fill_missing_keys
from paysieve.operators.service_log import parse_lines, latest_logged_scores
from paysieve.plans.inputs import (
    read_joined,
    read_labelled_test,
    score_side,
    read_side_tables,
)
from paysieve.sources.tables import read_table

SEGMENT_COLUMNS = ("ProductCD", "card4", "card6", "DeviceType")
# Fields a client may omit: none, one field group, or everything except the amount (as a web form does).
OMITTED_FIELD_SETS = {
    "none": (),
    **FIELD_GROUPS,
    "form": tuple(name for name in FIELD_NAMES if name != AMOUNT),
}


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deployed model's exact ROC AUC on the training data."""
    return evaluation.evaluate(score_side(spark, folder, "train", [LABEL])).select(
        "n_fraud", "n_honest", "auc"
    )


def roc_curve(spark: SparkSession, folder: str, n_points: int = 1000) -> DataFrame:
    """Compute the deployed model's ROC curve with ``n_points`` points, regardless of dataset size."""
    return evaluation.roc_points(score_side(spark, folder, "train", [LABEL]), n_points)


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deployed model's support-weighted F1, with per-class metrics to show performance on fraud."""
    return evaluation.f1_by_class(score_side(spark, folder, "train", [LABEL]))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report true and false positives, by count and amount, across a range of decision thresholds."""
    return evaluation.sweep_cutoffs(score_side(spark, folder, "train", [LABEL, AMOUNT]))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probability with the observed fraud rate in each monitoring histogram bucket."""
    return evaluation.calibration(score_side(spark, folder, "train", [LABEL]))


def segment_quality(
    spark: SparkSession, folder: str, *, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Evaluate the deployed model per segment (by default product, card network, card type and device type)."""
    scored = score_side(spark, folder, "train", [LABEL, *columns])
    segments = scored.unpivot(
        [LABEL, PROBABILITY], list(columns), "column_name", "category"
    )
    metrics = evaluation.evaluate(segments, ["column_name", "category"])
    return metrics.select(
        "column_name", "category", "n_rows", "n_fraud", "n_flagged", "auc", "f1"
    )


def weekly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the deployed model per week against labels that arrived after scoring."""
    scored = (
        load_model(spark, folder)
        .score(read_labelled_test(spark, folder), [LABEL, TIME])
        .select("*", week_index())
    )
    return evaluation.evaluate(scored, ["week_no"]).selectExpr(
        "week_no",
        "n_rows",
        "n_fraud + n_honest AS n_labelled",
        "n_fraud",
        "tp",
        "fp",
        "auc",
    )


def label_delay(
    spark: SparkSession, folder: str, clock_start: str = REFERENCE_DATE
) -> DataFrame:
    """Report weekly label coverage and delay, to show when a week is ready for evaluation or training."""
    transactions = read_table(spark, folder, "test_transaction")
    reports = read_table(spark, folder, "label_reports")
    return label_delays(transactions, reports, clock_start)


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population stability index of weekly scores against the training period. Requires no labels."""
    model = load_model(spark, folder)
    train, test = (
        model.score(read_joined(spark, folder, side), [TIME])
        for side in ("train", "test")
    )
    return evaluation.population_stability(train, test, week_index())


def boosting_round_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Report log loss and true positives after each boosting round, to help choose how many trees to serve."""
    return diagnostics.evaluate_by_tree_count(
        read_joined(spark, folder, "train"), load_model(spark, folder)
    )


def absent_family_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the deployed model's performance drop when an omitted field group is filled with defaults."""
    return diagnostics.evaluate_feature_ablation(
        read_joined(spark, folder, "train"),
        load_model(spark, folder),
        OMITTED_FIELD_SETS,
    )


def retired_versus_deployed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the retired model's logged scores with the deployed model's scores on the same rows."""
    logged_scores = latest_logged_scores(
        parse_lines(read_table(spark, folder, "service_log"))
    )
    logged_scores = logged_scores.withColumnsRenamed(
        {PROBABILITY: "old_probability", "fraud": "old_flag"}
    )
    transactions, identity = read_side_tables(spark, folder, "train")
    served = attach_identity(transactions.join(logged_scores, KEY), identity)
    paired_scores = load_model(spark, folder).score(
        served, [LABEL, "old_probability", "old_flag"]
    )
    scores_by_model = paired_scores.withColumn("new_flag", is_flagged()).selectExpr(
        LABEL,
        f"""stack(2,
            'retired', old_probability, old_flag, new_flag,
            'deployed', {PROBABILITY}, new_flag, old_flag
        ) AS (model, {PROBABILITY}, own_flag, other_flag)""",
    )
    is_exclusive_tp = expr(f"own_flag AND NOT other_flag AND {LABEL} = 1")
    metrics = evaluation.evaluate(
        scores_by_model, ["model"], col("own_flag"), n_caught_alone=is_exclusive_tp
    )
    count_columns = ["n_rows", "n_fraud", "n_flagged", "n_caught", "n_caught_alone"]
    report = metrics.withColumnRenamed("tp", "n_caught").select(
        "model", *count_columns, "auc"
    )
    return fill_missing_keys(report, "model", ["retired", "deployed"], count_columns)
