"""Fraud analyst reports for the scored test period: review queues, cutoffs, flag reasons and card risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.fields import AMOUNT, CARD, KEY, PROBABILITY, TIME
from paysieve.models.diagnostics import explain_flags
from paysieve.models.store import load_model
from paysieve.operators.cards import summarize_card_risk
from paysieve.operators.review import (
    budget_cutoffs,
    daily_queue,
    max_score_per_transaction,
)
from paysieve.plans.inputs import read_joined, score_side


def _scored_transactions(
    spark: SparkSession, folder: str, keep: Sequence[str]
) -> DataFrame:
    return max_score_per_transaction(score_side(spark, folder, "test", keep), keep)


def review_queue(spark: SparkSession, folder: str, size: int = 20) -> DataFrame:
    """Return each day's highest-scoring transactions for manual review."""
    queue = daily_queue(_scored_transactions(spark, folder, [TIME, CARD, AMOUNT]), size)
    return queue.select("day_no", "queue_rank", KEY, CARD, AMOUNT, PROBABILITY)


def review_cutoffs(
    spark: SparkSession, folder: str, *, budgets_pct: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Compute per-product probability cutoffs that send each given percentage of transactions to review."""
    return budget_cutoffs(
        _scored_transactions(spark, folder, ["ProductCD"]), "ProductCD", budgets_pct
    )


def flag_reasons(spark: SparkSession, folder: str, n_reasons: int = 3) -> DataFrame:
    """Return the fields with the largest positive score contributions for each flagged transaction."""
    return explain_flags(
        read_joined(spark, folder, "test"), load_model(spark, folder), n_reasons
    )


def card_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate scores by card: flagged count and amount, highest-scoring transaction and peak 24-hour flag count."""
    return summarize_card_risk(
        _scored_transactions(spark, folder, [TIME, CARD, AMOUNT])
    )
