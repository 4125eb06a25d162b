"""Review queues, score cutoffs and reconciliation reports for fraud analysts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, lit, when

from paysieve.fields import KEY, PROBABILITY
from paysieve.functions.scores import day_no, is_flagged
from paysieve.operators.ordered import running_sums
from paysieve.operators.partitioning import lookup_join
from paysieve.operators.rows import top_n_per_group
from paysieve.sources.scratch import materialize


def max_score_per_transaction(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the maximum probability per transaction. ``keep`` lists transaction-level columns to retain."""
    return scored.groupBy(KEY, *keep).agg(F.max(PROBABILITY).alias(PROBABILITY))


def daily_queue(scored: DataFrame, size: int) -> DataFrame:
    """Return each day's highest-risk transactions, ranked in ``queue_rank``. Ties are broken by ascending ID."""
    return top_n_per_group(
        scored.select(day_no(), "*"),
        "day_no",
        [desc(PROBABILITY), KEY],
        size,
        "queue_rank",
    )


def budget_cutoffs(scored: DataFrame, by: str, budgets_pct: Sequence[int]) -> DataFrame:
    """Compute the probability cutoff per group and top-percent budget, and the row count strictly above it."""
    score_counts = scored.groupBy(by, PROBABILITY).agg(count("*").alias("n"))
    cumulative_counts = running_sums(score_counts, [by], [desc(PROBABILITY)], ["n"])
    budgets = cumulative_counts.withColumn(
        "budget_pct", explode(lit(list(budgets_pct)))
    )
    return budgets.where(
        "n_total * budget_pct BETWEEN 100 * (n_so_far - n) + 1 AND 100 * n_so_far"
    ).selectExpr(
        by,
        "budget_pct",
        "n_total AS n_transactions",
        f"{PROBABILITY} AS cutoff",
        "n_so_far - n AS n_above",
    )


def reconcile(responses: DataFrame, offline_scores: DataFrame) -> DataFrame:
    """Join each distinct online response to its transaction's offline score and report which of them flag fraud."""
    online_scores = responses.select(
        "request_id", KEY, col(PROBABILITY).alias("online_probability")
    )
    offline_lookup = offline_scores.where(col(KEY) != 0).select(
        KEY, col(PROBABILITY).alias("offline_probability")
    )
    online_flagged = is_flagged("online_probability")
    offline_flagged = is_flagged("offline_probability")
    outcome = (
        when(offline_flagged.isNull(), "unmatched")
        .when(online_flagged & offline_flagged, "both")
        .when(online_flagged, "online_only")
        .when(offline_flagged, "offline_only")
        .otherwise("neither")
    )
    joined = lookup_join(
        materialize(online_scores.dropDuplicates(["request_id"])), offline_lookup, KEY
    )
    return joined.select(
        *online_scores.columns, "offline_probability", outcome.alias("outcome")
    )


def repeated_response_stats(responses: DataFrame) -> DataFrame:
    """Report the score range and flag disagreement for transactions scored in multiple distinct requests or lines."""
    per_transaction = (
        responses.distinct()
        .groupBy(KEY)
        .agg(
            count("*").alias("n_answers"),
            count_if("fraud").alias("n_flagged"),
            F.min(PROBABILITY).alias("min_probability"),
            F.max(PROBABILITY).alias("max_probability"),
        )
    )
    flag_differs = (col("n_flagged") > 0) & (col("n_flagged") < col("n_answers"))
    return per_transaction.where("n_answers > 1").withColumn(
        "flag_differs", flag_differs
    )
