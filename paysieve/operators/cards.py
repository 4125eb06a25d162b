"""Per-card aggregations. Payments can be heavily skewed by card, so no card is sorted in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from paysieve.fields import AMOUNT, CARD, KEY, LABEL, PROBABILITY, TIME
from paysieve.functions.numbers import sum_or_zero, nan_to_null
from paysieve.functions.scores import SECONDS_PER_DAY, is_flagged
from paysieve.operators.ordered import percentile, running_sums
from paysieve.operators.partitioning import lookup_join
from paysieve.sources.scratch import materialize


def summarize_fraud_history(transactions: DataFrame) -> DataFrame:
    """Return each card's class balance, amount statistics and number of payments after its first fraud."""
    payments = transactions.where(isnotnull(CARD)).select(
        CARD, LABEL, TIME, nan_to_null(AMOUNT).alias(AMOUNT)
    )
    is_fraud = col(LABEL) == 1
    amount_counts = payments.groupBy(CARD, AMOUNT).agg(
        count("*").alias("n"),
        count(AMOUNT).alias("n_priced"),
        count_if(is_fraud).alias("frauds"),
        F.min(when(is_fraud, col(TIME))).alias("first_fraud"),
    )
    card_stats = (
        running_sums(amount_counts, [CARD], [AMOUNT], ["n_priced"])
        .groupBy(CARD)
        .agg(
            F.sum("n").alias("n_transactions"),
            F.sum("frauds").alias("n_fraud"),
            try_divide(F.sum(col(AMOUNT) * col("n")), F.sum("n_priced")).alias(
                "mean_amount"
            ),
            percentile(AMOUNT, "n_priced", 50).alias("median_amount"),
            sum_or_zero(col(AMOUNT) * col("frauds")).alias("fraud_amount"),
            F.min("first_fraud").alias("first_fraud_dt"),
        )
    )
    card_stats = materialize(card_stats)
    first_frauds = card_stats.where("n_fraud > 0").select(CARD, "first_fraud_dt")
    after_first_fraud = lookup_join(payments, first_frauds, CARD, "inner").where(
        col(TIME) > col("first_fraud_dt")
    )
    joined = card_stats.join(after_first_fraud.groupBy(CARD).count(), CARD, "left")
    return joined.select(
        *card_stats.columns, zeroifnull("count").alias("n_after_first_fraud")
    )


def count_recent_payments(transactions: DataFrame, window_seconds: int) -> DataFrame:
    """For each payment with a card, count the card's payments in the preceding ``window_seconds`` as ``n_recent``.

    Each payment emits a +1 event one second after its timestamp and a -1 event when it leaves the window.
    A running sum over these events gives the count without a self-join.
    """
    events = transactions.where(isnotnull(CARD)).selectExpr(
        CARD,
        f"""stack(3,
            {TIME} + 1, NULL, NULL, 1,
            {TIME} + {window_seconds + 1}, NULL, NULL, -1,
            {TIME}, {KEY}, {LABEL}, 0
        ) AS ({TIME}, {KEY}, {LABEL}, change)""",
    )
    deltas = events.groupBy(CARD, TIME, KEY, LABEL).agg(F.sum("change").alias("change"))
    # The +1/-1 events have a null ID, so they sort before payments with the same timestamp.
    counts = running_sums(deltas, [CARD], [TIME, KEY], ["change"])
    return counts.where(isnotnull(KEY)).selectExpr(
        KEY, CARD, TIME, LABEL, "change_so_far AS n_recent"
    )


def compute_peak_velocity(payments: DataFrame, window_seconds: int) -> DataFrame:
    """Return each card's ``peak``: its maximum payment count in a half-open sliding window of ``window_seconds``.

    A running sum of +1 at each payment's timestamp and -1 ``window_seconds`` later avoids a self-join.
    """
    events = payments.selectExpr(
        CARD, f"stack(2, {TIME}, 1, {TIME} + {window_seconds}, -1) AS (moment, change)"
    )
    deltas = events.groupBy(CARD, "moment").agg(F.sum("change").alias("change"))
    counts = running_sums(deltas, [CARD], ["moment"], ["change"])
    return counts.groupBy(CARD).agg(F.max("change_so_far").alias("peak"))


def summarize_card_risk(scored: DataFrame) -> DataFrame:
    """Return each card's flagged count and amount, riskiest payment and peak 24-hour flag count.

    Expects one score per transaction.
    """
    payments = materialize(
        scored.where(isnotnull(CARD)).select(CARD, KEY, TIME, AMOUNT, PROBABILITY)
    )
    card_stats = payments.groupBy(CARD).agg(
        count("*").alias("n_transactions"),
        count_if(is_flagged()).alias("n_flagged"),
        sum_or_zero(when(is_flagged(), nan_to_null(AMOUNT))).alias("flagged_amount"),
        F.max(PROBABILITY).alias("max_probability"),
        min_by(KEY, struct(-col(PROBABILITY), KEY)).alias("riskiest_id"),
    )
    peaks = compute_peak_velocity(payments.where(is_flagged()), SECONDS_PER_DAY)
    return card_stats.join(peaks, CARD, "left").select(
        *card_stats.columns, zeroifnull("peak").alias("peak_flags_24h")
    )
