"""Model evaluation metrics. Input rows have ``fraud_probability`` and ``isFraud``; all metrics are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    inline,
    lit,
    log,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from paysieve.fields import AMOUNT, LABEL, PROBABILITY
from paysieve.functions.numbers import sum_or_zero, nan_to_null
from paysieve.functions.scores import BAND_BOUNDS, probability_band, is_flagged
from paysieve.operators.ordered import running_sums
from paysieve.operators.rows import fill_missing_keys


def _class_conditions() -> dict[str, Column]:
    return {"n_fraud": col(LABEL) == 1, "n_honest": col(LABEL) == 0}


def _confusion_conditions(flagged: Column) -> dict[str, Column]:
    classes = _class_conditions()
    return {
        **classes,
        "tp": flagged & classes["n_fraud"],
        "fp": flagged & classes["n_honest"],
    }


def _count_conditions(conditions: dict[str, Column]) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def _per_class_metrics() -> list[Column]:
    """Build a struct per class of support, predicted and correct counts, and F1 from ``_confusion_conditions`` counts."""
    positives, negatives, tp, fp = map(col, ("n_fraud", "n_honest", "tp", "fp"))
    counts = {
        0: (negatives, negatives + positives - tp - fp, negatives - fp),
        1: (positives, tp + fp, tp),
    }
    return [
        struct(
            lit(label).alias("label"),
            actual.alias("n_actual"),
            predicted.alias("n_predicted"),
            correct.alias("n_correct"),
            zeroifnull(try_divide(2 * correct, actual + predicted)).alias("class_f1"),
        )
        for label, (actual, predicted, correct) in counts.items()
    ]


def _weighted_f1() -> Column:
    weighted_sum = sum(
        metrics["n_actual"] * metrics["class_f1"] for metrics in _per_class_metrics()
    )
    return try_divide(weighted_sum, col("n_fraud") + col("n_honest"))


def evaluate(
    scored: DataFrame,
    by: Sequence[str] = (),
    flagged: Column | None = None,
    **extra: Column,
) -> DataFrame:
    """Compute classification metrics per group, or a single overall row if ``by`` is empty.

    ``n_rows``, ``n_flagged``, ``mean_probability`` and the count for each ``extra`` condition cover all
    rows. ``n_fraud``, ``n_honest``, ``tp``, ``fp``, ``auc`` and the support-weighted ``f1`` cover labelled
    rows only. ``auc`` is the fraction of fraud/non-fraud pairs in which the fraud scores higher, with ties
    counting half. It is computed from counts per distinct score and is null if either class is missing.
    """
    flagged = is_flagged() if flagged is None else flagged
    conditions = {
        "n_rows": lit(True),
        "n_flagged": flagged,
        **_confusion_conditions(flagged),
        **extra,
    }
    score_counts = scored.groupBy(*by, PROBABILITY).agg(*_count_conditions(conditions))
    totals = (
        running_sums(score_counts, by, [PROBABILITY], ["n_honest"])
        .groupBy(*by)
        .agg(
            *(sum_or_zero(name).alias(name) for name in conditions),
            expr(f"sum({PROBABILITY} * n_rows) / sum(n_rows) AS mean_probability"),
            expr("sum(n_fraud * (n_honest_so_far - n_honest / 2)) AS pairs_won"),
        )
    )
    auc = expr("try_divide(pairs_won, double(n_fraud) * n_honest)")
    return totals.withColumns({"auc": auc, "f1": _weighted_f1()}).drop("pairs_won")


def f1_by_class(scored: DataFrame) -> DataFrame:
    """Return per-class F1 alongside weighted F1, which on its own can be high even if no fraud is detected."""
    counts = scored.agg(*_count_conditions(_confusion_conditions(is_flagged())))
    return counts.select(
        inline(array(*_per_class_metrics())), _weighted_f1().alias("weighted_f1")
    )


def roc_points(scored: DataFrame, n_points: int) -> DataFrame:
    """Sample the ROC curve at ``n_points`` cutoffs. Point k uses the score at descending rank ceil(n * k / n_points)."""
    score_counts = scored.groupBy(PROBABILITY).agg(
        count("*").alias("n"), *_count_conditions(_class_conditions())
    )
    ranked = running_sums(
        score_counts, [], [desc(PROBABILITY)], ["n", "n_fraud", "n_honest"]
    )
    first_point = expr(f"(n_so_far - n) * {n_points} div n_total + 1")
    last_point = expr(f"n_so_far * {n_points} div n_total")
    return ranked.where(first_point <= last_point).select(
        explode(sequence(first_point.cast("int"), last_point.cast("int"))).alias(
            "point_no"
        ),
        col("n_total").alias("n_rows"),
        col(PROBABILITY).alias("cutoff"),
        try_divide("n_fraud_so_far", "n_fraud_total").alias("tpr"),
        try_divide("n_honest_so_far", "n_honest_total").alias("fpr"),
    )


def sweep_cutoffs(scored: DataFrame) -> DataFrame:
    """Return confusion counts, precision, recall and amounts when flagging above each cutoff from 1% to 99%."""
    cutoffs = range(1, 100)
    nearest_pct = rint(col(PROBABILITY) * 100)
    max_exceeded_cutoff = (
        nearest_pct - (col(PROBABILITY) <= nearest_pct / 100).cast("int")
    ).alias("highest_passed")
    buckets = scored.groupBy(max_exceeded_cutoff, LABEL).agg(
        count("*").alias("n"), F.sum(nan_to_null(AMOUNT)).alias("amount")
    )

    flagged = col("cutoff_pct") <= col("highest_passed")
    is_fraud = col(LABEL) == 1
    metrics = {
        "tp": (flagged & is_fraud, "n"),
        "fp": (flagged & ~is_fraud, "n"),
        "fn": (~flagged & is_fraud, "n"),
        "tn": (~flagged & ~is_fraud, "n"),
        "caught_amount": (flagged & is_fraud, "amount"),
        "blocked_amount": (flagged & ~is_fraud, "amount"),
    }
    sweep = buckets.withColumn(
        "cutoff_pct", explode(sequence(lit(cutoffs[0]), lit(cutoffs[-1])))
    )
    totals = sweep.groupBy("cutoff_pct").agg(
        *(
            F.sum(when(condition, col(value_col))).alias(name)
            for name, (condition, value_col) in metrics.items()
        )
    )
    return fill_missing_keys(totals, "cutoff_pct", cutoffs, metrics).selectExpr(
        *("cutoff_pct", "tp", "fp", "fn", "tn"),
        "try_divide(tp, tp + fp) AS fraud_precision",
        "try_divide(tp, tp + fn) AS fraud_recall",
        *("caught_amount", "blocked_amount"),
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Return predicted and observed fraud rates and the Brier score per probability band, including empty bands."""
    bands = scored.groupBy(probability_band()).agg(
        count("*").alias("n_rows"),
        count_if(col(LABEL) == 1).alias("n_fraud"),
        avg(PROBABILITY).alias("mean_probability"),
        avg(LABEL).alias("fraud_rate"),
        avg((col(PROBABILITY) - col(LABEL)) ** 2).alias("brier"),
    )
    all_bands = fill_missing_keys(
        bands, "band", range(1, len(BAND_BOUNDS) + 1), ["n_rows", "n_fraud"]
    )
    upper_bound = element_at(lit(list(BAND_BOUNDS)), col("band")).alias("upper_bound")
    return all_bands.select("band", upper_bound, *bands.columns[1:])


def population_stability(
    baseline: DataFrame, current: DataFrame, period: Column
) -> DataFrame:
    """Compute the population stability index (``psi``) of each period in ``current`` against ``baseline``.

    Add-one smoothing keeps the index finite when a probability band is empty. Labels are not required.
    """
    n_bands = len(BAND_BOUNDS)
    shares = array(
        *(
            (count_if(col("band") == n) + 1) / (count("*") + n_bands)
            for n in range(1, n_bands + 1)
        )
    )
    period_stats = (
        current.select("*", probability_band())
        .groupBy(period)
        .agg(
            count("*").alias("n_rows"),
            avg(PROBABILITY).alias("mean_probability"),
            avg(is_flagged().cast("int")).alias("flagged_share"),
            shares.alias("shares"),
        )
    )
    with_baseline = period_stats.withColumn(
        "expected", baseline.select(probability_band()).agg(shares).scalar()
    )
    pairs = ((col("shares")[i], col("expected")[i]) for i in range(n_bands))
    return with_baseline.withColumn(
        "psi", sum((a - b) * log(a / b) for a, b in pairs)
    ).drop("shares", "expected")
