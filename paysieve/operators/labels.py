"""Resolve fraud labels from late-arriving, duplicate and sometimes conflicting reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, floor, lit, struct

from paysieve.fields import KEY, LABEL, TIME
from paysieve.functions.scores import week_index
from paysieve.operators.ordered import percentile, running_sums
from paysieve.operators.rows import latest

LABEL_ORDER = ("reported_at", "report_id")


def filter_labelled_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null label."""
    return reports.where(col(LABEL).isNotNull())


def current_labels(reports: DataFrame) -> DataFrame:
    """Return ``isFraud`` and ``reported_at`` from the latest labelled report of each transaction that has one."""
    return latest(filter_labelled_reports(reports), [KEY], LABEL_ORDER).select(
        KEY, LABEL, "reported_at"
    )


def with_current_label(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each transaction's latest ``isFraud`` label and its ``reported_at``; both are null if unlabelled."""
    return transactions.join(current_labels(reports), KEY, "left")


def to_label_histories(reports: DataFrame) -> DataFrame:
    """Convert each labelled report to a single-report history for ``merge_histories``."""
    return filter_labelled_reports(reports).withColumns(
        {"first_reported_at": col("reported_at"), "overturned": lit(False)}
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge histories into one row per transaction: latest label, first report time and whether the label changed."""
    merged = histories.groupBy(KEY).agg(
        F.max(struct(*LABEL_ORDER, LABEL)).alias("last"),
        F.min("first_reported_at").alias("first_reported_at"),
        (bool_or("overturned") | (F.min(LABEL) != F.max(LABEL))).alias("overturned"),
    )
    return merged.select(
        KEY,
        f"last.{LABEL}",
        "last.report_id",
        "last.reported_at",
        "first_reported_at",
        "overturned",
    )


def label_delays(transactions: DataFrame, reports: DataFrame, epoch: str) -> DataFrame:
    """Return labelled and overturned counts and first-label delay percentiles per transaction week.

    Delays are rounded down to whole hours. ``epoch`` is the timestamp at which ``TransactionDT`` is 0.
    """
    reported_seconds = (
        col("first_reported_at") - lit(epoch).cast("timestamp_ntz")
    ).cast("decimal(24, 6)")
    delay_hours = (
        floor((reported_seconds - col(TIME)) / 3600).cast("bigint").alias("hours")
    )
    payments = transactions.select(KEY, TIME).join(
        merge_histories(to_label_histories(reports)), KEY, "left"
    )
    delay_counts = payments.groupBy(week_index(), delay_hours).agg(
        count("*").alias("n"),
        count(LABEL).alias("labelled"),
        count_if("overturned").alias("overturned"),
    )
    return (
        running_sums(delay_counts, ["week_no"], ["hours"], ["labelled"])
        .groupBy("week_no")
        .agg(
            F.sum("n").alias("n_transactions"),
            F.sum("labelled").alias("n_labelled"),
            F.sum("overturned").alias("n_overturned"),
            percentile("hours", "labelled", 50).alias("median_wait_hours"),
            percentile("hours", "labelled", 90).alias("p90_wait_hours"),
        )
    )
