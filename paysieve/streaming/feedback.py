"""Match live predictions with fraud labels, which may arrive in either order.

A label can arrive months after its prediction, and both can be updated. A stream-stream join would need
unbounded state, so both sides are upserted into a table instead. The table holds each transaction's
latest prediction and latest label, and the stream itself is stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from paysieve.fields import KEY, LABEL, PROBABILITY
from paysieve.functions.scores import is_flagged
from paysieve.models.answers import predict_records, filter_known_ids
from paysieve.models.store import load_model
from paysieve.operators.labels import LABEL_ORDER, filter_labelled_reports
from paysieve.sources.keyed_table import KeyedTable, id_range_partition
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import REPORTS_SCHEMA, stream_parquet, table_path
from paysieve.streaming.runner import request_stream, start, upsert_writer

# Each struct starts with its ordering fields, so max() picks the latest value.
_SCHEMA = (
    "TransactionID bigint, "
    "answer struct<received_at: timestamp_ntz, request_id: bigint, fraud_probability: double>, "
    "verdict struct<reported_at: timestamp_ntz, report_id: bigint, isFraud: int>, "
    "outcome string"
)


def _match_responses_to_labels(halves: DataFrame) -> DataFrame:
    """Return each transaction's latest prediction and label. ``outcome`` is null while either is missing."""
    flagged = is_flagged(f"answer.{PROBABILITY}")
    is_fraud = col(f"verdict.{LABEL}") == 1
    outcome = (
        when(flagged & is_fraud, "caught")
        .when(flagged & ~is_fraud, "false_alarm")
        .when(~flagged & is_fraud, "missed")
        .when(~flagged & ~is_fraud, "cleared")
    )
    latest_df = halves.groupBy(KEY).agg(
        F.max("answer").alias("answer"), F.max("verdict").alias("verdict")
    )
    return latest_df.withColumn("outcome", outcome)


def _feedback_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, _SCHEMA, _match_responses_to_labels, id_range_partition(KEY)
    )


def start_label_feedback(
    spark: SparkSession,
    requests_path: str,
    reports_path: str,
    model_folder: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
    spread: bool = False,
) -> StreamingQuery:
    """Start a stream that updates each transaction's outcome as requests and labels arrive."""
    scored_df = predict_records(
        request_stream(spark, requests_path, spread), load_model(spark, model_folder)
    )
    predictions_df = filter_known_ids(scored_df).select(
        KEY, struct("received_at", "request_id", PROBABILITY).alias("answer")
    )
    reports_df = stream_parquet(spark, reports_path, REPORTS_SCHEMA)
    labels_df = filter_labelled_reports(reports_df).select(
        KEY, struct(*LABEL_ORDER, LABEL).alias("verdict")
    )
    updates_df = predictions_df.unionByName(labels_df, allowMissingColumns=True)
    return start(
        upsert_writer(_feedback_table(spark, output), updates_df),
        checkpoint,
        continuous,
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the outcome (caught, missed, false alarm or cleared) of each transaction with a prediction and a label."""
    matched_df = _feedback_table(spark, output).read().where("outcome IS NOT NULL")
    return matched_df.select(
        KEY,
        "answer.request_id",
        f"answer.{PROBABILITY}",
        "verdict.report_id",
        f"verdict.{LABEL}",
        "outcome",
    )


def label_feedback_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored requests and label reports through the feedback stream and return the outcomes."""
    work_dir = scratch_folder(spark, "feedback")
    requests_path = table_path(folder, "score_requests")
    reports_path = table_path(folder, "label_reports")
    query = start_label_feedback(
        spark,
        requests_path,
        reports_path,
        folder,
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        spread=True,
    )
    query.awaitTermination()
    return read_outcomes(spark, f"{work_dir}/output")
