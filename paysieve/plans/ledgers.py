"""Tables maintained by incremental upserts: labels, latest scores and the audit trail.

Loads may be late, duplicated or out of order, and a job can be safely rerun after stopping at any point.
The functions that take a table folder backfill its full history in one or more loads.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paysieve.fields import KEY
from paysieve.models.answers import (
    PREDICTION_COLUMNS,
    predict_records,
    predict_uploads,
    filter_known_ids,
)
from paysieve.models.store import Model, load_model
from paysieve.operators.labels import to_label_histories, merge_histories
from paysieve.operators.monitoring import build_audit_rows
from paysieve.operators.rows import split_into_loads, latest
from paysieve.plans.inputs import union_reports
from paysieve.sources.keyed_table import KeyedTable, id_range_partition
from paysieve.sources.scratch import materialize, scratch_folder
from paysieve.sources.tables import read_table

N_BACKFILL_LOADS = 3


def label_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each transaction's current label. It accepts rows from ``to_label_histories``."""
    schema = (
        "TransactionID bigint, isFraud int, report_id bigint, reported_at timestamp_ntz, "
        "first_reported_at timestamp_ntz, overturned boolean"
    )
    return KeyedTable(spark, path, schema, merge_histories, id_range_partition(KEY))


def upsert_labels(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_loads: int = N_BACKFILL_LOADS,
) -> DataFrame:
    """Upsert label reports, including late, duplicate and corrected ones, into the current label table."""
    table = label_table(spark, output or scratch_folder(spark, "labels"))
    for load in split_into_loads(
        read_table(spark, folder, "label_reports"), "report_id", n_loads
    ):
        table.upsert(to_label_histories(load))
    return table.read()


def latest_score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each transaction's latest score. It accepts rows from ``responses_with_transaction_id``."""
    schema = (
        "TransactionID bigint, origin string, request_id bigint, line_no int, received_at timestamp_ntz, "
        "fraud_probability double, fraud boolean"
    )
    keep_latest = partial(
        latest, by=[KEY], order=["received_at", "request_id", "line_no"]
    )
    return KeyedTable(spark, path, schema, keep_latest, id_range_partition(KEY))


def responses_with_transaction_id(
    requests: DataFrame, uploads: DataFrame, model: Model
) -> DataFrame:
    """Return the responses for single records (line 0) and upload lines that have a transaction id."""
    responses_by_origin = {
        "record": predict_records(requests, model).withColumn("line_no", lit(0)),
        "upload": predict_uploads(uploads, model),
    }
    columns = ("request_id", "line_no", "received_at", *PREDICTION_COLUMNS)
    return union_reports(
        {
            origin: filter_known_ids(df).select(*columns)
            for origin, df in responses_by_origin.items()
        },
        "origin",
    )


def upsert_latest_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_loads: int = N_BACKFILL_LOADS,
) -> DataFrame:
    """Upsert the responses for single records and uploads into the table of each transaction's latest score."""
    table = latest_score_table(spark, output or scratch_folder(spark, "latest-scores"))
    requests = read_table(spark, folder, "score_requests")
    uploads = read_table(spark, folder, "batch_uploads")
    responses = materialize(
        responses_with_transaction_id(requests, uploads, load_model(spark, folder))
    )
    for load in split_into_loads(responses, "request_id", n_loads):
        table.upsert(load)
    return table.read()


def audit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the audit table, with one row per single-record request.

    A row written before its API call was recorded is completed by a later upsert.
    """
    schema = (
        "request_id bigint, logged_at timestamp_ntz, log_level string, endpoint string, latency_s double, "
        "TransactionID bigint, fraud_probability double, fraud boolean, error_text string, call_seen boolean"
    )
    keep_most_complete = partial(latest, by=["request_id"], order=["call_seen"])
    return KeyedTable(
        spark, path, schema, keep_most_complete, id_range_partition("request_id")
    )


def audit_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert one audit row per single-record call: timestamp, latency, transaction id, and prediction or error."""
    table = audit_table(spark, output or scratch_folder(spark, "audit"))
    responses = predict_records(
        read_table(spark, folder, "score_requests"), load_model(spark, folder)
    )
    table.upsert(build_audit_rows(responses, read_table(spark, folder, "api_calls")))
    return table.read().drop("call_seen")
