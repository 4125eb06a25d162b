"""Score records, uploads and transactions as their Parquet files land in a folder.

Each job loads its model once at startup. To serve a new model, save it to the model folder and restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from paysieve.models.answers import (
    PREDICTION_COLUMNS,
    REJECTION_COLUMNS,
    predict_records,
    predict_uploads,
)
from paysieve.models.store import load_model, load_versioned_model
from paysieve.operators.conform import filter_accepted
from paysieve.operators.identity import JoinInputs
from paysieve.operators.uploads import summarize_uploads
from paysieve.plans.daily import score_load, scoring_columns
from paysieve.plans.scoring import quarantine
from paysieve.plans.training import train_and_save
from paysieve.sources.scratch import materialize, scratch_folder
from paysieve.sources.sinks import write_parquet
from paysieve.sources.tables import (
    REQUESTS_SCHEMA,
    UPLOADS_SCHEMA,
    read_if_present,
    read_parquet,
    stream_parquet,
    table_path,
)
from paysieve.streaming.runner import foreach_batch, request_stream, start

_RESPONSE_SCHEMA = "TransactionID bigint, fraud_probability double, fraud boolean"
_OUTCOMES_SCHEMA = f"{REQUESTS_SCHEMA}, reason string, bad_fields array<string>, {_RESPONSE_SCHEMA}, model_version int, status string"
_UPLOAD_RESPONSES_SCHEMA = (
    f"request_id bigint, line_no int, received_at timestamp_ntz, {_RESPONSE_SCHEMA}"
)


def start_record_scoring(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
    spread: bool = False,
) -> StreamingQuery:
    """Score or quarantine each incoming JSON request exactly once, recording the model version used.

    Responses and rejections are the partitions ``status=answered`` and ``status=rejected`` of one file sink,
    so each request is parsed once and both outputs are committed together. The stream is stateless.
    """
    model, version = load_versioned_model(spark, model_folder)
    outcomes_df = predict_records(
        request_stream(spark, input_path, spread), model
    ).withColumns(
        {
            "model_version": lit(version),
            "status": when(isnull("reason"), "answered").otherwise("rejected"),
        }
    )
    writer = (
        outcomes_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", output)
    )
    return start(writer, checkpoint, continuous)


def retrain_and_swap(
    query: StreamingQuery,
    training_data: DataFrame | JoinInputs,
    model_folder: str,
    restart: Callable[[], StreamingQuery],
) -> StreamingQuery:
    """Replace the model of a scoring stream with boosted trees trained on ``training_data``.

    The query keeps scoring with the old model until the new one is saved. It is then stopped, and
    ``restart`` resumes it from its checkpoint, so no request is lost or scored by both models.
    """
    train_and_save(training_data, "boosted", model_folder)
    query.stop()
    return restart()


def read_record_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses committed by ``start_record_scoring``."""
    responses_df = read_if_present(spark, output, _OUTCOMES_SCHEMA).where(
        "status = 'answered'"
    )
    return responses_df.select(
        "request_id", "received_at", *PREDICTION_COLUMNS, "model_version"
    )


def read_record_rejections(spark: SparkSession, output: str) -> DataFrame:
    """Read the requests quarantined by ``start_record_scoring``."""
    rejected_df = read_if_present(spark, output, _OUTCOMES_SCHEMA).where(
        "status = 'rejected'"
    )
    return rejected_df.select("request_id", "received_at", "body", *REJECTION_COLUMNS)


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored requests through the scoring stream and return its responses."""
    work_dir = scratch_folder(spark, "record-stream")
    requests_path = table_path(folder, "score_requests")
    query = start_record_scoring(
        spark,
        requests_path,
        folder,
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        spread=True,
    )
    query.awaitTermination()
    return read_record_responses(spark, f"{work_dir}/output").drop("model_version")


def start_upload_scoring(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Score each incoming CSV upload once, writing to the ``answers``, ``rejected`` and ``summary`` tables.

    Duplicates within a micro-batch are dropped before they are shuffled. A duplicate can also arrive arbitrarily
    late, so uploads already in an earlier micro-batch's summary are skipped; the stream itself is stateless.
    Each micro-batch writes its own partition of the tables, which is overwritten on replay after a restart.
    """
    model = load_model(spark, model_folder)

    def score_batch(uploads_df: DataFrame, batch_id: int) -> None:
        responses_path, rejections_path, summary_path = (
            f"{table_path(output, name)}/batch_no={batch_id}"
            for name in ("answers", "rejected", "summary")
        )
        summaries_df = read_if_present(
            spark, table_path(output, "summary"), "request_id bigint, batch_no bigint"
        )
        processed_df = summaries_df.where(col("batch_no") < batch_id)
        uploads_df = materialize(
            uploads_df.dropDuplicates(["request_id"]).join(
                processed_df, "request_id", "left_anti"
            )
        )
        outcomes_df = materialize(predict_uploads(uploads_df.drop("file_name"), model))
        write_parquet(
            filter_accepted(outcomes_df).select(
                "request_id", "line_no", "received_at", *PREDICTION_COLUMNS
            ),
            responses_path,
        )
        quarantine(outcomes_df, ["request_id", "line_no", "line_text"], rejections_path)
        write_parquet(summarize_uploads(uploads_df, outcomes_df), summary_path)

    return start(
        foreach_batch(stream_parquet(spark, input_path, UPLOADS_SCHEMA), score_batch),
        checkpoint,
        continuous,
    )


def read_upload_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses written by ``start_upload_scoring``."""
    return read_if_present(
        spark, table_path(output, "answers"), _UPLOAD_RESPONSES_SCHEMA
    ).drop("batch_no")


def score_upload_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored uploads through the upload stream and return its responses."""
    work_dir = scratch_folder(spark, "upload-stream")
    uploads_path = table_path(folder, "batch_uploads")
    start_upload_scoring(
        spark, uploads_path, folder, f"{work_dir}/output", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_upload_responses(spark, f"{work_dir}/output")


def start_daily_scoring(
    spark: SparkSession,
    input_path: str,
    identity_path: str,
    model_folder: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Score the transaction files added since the last run into a predictions table partitioned by day."""
    model = load_model(spark, model_folder)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        score_load(batch_df, read_parquet(spark, identity_path), model, output)

    landing_df = stream_parquet(
        spark, input_path, read_parquet(spark, input_path).schema
    )
    transactions_df = scoring_columns(
        landing_df, read_parquet(spark, identity_path), model
    )
    return start(foreach_batch(transactions_df, score_batch), checkpoint, continuous)
