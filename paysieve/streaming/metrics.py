"""Streaming dashboard metrics for the service's API calls and scores.

The totals are the aggregations from ``operators.monitoring``, held in checkpointed state. There is no
watermark, because late rows must always be counted; state is one row per endpoint, or per route and hour.
Only the rows that a micro-batch changed are upserted. Counts never decrease, so the version of a row
with the highest count is the latest.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.histograms import PROBABILITY_BOUNDS, bucket_labels
from paysieve.models.answers import predict_records
from paysieve.models.store import load_model
from paysieve.operators.monitoring import endpoint_totals, hourly_totals, score_totals
from paysieve.operators.rows import latest, fill_missing_keys
from paysieve.sources.keyed_table import KeyedTable
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import CALLS_SCHEMA, stream_parquet, table_path
from paysieve.streaming.runner import request_stream, start, upsert_writer


def endpoint_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of call counts and cumulative latency histograms per endpoint."""
    schema = "endpoint string, le string, n_at_most bigint, n_calls bigint, n_timed bigint, latency_sum double"
    keep_latest = partial(latest, by=["endpoint", "le"], order=["n_calls"])
    return KeyedTable(
        spark, path, schema, keep_latest, part="pmod(xxhash64(endpoint), 8)"
    )


def start_endpoint_metrics(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Start a stream that accumulates call counts and latency histograms per endpoint across restarts."""
    totals_df = endpoint_totals(stream_parquet(spark, input_path, CALLS_SCHEMA))
    return start(
        upsert_writer(endpoint_table(spark, output), totals_df), checkpoint, continuous
    )


def running_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored calls through the endpoint metrics stream and return its output."""
    work_dir = scratch_folder(spark, "endpoint-metrics")
    calls_path = table_path(folder, "api_calls")
    start_endpoint_metrics(
        spark, calls_path, f"{work_dir}/output", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return endpoint_table(spark, f"{work_dir}/output").read()


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of call volume and latency per hour and route, partitioned by week."""
    schema = "hour_start timestamp_ntz, route string, n_calls bigint, n_slow bigint, mean_latency double, max_latency double"
    keep_latest = partial(latest, by=["hour_start", "route"], order=["n_calls"])
    return KeyedTable(
        spark, path, schema, keep_latest, part="unix_date(date(hour_start)) div 7"
    )


def start_hourly_traffic(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Start a stream that aggregates hourly volume and latency per route, updating past hours for late calls."""
    totals_df = hourly_totals(stream_parquet(spark, input_path, CALLS_SCHEMA))
    return start(
        upsert_writer(hourly_table(spark, output), totals_df), checkpoint, continuous
    )


def hourly_traffic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored calls through the hourly traffic stream and return its output."""
    work_dir = scratch_folder(spark, "hourly-traffic")
    calls_path = table_path(folder, "api_calls")
    start_hourly_traffic(
        spark, calls_path, f"{work_dir}/output", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return hourly_table(spark, f"{work_dir}/output").read()


def _histogram_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "le string, n_at_most bigint, n_scores bigint, probability_sum double"
    return KeyedTable(
        spark, path, schema, partial(latest, by=["le"], order=["n_scores"]), part="0"
    )


def start_score_histogram(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output: str,
    checkpoint: str,
    continuous: bool = False,
    spread: bool = False,
) -> StreamingQuery:
    """Start a stream that scores JSON requests and accumulates their probability histogram across restarts."""
    scored_df = predict_records(
        request_stream(spark, input_path, spread), load_model(spark, model_folder)
    )
    return start(
        upsert_writer(_histogram_table(spark, output), score_totals(scored_df)),
        checkpoint,
        continuous,
    )


def read_score_histogram(spark: SparkSession, output: str) -> DataFrame:
    """Read the histogram written by ``start_score_histogram``. It is all zeros before the first request."""
    histogram_df = _histogram_table(spark, output).read()
    return fill_missing_keys(
        histogram_df,
        "le",
        bucket_labels(PROBABILITY_BOUNDS),
        zeros=histogram_df.columns[1:],
    )


def running_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored requests through the histogram stream and return its output."""
    work_dir = scratch_folder(spark, "score-histogram")
    requests_path = table_path(folder, "score_requests")
    query = start_score_histogram(
        spark,
        requests_path,
        folder,
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        spread=True,
    )
    query.awaitTermination()
    return read_score_histogram(spark, f"{work_dir}/output")
