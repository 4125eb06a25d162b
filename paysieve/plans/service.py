"""Monitoring reports for the scoring service, built from stored API calls and log files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from paysieve.operators import monitoring, service_log
from paysieve.plans.inputs import score_side
from paysieve.session import run_concurrently
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.sinks import write_parquet
from paysieve.sources.tables import read_table, table_path
from paysieve.sources.text_files import read_numbered_lines


def request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls per URL path, including metric scrapes and unknown paths."""
    return (
        read_table(spark, folder, "api_calls")
        .groupBy("endpoint")
        .agg(count("*").alias("n_calls"))
    )


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative latency histogram, count and sum for each endpoint with recorded latencies."""
    return (
        monitoring.endpoint_totals(read_table(spark, folder, "api_calls"))
        .where("n_timed > 0")
        .drop("n_calls")
    )


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily median and tail latency per route for the dashboard."""
    return monitoring.daily_quantiles(read_table(spark, folder, "api_calls"))


def metric_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the cumulative counter history at a five-second scrape interval."""
    return monitoring.poll_history(read_table(spark, folder, "api_calls"))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative histogram of fraud probabilities over the scored test table."""
    return monitoring.score_totals(score_side(spark, folder, "test"))


def _write_log_tables(lines: DataFrame, output: str) -> DataFrame:
    parsed = service_log.parse_lines(lines)
    tables = {
        "entries": parsed.where("kind IS NOT NULL").select(*service_log.ENTRY_COLUMNS),
        "other_lines": parsed.where("logged_at IS NULL").select(
            *service_log.LINE_KEY, "line_text"
        ),
    }
    writes = [
        partial(write_parquet, df.distinct(), table_path(output, name))
        for name, df in tables.items()
    ]
    return run_concurrently(lines.sparkSession, writes)[0]


def parse_service_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse stored log lines into the typed ``entries`` table and write unparsed lines to ``other_lines``."""
    return _write_log_tables(
        read_table(spark, folder, "service_log"),
        output or scratch_folder(spark, "service-log"),
    )


def parse_log_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Parse a log file or folder like ``parse_service_log``, using each file's path as its ``file_id``."""
    return _write_log_tables(
        read_numbered_lines(spark, input_path).withColumnRenamed(
            "file_name", "file_id"
        ),
        output,
    )


def log_error_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize logged scoring errors by message pattern, including stack trace lengths."""
    parsed = service_log.parse_lines(read_table(spark, folder, "service_log"))
    return service_log.summarize_errors(service_log.errors_with_traces(parsed))


def scoring_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily scoring failure rate from the log, since call counters do not distinguish failures."""
    return service_log.daily_failures(
        service_log.parse_lines(read_table(spark, folder, "service_log"))
    )
