"""Traffic, latency and score metrics for the scoring service.

A call is *timed* unless its ``latency_s`` is null or NaN. Each ``*_totals`` function performs a
single aggregation, so it can be used unchanged in a streaming query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    when,
    window,
)

from paysieve.fields import KEY, PROBABILITY
from paysieve.functions.histograms import (
    LATENCY_BOUNDS,
    PROBABILITY_BOUNDS,
    cumulative_bucket_counts,
    explode_buckets,
)
from paysieve.functions.numbers import sum_or_zero, nan_to_null
from paysieve.operators.ordered import running_sums

# Endpoints exposed by the service.
SINGLE_ENDPOINT = "/predict_single"
ROUTES = (SINGLE_ENDPOINT, "/predict_batch", "/metrics")

POLL_SECONDS = 5
SLOW_SECONDS = 1.0
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def route() -> Column:
    """Return the endpoint, mapping unknown paths to 'other' so probing clients cannot inflate cardinality."""
    return (
        when(col("endpoint").isin(*ROUTES), col("endpoint"))
        .otherwise("other")
        .alias("route")
    )


def endpoint_totals(
    calls: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Build a cumulative latency histogram per endpoint, with total and timed call counts and the latency sum."""
    latency = col("latency_s")
    totals = (
        calls.withColumn("latency_s", nan_to_null("latency_s"))
        .groupBy("endpoint")
        .agg(
            cumulative_bucket_counts(latency, bounds).alias("counts"),
            count("*").alias("n_calls"),
            count(latency).alias("n_timed"),
            sum_or_zero(latency).alias("latency_sum"),
        )
    )
    return totals.select(
        "endpoint",
        explode_buckets("counts", bounds),
        "n_calls",
        "n_timed",
        "latency_sum",
    )


def score_totals(
    scored: DataFrame, bounds: Sequence[float] = PROBABILITY_BOUNDS
) -> DataFrame:
    """Build a cumulative probability histogram, with the count and sum of all probabilities."""
    totals = scored.agg(
        cumulative_bucket_counts(col(PROBABILITY), bounds).alias("counts"),
        count(PROBABILITY).alias("n_scores"),
        sum_or_zero(PROBABILITY).alias("probability_sum"),
    )
    return totals.select(
        explode_buckets("counts", bounds), "n_scores", "probability_sum"
    )


def hourly_totals(calls: DataFrame) -> DataFrame:
    """Compute total and slow call counts and mean and max latency per clock hour and route."""
    latency = nan_to_null("latency_s")
    totals = calls.groupBy(window("finished_at", "1 hour"), route()).agg(
        count("*").alias("n_calls"),
        count_if(latency > SLOW_SECONDS).alias("n_slow"),
        avg(latency).alias("mean_latency"),
        F.max(latency).alias("max_latency"),
    )
    return totals.select(col("window.start").alias("hour_start"), *totals.columns[1:])


def daily_quantiles(calls: DataFrame) -> DataFrame:
    """Compute the timed call count, approximate p50/p95/p99 latency and exact max latency per day and route."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    timed_calls = calls.where("latency_s IS NOT NULL AND NOT isnan(latency_s)")
    daily_stats = timed_calls.groupBy(
        col("finished_at").cast("date").alias("call_date"), route()
    ).agg(
        count("*").alias("n_timed"),
        percentile_approx(
            "latency_s", list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("found"),
        F.max("latency_s").alias("max_latency"),
    )
    quantile_cols = (col("found")[i].alias(name) for i, name in enumerate(quantiles))
    return daily_stats.select(
        "call_date", "route", "n_timed", *quantile_cols, "max_latency"
    )


def poll_history(calls: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Return each endpoint's cumulative counters at every scrape where they changed."""
    # A scrape includes calls that finish exactly at the scrape time, but window ends are exclusive.
    adjusted_time = col("finished_at") - expr("INTERVAL 1 MICROSECOND")
    windowed_calls = calls.withColumn(
        "scrape_at", window(adjusted_time, f"{poll_seconds} seconds")["end"]
    )
    scrape_totals = windowed_calls.groupBy("endpoint", "scrape_at").agg(
        count("*").alias("new_calls"),
        sum_or_zero(nan_to_null("latency_s")).alias("latency"),
    )
    return running_sums(
        scrape_totals, ["endpoint"], ["scrape_at"], ["new_calls", "latency"]
    ).selectExpr(
        "endpoint",
        "scrape_at",
        "new_calls",
        "new_calls_so_far AS total_calls",
        "latency_so_far AS total_latency",
    )


def build_audit_rows(responses: DataFrame, calls: DataFrame) -> DataFrame:
    """Build one audit row per distinct single-record request, with its timing and prediction or rejection reason.

    If the call record has not arrived yet, ``call_seen`` is false and ``logged_at`` falls back to ``received_at``.
    """
    requests = responses.select(
        "request_id", "received_at", KEY, PROBABILITY, "fraud", "reason"
    ).distinct()
    return requests.join(calls, "request_id", "left").select(
        "request_id",
        coalesce("finished_at", "received_at").alias("logged_at"),
        when(isnull("reason"), "INFO").otherwise("ERROR").alias("log_level"),
        lit(SINGLE_ENDPOINT).alias("endpoint"),
        F.round(nan_to_null("latency_s"), 3).alias("latency_s"),
        KEY,
        F.round(PROBABILITY, 4).alias(PROBABILITY),
        "fraud",
        col("reason").alias("error_text"),
        isnotnull("finished_at").alias("call_seen"),
    )
