"""Cumulative histograms with inclusive upper bounds, in the format that monitoring systems expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, arrays_zip, count, count_if, inline, lit

from paysieve.functions.scores import BAND_BOUNDS

# Bucket upper bounds for latency (in seconds) and probability.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)
PROBABILITY_BOUNDS = (0.0, *BAND_BOUNDS)


def cumulative_bucket_counts(value: Column, bounds: Sequence[float]) -> Column:
    """Aggregate values into an array of counts at or below each bound, followed by the total non-null count."""
    return array(*(count_if(value <= bound) for bound in bounds), count(value))


def bucket_labels(bounds: Sequence[float]) -> list[str]:
    """Return the ``le`` bucket labels, in the same order as ``cumulative_bucket_counts``."""
    return [*(str(float(bound)) for bound in bounds), "+Inf"]


def explode_buckets(counts_col: str, bounds: Sequence[float]) -> Column:
    """Explode a ``cumulative_bucket_counts`` array into one (``le``, ``n_at_most``) row per bucket."""
    return inline(arrays_zip(lit(bucket_labels(bounds)), counts_col)).alias(
        "le", "n_at_most"
    )
