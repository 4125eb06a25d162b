"""Column expressions derived from the fraud probability and the payment time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from paysieve.fields import PROBABILITY, TIME

FRAUD_THRESHOLD = 0.5
# Inclusive upper bounds of the probability bands used for monitoring.
BAND_BOUNDS = (0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
SECONDS_PER_DAY = 86_400


def is_flagged(probability_col: str = PROBABILITY) -> Column:
    """Return whether the probability exceeds the fraud threshold."""
    return col(probability_col) > FRAUD_THRESHOLD


def prediction() -> Column:
    """Return the predicted class as 1.0 or 0.0."""
    return is_flagged().cast("double").alias("prediction")


def probability_band() -> Column:
    """Return the 1-based index of the first band whose upper bound is at least the probability."""
    exceeds_bound = [
        (col(PROBABILITY) > bound).cast("int") for bound in BAND_BOUNDS[:-1]
    ]
    return sum(exceeds_bound, lit(1)).alias("band")


def _period_index(seconds: int) -> Column:
    return expr(f"{TIME} div {seconds} - int({TIME} % {seconds} < 0)")


def day_no() -> Column:
    """Return the number of days from the reference date to the payment, rounded down."""
    return _period_index(SECONDS_PER_DAY).alias("day_no")


def week_index() -> Column:
    """Return the number of weeks from the reference date to the payment, rounded down."""
    return _period_index(7 * SECONDS_PER_DAY).alias("week_no")
