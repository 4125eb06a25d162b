"""Train/validation split strategies for labelled payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, substring, when

from paysieve.fields import KEY
from paysieve.functions.scores import day_no

SEED = 42
TRAIN_SHARE = 0.8


def held_out_by_id(seed: int = SEED, train_share: float = TRAIN_SHARE) -> Column:
    """Return a predicate that selects a pseudo-random holdout set by hashing the transaction ID.

    The assignment depends only on the ID and the seed. Unlike ``randomSplit``, it is stable across
    repartitioning and task retries, and keeps all joined rows of a transaction in the same split.
    """
    if not 0 <= train_share < 1:
        raise ValueError(
            f"train_share must be at least 0 and below 1, not {train_share}"
        )
    digest = md5(concat(lit(f"{seed}:"), col(KEY).cast("string")))
    return substring(digest, 1, 8) >= f"{int(train_share * 2**32):08x}"


def split_name(is_held_out: Column) -> Column:
    """Label holdout rows as 'valid' and all other rows as 'train'."""
    return when(is_held_out, "valid").otherwise("train").alias("split_name")


def held_out_by_time(transactions: DataFrame, n_days: int) -> Column:
    """Return a predicate that selects payments in the last ``n_days`` days of ``transactions``."""
    last_day = transactions.agg(F.max(day_no())).first()[0]
    return lit(False) if last_day is None else day_no() > last_day - n_days
