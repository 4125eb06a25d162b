"""Balance work across tasks by salting skewed joins and repartitioning inputs too small for the scan to split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from paysieve.functions.sql import quoted

# A key is hot if it has more rows than this and fills more than a quarter of an average shuffle partition.
HOT_KEY_ROWS = 200_000
_SPLITS_PER_PARTITION = 4
# A single task can process an input of this size regardless of key skew.
SMALL_INPUT_BYTES = 16 << 20
# Tables with a measured size up to this threshold are broadcast instead of shuffled.
MAX_BROADCAST_BYTES = 64 << 20

SALT, N_SALTS = "_salt", "_n_salts"
_NARROW_PLAN_NODES = ("Project", "Filter", "Generate", "SubqueryAlias")


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of a DataFrame's sources without executing it. Unknown sizes yield a very large value."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def repartition_small_input(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Repartition a batch input whose files are too few and too small to use all cores. Affects only performance."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or estimate_input_bytes(rows) > cores * SMALL_INPUT_BYTES
        or len(rows.inputFiles()) >= cores
    ):
        return rows
    return rows.repartition(cores, by) if by else rows.repartition(cores)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def may_have_hot_keys(rows: DataFrame) -> bool:
    """Return True unless the input fits in a single task or is a stream, whose micro-batches are bounded."""
    return not rows.isStreaming and estimate_input_bytes(rows) > SMALL_INPUT_BYTES


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each hot key (possibly null) with its ``N_SALTS``. There are fewer than four per shuffle partition."""
    key_counts = rows.groupBy(col(quoted(key)).alias("_hot_key")).count()
    rows_per_split = key_counts.agg(F.sum("count")).scalar() / (
        _SPLITS_PER_PARTITION * shuffle_partitions(rows)
    )
    n_salts = ceil(col("count") / greatest(rows_per_split, lit(HOT_KEY_ROWS)))
    return key_counts.select("_hot_key", n_salts.alias(N_SALTS)).where(col(N_SALTS) > 1)


def _ensure_deterministic_order(rows: DataFrame) -> DataFrame:
    """Sort within partitions if the plan may include a shuffle. Rows read from storage already have a stable order."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in _NARROW_PLAN_NODES:
        plan = plan.child()
    return (
        rows
        if plan.children().isEmpty()
        else rows.sortWithinPartitions(xxhash64(*map(quoted, rows.columns)))
    )


def salt_join_sides(
    skewed: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both join sides, splitting hot keys in ``skewed`` and replicating them per salt in ``lookup``.

    ``lookup`` also gets ``N_SALTS``. The salt is derived from a row's position in its partition, so it spreads out
    exact duplicates and co-located rows and is deterministic across task retries. Keys are counted lazily, when the
    join runs.
    """
    hot_keys = broadcast(_find_hot_keys(skewed, key))

    def with_n_salts(rows: DataFrame) -> DataFrame:
        joined = rows.join(
            hot_keys, col(quoted(key)).eqNullSafe(col("_hot_key")), "left"
        ).drop("_hot_key")
        return joined.withColumn(N_SALTS, coalesce(N_SALTS, lit(1)))

    hashed = with_n_salts(
        _ensure_deterministic_order(skewed).withColumn(
            SALT, xxhash64(monotonically_increasing_id())
        )
    )
    all_salts = explode(sequence(lit(0), col(N_SALTS) - 1))
    return hashed.withColumn(SALT, pmod(SALT, N_SALTS)).drop(N_SALTS), with_n_salts(
        lookup
    ).withColumn(SALT, all_salts)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Left or inner join to a lookup table with one row per key, tolerating key skew in ``rows``.

    The lookup table is broadcast if its measured size ``table_bytes`` is small enough. Otherwise hot keys are salted.
    """
    if table_bytes is not None and table_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    if not may_have_hot_keys(rows):
        return rows.join(lookup, key, how)
    rows, lookup = salt_join_sides(rows, lookup, key)
    return rows.join(lookup, [key, SALT], how).drop(SALT, N_SALTS)
