"""Helpers for keying documents, partitioning them into blocks, and joining results back to the input rows.

A document is identified by its id and text. Rows that match on both are one document and get the same result.
Rows that share only the id are *variants*, ordered by a hash of their text. Null ids sort last, and null text
is treated as an empty string.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from paysieve.sources.scratch import Stage

NULL_ID_SENTINEL = 2**63 - 1
KEY = ("doc", "variant")
# A prime, so that ids with any stride spread over all bits. The bitset fits in 2 ** 19 longs.
_ID_FILTER_BITS = 2**25 - 39


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def _id_or_sentinel(id_col: str) -> Column:
    return coalesce(col(id_col).cast("long"), lit(NULL_ID_SENTINEL))


def _key_columns(id_col: str, text_col: str) -> tuple[Column, Column]:
    return _id_or_sentinel(id_col), xxhash64(text_or_empty(text_col))


def select_keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project each row to non-null ``doc``, ``variant`` and ``text`` columns."""
    return documents.select(
        *_key_columns(id_col, text_col), text_or_empty(text_col)
    ).toDF(*KEY, "text")


def attach(
    documents: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``results`` (at most one row per ``KEY``) onto ``documents``, replacing columns of the same name."""
    join_keys = [temp_column_name(name) for name in KEY]
    result_cols = [name for name in results.columns if name not in KEY]
    keyed_df = documents.withColumns(
        dict(zip(join_keys, _key_columns(id_col, text_col)))
    ).drop(*result_cols)
    return keyed_df.join(
        results.withColumnsRenamed(dict(zip(KEY, join_keys))), join_keys, "left"
    ).drop(*join_keys)


def split_by_id_filter(
    df: DataFrame, ids: DataFrame, id_col: str = "doc"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose id may be in the single-column ``ids`` and the rest, which can skip a join's shuffle.

    The ids are broadcast as a bitset of bounded size. Collisions only add false positives to the first DataFrame.
    """

    def get_word_and_mask(name: str) -> tuple[Column, Column]:
        position = pmod(_id_or_sentinel(name), lit(_ID_FILTER_BITS))
        return shiftright(position, 6), call_function(
            "shiftleft", lit(1).cast("long"), (position % 64).cast("int")
        )

    (word, mask), (row_word, row_mask) = get_word_and_mask(
        *ids.columns
    ), get_word_and_mask(id_col)
    id_filter = broadcast(
        ids.groupBy(word)
        .agg(bit_or(mask))
        .toDF(temp_column_name("word"), temp_column_name("bits"))
    )
    word, bits = map(col, id_filter.columns)
    is_set = (row_word == word) & (row_mask.bitwiseAND(bits) != 0)
    return df.join(id_filter, is_set, "semi"), df.join(id_filter, is_set, "anti")


def join_skewed_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    on: str | list[str],
    materialize: Stage,
    how: str = "inner",
) -> DataFrame:
    """Join a per-key aggregate to a DataFrame whose join keys may be skewed.

    Adaptive execution splits a hot key only if both sides are shuffled just for the join. The aggregate is materialized
    first to discard its existing partitioning, which also tells Spark whether it is small enough to broadcast.
    """
    return df.join(materialize(agg_df), on, how)


def compute_num_blocks(
    spark: SparkSession, total_size: int | None, block_size: int
) -> int:
    """Return a block count giving an average size of at most ``block_size`` and at least one per shuffle partition."""
    return max(
        math.ceil((total_size or 0) / block_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def hash_partition_id(n_blocks: int | Column, *columns: str | Column) -> Column:
    """Derive a block id from a hash of the columns, so that partitioning is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_blocks)).cast("int")


def explode_range(count: int | Column) -> Column:
    """Explode each row into one row per integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0), lit(count) - 1))


def sample_by_hash(
    df: DataFrame, n_rows: int, limit: int, *key_cols: str | Column
) -> DataFrame:
    """Sample the ``limit`` rows with the lowest hash from ``n_rows`` uniquely keyed rows, regardless of partitioning."""
    key_hash = pmod(xxhash64(lit("sample"), *key_cols), lit(2**62))
    # Pre-filter so that the input to the final sort stays close to the limit, regardless of the partition count.
    return (
        df.where(key_hash <= min(2**62, 2**62 * (2 * limit + 50) // max(n_rows, 1)))
        .orderBy(key_hash)
        .limit(limit)
    )
