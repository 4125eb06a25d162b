"""Join transactions to their optional identity records and check the quality of the join key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from paysieve.fields import KEY
from paysieve.functions.numbers import sum_or_zero
from paysieve.functions.sql import quoted
from paysieve.operators.columns import (
    select_columns,
    normalize_names,
    map_cleaned_names,
)
from paysieve.operators.partitioning import (
    N_SALTS,
    SALT,
    may_have_hot_keys,
    salt_join_sides,
)


def joined_column_names(transactions: DataFrame, identity: DataFrame) -> dict[str, str]:
    """Map the joined table's normalized column names to their originals. Raises if any names collide."""
    identity_names = [
        original
        for name, original in map_cleaned_names(identity.columns).items()
        if name != KEY
    ]
    return map_cleaned_names(transactions.columns + identity_names)


def attach_identity(
    transactions: DataFrame, identity: DataFrame, may_broadcast: bool = True
) -> DataFrame:
    """Left-join identity records to transactions, keeping all columns of both under their normalized names.

    Each transaction appears once per matching identity row, or once with nulls if unmatched. Spark cannot
    split a skewed key on the nullable side of an outer join, so hot keys are salted.

    Disable ``may_broadcast`` for packed rows: Spark sizes an array as one element and may broadcast a large table.
    """

    def left_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.join(right if may_broadcast else right.hint("merge"), on, "left")

    joined_column_names(transactions, identity)
    transactions = normalize_names(transactions)
    identity = normalize_names(identity)
    if not may_have_hot_keys(identity):
        return left_join(transactions, identity, [KEY])
    identity, transactions = salt_join_sides(
        identity.withColumn("_matched", lit(True)), transactions, KEY
    )
    # A hot key always matches on at least one salt, so drop its unmatched replicas.
    joined = left_join(transactions, identity, [KEY, SALT]).where(
        col("_matched") | (col(N_SALTS) == 1)
    )
    return joined.drop(SALT, N_SALTS, "_matched")


class JoinInputs(NamedTuple):
    """The two inputs of ``attach_identity``, for operators that reduce row width before joining."""

    transactions: DataFrame
    identity: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame, identity: DataFrame) -> JoinInputs:
        """Create join inputs with normalized column names. Raises if any names collide."""
        joined_column_names(transactions, identity)
        return cls(normalize_names(transactions), normalize_names(identity))

    def keeping(self, names: Sequence[str]) -> JoinInputs:
        """Prune each input to the columns listed in ``names``."""
        return JoinInputs(
            *(
                select_columns(df, [name for name in df.columns if name in names])
                for df in self
            )
        )


def check_keys(datasets: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return one row of join key statistics for each named (transactions, identity) pair.

    Per-key counts from all tables are unioned and aggregated together, so no join is needed.
    """
    counts = []
    for side, (transactions, identity) in datasets.items():
        distinct_records = identity.groupBy(*map(quoted, identity.columns)).agg(
            count("*").alias(f"{side}_records")
        )
        counts.append(
            distinct_records.select(
                KEY, f"{side}_records", lit(1).alias(f"{side}_variants")
            )
        )
        counts.append(transactions.select(KEY, lit(1).alias(f"{side}_payments")))
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
    key_counts = unioned.groupBy(KEY).agg(
        *(sum_or_zero(name).alias(name) for name in unioned.columns if name != KEY)
    )
    total_payments = sum(col(f"{side}_payments") for side in datasets)
    key_stats = key_counts.agg(
        array(*(_key_stats_struct(side, total_payments) for side in datasets)).alias(
            "sides"
        )
    )
    return key_stats.select(inline("sides"))


def _key_stats_struct(side: str, total_payments: Column) -> Column:
    n_payments, n_records, n_distinct = (
        col(f"{side}_{name}") for name in ("payments", "records", "variants")
    )
    return struct(
        lit(side).alias("side"),
        sum_or_zero(n_payments).alias("n_transactions"),
        sum_or_zero(n_records).alias("n_identity_rows"),
        sum_or_zero(when(n_records > 0, n_payments)).alias("n_matched"),
        count_if(n_records > 1).alias("n_repeated_keys"),
        count_if(n_distinct > 1).alias("n_conflicting_keys"),
        sum_or_zero(when(n_payments == 0, n_records)).alias("n_orphan_rows"),
        sum_or_zero(when(n_records > 1, n_payments * (n_records - 1))).alias(
            "n_extra_rows"
        ),
        sum_or_zero(when(total_payments > n_payments, n_payments)).alias(
            "n_in_both_sides"
        ),
    )
