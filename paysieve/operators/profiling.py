"""Per-column statistics for wide tables. Each profile scans its input once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, batched, chain, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    sequence,
    stddev_samp,
    try_divide,
)

from paysieve.fields import KEY, LABEL
from paysieve.functions.numbers import nan_to_null
from paysieve.functions.sql import isin_sql, quoted
from paysieve.operators.columns import (
    select_columns,
    normalize_names,
    numeric_columns,
    text_columns,
)
from paysieve.operators.identity import attach_identity, joined_column_names
from paysieve.operators.ordered import running_sums
from paysieve.operators.packing import unpivot_expressions, pack
from paysieve.operators.partitioning import repartition_small_input
from paysieve.sources.tables import create_small_df

# Columns whose null fraction in the training data exceeds this threshold are dropped.
MAX_NULL_SHARE = 0.9

_FLOATING = ("double", "float")
# Cell states. Eight columns have 6,561 state combinations, which bounds the rows a task shuffles per bitmask.
_NULL, _VALUE, _NAN = range(3)
_COLUMNS_PER_CODE = 8


def _attach_column_names(
    stats: DataFrame, columns: Sequence[str], zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace positions with column names. Columns without stats still get a row, with ``zero_fill_cols`` set to 0."""
    name_lookup = create_small_df(
        stats.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        name_lookup.join(stats, "position", "left")
        .drop("position")
        .fillna(0, subset=list(zero_fill_cols))
    )


def _missing_bitmask_exprs(df: DataFrame) -> dict[tuple[str, ...], str]:
    """Build SQL that encodes each group of adjacent columns as an int bitmask, with two state bits per column."""
    float_cols = {name for name, dtype in df.dtypes if dtype in _FLOATING}

    def state_sql(index: int, name: str) -> str:
        null_bits, value_bits, nan_bits = (
            state << 2 * index for state in (_NULL, _VALUE, _NAN)
        )
        non_null_expr = (
            f"IF(isnan({quoted(name)}), {nan_bits}, {value_bits})"
            if name in float_cols
            else value_bits
        )
        return f"IF({quoted(name)} IS NULL, {null_bits}, {non_null_expr})"

    return {
        group: " | ".join(starmap(state_sql, enumerate(group)))
        for group in batched(df.columns, _COLUMNS_PER_CODE)
    }


def _count_missing(
    df: DataFrame, mask_exprs: Mapping[tuple[str, ...], str]
) -> DataFrame:
    """Count nulls and NaNs per column, aggregating by bitmask first so only distinct masks are decoded."""
    offsets = lit(list(accumulate(map(len, mask_exprs), initial=0)))
    group_index = col("position")
    column_positions = posexplode(
        sequence(offsets[group_index], offsets[group_index + 1] - 1)
    ).alias("place", "position")
    mask_counts = (
        unpivot_expressions(df, mask_exprs.values(), "int")
        .groupBy("position", "value")
        .count()
    )

    def count_state(state: int) -> Column:
        return F.expr(
            f"sum(IF((shiftright(value, 2 * place) & 3) = {state}, count, 0))"
        )

    counts = (
        mask_counts.select("value", "count", column_positions)
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            count_state(_NULL).alias("n_null"),
            count_state(_NAN).alias("n_nan"),
        )
    )
    named_counts = _attach_column_names(
        counts, list(chain.from_iterable(mask_exprs)), ["n_rows", "n_null", "n_nan"]
    )
    return named_counts.withColumn("null_share", try_divide("n_null", "n_rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null``, ``n_nan`` and ``null_share`` per column. NaN does not count as null."""
    return _count_missing(df, _missing_bitmask_exprs(df))


def joined_null_counts(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Compute ``null_counts`` for the output of ``attach_identity``, joining only keys and bitmasks, not values."""
    joined_column_names(transactions, identity)
    transactions = repartition_small_input(normalize_names(transactions), by=KEY)
    identity = normalize_names(identity)
    transaction_masks = _missing_bitmask_exprs(transactions)
    identity_masks = _missing_bitmask_exprs(identity.drop(KEY))
    aliases = {
        group: f"code_{i}" for i, group in enumerate(transaction_masks | identity_masks)
    }

    def select_masks(
        df: DataFrame, mask_exprs: Mapping[tuple[str, ...], str]
    ) -> DataFrame:
        return df.selectExpr(
            KEY, *(f"{expr} AS {aliases[group]}" for group, expr in mask_exprs.items())
        )

    joined = attach_identity(
        select_masks(transactions, transaction_masks),
        select_masks(identity, identity_masks),
    )
    return _count_missing(
        joined, {group: f"zeroifnull({name})" for group, name in aliases.items()}
    )


def column_roles(train: DataFrame, max_null_share: float = MAX_NULL_SHARE) -> DataFrame:
    """Return each column's ``null_share`` and ``column_role``: key, label, dropped, numeric, categorical or ignored.

    'dropped' columns are too sparse, and 'ignored' columns are neither numeric nor text.
    """
    type_roles = dict.fromkeys(numeric_columns(train), "numeric") | dict.fromkeys(
        text_columns(train), "categorical"
    )
    fixed_roles = {KEY: "key", LABEL: "label"}
    roles = [
        (
            name,
            null_share,
            fixed_roles.get(name)
            or (
                "dropped"
                if (null_share or 0) > max_null_share
                else type_roles.get(name, "ignored")
            ),
        )
        for name, null_share in null_counts(train)
        .select("column_name", "null_share")
        .collect()
    ]
    return create_small_df(
        train.sparkSession,
        roles,
        "column_name string, null_share double, column_role string",
    )


def drop_sparse(df: DataFrame, roles: DataFrame) -> DataFrame:
    """Drop the columns that ``column_roles`` marked as too sparse."""
    sparse_cols = {
        row.column_name for row in roles.where("column_role = 'dropped'").collect()
    }
    return select_columns(df, [name for name in df.columns if name not in sparse_cols])


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of numeric columns, ignoring null and NaN."""
    values = (
        pack(df, columns).number_cells().where("value IS NOT NULL AND NOT isnan(value)")
    )
    stats = values.groupBy("position").agg(
        count("*").alias("n_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return _attach_column_names(stats, columns, ["n_values"])


def missing_counts_and_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and NaNs (``n_gaps``) per numeric column, and count and sum the rest (``n_present``, ``total``)."""
    value = nan_to_null("value")
    stats = (
        pack(df, columns)
        .number_cells()
        .groupBy("position")
        .agg(
            count_if(value.isNull()).alias("n_gaps"),
            count(value).alias("n_present"),
            F.sum(value).alias("total"),
        )
    )
    return _attach_column_names(stats, columns, ["n_gaps", "n_present", "total"])


def control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column totals for validating a copy: row count, null count, and sum of values or string lengths."""
    numeric_cols = set(numeric_columns(df))
    measure_exprs = (
        (
            f"double({quoted(name)})"
            if name in numeric_cols
            else f"double(length(string({quoted(name)})))"
        )
        for name in df.columns
    )
    totals = (
        unpivot_expressions(df, measure_exprs, "double")
        .groupBy(col("position").alias("ordinal"))
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_null"),
            F.sum(nan_to_null("value")).alias("total"),
        )
    )
    metadata_rows = [
        (name, i, "numeric" if name in numeric_cols else "text")
        for i, name in enumerate(df.columns)
    ]
    metadata = create_small_df(
        df.sparkSession, metadata_rows, "column_name string, ordinal int, kind string"
    )
    return (
        metadata.join(totals, "ordinal", "left")
        .fillna(0)
        .select(*metadata.columns, "n_rows", "n_null", "total")
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Compute the value count and exact distinct count per column, ignoring null and NaN."""
    float_cols = [name for name, dtype in df.dtypes if dtype in _FLOATING]
    # Compare all other types as strings, because casting large IDs to double loses precision.
    other_cols = [name for name, dtype in df.dtypes if dtype not in _FLOATING]
    reports = []
    for columns, values in (
        (float_cols, pack(df, float_cols).number_cells().where("NOT isnan(value)")),
        (other_cols, pack(df, text=other_cols).text_cells()),
    ):
        counts = values.where("value IS NOT NULL").groupBy("position", "value").count()
        stats = counts.groupBy("position").agg(
            F.sum("count").alias("n_values"), count("*").alias("n_distinct")
        )
        reports.append(_attach_column_names(stats, columns, ["n_values", "n_distinct"]))
    return DataFrame.unionByName(*reports).selectExpr(
        "column_name",
        f"IF({isin_sql('column_name', numeric_columns(df))}, 'numeric', 'text') AS kind",
        "n_values",
        "n_distinct",
        "n_distinct <= 1 AS is_constant",
    )


def distribution_shift(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare train and test per numeric column by missing rate, mean and exact Kolmogorov-Smirnov distance."""
    combined = (
        pack(train, columns)
        .number_cells()
        .withColumn("in_train", lit(True))
        .unionByName(
            pack(test, columns).number_cells().withColumn("in_train", lit(False))
        )
    )
    counts = combined.groupBy("position", nan_to_null("value").alias("value")).agg(
        count_if("in_train").alias("train_rows"),
        count_if(~col("in_train")).alias("test_rows"),
    )
    splits = ("train", "test")
    counts = counts.withColumns(
        {split: F.expr(f"IF(value IS NULL, 0, {split}_rows)") for split in splits}
    )
    cdf_diff = try_divide("train_so_far", "train_total") - try_divide(
        "test_so_far", "test_total"
    )
    stats = (
        running_sums(counts, ["position"], ["value"], splits)
        .groupBy("position")
        .agg(
            *(
                F.expr(
                    f"try_divide(sum({split}_rows - {split}), sum({split}_rows)) AS {split}_missing"
                )
                for split in splits
            ),
            *(
                F.expr(
                    f"try_divide(sum(value * {split}), sum({split})) AS {split}_mean"
                )
                for split in splits
            ),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
    )
    return _attach_column_names(stats, columns)
