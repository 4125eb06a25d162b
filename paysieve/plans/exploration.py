"""Exploratory data analysis of the payment tables before training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from paysieve.fields import AMOUNT, KEY, LABEL
from paysieve.functions.scores import SECONDS_PER_DAY
from paysieve.operators import cards, categories, profiling
from paysieve.operators.columns import (
    align_schemas,
    normalize_names,
    numeric_columns,
    text_columns,
)
from paysieve.operators.correlation import correlations
from paysieve.operators.identity import check_keys
from paysieve.operators.splits import held_out_by_id
from paysieve.plans.inputs import (
    SIDES,
    read_aligned,
    repartition_and_join,
    read_joined,
    read_side_tables,
    union_reports,
)
from paysieve.session import run_concurrently
from paysieve.sources.tables import read_table, create_small_df


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and columns at each stage from raw input to the training split, to show each step's effect."""
    stages = {}
    for side in SIDES:
        stages[f"{side}_transaction"], stages[f"{side}_identity"] = tables = (
            read_side_tables(spark, folder, side)
        )
        stages[f"{side}_joined"] = repartition_and_join(*tables)
    train, test = align_schemas(stages["train_joined"], stages["test_joined"])
    roles, n_validation_rows, *counts = run_concurrently(
        spark,
        [
            partial(profiling.column_roles, train),
            train.where(held_out_by_id()).count,
            *(table.count for table in stages.values()),
        ],
    )
    row_counts = dict(zip(stages, counts))
    n_retained_columns = len(profiling.drop_sparse(test, roles).columns)
    shapes = [
        *(
            (stage, row_counts[stage], len(table.columns))
            for stage, table in stages.items()
        ),
        *(
            (f"{side}_clean", row_counts[f"{side}_joined"], n_retained_columns)
            for side in SIDES
        ),
        (
            "train_split",
            row_counts["train_joined"] - n_validation_rows,
            n_retained_columns + 1,
        ),
        ("valid_split", n_validation_rows, n_retained_columns + 1),
    ]
    return create_small_df(spark, shapes, "stage string, n_rows bigint, n_columns int")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of fraudulent and legitimate rows in the joined training data."""
    counts = read_joined(spark, folder, "train").agg(
        count("*").alias("total"), F.sum(LABEL).alias("frauds")
    )
    class_counts = counts.selectExpr(
        f"stack(2, 0, total - frauds, 1, frauds) AS ({LABEL}, n_rows)", "total"
    )
    return class_counts.where("n_rows > 0").selectExpr(
        LABEL, "n_rows", "n_rows / total AS row_share"
    )


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, standard deviation and range for each numeric training column except the key and label."""
    train = read_joined(spark, folder, "train")
    return profiling.describe(train, numeric_columns(train, without=(KEY, LABEL)))


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the numeric training columns and the label, to find redundant features."""
    train = read_joined(spark, folder, "train")
    return correlations(train, numeric_columns(train, without=[KEY]))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and NaNs in every column of the joined train and test tables."""
    return union_reports(
        {
            side: profiling.joined_null_counts(*read_side_tables(spark, folder, side))
            for side in SIDES
        }
    )


def null_filter(spark: SparkSession, folder: str, column: str = "dist1") -> DataFrame:
    """Return the joined training rows where ``column`` is null, to show which kinds of payment are missing it."""
    null_rows = read_joined(spark, folder, "train").where(isnull(column))
    return null_rows.select(KEY, LABEL, AMOUNT, "ProductCD", "DeviceType")


def key_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check the join key for identity coverage, duplicate and conflicting rows, orphans and train/test overlap."""
    return check_keys(
        {
            side: tuple(map(normalize_names, read_side_tables(spark, folder, side)))
            for side in SIDES
        }
    )


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct values in every training column, to detect constant and id-like columns before encoding."""
    return profiling.cardinality(read_joined(spark, folder, "train"))


def fraud_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraud rate per category of every text column, to identify risky products, domains and devices."""
    train = read_joined(spark, folder, "train")
    return categories.compute_fraud_rates(train, text_columns(train))


def card_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each card's class balance, amounts and activity after its first fraudulent transaction."""
    return cards.summarize_fraud_history(read_table(spark, folder, "train_transaction"))


def card_velocity(
    spark: SparkSession, folder: str, seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count same-card payments in the ``seconds`` before each labelled payment, as a candidate feature."""
    return cards.count_recent_payments(
        read_table(spark, folder, "train_transaction"), seconds
    )


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find categories that occur in test but not in train, which are silently encoded as zeros."""
    train, test = read_aligned(spark, folder)
    return categories.find_unseen_categories(train, test, text_columns(train))


def numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift between train and test for every numeric column, to detect stale medians and tree splits."""
    train, test = read_aligned(spark, folder)
    common_columns = sorted(
        set(numeric_columns(train, without=(KEY,))) & set(numeric_columns(test))
    )
    return profiling.distribution_shift(train, test, common_columns)
