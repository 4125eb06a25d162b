"""Read the inputs shared by reports from a table folder.

The folder contains ``train_transaction``, ``train_identity``, ``test_transaction`` and ``test_identity``;
the service's ``score_requests``, ``batch_uploads``, ``api_calls`` and ``service_log``; the labels in
``label_reports``; and the deployed model as ``model_features`` and ``model_nodes``. A report reads only
the tables and columns that it needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paysieve.fields import KEY
from paysieve.models.store import load_model
from paysieve.operators.columns import align_schemas, normalize_names
from paysieve.operators.identity import JoinInputs, attach_identity
from paysieve.operators.labels import with_current_label
from paysieve.operators.partitioning import repartition_small_input
from paysieve.sources.tables import read_table

SIDES = ("train", "test")


def read_side_tables(
    spark: SparkSession, folder: str, side: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw transaction and identity tables for ``side`` (train or test)."""
    return read_table(spark, folder, f"{side}_transaction"), read_table(
        spark, folder, f"{side}_identity"
    )


def repartition_and_join(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Apply ``attach_identity``, first repartitioning a small transaction table so later steps use all cores."""
    return attach_identity(
        repartition_small_input(normalize_names(transactions), by=KEY), identity
    )


def read_joined(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """Read the train or test transactions joined with their identity records."""
    return repartition_and_join(*read_side_tables(spark, folder, side))


def read_join_inputs(spark: SparkSession, folder: str, side: str) -> JoinInputs:
    """Read the unjoined inputs of ``read_joined`` for training, which packs them before joining."""
    transactions, identity = read_side_tables(spark, folder, side)
    return JoinInputs.of(
        repartition_small_input(normalize_names(transactions), by=KEY), identity
    )


def read_aligned(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the joined train and test tables with the same columns in the same order, plus the label in train."""
    return align_schemas(
        read_joined(spark, folder, "train"), read_joined(spark, folder, "test")
    )


def read_aligned_for_training(
    spark: SparkSession, folder: str
) -> tuple[JoinInputs, DataFrame]:
    """Read the same data as ``read_aligned``, leaving the train tables unjoined."""
    train, test = read_aligned(spark, folder)
    return read_join_inputs(spark, folder, "train").keeping(train.columns), test


def read_labelled_test(spark: SparkSession, folder: str) -> DataFrame:
    """Read the joined test rows with their current label, if any."""
    return attach_identity(*read_labelled_test_inputs(spark, folder))


def read_labelled_test_inputs(spark: SparkSession, folder: str) -> JoinInputs:
    """Read the unjoined inputs of ``read_labelled_test``. Labels are attached while ids are still unique."""
    transactions, identity = read_side_tables(spark, folder, "test")
    label_reports = read_table(spark, folder, "label_reports")
    return JoinInputs.of(
        repartition_small_input(
            with_current_label(normalize_names(transactions), label_reports), by=KEY
        ),
        identity,
    )


def score_side(
    spark: SparkSession, folder: str, side: str, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Score the joined train or test rows with the deployed model, keeping the id and ``passthrough_columns``."""
    return load_model(spark, folder).score(
        read_joined(spark, folder, side), [KEY, *passthrough_columns]
    )


def union_reports(
    reports: Mapping[str, DataFrame], key_column: str = "side"
) -> DataFrame:
    """Union reports with matching columns, prepending ``key_column`` to identify each row's source report."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(key).alias(key_column), "*") for key, df in reports.items()),
    )
