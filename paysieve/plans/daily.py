"""Incremental offline scoring into a predictions table partitioned by day.

Each load adds a ``day_no=<day>/load_id=<id>`` partition for every day with transactions that are not yet
stored, leaving existing partitions unchanged. Each partition is moved into place atomically, so an
interrupted job can be completed by rerunning it, even if the input is split into different loads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit

from paysieve.fields import KEY, PROBABILITY, TIME
from paysieve.functions.scores import day_no, is_flagged, prediction
from paysieve.models.store import Model, load_model
from paysieve.operators.columns import select_columns, normalize_names, require_columns
from paysieve.operators.identity import attach_identity, joined_column_names
from paysieve.operators.rows import split_into_loads
from paysieve.plans.inputs import read_side_tables
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import read_if_present

PREDICTIONS_SCHEMA = "TransactionID bigint, fraud_probability double, prediction double, day_no bigint, load_id string"


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored predictions, returning an empty DataFrame before the first load."""
    return read_if_present(spark, path, PREDICTIONS_SCHEMA)


def scoring_columns(
    transactions: DataFrame, identity: DataFrame, model: Model
) -> DataFrame:
    """Select the columns ``score_load`` needs from a batch or stream. Raises if a feature is in neither table."""
    require_columns(
        joined_column_names(transactions, identity), model.preprocessing.columns
    )
    transactions, required = normalize_names(transactions), {KEY, TIME, *model.inputs}
    return select_columns(
        transactions, [name for name in transactions.columns if name in required]
    )


def score_load(load: DataFrame, identity: DataFrame, model: Model, path: str) -> None:
    """Score the transactions in a load that are not yet stored, and write the predictions partitioned by day."""
    load = load.select("*", day_no())
    min_id, max_id, min_day, max_day = load.agg(
        F.min(KEY), F.max(KEY), F.min("day_no"), F.max("day_no")
    ).first()
    if min_id is None:
        return
    # The load's id and day ranges are pushed down to the scans, limiting how much stored history is read.
    in_id_range = col(KEY).between(min_id, max_id)
    existing = read_predictions(load.sparkSession, path).where(
        col("day_no").between(min_day, max_day) & in_id_range
    )
    unscored = load.join(existing.select(KEY).distinct(), KEY, "left_anti")
    scored = model.score(
        attach_identity(unscored, normalize_names(identity).where(in_id_range)),
        [KEY, "day_no"],
    )
    predictions = scored.select(
        KEY, PROBABILITY, prediction(), "day_no", lit(uuid.uuid4().hex).alias("load_id")
    )
    # The partitions are new, so nothing is overwritten. Dynamic overwrite moves whole directories, not single files.
    writer = predictions.hint("rebalance", "day_no").write.partitionBy(
        "day_no", "load_id"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def summarize_days(predictions: DataFrame) -> DataFrame:
    """Compute daily counts of predictions, distinct transactions and flags, plus min, mean and max probability."""
    return predictions.groupBy("day_no").agg(
        count("*").alias("n_rows"),
        count_distinct(KEY).alias("n_transactions"),
        count_if(is_flagged()).alias("n_flagged"),
        F.min(PROBABILITY).alias("min_probability"),
        avg(PROBABILITY).alias("mean_probability"),
        F.max(PROBABILITY).alias("max_probability"),
    )


def score_days_incrementally(
    spark: SparkSession, folder: str, output: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Score the test transactions in loads ordered by id (arrival order), and summarize stored predictions by day."""
    output = output or scratch_folder(spark, "daily")
    transactions, identity = read_side_tables(spark, folder, "test")
    model = load_model(spark, folder)
    for load in split_into_loads(
        scoring_columns(transactions, identity, model), KEY, n_loads
    ):
        score_load(load, identity, model, output)
    return summarize_days(read_predictions(spark, output))
