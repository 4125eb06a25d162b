"""Check that skewed groups and hot keys produce complete results and are distributed across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    asc,
    count_distinct,
    desc,
    expr,
    lit,
    spark_partition_id,
)

from paysieve.operators import partitioning
from paysieve.operators.identity import attach_identity
from paysieve.operators.ordered import running_sums
from paysieve.operators.rows import top_n_per_group, split_into_loads, latest
from paysieve.sources.sinks import write_parquet
from paysieve.sources.tables import create_small_df
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture
def at_scale(spark, many_partitions, monkeypatch):
    """Treat small inputs as too large to broadcast and lower the hot key threshold to 50 rows."""
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_matching_partition_ids(df, condition):
    rows = df.select(
        spark_partition_id().alias("task"), expr(condition).alias("wanted")
    ).collect()
    return {row.task for row in rows if row.wanted}


def test_running_sums_of_skewed_null_and_small_groups(spark, many_partitions):
    rng = random.Random(3)
    sizes = {"hot": 600, None: 200, **{f"small {n}": n for n in range(1, 20)}}
    amounts = {
        group: [rng.randint(-5, 9) for _ in range(size)]
        for group, size in sizes.items()
    }
    expected = [
        (group, -step, amount, running_sum, sum(values))
        for group, values in amounts.items()
        for step, (amount, running_sum) in enumerate(zip(values, accumulate(values)))
    ]
    df = create_small_df(
        spark,
        rng.sample([row[:3] for row in expected], len(expected)),
        "g string, t int, x int",
    )
    sums_df = running_sums(df, ["g"], [desc("t")], ["x"])
    assert_same_rows(sums_df, expected)
    assert (
        len(get_matching_partition_ids(sums_df, "g = 'hot' AND x_so_far IS NOT NULL"))
        > 1
    )


def test_running_sums_on_ungrouped_and_empty_input(spark, many_partitions):
    sums_df = running_sums(spark.range(100), [], ["id"], ["id"])
    assert_same_rows(sums_df, [(n, n * (n + 1) // 2, 4950) for n in range(100)])
    assert "SinglePartition" not in physical_plan(sums_df)
    assert running_sums(spark.range(0), [], ["id"], ["id"]).isEmpty()


def test_hot_identity_key_in_single_file_is_spread_across_partitions(
    spark, at_scale, tmp_path
):
    transactions = spark.range(200).selectExpr(
        "id AS TransactionID", "id * 2 AS amount"
    )
    records = spark.range(0, 1600, 1, 4).selectExpr(
        "IF(id < 400, 7, id - 300) AS TransactionID", "1 AS id_01"
    )
    identity = write_parquet(records, str(tmp_path / "identity"))
    joined = attach_identity(transactions, identity)
    assert_same_rows(joined, transactions.join(identity, "TransactionID", "left"))
    assert len(get_matching_partition_ids(joined, "TransactionID = 7")) > 2


def test_salting_is_lazy_and_splits_every_hot_key(spark, at_scale):
    df = spark.range(0, 2000, 1, 1).selectExpr("id div 100 AS key")
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    salted, _ = partitioning.salt_join_sides(df, df.distinct(), "key")
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == jobs_before
    assert_same_rows(
        salted.groupBy("key").agg(count_distinct(partitioning.SALT)),
        [(key, 2) for key in range(20)],
    )


def test_salts_are_independent_of_shuffle_row_order(spark, at_scale):
    def build_salted_df(sort_order):
        shuffled = (
            spark.range(500)
            .withColumn("key", lit(1))
            .repartition(2, "id")
            .sortWithinPartitions(sort_order)
        )
        return partitioning.salt_join_sides(shuffled, shuffled, "key")[0]

    assert_same_rows(build_salted_df(asc("id")), build_salted_df(desc("id")))


def test_salted_join_preserves_column_pruning(spark, at_scale, tmp_path):
    for name in ("transactions", "identity"):
        key_expr = "id" if name == "transactions" else "7L"
        df = spark.range(99).selectExpr(
            f"{key_expr} AS TransactionID", f"id AS unused_{name}"
        )
        df.write.parquet(f"{tmp_path}/{name}")
    joined = attach_identity(
        *(
            spark.read.parquet(f"{tmp_path}/{name}")
            for name in ("transactions", "identity")
        )
    )
    plan = physical_plan(joined.select("TransactionID"))
    assert partitioning.SALT in plan and "unused_" not in plan


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, at_scale, how):
    df = spark.range(0, 600, 1, 1).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN '1' WHEN 1 THEN string(id) END AS key"
    )
    lookup_df = spark.range(100).selectExpr("string(id) AS key", "id AS found")
    result = partitioning.lookup_join(df, lookup_df, "key", how)
    assert_same_rows(result, df.join(lookup_df, "key", how))
    assert len(get_matching_partition_ids(result, "key = '1'")) > 1
    assert how == "inner" or len(get_matching_partition_ids(result, "key IS NULL")) > 1


def test_salted_joins_and_running_sums_tolerate_worker_loss(
    spark, at_scale, losing_workers
):
    transactions = spark.range(20).selectExpr("id AS TransactionID")
    records = spark.range(600).selectExpr(
        "IF(id < 580, 7, id - 580) AS TransactionID", "id", "1 AS n"
    )
    joined = attach_identity(transactions, records.repartition(3, "id"))
    sums_df = running_sums(joined, [], ["id"], ["n"]).select(
        "id", "n_so_far", "n_total"
    )
    assert_same_rows(sums_df, [(i, i + 1, 600) for i in range(600)])


def test_ranking_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS g", "id", "-id AS other")
    top_n_df = top_n_per_group(df, "g", ["id"], 2, "place")
    assert_same_rows(
        top_n_df, [(0, 0, 0, 1), (0, 2, -2, 2), (1, 1, -1, 1), (1, 3, -3, 2)]
    )
    assert "row_number(), 2, Partial" in physical_plan(top_n_df)
    assert_same_rows(latest(df, ["g"], ["id"]), [(0, 98, -98), (1, 99, -99)])


@pytest.mark.parametrize("size", [0, 1, 300])
def test_split_into_loads_assigns_each_row_exactly_once(spark, size):
    batches = [
        batch.collect() for batch in split_into_loads(spark.range(size), "id", 3)
    ]
    assert sorted(row.id for batch in batches for row in batch) == list(range(size))
    assert size < 300 or all(90 <= len(batch) <= 110 for batch in batches)
