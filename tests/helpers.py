"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from paysieve.models.preprocessing import SLOTS_SCHEMA, Preprocessing
from paysieve.models.trees import NODES_SCHEMA, BoostedTrees
from paysieve.sources.tables import create_small_df

NAN = float("nan")
PAYMENT_TABLES = (
    *(
        "train_transaction",
        "train_identity",
        "test_transaction",
        "test_identity",
        "label_reports",
    ),
    *(
        "score_requests",
        "batch_uploads",
        "api_calls",
        "service_log",
        "model_features",
        "model_nodes",
    ),
)


def timestamp_at(seconds):
    """Return a timestamp ``seconds`` after the start of a daylight saving gap in the test time zone."""
    return datetime(2025, 3, 9, 2) + timedelta(seconds=seconds)


def read_stored_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_json_lines(folder):
    return [
        json.loads(line)
        for part_file in folder.glob("part-*")
        for line in part_file.read_text().splitlines()
    ]


def append_parquet_file(spark, folder, rows, schema):
    """Append the rows to a folder as a single Parquet file."""
    create_small_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
        str(folder)
    )


def amount_model(spark, limit=100.0):
    """Build a single-tree model that flags amounts above ``limit``. Missing amounts are imputed as 500."""
    slots_df = create_small_df(
        spark, [(0, "TransactionAmt", "numeric", "", 500.0)], SLOTS_SCHEMA
    )
    nodes = [
        (0, 0, 1, 2, 0, limit, 0.0, 1.0),
        (0, 1, -1, -1, -1, 0.0, -1.0, 1.0),
        (0, 2, -1, -1, -1, 0.0, 1.0, 1.0),
    ]
    return BoostedTrees(
        Preprocessing(slots_df), create_small_df(spark, nodes, NODES_SCHEMA)
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _scalar_key(value):
    if isinstance(value, float):
        return (
            (2, 0)
            if math.isnan(value)
            else (1, value if value.is_integer() else float(f"{value:.7g}"))
        )
    return (0, 0) if value is None else (1, value)


def _sort_key(value):
    return (
        (3, [_sort_key(item) for item in value])
        if isinstance(value, (list, tuple))
        else _scalar_key(value)
    )


def _approx_equal(left, right, tolerance):
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _approx_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return False


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Compare DataFrames or lists of rows as multisets, with a tolerance for doubles."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
