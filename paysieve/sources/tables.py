"""Batch and streaming readers for Parquet tables.

A *table folder* holds each table as ``<name>.parquet``, either one file or a folder of part files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.sources import files

REQUESTS_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
UPLOADS_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, file_name string, content string"
)
CALLS_SCHEMA = (
    "request_id bigint, finished_at timestamp_ntz, endpoint string, latency_s double"
)
REPORTS_SCHEMA = (
    "report_id bigint, TransactionID bigint, isFraud int, reported_at timestamp_ntz"
)

# Streams process a backlog in micro-batches of at most this many files.
FILES_PER_BATCH = 1000


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a table folder."""
    return f"{folder}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder. Passing a schema avoids the job that would infer it from a footer."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    return (
        read_parquet(spark, path, schema)
        if files.exists(spark, path)
        else create_small_df(spark, [], schema)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a table folder."""
    return read_parquet(spark, table_path(folder, name))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet folder, or a single file, as a stream."""
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so convert the file name to a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
