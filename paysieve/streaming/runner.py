"""Helpers for starting streams. With ``continuous=False``, a job processes the available input and stops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysieve.operators.monitoring import POLL_SECONDS
from paysieve.operators.partitioning import shuffle_partitions
from paysieve.sources.keyed_table import KeyedTable
from paysieve.sources.tables import REQUESTS_SCHEMA, create_small_df, stream_parquet


def request_stream(spark: SparkSession, path: str, repartition: bool) -> DataFrame:
    """Stream JSON requests. ``repartition`` shuffles each micro-batch first, which helps if it has few files."""
    requests_df = stream_parquet(spark, path, REQUESTS_SCHEMA)
    return (
        requests_df.repartition(shuffle_partitions(requests_df))
        if repartition
        else requests_df
    )


def start(
    writer: DataStreamWriter, checkpoint: str, continuous: bool
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    trigger = (
        {"processingTime": f"{POLL_SECONDS} seconds"}
        if continuous
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def foreach_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch's new or updated rows and its batch id.

    A stateful stream runs in a cloned session with adaptive query execution disabled, where even a few rows
    would be written as one file per shuffle partition. The union rebinds them to the caller's session.
    """
    empty_df = create_small_df(stream_df.sparkSession, [], stream_df.schema.toDDL())
    return stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: batch_fn(empty_df.union(df), batch_id)
    )


def upsert_writer(table: KeyedTable, updates_df: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into ``table``. Replays after a restart are idempotent."""
    return foreach_batch(updates_df, lambda df, _: table.upsert(df))
