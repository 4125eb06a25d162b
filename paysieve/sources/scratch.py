"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.session import preferring
from paysieve.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if shared_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            shared_dir
            or files.make_temporary_folder(spark, tempfile.gettempdir(), "paysieve")
        )
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder for output that is needed only while the application runs."""
    return files.make_temporary_folder(spark, checkpoint_folder(spark), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_reread(parent: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{parent}/{uuid.uuid4().hex}"
    # Downstream steps read the written table, so its shuffle files can be cleaned up immediately.
    with preferring(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a Parquet staging table that lasts as long as the application.

    Unlike a checkpoint, the table has a known size and supports column pruning.
    """
    return _write_and_reread(scratch_folder(rows.sparkSession, "staged"), rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits."""
    with files.temporary_folder(spark, checkpoint_folder(spark), "work") as folder:
        yield partial(_write_and_reread, folder)
