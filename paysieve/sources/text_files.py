"""Read text files of any size, such as CSV batches, JSON Lines and service logs, with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
)

from paysieve.sources.scratch import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no`` and ``line_text`` for every line of a file or folder.

    A large file is read by many tasks. Each numbers the lines of its own split, and a join with
    per-split offsets then converts those numbers to line numbers within the file.
    """
    text_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row_no"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    # Row numbers depend on how the scan is partitioned, so materialize them before they are read twice.
    lines_df = materialize(text_df)
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("n_lines"), F.max("row_no").alias("last_row")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_name", "split", (last_line_no - col("last_row")).alias("offset")
    )
    joined_df = lines_df.join(offsets_df, ["file_name", "split"])
    return joined_df.selectExpr("file_name", "row_no + offset AS line_no", "line_text")
