"""Output file writers. Every write is distributed and overwrites any existing output at its path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.sources.tables import read_parquet


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV with headers, preserving surrounding whitespace and keeping empty strings (``""``) distinct from null."""
    writer = rows.write.mode("overwrite").options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(path, header=True, escape='"', compression=compression)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row, including null fields, and read the result back."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)
