"""A Parquet table with one row per key, maintained by upserts."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paysieve.sources import files
from paysieve.sources.scratch import workspace
from paysieve.sources.versions import (
    latest_version,
    new_subfolder,
    publish_version,
    version_number,
)


def id_range_partition(
    column: str, ids_per_range: int = 1 << 20, n_partitions: int = 4096
) -> str:
    """Return a SQL expression that maps an id to its table partition.

    Consecutive ids share a partition, so a batch of recent ids touches few partitions. Ranges wrap
    around, so outlier ids cannot push the partition count past ``n_partitions``.
    """
    return f"pmod({column} div {ids_per_range}, {n_partitions})"


class RetentionPolicy:
    """Deletes superseded partitions written by this writer once their retention has expired.

    The ``versions`` versions before the current one stay readable, as does any that was current within the last
    ``grace_seconds``. Folders from earlier runs are never deleted; ``KeyedTable.superseded_folders`` lists them.
    """

    def __init__(self, versions: int = 2, grace_seconds: float = 900):
        self.versions = versions
        self.grace_seconds = grace_seconds
        self._written: dict[str, tuple[files.ManagedFolder, set[str]]] = {}
        self._replaced: deque[tuple[float, list[str]]] = deque()

    def after_upsert(
        self, folder: files.ManagedFolder, written: Iterable[str], replaced: list[str]
    ) -> None:
        """Record written and replaced partitions, as ``<version folder>/<partition>``, and delete expired ones."""
        self._written[folder.path.rpartition("/")[2]] = folder, set(written)
        self._replaced.append((time.monotonic(), replaced))
        while (
            len(self._replaced) > self.versions
            and self._replaced[0][0] + self.grace_seconds <= time.monotonic()
        ):
            for name in self._replaced.popleft()[1]:
                self._remove_if_own(name)

    def _remove_if_own(self, name: str) -> None:
        subfolder, _, partition = name.partition("/")
        folder, remaining = self._written.get(subfolder, (None, ()))
        if name in remaining:
            remaining.remove(name)
            folder.remove(partition)
            if not remaining:
                folder.remove()
                del self._written[subfolder]


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table and the function that merges new rows into it.

    ``combine`` reduces rows of ``schema`` to one per key. It must be commutative, associative and
    idempotent, which makes late, duplicate and retried batches safe.
    ``part`` is a SQL partition expression over the key with a bounded number of integer values. It applies
    only to new tables; an existing table keeps its original partitioning. Only one job may write at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    part: str
    retention: RetentionPolicy = field(default_factory=RetentionPolicy, compare=False)

    def read(self) -> DataFrame:
        """Read the table as of its last committed upsert."""
        return self._read_parts(
            latest_version(self.spark, self.path).note.get("parts", {}).values()
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and update existing ones. Only the affected partitions are read and rewritten."""
        current = latest_version(self.spark, self.path)
        partition_expr = current.note.get("layout", self.part)
        partition_paths = current.note.get("parts", {})
        with workspace(self.spark) as stage:
            updates_df = stage(self.combine(rows))
            affected_partitions = [
                str(p)
                for (p,) in updates_df.selectExpr(partition_expr).distinct().collect()
            ]
            if not affected_partitions:
                return
            old_paths = [
                partition_paths[p] for p in affected_partitions if p in partition_paths
            ]
            merged_df = (
                self.combine(self._read_parts(old_paths).unionByName(updates_df))
                if old_paths
                else updates_df
            )
            subfolder = new_subfolder(current)
            folder = files.ManagedFolder(self.spark, f"{self.path}/{subfolder}")
            partitioned_df = merged_df.withColumn("part", expr(partition_expr)).hint(
                "rebalance", "part"
            )
            partitioned_df.write.partitionBy("part").parquet(folder.path, mode="append")
        new_paths = {p: f"{subfolder}/part={p}" for p in affected_partitions}
        publish_version(
            self.spark,
            self.path,
            current,
            {"layout": partition_expr, "parts": partition_paths | new_paths},
        )
        self.retention.after_upsert(folder, new_paths.values(), old_paths)

    def superseded_folders(self) -> list[str]:
        """List the partition folders that later upserts have replaced and ``retention`` has not deleted."""
        current = latest_version(self.spark, self.path)
        active_paths = tuple(current.note.get("parts", {}).values())
        return [
            path
            for path in files.find(self.spark, f"{self.path}/v*/part=*")
            if not path.endswith(active_paths)
            and version_number(path.split("/")[-2]) <= current.number
        ]

    def _read_parts(self, subfolders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in subfolders)
        )
