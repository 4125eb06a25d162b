"""Atomic, versioned updates of a folder.

A writer puts its files in a new subfolder and then publishes a numbered metadata file that points to them.
Readers use the latest metadata file, so they never see a partial write.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from paysieve.sources import files


@dataclass(frozen=True)
class Version:
    """A published folder snapshot with its metadata in ``note``. Version 0 is the empty state before any write."""

    number: int
    note: dict


def _metadata_path(folder: str, number: int) -> str:
    return f"{folder}/_versions/{number:010d}.json"


def latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest published version. Numbers are contiguous, so a binary search avoids listing files."""

    def is_unpublished(number: int) -> bool:
        return not files.exists(spark, _metadata_path(folder, number))

    upper_bound = 1
    while not is_unpublished(upper_bound):
        upper_bound *= 2
    number = bisect_left(range(1, upper_bound), True, key=is_unpublished)
    return Version(
        number,
        (
            json.loads(files.read_text(spark, _metadata_path(folder, number)))
            if number
            else {}
        ),
    )


def new_subfolder(base_version: Version) -> str:
    """Return a unique subfolder name for the next version, avoiding collisions with aborted writes."""
    return f"v{base_version.number + 1:06d}-{uuid.uuid4().hex[:12]}"


def version_number(subfolder: str) -> int:
    """Parse the version number from a name generated by ``new_subfolder``."""
    return int(subfolder[1:].partition("-")[0])


def publish_version(
    spark: SparkSession, folder: str, base_version: Version, metadata: dict
) -> None:
    """Publish ``metadata`` as the version after ``base_version``. Fails if another writer published it first."""
    files.write_text_atomically(
        spark, _metadata_path(folder, base_version.number + 1), json.dumps(metadata)
    )
