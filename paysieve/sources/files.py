"""Hadoop FileSystem helpers for paths on HDFS, object stores or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


class ManagedFolder:
    """A folder created by the current run. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(f"{path} was made by another job")
        self._file_system.mkdirs(self._location)

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder or the given subfolder."""
        hadoop_path = self._location.suffix(f"/{subfolder}")
        self._file_system.delete(hadoop_path, True)
        self._file_system.cancelDeleteOnExit(hadoop_path)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion on application exit."""
        self._file_system.deleteOnExit(self._location)


def _new_temporary_folder(
    spark: SparkSession, parent: str, prefix: str
) -> ManagedFolder:
    folder = ManagedFolder(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    folder.remove_on_exit()
    return folder


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    return _new_temporary_folder(spark, parent, prefix).path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a folder like ``make_temporary_folder``, yield its path and delete it when the block exits."""
    folder = _new_temporary_folder(spark, parent, prefix)
    try:
        yield folder.path
    finally:
        folder.remove()
