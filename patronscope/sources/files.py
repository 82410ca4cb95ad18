"""Cluster file system helpers for operations that Spark's table readers and writers do not cover."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# Number of small files each task writes concurrently, to hide remote storage latency.
CONCURRENT_WRITES = 8


class TemporaryFolder:
    """A uniquely named folder created and cleaned up by this run. The library deletes nothing else."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists, otherwise fail fast with ``FileNotFoundError``."""
    if not path or not exists(spark, path):
        raise FileNotFoundError(f"No input at {path!r}")
    return path


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a folder that fully match a regex, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        name
        for entry in entries
        if re.fullmatch(pattern, name := entry.getPath().getName())
    )


def list_files(spark: SparkSession, path: str) -> list[tuple[str, str, int]]:
    """List the full path, relative path and size of each file at or under ``path``, including hidden and empty ones."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    files, pending_folders = [], [(hadoop_path, "")]
    while pending_folders:
        folder, prefix = pending_folders.pop()
        for entry in fs.listStatus(folder):
            full_path = entry.getPath().toString()
            relative_path = prefix + posixpath.basename(full_path)
            if entry.isDirectory():
                pending_folders.append((entry.getPath(), f"{relative_path}/"))
            else:
                files.append((full_path, relative_path, entry.getLen()))
    return files


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small marker file, or None if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for Python tasks to open with ``FileSystem.from_uri``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return re.sub(
        r"^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


@contextmanager
def replacing(store: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path``, so task retries and reruns replace the whole file."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    with store.open_output_stream(temp_path) as stream:
        yield stream
    store.move(temp_path, path)


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's binary ``content`` to the relative path in ``name``, which Spark's own writers cannot do."""
    fs, hadoop_path = _get_fs_and_path(files_df.sparkSession, folder)
    fs.mkdirs(hadoop_path)
    folder_uri = get_qualified_uri(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(folder_uri)
        created_folders = {root}

        def write_file(path: str, content: pa.BinaryScalar) -> None:
            with replacing(arrow_fs, path) as stream:
                stream.write(content.as_buffer())

        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            for batch in batches:
                paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
                missing_folders = set(map(posixpath.dirname, paths)) - created_folders
                list(pool.map(arrow_fs.create_dir, missing_folders))
                created_folders |= missing_folders
                list(pool.map(write_file, paths, batch["content"]))
                yield batch.select(["name"])

    files_df.select("name", "content").mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("append").save()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
