"""Minimal file system utilities for any storage that Spark can read."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Matches Spark output: data files, marker files, hidden files and partition folders.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*,*=*}"


def success_marker_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even if the cluster disables them."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites the previous output in ``folder``.

    Raises ``FileExistsError`` if the folder contains non-Spark files that the write would delete.
    """
    if has_unexpected_entries(rows.sparkSession, folder, _SPARK_OUTPUT_GLOB):
        raise FileExistsError(f"{folder} holds files that no job wrote")
    return (
        success_marker_writer(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )


def has_unexpected_entries(spark: SparkSession, folder: str, names: str) -> bool:
    """Return whether ``folder`` has an entry that doesn't match the glob pattern ``names``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return False
    glob_filter = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.GlobFilter")(
        names
    )
    return len(fs.listStatus(hadoop_path)) > len(
        fs.listStatus(hadoop_path, glob_filter)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to indicate that all writes under ``folder`` are complete."""
    write_file(spark, f"{folder}/{SUCCESS_MARKER}", b"")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class DiskUsage(NamedTuple):
    files: int
    size: int


def get_disk_usage(spark: SparkSession, folder: str) -> DiskUsage:
    """Return the file count and total bytes under ``folder``, or zeros if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return DiskUsage(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash that changes when a file at or under ``paths`` is added, deleted or modified."""
    existing_paths = [path for path in paths if exists(spark, path)]
    files = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    digest_expr = "hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(digest_expr).first()[0]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"another job has written {target}")
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"{source} could not be moved to {target}")


class OwnedFolder:
    """A uniquely named folder that this instance creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def delete(self) -> None:
        self._file_system.delete(self._location, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it on exit."""
    folder = OwnedFolder(spark, parent)
    try:
        yield folder.path
    finally:
        folder.delete()


def delete_files(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Delete the named files, then the folder if empty. Use only for paths this run created."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for name in names:
        fs.delete(_get_fs_and_path(spark, f"{folder}/{name}")[1], False)
    if not list_names(spark, folder):
        fs.delete(hadoop_path, False)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _get_fs_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(1)
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
