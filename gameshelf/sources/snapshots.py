"""JSON snapshot I/O for harvest output and externally produced JSON array files."""

from collections.abc import Iterator
from contextlib import suppress
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from gameshelf.functions.json_text import (
    UNLIMITED_STRING_OPTIONS,
    add_members,
    to_json_object,
)
from gameshelf.operators.ordering import with_row_number
from gameshelf.schemas import SNAPSHOT_FILES, Columns, to_ddl
from gameshelf.scratch import stage_with_metrics
from gameshelf.shipping import ship_package
from gameshelf.sources import folders
from gameshelf.sources.task_files import get_filesystem_and_path, resolve_uri

# Columns that identify a specific version of a file.
FILE_VERSION = {"location": "STRING", "saved_at": "TIMESTAMP"}

_JSON_SUFFIXES = (".json", ".json.gz", ".json.zst")
# Valid JSON never starts with these magic bytes, so detection is unambiguous.
_COMPRESSION_BY_MAGIC_BYTES = {b"\x1f\x8b": "gzip", b"\x28\xb5\x2f\xfd": "zstd"}


def write_snapshot(df: DataFrame, path: str, position_columns: Columns) -> None:
    """Write the JSON text in ``record`` as JSON Lines, overwriting the previous snapshot.

    Each line contains ``position_columns`` followed by the record, nested under ``record``. This
    preserves order across parallel writes and avoids collisions with the record's own keys.
    """
    line = add_members(to_json_object(*position_columns), record=col("record"))
    folders.overwrite_writer(df.select(line), path).text(path)


def read_snapshot(
    spark: SparkSession, path: str, position_columns: Columns
) -> DataFrame:
    """Read ``position_columns`` and the ``record`` JSON text from each line of a snapshot.

    Fails if the snapshot is missing or incomplete, or when a malformed line is read.
    """
    if not folders.is_finished(spark, path):
        raise FileNotFoundError(f"there is no finished snapshot at {path}")
    schema = to_ddl(position_columns | {"record": "STRING"})
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **UNLIMITED_STRING_OPTIONS)
        .json(path)
    )


def read_array_files(
    spark: SparkSession, base_dir: str, manifest_df: DataFrame | None
) -> DataFrame:
    """Read files into a snapshot files table with ``size_bytes``. Tasks open one file at a time.

    ``manifest_df`` provides every column except the content, plus each file's ``location``: a path
    relative to ``base_dir``, an absolute path or a URI. Size and content are null only for missing
    files; an unreadable file fails the job. Without a manifest, all ``.json`` files directly in
    ``base_dir`` are read, numbered in name order and timestamped with their modification time.

    Gzip and Zstandard files are decompressed regardless of extension, and the listing also includes
    ``.json.gz`` and ``.json.zst`` files. Their size is the compressed size. A file that can't be
    fully decompressed keeps its raw bytes and is therefore treated as malformed.
    """
    ship_package(spark)
    base_dir = folders.qualify_path(spark, base_dir)
    if manifest_df is None:
        manifest_df = assign_file_ids(list_array_files(spark, base_dir))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, location in enumerate(batch["location"].to_pylist()):
                raw_bytes = (
                    _read_file_bytes(resolve_uri(base_dir, location))
                    if location
                    else None
                )
                size, content = (
                    (None, None)
                    if raw_bytes is None
                    else (len(raw_bytes), _decompress(raw_bytes))
                )
                row = batch.slice(index, 1).append_column(
                    "size_bytes", pa.array([size], pa.int64())
                )
                yield row.append_column("content", pa.array([content], pa.binary()))

    # Set the partition count explicitly, since the manifest is far smaller than the files it lists.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    metadata_df = manifest_df.select("file_id", "file_name", "saved_at", "location")
    files_df = metadata_df.repartition(num_partitions, "location").mapInArrow(
        read_files, f"{metadata_df.schema.toDDL()}, size_bytes BIGINT, content BINARY"
    )
    decoded_df = files_df.withColumn("content", col("content").cast("string"))
    return decoded_df.select(*SNAPSHOT_FILES, "size_bytes")


def _read_file_bytes(uri: str) -> bytes | None:
    filesystem, path = get_filesystem_and_path(uri)
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def _decompress(raw_bytes: bytes) -> bytes:
    for magic_bytes, compression in _COMPRESSION_BY_MAGIC_BYTES.items():
        if raw_bytes.startswith(magic_bytes):
            with suppress(OSError):
                return pa.input_stream(pa.py_buffer(raw_bytes), compression).read()
    return raw_bytes


def list_array_files(
    spark: SparkSession, base_dir: str, max_depth: int = 0
) -> DataFrame:
    """List JSON files with their relative ``location`` and modification time (``saved_at``).

    Subdirectories are searched up to ``max_depth`` levels deep, skipping names that start with
    ``_`` or ``.``, where writers keep uncommitted output. Tasks list the directories of each level
    in parallel, and the results are staged in a table rather than collected to the driver.
    """
    if max_depth < 0:
        raise ValueError("the depth can't be negative")
    if not folders.exists(spark, base_dir):
        raise FileNotFoundError(f"there is no folder {base_dir}")
    ship_package(spark)
    base_dir = folders.qualify_path(spark, base_dir)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subdir in (
            name for batch in batches for name in batch["location"].to_pylist()
        ):
            yield from _list_directory(base_dir, subdir).to_batches(100_000)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_dir = col("location").endswith("/")
    pending_df = spark.range(0, 1, 1, 1).selectExpr("'' AS location")
    level_dfs = []
    for _ in range(max_depth + 1):
        entries_df = pending_df.mapInArrow(list_directories, to_ddl(FILE_VERSION))
        entries_df, metrics = stage_with_metrics(
            entries_df, subfolders=count_if(is_dir)
        )
        level_dfs.append(entries_df.filter(~is_dir))
        if not metrics["subfolders"]:
            break
        pending_df = entries_df.filter(is_dir).repartition(num_partitions, "location")
    return reduce(DataFrame.union, level_dfs)


def assign_file_ids(files_df: DataFrame, offset: int = 0) -> DataFrame:
    """Add ``file_name`` and a sequential ``file_id`` in name order, starting after ``offset``."""
    named_df = files_df.withColumn("file_name", col("location"))
    numbered_df = with_row_number(named_df, "file_id", ["location"])
    return numbered_df.withColumn("file_id", col("file_id") + offset)


def _list_directory(base_dir: str, subdir: str) -> pa.Table:
    """List a directory's JSON files and subdirectories. Subdirectory locations end with a slash."""
    filesystem, path = get_filesystem_and_path(f"{base_dir}/{subdir}")
    mtime_by_location = {}
    for entry in filesystem.get_file_info(
        FileSelector(path.rstrip("/"), allow_not_found=True)
    ):
        if entry.is_file and entry.path.endswith(_JSON_SUFFIXES):
            mtime_by_location[subdir + entry.base_name] = entry.mtime
        elif entry.type == FileType.Directory and not entry.base_name.startswith(
            ("_", ".")
        ):
            mtime_by_location[f"{subdir}{entry.base_name}/"] = None
    mtimes = pa.array(mtime_by_location.values(), pa.timestamp("us", "UTC"))
    return pa.table(
        {
            "location": pa.array(mtime_by_location.keys(), pa.string()),
            "saved_at": mtimes,
        }
    )
