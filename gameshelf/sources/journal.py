"""Fetch task state on shared storage: request journals and rate-limit cooldowns.

Every request irreversibly consumes quota, so its response must survive a task failure.
Each entry is a separate small file because object stores support neither append nor flush.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gameshelf.schemas import Columns, to_ddl
from gameshelf.shipping import ship_package
from gameshelf.sources import folders
from gameshelf.sources.task_files import get_filesystem_and_path

_LANDED_MARKER = "_LANDED"
_BATCH_SIZE = 100


class _JsonFileStore:
    """A directory of JSON files. Missing or partially written files are read as None."""

    def __init__(self, uri: str):
        self._storage, self._path = get_filesystem_and_path(uri)
        self._storage.create_dir(self._path)

    def files(self) -> list[FileInfo]:
        return self._storage.get_file_info(FileSelector(self._path))

    def holds(self, name: str) -> bool:
        return (
            self._storage.get_file_info(f"{self._path}/{name}").type
            != FileType.NotFound
        )

    def write(self, name: str, value) -> None:
        with self._storage.open_output_stream(f"{self._path}/{name}") as stream:
            stream.write(json.dumps(value).encode())

    def read(self, name: str):
        try:
            with self._storage.open_input_stream(f"{self._path}/{name}") as stream:
                return json.loads(stream.read())
        except (FileNotFoundError, ValueError):
            return None


class Journal:
    """Write-ahead log of one connection's attempts within a request batch.

    Each attempt is recorded before it is sent and again when it completes.
    """

    def __init__(self, portion: str, connection_id: int):
        self._notes = _JsonFileStore(f"{portion}/{connection_id}")
        entry_ids = (
            int(file.base_name.partition(".")[0]) for file in self._notes.files()
        )
        self._last = max(entry_ids, default=0)

    def entries(self) -> Iterator[dict]:
        """Yield recorded attempts. Any in flight when their task failed have no ``status`` key."""
        for entry_id in range(1, self._last + 1):
            completed_entry = self._notes.read(f"{entry_id}.answered")
            if entry := completed_entry or self._notes.read(f"{entry_id}.sent"):
                yield entry

    def note_sent(self, entry: dict) -> None:
        self._last += 1
        if self._notes.holds(f"{self._last}.sent"):
            raise RuntimeError("another run of this task has taken its journal over")
        self._notes.write(f"{self._last}.sent", entry)

    def note_answered(self, entry: dict) -> None:
        self._notes.write(f"{self._last}.answered", entry)


class SharedCooldown:
    """A cooldown shared by all connections and persisted for later jobs.

    Each connection writes only its own file. Executor clocks are assumed to be synchronized.
    """

    def __init__(self, folder: str, connection_id: int):
        self._notes = _JsonFileStore(folder)
        self._name = str(connection_id)
        self._until, self._versions = 0.0, {}

    def until(self) -> float:
        for file in self._notes.files():
            version = file.mtime_ns, file.size
            if self._versions.get(file.base_name) != version:
                if (expiry := self._notes.read(file.base_name)) is not None:
                    self._until, self._versions[file.base_name] = (
                        max(self._until, expiry),
                        version,
                    )
        return self._until

    def extend(self, until: float) -> None:
        self._until = max(self.until(), until)
        self._notes.write(self._name, self._until)


def to_record_batches(
    entries: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert entries to small Arrow record batches. Missing keys become nulls."""
    entries = iter(entries)
    while batch := list(islice(entries, _BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def recover_attempts(
    spark: SparkSession, journal_dir: str, columns: Columns
) -> Iterator[DataFrame]:
    """Yield the attempts of each batch left by an interrupted job. Some may already be landed.

    A batch is marked as landed when the next one is requested. It is read with one task per
    connection.
    """
    for name in folders.list_names(spark, journal_dir):
        batch_dir = folders.qualify_path(spark, f"{journal_dir}/{name}")
        child_names = folders.list_names(spark, batch_dir)
        if child_names and _LANDED_MARKER not in child_names:
            yield _replay_journals(
                spark, batch_dir, max(map(int, child_names)) + 1, to_ddl(columns)
            )
            folders.write_file(spark, f"{batch_dir}/{_LANDED_MARKER}", b"")


def _replay_journals(
    spark: SparkSession, portion: str, num_connections: int, schema: str
) -> DataFrame:
    ship_package(spark)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for connection_id in (
            value for batch in batches for value in batch["id"].to_pylist()
        ):
            yield from to_record_batches(
                Journal(portion, connection_id).entries(), arrow_schema
            )

    return spark.range(0, num_connections, numPartitions=num_connections).mapInArrow(
        replay_partition, schema
    )
