"""Persistent tables: plain Parquet directories, registered in Spark with their bucket spec.

A directory contains exactly the current rows, so any Parquet reader can open it. Jobs read it
through an external table in the session catalog, which needs no metastore. This enables bucket
and partition pruning, and joins on the key without shuffling the stored rows.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.pandas.types import to_arrow_schema

from gameshelf.schemas import Columns
from gameshelf.scratch import passing_stages, stage_with_metrics
from gameshelf.session import overriding
from gameshelf.sources import folders
from gameshelf.sources.drafts import FILES, PARTITIONS, WHOLE, FolderCommitter
from gameshelf.sources.tables import empty_table

MIN_BUCKETS, MAX_BUCKETS = 8, 65_536
BUCKET_BYTES = 256 << 20
# Rebucket a table once it needs this multiple of its current bucket count.
BUCKET_GROWTH_FACTOR = 4
# Size estimate for rows that have not been written yet.
ESTIMATED_ROW_BYTES = 500

# Stores the schema and bucket count, which a new session can't infer from the data files.
_METADATA_FILE = "_table.json"
# Spark suffixes bucket file names with the bucket ID and ignores hidden files.
_BUCKET_FILE_GLOB = "{part-*_[0-9][0-9][0-9][0-9][0-9].*,_*,.*}"


class Partition(NamedTuple):
    """An integer partition column derived from the row's key."""

    name: str
    value: Column


class ParquetTable:
    """A Parquet table at ``path``, bucketed by ``key`` if it has one and no ``partition``.

    Appends add new files. Other changes use a join and rewrite the table or the affected
    partitions. An interrupted job leaves the table readable, and writes with a ``label`` are
    idempotent. Columns missing from the input are filled with nulls. Writers must call ``create``
    first, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str] = (),
        partition: Partition | None = None,
    ):
        self._spark = spark
        self._path = folders.qualify_path(spark, path)
        self._key, self._partition = list(key), partition
        self._drafts = FolderCommitter(spark, self._path)
        self._usage = folders.DiskUsage(0, 0)
        self.columns, self.buckets = columns, None

    @property
    def parent(self) -> str:
        """The table's parent directory."""
        return self._path.rpartition("/")[0]

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        location = self._drafts.location()
        return (
            self._read_definition(location)
            or folders.get_disk_usage(self._spark, location).files > 0
        )

    def has(self, label: str) -> bool:
        """Return whether the write with this label has been committed."""
        return self._drafts.has(label)

    def labels(self) -> list[str]:
        """Return the labels of all committed writes."""
        return self._drafts.labels()

    def create(self, seed: DataFrame | None = None) -> "ParquetTable":
        """Create the table, populated from ``seed`` if given. An existing table keeps its rows.

        Parquet files added by another program, before or after creation, are also preserved.
        Their rows are redistributed into the buckets.
        """
        self._drafts.finish()
        self._note_usage()
        if not self._read_definition(self._path):
            seed = self._spark.read.parquet(self._path) if self.exists() else seed
            count = 0 if seed is None else seed.count()
            self._rewrite(seed if count else None, self._buckets_for(count))
        elif self.buckets and not self._lies_in_buckets(self._path):
            self.replace(self.read())
        return self

    def read(self) -> DataFrame:
        """Return the current rows. Call again after a write, as the result becomes stale."""
        location = self._drafts.location()
        self._read_definition(location)
        columns_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.columns.items()
        )
        layout, key = "", ", ".join(self._key)
        if self._partition:
            layout = f"PARTITIONED BY ({self._partition.name} INT)"
        elif self.buckets and self._lies_in_buckets(location):
            layout = (
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        table_ddl = (
            f"({columns_ddl}) USING parquet {layout} LOCATION '{escaped_location}'"
        )
        table_name = f"gameshelf_{hashlib.sha256(table_ddl.encode()).hexdigest()[:24]}"
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        if self._partition:
            # Disable statistics so that only partition directory names are listed.
            with overriding(self._spark, {"spark.sql.hive.gatherFastStats": "false"}):
                self._spark.catalog.recoverPartitions(table_name)
        self._spark.catalog.refreshTable(table_name)
        return self._spark.table(table_name)

    def append(
        self, rows: DataFrame, label: str | None = None, count: int | None = None
    ) -> None:
        """Append rows, whose keys must be new. An approximate ``count`` avoids an extra scan."""
        if label and self.has(label):
            return
        if self.buckets:
            buckets = self._buckets_for(rows.count() if count is None else count)
            if buckets != self.buckets:
                self._rewrite(
                    self.read().unionByName(self._conformed(rows)), buckets, label
                )
                return
        self._write(FILES, self._dealt(rows, self.buckets), self.buckets, label)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing all rows with matching keys. ``rows`` is evaluated once."""
        metric_exprs = {"count": F.count("*")}
        if self._partition:
            metric_exprs["touched"] = collect_set(self._partition.name)
        with passing_stages(self._spark):
            rows, metrics = stage_with_metrics(self._conformed(rows), **metric_exprs)
            if not metrics["count"]:
                return
            if self._partition:
                affected_df = self.read().where(
                    col(self._partition.name).isin(metrics["touched"])
                )
                self._write(
                    PARTITIONS,
                    self._dealt(self._without(affected_df, rows).unionByName(rows)),
                )
                return
            merged_df = self._without(self.read(), rows).unionByName(
                self._dealt(rows, self.buckets)
            )
            if (buckets := self._buckets_for(metrics["count"])) == self.buckets:
                self._write(WHOLE, self._conformed(merged_df), buckets)
            else:
                self._rewrite(merged_df, buckets)

    def remove(self, rows: DataFrame) -> None:
        """Delete the stored rows whose keys appear in ``rows``."""
        self._write(
            WHOLE, self._conformed(self._without(self.read(), rows)), self.buckets
        )

    def replace(
        self, rows: DataFrame, label: str | None = None, added: int = 0
    ) -> None:
        """Overwrite the table with ``rows``. ``added`` is a rough upper bound on net new rows."""
        if not (label and self.has(label)):
            self._rewrite(rows, self._buckets_for(added), label)

    def set_columns(self, updates_df: DataFrame) -> None:
        """Add or replace non-key columns from ``updates_df``, whose keys must be unique."""
        new_columns = {
            f.name: f.dataType.simpleString()
            for f in updates_df.drop(*self._key).schema
        }
        copartitioned_df = updates_df.repartition(self.buckets, *self._key).hint(
            "merge"
        )
        joined_df = (
            self.read().drop(*new_columns).join(copartitioned_df, self._key, "left")
        )
        dtypes = self.columns | new_columns
        columns = {name: dtypes[name] for name in joined_df.columns}
        self._write(WHOLE, joined_df, self.buckets, columns=columns)

    def compact(self) -> None:
        """Compact the small files left by appends without changing any rows."""
        self._rewrite(self.read(), self.buckets)

    def _read_definition(self, location: str) -> bool:
        if has_metadata := folders.exists(self._spark, f"{location}/{_METADATA_FILE}"):
            metadata = json.loads(
                folders.read_text(self._spark, f"{location}/{_METADATA_FILE}")
            )
            self.columns, self.buckets = metadata["columns"], metadata["buckets"]
        return has_metadata

    def _is_bucketed(self) -> bool:
        return bool(self._key) and not self._partition

    def _lies_in_buckets(self, location: str) -> bool:
        return not folders.has_unexpected_entries(
            self._spark, location, _BUCKET_FILE_GLOB
        )

    def _note_usage(self) -> None:
        if self._is_bucketed():
            self._usage = folders.get_disk_usage(self._spark, self._path)

    def _buckets_for(self, new_row_count: int) -> int | None:
        if not self._is_bucketed():
            return None
        required_buckets = max(
            (self._usage.size + new_row_count * ESTIMATED_ROW_BYTES) / BUCKET_BYTES,
            MIN_BUCKETS,
        )
        if self.buckets and required_buckets < BUCKET_GROWTH_FACTOR * self.buckets:
            return self.buckets
        return min(2 ** math.ceil(math.log2(required_buckets)), MAX_BUCKETS)

    def _without(self, existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        keys_df = rows.select(*self._key)
        if self.buckets:
            keys_df = keys_df.repartition(self.buckets, *self._key).hint("merge")
        return existing_df.join(keys_df, self._key, "left_anti")

    def _conformed(self, rows: DataFrame) -> DataFrame:
        input_columns = set(rows.columns)
        rows = rows.selectExpr(
            *(
                f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )
        if self._partition:
            return rows.withColumn(
                self._partition.name, self._partition.value.cast("int")
            )
        return rows

    def _dealt(self, rows: DataFrame, buckets: int | None = None) -> DataFrame:
        """Repartition ``rows`` to minimize the number of files per bucket or partition."""
        rows = self._conformed(rows)
        if self._partition:
            return rows.hint("rebalance", self._partition.name)
        return rows.repartition(buckets, *self._key) if buckets else rows

    def _rewrite(
        self, rows: DataFrame | None, buckets: int | None, label: str | None = None
    ):
        self._write(
            WHOLE, None if rows is None else self._dealt(rows, buckets), buckets, label
        )

    def _write(
        self,
        kind: str,
        rows: DataFrame | None,
        buckets: int | None = None,
        label: str | None = None,
        columns: Columns | None = None,
    ) -> None:
        spark = self._spark
        columns = columns or self.columns
        with self._drafts.change(kind, label) as staging_dir:
            if rows is not None:
                self._save(rows, staging_dir, buckets)
            if kind == WHOLE:
                if (
                    not self._partition
                    and not folders.get_disk_usage(spark, staging_dir).size
                ):
                    _write_empty_file(spark, staging_dir, columns)
                metadata = json.dumps({"columns": columns, "buckets": buckets})
                folders.write_file(
                    spark, f"{staging_dir}/{_METADATA_FILE}", metadata.encode()
                )
            if (
                self._is_bucketed()
                and folders.get_disk_usage(spark, self._path) != self._usage
            ):
                raise FileExistsError(f"another job has changed {self._path}")
        self.columns, self.buckets = columns, buckets
        self._note_usage()

    def _save(self, rows: DataFrame, path: str, buckets: int | None) -> None:
        if not buckets:
            rows.write.parquet(
                path, partitionBy=self._partition and self._partition.name
            )
            return
        # Bucketed writes require a named table. Dropping an external table keeps its files.
        table_name = f"gameshelf_draft_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(buckets, *self._key).sortBy(*self._key)
        writer.saveAsTable(table_name, format="parquet", path=path)
        rows.sparkSession.sql(f"DROP TABLE {table_name}")


def _write_empty_file(spark: SparkSession, folder: str, columns: Columns) -> None:
    """Write an empty file so readers can infer the schema. Spark writes none for empty buckets."""
    buffer = pa.BufferOutputStream()
    pq.write_table(
        to_arrow_schema(empty_table(spark, columns).schema).empty_table(), buffer
    )
    folders.write_file(
        spark, f"{folder}/part-empty_00000.parquet", buffer.getvalue().to_pybytes()
    )
