"""Validate, read and write JSON snapshots."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    count,
    from_json,
    json_object_keys,
    lit,
)

from gameshelf.functions.json_text import UNLIMITED_STRING_OPTIONS, to_json_object
from gameshelf.functions.records import NUMBER_FIELDS
from gameshelf.operators import snapshot_files
from gameshelf.schemas import RECORD, SNAPSHOT_POSITION, to_ddl
from gameshelf.scratch import checkpoint, output_folder
from gameshelf.sources.snapshots import read_snapshot, write_snapshot
from gameshelf.sources.tables import compact_partitions, read_table, save_table

log = logging.getLogger(__name__)


def snapshot_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each snapshot file and write those that can't be loaded to ``quarantine``.

    The verdict is 'ok' for a JSON array of objects whose ids are integers or null. Otherwise it
    is 'missing', 'malformed', 'not_records' or 'bad_id'.
    """
    files = read_table(spark, data_dir, "snapshot_files")
    inspected = checkpoint(snapshot_files.inspect_files(files, ["id"]).drop("items"))
    quarantine(inspected, output_folder(spark, out_dir))
    return inspected.select("file_id", "file_name", "verdict", "records")


def snapshot_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse valid snapshot files into typed records and write invalid files to ``quarantine``.

    Each record includes its source file and 0-based position. Missing keys and uncastable numbers
    become null, and keys outside the eleven-field schema are dropped.
    """
    inspected = snapshot_files.read_files(read_table(spark, data_dir, "snapshot_files"))
    quarantine(inspected, output_folder(spark, out_dir))
    return snapshot_files.accepted_records(inspected).drop("saved_at")


def type_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that can't be cast to their numeric type, so none silently becomes null.

    ``reason`` is 'not_number', or for integer columns 'fraction' or 'too_large'. Files rejected for
    an invalid id are included so that the id can be located.
    """
    files = read_table(spark, data_dir, "snapshot_files")
    return snapshot_files.find_uncastable_values(
        snapshot_files.inspect_files(files, NUMBER_FIELDS)
    )


def snapshot_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed records as a JSON ``snapshot``, then read it back and return the result.

    ``keys_present`` counts the fields present in each serialized record, including explicit nulls.
    """
    path = f"{output_folder(spark, out_dir)}/snapshot"
    records = read_table(spark, data_dir, "snapshot_records")
    write_snapshot(
        records.withColumn("record", to_json_object(*RECORD)), path, SNAPSHOT_POSITION
    )
    fields = from_json(
        "record", to_ddl(RECORD), {"mode": "FAILFAST", **UNLIMITED_STRING_OPTIONS}
    )
    keys = array_intersect(json_object_keys("record"), lit(list(RECORD)))
    return (
        read_snapshot(spark, path, SNAPSHOT_POSITION)
        .withColumn("fields", fields)
        .select(*SNAPSHOT_POSITION, "fields.*", array_size(keys).alias("keys_present"))
    )


def quarantine(inspected: DataFrame, out_dir: str) -> None:
    """Write rejected files and their verdicts to ``quarantine``, and warn if there are any."""
    path = f"{out_dir}/quarantine"
    observation = Observation()
    rejected = compact_partitions(snapshot_files.rejected_files(inspected))
    save_table(rejected.observe(observation, count("*").alias("files")), path)
    if observation.get["files"]:
        log.warning(
            "rejected %s snapshot files, see %s", observation.get["files"], path
        )
