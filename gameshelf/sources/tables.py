"""Read input tables from a data directory and write job outputs as plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gameshelf import schemas
from gameshelf.sources.folders import overwrite_writer

INPUT_TABLES = {
    "harvest_runs": schemas.HARVEST_RUNS,
    "page_responses": schemas.PAGE_RESPONSES,
    "detail_responses": schemas.DETAIL_RESPONSES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "snapshot_records": schemas.SNAPSHOT_RECORDS,
    "games": schemas.GAMES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table's existing and new files, regardless of file age."""
    # The streaming file source rejects a single file's path but accepts a glob that matches it.
    path_glob = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(schemas.to_ddl(INPUT_TABLES[name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(path_glob)
    )


def empty_table(spark: SparkSession, columns: schemas.Columns) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance the output of a large, selective scan to avoid writing a tiny file per task."""
    return df.hint("rebalance")


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    if partition_by:
        # Write few files per partition; AQE splits any partition that is too large for one task.
        df = df.hint("rebalance", *partition_by)
    overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
