"""Export changes incrementally, so that consumers don't have to reload the full catalog.

Deliveries are the Parquet directories ``changes/delivery=1``, ``2`` and so on in ``out_dir``.
Applying the completed ones in order rebuilds the catalog. ``delivered`` holds digests of that state.
"""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators.changes import (
    DIGESTS,
    detect_changes,
    digests_after,
    compute_digests,
)
from gameshelf.plans.loading.maintenance import maintain_catalog
from gameshelf.scratch import output_folder
from gameshelf.sources import folders
from gameshelf.sources.catalog import read_games
from gameshelf.sources.store import ParquetTable
from gameshelf.sources.tables import compact_partitions, save_table


def export_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the games that were inserted, updated or deleted since the last delivery.

    The first delivery contains all games. A completed delivery is never rewritten: after an
    interruption, the job returns it again and defers newer changes to the next delivery.
    """
    out_dir = output_folder(spark, out_dir)
    return _deliver_changes(
        read_games(spark, data_dir), _open_delivered_digests(spark, out_dir), out_dir
    )


def catalog_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``maintain_catalog`` and export the resulting inserts, updates and deletes.

    Assumes that consumers already have the catalog's initial state.
    """
    out_dir = output_folder(spark, out_dir)
    digest_table = _open_delivered_digests(
        spark, out_dir, compute_digests(read_games(spark, data_dir))
    )
    maintain_catalog(spark, data_dir, out_dir)
    return _deliver_changes(read_games(spark, out_dir), digest_table, out_dir)


def _open_delivered_digests(
    spark: SparkSession, out_dir: str, seed: DataFrame | None = None
) -> ParquetTable:
    return ParquetTable(spark, f"{out_dir}/delivered", DIGESTS, key=["id"]).create(seed)


def _deliver_changes(
    games: DataFrame, digest_table: ParquetTable, out_dir: str
) -> DataFrame:
    spark = games.sparkSession
    delivery_id = len(digest_table.labels()) + 1
    path = f"{out_dir}/changes/delivery={delivery_id}"
    if not folders.is_finished(spark, path):
        save_table(compact_partitions(detect_changes(digest_table.read(), games)), path)
    changes = spark.read.parquet(path)
    updated_digests = digests_after(digest_table.read(), changes)
    digest_table.replace(
        updated_digests, f"delivery_{delivery_id}", added=changes.count()
    )
    return changes
