"""Writers for the loader's human-readable reports and for job summary metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from gameshelf.sources.folders import overwrite_writer
from gameshelf.sources.tables import save_table

log = logging.getLogger(__name__)


def write_report(reports_df: DataFrame, path: str, heading: Column) -> None:
    """Write the ``report`` column in the current row order, with two blank lines after each row.

    ``heading`` is written above each record whose ``ingest_seq`` is 1, so that one file can
    contain reports for multiple snapshots.
    """
    title = when(col("ingest_seq") == 1, heading)
    text = concat_ws("\n", title, "report", lit("\n"))
    overwrite_writer(reports_df.select(text), path).text(path, lineSep="\n")


def save_metrics(metrics_df: DataFrame, path: str) -> None:
    """Save a single row of metrics as a table and log it."""
    saved_df = save_table(metrics_df, path)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", path, saved_df.first().asDict())
