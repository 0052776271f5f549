"""Read and write spreadsheet-compatible CSV that round-trips without data loss.

Null is written as a blank cell and an empty string as ``""``. There is no null sentinel in the
output, so no string can be mistaken for null.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    length,
    md5,
    regexp_replace,
    substring,
    when,
)

from gameshelf.schemas import Columns, to_ddl
from gameshelf.sources.folders import overwrite_writer

# A sheet has 1,048,576 rows, one of which is the header.
MAX_SHEET_RECORDS = 1_048_575

MAX_FOLDER_NAME = 64

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    rows: DataFrame,
    path: str,
    records_per_file: int = MAX_SHEET_RECORDS,
    folder: str | None = None,
) -> None:
    """Write ``rows`` in their current order, overwriting the previous export.

    If ``folder`` is set, the output is partitioned by that column.
    """
    if not 0 < records_per_file <= MAX_SHEET_RECORDS:
        raise ValueError(f"a file must hold from 1 to {MAX_SHEET_RECORDS} records")
    writer = overwrite_writer(rows, path).options(
        maxRecordsPerFile=records_per_file, **_CSV_OPTIONS
    )
    (writer.partitionBy(folder) if folder else writer).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read an export with an explicit schema, failing on a header mismatch or malformed record."""
    # Spark reads a blank cell as nullValue, then converts every value equal to nullValue to null.
    # With the default nullValue, that would include "".
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(to_ddl(columns))
        .options(multiLine=True, nullValue=null_sentinel, **_CSV_OPTIONS)
        .options(
            mode="FAILFAST", enforceSchema=False, unescapedQuoteHandling="RAISE_ERROR"
        )
        .csv(path)
    )


def safe_folder_name(name: Column) -> Column:
    """Sanitize ``name`` into a portable folder name, keeping distinct names distinct."""
    is_safe = name.rlike(r"^[a-z0-9]+(?: [a-z0-9]+)*+\z") & (
        length(name) <= MAX_FOLDER_NAME
    )
    slug = substring(regexp_replace(name, "[^a-z0-9]", "-"), 1, MAX_FOLDER_NAME)
    return when(is_safe, slug).otherwise(concat_ws("_", slug, md5(name)))
