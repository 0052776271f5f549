"""Read documents, and pass their columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, struct

from gameshelf.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def whole_text(text: Column | str = "text") -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and the sanitized ``text``."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text")
    )


def wrap_document(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of ``docs`` in a ``document`` struct and add the given working columns."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("document"), *aliased_columns)


def unwrap_document(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``document`` struct, adding or replacing the given columns."""
    document = col("document")
    for name, column in columns.items():
        document = document.withField(name, column)
    return rows.select(document.alias("document")).select("document.*")


def unwrap_with_text(rows: DataFrame, text: Column, **columns: Column) -> DataFrame:
    """Unwrap, using the new ``text`` where it is non-null, and recompute ``n_chars`` if present."""
    docs = unwrap_document(rows, text=coalesce(text, "document.text"), **columns)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))
