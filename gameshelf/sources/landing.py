"""Landing log that stores raw responses before any processing."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from gameshelf.schemas import Columns, to_ddl
from gameshelf.sources import folders
from gameshelf.sources.tables import empty_table


class ResponseLog:
    """An append-only Parquet directory that the harvest jobs read as an input table.

    Interrupted writes are safe: landed responses are kept and the rest are requested again.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Columns):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._last_id: int | None = None

    def read(self) -> DataFrame:
        """Return all responses landed so far."""
        if not folders.exists(self._spark, self._path):
            return empty_table(self._spark, self._columns)
        return self._spark.read.schema(to_ddl(self._columns)).parquet(self._path)

    def land(self, responses_df: DataFrame) -> None:
        """Append responses, each with a new ``response_id``. Only the first call scans the log."""
        if self._last_id is None:
            self._last_id = self.read().agg(F.max("response_id")).first()[0] or 0
        response_id = monotonically_increasing_id() + self._last_id + 1
        df = responses_df.withColumn("response_id", response_id).select(*self._columns)
        observation = Observation()
        df.observe(observation, expr("max(response_id) last")).write.parquet(
            self._path, "append"
        )
        self._last_id = observation.get["last"] or self._last_id
