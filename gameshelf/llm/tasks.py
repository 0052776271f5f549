"""Run NumPy code in Spark tasks, on chunks whose size doesn't depend on session settings."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from gameshelf.llm.arrays import counts_to_bounds, flag_changes, to_numpy
from gameshelf.scratch import stage
from gameshelf.session import overriding
from gameshelf.shipping import ship_package
from gameshelf.sources import folders

CHUNK_BYTES = 2 << 20
ROW_BYTES = 128

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

Columns = Mapping[str, np.ndarray | pa.Array | list]


def chunked_arrow_udf(
    kernel: Callable[..., pa.Array | Columns], return_type: str
) -> Callable[..., Column]:
    """Create a UDF of type ``return_type`` that calls ``kernel`` on chunks of Arrow arrays.

    Chunks are sized by the first argument, a string or binary column. To return a struct, a kernel
    returns a mapping of field names to arrays. The UDF is marked nondeterministic to stop the
    optimizer from duplicating the call, so it runs once per row.
    """
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in _chunk_slices(columns[0]):
                result = kernel(*(column[chunk] for column in columns))
                if isinstance(result, Mapping):
                    result = _build_record_batch(
                        result, pa.schema(arrow_type)
                    ).to_struct_array()
                yield result.cast(arrow_type)
            _release_memory()

    return arrow_udf(apply, return_type).asNondeterministic()


def map_chunks(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to chunks of ``rows``, sized by the byte length of ``text``."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch[chunk] for batch in batches for chunk in _chunk_slices(batch["text"])
        )

    return _map_in_arrow(rows, iter_chunks, kernel, schema)


def map_buckets(
    rows: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by an integer ``key`` and call ``kernel`` on sorted chunks of complete groups.

    Unlike a grouped map, this processes thousands of small groups in one call.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield pa.concat_batches([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield pa.concat_batches(buffered)

    return _map_in_arrow(
        rows.repartition(key).sortWithinPartitions(key), iter_chunks, kernel, schema
    )


def map_groups(
    rows: DataFrame, key: str, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``kernel`` to each group. Groups must be of bounded size."""
    arrow_schema = _parse_arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(
            _build_record_batch(kernel(_to_single_batch(group)), arrow_schema)
        )

    return rows.groupBy(key).applyInArrow(apply, schema)


def map_cogroups(
    rows: DataFrame,
    other_rows: DataFrame,
    key: list[str],
    kernel: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``kernel`` to each pair of groups. Either side may be empty."""
    arrow_schema = _parse_arrow_schema(schema)

    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(
            _build_record_batch(
                kernel(_to_single_batch(left), _to_single_batch(right)), arrow_schema
            )
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from one DataFrame.
    rows, other_rows = (df.toDF(*df.columns) for df in (rows, other_rows))
    return (
        rows.groupBy(key).cogroup(other_rows.groupBy(key)).applyInArrow(apply, schema)
    )


def materialize(rows: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Stage ``rows`` and let Spark clean up the upstream shuffle files immediately.

    The files would otherwise fill the executors' disks until the next full garbage collection.
    """
    with overriding(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(rows, staging_dir)


def materialize_once(
    spark: SparkSession, compute: Callable[[], DataFrame], checkpoint_dir: str
) -> DataFrame:
    """Materialize ``compute()`` under ``checkpoint_dir``, or reuse a completed result there.

    Each attempt writes to its own subdirectory, so incomplete attempts are skipped.
    """
    for attempt in folders.list_names(spark, checkpoint_dir):
        if folders.is_finished(spark, f"{checkpoint_dir}/{attempt}"):
            return spark.read.parquet(f"{checkpoint_dir}/{attempt}")
    with overriding(spark, _SUCCESS_MARKER_OPTIONS):
        return materialize(compute(), checkpoint_dir)


def _parse_arrow_schema(schema: str) -> pa.Schema:
    ship_package(SparkSession.active())
    return to_arrow_schema(DataType.fromDDL(schema))


def _build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns in ``schema``, cast to its types."""
    return pa.RecordBatch.from_pydict(columns, schema)


def _to_single_batch(table: pa.Table) -> pa.RecordBatch:
    columns = [column.combine_chunks() for column in table.columns]
    return pa.record_batch(columns, schema=table.schema)


def _map_in_arrow(
    rows: DataFrame, iter_chunks: Callable, kernel: Callable, schema: str
) -> DataFrame:
    arrow_schema = _parse_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for columns in kernel(chunk):
                yield _build_record_batch(columns, arrow_schema)
        _release_memory()

    return rows.mapInArrow(apply, schema)


def _release_memory() -> None:
    """Release unused Arrow memory, which reused workers would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()


def _chunk_slices(values: pa.Array) -> list[slice]:
    byte_offsets = counts_to_bounds(to_numpy(pc.binary_length(values)) + ROW_BYTES)[:-1]
    starts = np.flatnonzero(flag_changes(byte_offsets // CHUNK_BYTES)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]
