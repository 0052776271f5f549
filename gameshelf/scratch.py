"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gameshelf.sources.folders import temporary_folder

SCRATCH_CONFIG_KEY = "spark.checkpoint.dir"

_temporary_workspace: ContextVar[str | None] = ContextVar(
    "passing_workspace", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get(SCRATCH_CONFIG_KEY, None)
        if not shared_dir and not context.master.startswith("local"):
            raise ValueError(
                f"set {SCRATCH_CONFIG_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="gameshelf-"))
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch folder path."""
    return out_dir or f"{scratch_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def new_workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder to ``stage`` tables in. It is deleted on exit."""
    with temporary_folder(spark, scratch_root(spark)) as folder:
        yield folder


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Stage tables in a temporary workspace by default, and delete them on exit."""
    with new_workspace(spark) as workspace:
        token = _temporary_workspace.set(workspace)
        try:
            yield
        finally:
            _temporary_workspace.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that they can be reused without recomputation."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, workspace: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner an accurate size.
    Iterative jobs need this: size estimates multiply with every join and would grow without bound.
    """
    spark = rows.sparkSession
    path = f"{workspace or _temporary_workspace.get() or scratch_root(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and return the result with aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return stage(rows.observe(observation, *metric_exprs)), observation.get
