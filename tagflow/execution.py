"""Helpers for staging intermediate results, sizing partitions and running Spark actions concurrently."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tagflow.files import HadoopPath

# For a session dedicated to these jobs. By default Spark caches only 100 generated classes and shares
# none with a streaming query's own session, so micro-batches would keep recompiling the same code.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Target number of rows per sort task. At about 200 bytes per row, they fit in the task's memory.
TASK_ROWS_SETTING = "spark.tagflow.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

_releases: ContextVar[ExitStack | None] = ContextVar("scratch_releases", default=None)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory that all executors can access and that is deleted on application exit.

    It is created under the shared directory set by ``spark.checkpoint.dir``. That setting is optional
    only in local mode.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    name = f"tagflow-{uuid.uuid4().hex}"
    cleanup = HadoopPath(spark, root).make_temporary(name)
    if cleanup_stack := _releases.get():
        cleanup_stack.callback(cleanup)
    return f"{root.rstrip('/')}/{name}"


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, as long-running jobs require."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_releases.reset, _releases.set(cleanup_stack))
        yield


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` in a scratch table, which truncates lineage and survives executor loss."""
    spark = rows.sparkSession
    location = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(location, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: float) -> int | None:
    """Estimate the partitions needed for an in-memory sort, or return None to leave small inputs to Spark.

    Spark sizes tasks by their compressed input and never exceeds the session's shuffle partition count,
    so by default the number of rows per task grows without bound.
    """
    required_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    shuffle_partitions = get_shuffle_partitions(spark)
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return max(required_partitions, shuffle_partitions)


def repartition_by_keys(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, into ``num_partitions`` partitions if given."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
