"""Utilities for the Spark session, the shared scratch folder, and persisting intermediate results."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.sources.folders import STRICT_READ_OPTIONS, Location, WorkFolder

T = TypeVar("T")

ROWS_PER_TASK = 250_000

_SETTINGS_LOCK = threading.Lock()
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

# These settings only affect performance, not results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "wickwork") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which the caller may extend or override."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may do without it and use a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickwork-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch folder."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in the scratch folder, so the result survives executor loss.

    Unlike a checkpoint, the table is columnar and gives the optimizer accurate size statistics. It is deleted
    when the innermost :func:`scratch_scope` exits, or left in place if no scope is active.
    """
    return _write_intermediate(rows, create_intermediate_folder(rows.sparkSession))


def rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`materialize` variant for loop state that deletes the previous table after each write."""
    previous_folder: WorkFolder | None = None

    def write(rows: DataFrame) -> DataFrame:
        nonlocal previous_folder
        folder = create_intermediate_folder(rows.sparkSession)
        materialized = _write_intermediate(rows, folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
        return materialized

    return write


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Results must be written inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield


def create_intermediate_folder(spark: SparkSession) -> WorkFolder:
    """Return a new folder for an intermediate table, cleaned up by the innermost :func:`scratch_scope`."""
    folder = WorkFolder(Location(spark, scratch_root(spark)))
    if cleanup_stack := _SCOPE.get():
        cleanup_stack.callback(folder.remove)
    return folder


def _write_intermediate(rows: DataFrame, folder: WorkFolder) -> DataFrame:
    rows.write.parquet(folder.path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**STRICT_READ_OPTIONS)
        .parquet(folder.path)
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting for one short call that snapshots the configuration."""
    with _SETTINGS_LOCK:
        previous = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the context; lost cache blocks are recomputed from lineage."""
    # Let AQE coalesce partitions; otherwise a small result keeps every shuffle partition and slows later stages.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``rows`` is within the broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def with_size_stats(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` for size statistics if needed, so a join may broadcast it and avoid a shuffle."""
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def task_count(spark: SparkSession, rows: int = 0) -> int:
    """Return a partition count for work that is compute-heavy relative to its size in bytes.

    Given the number of ``rows``, the count scales so that rows per task stay bounded.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / ROWS_PER_TASK),
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given columns, in a form that the optimizer knows is empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
