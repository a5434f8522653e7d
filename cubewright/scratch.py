"""Scratch space that every executor can reach and that outlives the loss of any of them."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cubewright.filesystem import TemporaryFolder
from cubewright.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Beyond one file per core, a stored result gets at most one per so many bytes that it is made from.
INPUT_BYTES_PER_FILE = 1 << 20
# A small dictionary serves the columns that repeat, and is given up early for keys and hashes.
_WRITE_OPTIONS = {"parquet.dictionary.page.size": str(1 << 15)}
# Otherwise a finished query's shuffle files stay until both Python and the JVM let go of its plan.
_EAGER_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster shares. Only a local master may do without the setting."""
    context = spark.sparkContext
    configured = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured:
        return configured
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the cluster's shared folder, kept until the application ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), label)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Free the scratch folders made inside the block at its end, as a job that never ends must."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[None]:
    """Inside the block, compute `rows` once and keep them on the executors' own disks.

    It suits a few rows from each of many partitions, for which Parquet files cost more than the
    rows do. What a lost executor held is computed again.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once and continue from a Parquet copy in the shared folder.

    The copy cuts the lineage and survives lost executors. Unlike an RDD checkpoint, it also lets
    later steps prune columns and tells the optimizer its true size.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, label))


def materialised(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what a step returns, then free the scratch folders and shuffle files that it needed.

    The step's first argument is a frame.
    """

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = create_scratch_folder(spark, step.__name__.strip("_"))
        with scratch_scope(), session_settings(spark, _EAGER_SHUFFLE_CLEANUP_SETTINGS):
            result = _store(step(rows, *args, **kwargs), folder)
        # Spark drops a broadcast when its plan is collected, by default every half hour.
        spark._jvm.System.gc()
        return result

    return run


def _store(rows: DataFrame, folder: str) -> DataFrame:
    _limit_output_files(rows).write.options(**_WRITE_OPTIONS).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _limit_output_files(rows: DataFrame) -> DataFrame:
    """Keep a small step from writing a tiny file for each partition that the large steps need."""
    spark = rows.sparkSession
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(str(inputs.apply(n).stats().sizeInBytes())) for n in range(inputs.size())
    )
    files = max(spark.sparkContext.defaultParallelism, size // INPUT_BYTES_PER_FILE)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.coalesce(files) if 2 * files < partitions else rows
