"""Spark sessions tuned for wide rows. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JIT skips methods over 8,000 bytes, so whole-stage codegen for wide rows would run
    # interpreted. This limit makes Spark fall back to small per-expression methods instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use JVM case mappings, since building the ICU tables takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Concurrent runs share the executors instead of queueing for them.
    "spark.scheduler.mode": "FAIR",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Sorting wide rows takes about ten times their Parquet size in memory.
SORT_TASK_BYTES = 1 << 24


def build_session(
    name: str = "cubewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_sort_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily size input splits and shuffle partitions so that `rows` can be sorted in memory.

    A default-sized file split expands to over a gigabyte once decoded, so its sort spills to disk.
    """
    spark = rows.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = min(sql_conf.filesMaxPartitionBytes(), SORT_TASK_BYTES)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        num_partitions = max(
            sql_conf.numShufflePartitions(), rows.select().rdd.getNumPartitions()
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            yield
