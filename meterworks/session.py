"""Spark session creation and helpers for scoped settings, caching and concurrent execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets a model train in the background without blocking a running stream.
    "spark.scheduler.mode": "FAIR",
    # Recording the Python call site of every column expression triples planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the project defaults. Jobs also run on any caller-provided session."""
    conf = _DEFAULT_SPARK_CONF | dict(settings or {})
    builder = SparkSession.builder.appName("meterworks").config(map=conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _filter_unset_settings(
        spark, get_local_mode_settings(spark)
    ).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for local mode, or an empty dict on a cluster."""
    if not is_local(spark):
        return {}
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.openCostInBytes": "256k",
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps that AQE must not coalesce by data size."""
    key = "spark.sql.shuffle.partitions"
    return int(
        _filter_unset_settings(spark, get_local_mode_settings(spark)).get(key)
        or spark.conf.get(key)
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_settings = _filter_unset_settings(spark, settings)
    for key, value in applied_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_settings:
            spark.conf.unset(key)


def read_small_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a table or stream with ``read_fn``, listing and scanning many files per task.

    By default Spark uses one listing task per directory and a 4 MB open cost per file. A source
    keeps reading these settings from the session that opened it, so a dedicated session is used.
    The result belongs to the caller's session, whose explicit settings take precedence.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "32k",
    }
    reader_session = spark.newSession()
    view_name = f"files_{uuid4().hex}"
    overrides = spark.conf.getAll.items() - reader_session.conf.getAll.items()
    for key, value in (
        _filter_unset_settings(spark, settings) | dict(overrides)
    ).items():
        reader_session.conf.set(key, value)
    read_fn(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of idle cores.

    Returns their results in order. If a step fails, its error is raised after all steps finish.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
