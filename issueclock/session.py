"""Spark session setup, the shared working directory, and helpers for running actions."""

import atexit
import re
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A job runs more plans than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    local_memory: str | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one given to ``spark-submit``.

    ``local_memory`` sets the driver memory, which sizes the single JVM used in local mode.
    """
    builder = SparkSession.builder.appName("issueclock")
    if master:
        builder = builder.master(master)
    if local_memory:
        builder = builder.config("spark.driver.memory", local_memory)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory removed on exit.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    shared_dir = tempfile.mkdtemp(prefix="issueclock-")
    atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    context.setCheckpointDir(shared_dir)
    return context.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def using_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the session's number of shuffle partitions."""
    with _settings_lock:
        previous_count = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, count)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_SETTING, previous_count)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
