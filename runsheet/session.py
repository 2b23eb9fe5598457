"""Spark session configuration. The library works with any session; these settings only tune performance."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_WIDE_ROW_CONF = {
    # Concurrent writers avoid sorting each task's rows by partition before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Run data compresses so well that the 4 MiB default is seconds of work and skews task sizes.
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    # The JVM does not JIT-compile larger methods, so such stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Settings for jobs that write entire batches.
BULK_WRITE_CONF = {
    **_WIDE_ROW_CONF,
    # Rewriting 128 MiB of run data takes minutes, so a straggler task would leave most cores idle.
    "spark.sql.files.maxPartitionBytes": str(16 * 1024 * 1024),
}
TASKS_PER_CORE = 8
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every Column doubles the time to build a 22-field plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles about 300 classes, which the default cache size of 100 would evict before reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **_WIDE_ROW_CONF,
}

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = Lock()


def get_or_create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("runsheet").config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily split file scans into several tasks per core, as far as row groups allow.

    Spark targets one task per core, but whole files rarely pack that evenly. The leftover tasks
    then double the scan time while the other cores are idle.
    """
    min_partitions = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return session_defaults(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session.

    Contexts may overlap, including across threads. Settings are reference-counted: each keeps the
    value from the first context and is unset when the last one exits.
    """
    acquired_keys = []
    with _conf_ref_counts_lock:
        for key, value in settings.items():
            if (spark, key) in _conf_ref_counts or spark.conf.get(key, None) is None:
                if (spark, key) not in _conf_ref_counts:
                    spark.conf.set(key, value)
                _conf_ref_counts[spark, key] += 1
                acquired_keys.append(key)
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
