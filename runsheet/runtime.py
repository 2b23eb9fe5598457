"""Helpers for scratch space on shared storage and for running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from runsheet.session import BULK_WRITE_CONF, session_defaults
from runsheet.sources.filesystem import Folder, OwnedFolder

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_single_process(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


class ScratchDir(OwnedFolder):
    """A uniquely named temporary directory under the cluster's checkpoint directory.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        unique_id = uuid.uuid4().hex[:16]
        super().__init__(
            Folder(spark, _get_checkpoint_root(spark)), f"runsheet-{unique_id}"
        )
        self.catalog_prefix = f"scratch_{unique_id}_"
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this directory as Parquet and read it back.

        The result has truncated lineage, survives executor loss, and gives the planner accurate
        size statistics, so Spark broadcasts it only if it really is small.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        with session_defaults(df.sparkSession, BULK_WRITE_CONF):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and persist it to shared storage until the application exits."""
    return ScratchDir(df.sparkSession).keep(df)


class IterationCheckpointer:
    """Checkpoints loop state to shared storage, deleting each copy once the next is written."""

    def __init__(self) -> None:
        self._latest: ScratchDir | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, ScratchDir(df.sparkSession)
        checkpointed = self._latest.keep(df)
        if previous:
            previous.release()
        return checkpointed


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently in the caller's job group, returning results in order.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
