"""Backfill a new stream by replaying a stored table through a streaming writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runsheet.runtime import ScratchDir
from runsheet.session import BULK_WRITE_CONF, session_defaults
from runsheet.sources.drop_folder import DropFolder, restore_files
from runsheet.streaming.sinks import start

WAVE = "wave"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Backfill:
    """Hash-partitions a table into waves and moves them one at a time into a stream's source folder.

    Waves do not follow any ordering in the data. The query is stopped before the last wave and resumed
    from its checkpoint, which verifies that the stream can be handed over to its long-running job.
    """

    def __init__(self, df: DataFrame, num_waves: int = 3):
        self.spark = df.sparkSession
        self._rows = df
        self._in_waves = df.withColumn(WAVE, F.pmod(F.xxhash64(*df.columns), num_waves))
        self._scratch = ScratchDir(self.spark)
        self._waiting, self._inbox = self._scratch / "waiting", self._scratch / "inbox"
        self._checkpoint = self._scratch / "checkpoint"
        self._inbox.create()

    def as_rows(self) -> DataFrame:
        """Stage the table as Parquet and return a streaming DataFrame of its rows."""
        with session_defaults(self.spark, BULK_WRITE_CONF):
            self._in_waves.write.partitionBy(WAVE).parquet(self._waiting.path)
        reader = self.spark.readStream.schema(self._rows.schema)
        return reader.option("recursiveFileLookup", True).parquet(self._inbox.path)

    def as_files(self) -> DropFolder:
        """Stage a table of archived CSV texts as files and return the drop folder they will arrive in."""
        manifest_df = restore_files(
            self._in_waves, self._waiting.path, folder_per=[WAVE]
        )
        return DropFolder(self.spark, self._inbox.path, manifest_df)

    def run(self, writer: DataStreamWriter) -> None:
        """Replay all waves and block until ``writer`` has written the last one."""
        waves = self._waiting.names(f"{WAVE}=")
        # Cap listing parallelism; by default Spark launches one task per file in a micro-batch.
        listing_conf = {
            LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        with session_defaults(self.spark, listing_conf):
            self._release(waves[:-1], writer)
            self._release(waves[-1:], writer)

    def _release(self, waves: Sequence[str], writer: DataStreamWriter) -> None:
        query = start(self.spark, writer, self._checkpoint.path)
        try:
            for wave in waves:
                self._scratch.move(f"waiting/{wave}", to=self._inbox / wave)
                query.processAllAvailable()
        finally:
            query.stop()
