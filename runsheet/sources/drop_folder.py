"""Batch and streaming file discovery for the drop folder where stations deliver CSV files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from runsheet.functions.provenance import decode_uri_path
from runsheet.operators.frames import create_local_df
from runsheet.runtime import ScratchDir, materialize
from runsheet.schema import BIGINT, INT, STRING, columns
from runsheet.sources.csv_texts import TEXT
from runsheet.sources.filesystem import Folder, list_input_files, escape_glob

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_SCHEMA = columns(file=STRING, modified=BIGINT)
# Spark appends a line separator to every file. A bare LF would combine with a trailing CR in the text.
TRAILING_LINE_SEP = "\r\n"
ONE_FILE_PER_ROW_OPTIONS = {"maxRecordsPerFile": "1", "lineSep": TRAILING_LINE_SEP}
MOUNTED = "file:"
# A restored file is identified by its shard folder and the file number that Spark assigns within it.
RESTORED_PATH_PATTERN = r"/shard=([^/]+)/[^/]*\.c(\d+)\.txt$"


class IncomingFiles(NamedTuple):
    """Files to load, and the file or directory ``paths`` to read them from.

    ``files`` has the columns ``file`` (the URI), ``file_id``, ``source_file`` and ``received_at``.
    """

    files: DataFrame
    paths: Sequence[str]


@dataclass(frozen=True)
class DropFolder:
    """Lists files without opening them, so files of any size are supported, including empty ones.

    A file is identified by its path and modification time. For files from ``restore_files``, the
    ``manifest`` provides the original ID, name and arrival time instead.
    """

    spark: SparkSession
    path: str
    manifest: DataFrame | None = None

    def _listing(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        pattern = escape_glob(self.path)
        files_df = reader.load(
            pattern, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        modified_ms = F.unix_millis("_metadata.file_modification_time")
        return files_df.select("_metadata.file_path", modified_ms).toDF(
            *LISTING_SCHEMA.names
        )

    def _empty_files(self, listing_df: DataFrame) -> DataFrame:
        """Return the zero-byte files, which Spark lists but produces no rows for."""
        input_files = ({"file": uri} for uri in list_input_files(listing_df))
        skipped_df = create_local_df(self.spark, input_files, LISTING_SCHEMA).join(
            listing_df, "file", "left_anti"
        )
        empty_files = (
            {
                "file": row.file,
                "modified": Folder(self.spark, unquote(row.file)).modified_at(),
            }
            for row in skipped_df.collect()
        )
        return create_local_df(self.spark, empty_files, LISTING_SCHEMA)

    def _identified(self, files_df: DataFrame) -> DataFrame:
        file_uri = F.col("file")
        if self.manifest is None:
            path = decode_uri_path(file_uri)
            modified_at = F.timestamp_millis("modified")
            return files_df.select(
                file_uri,
                F.shiftrightunsigned(F.xxhash64(path, modified_at), 1).alias("file_id"),
                path.alias("source_file"),
                F.convert_timezone(None, F.lit("UTC"), modified_at).alias(
                    "received_at"
                ),
            )
        shard, file_number = (
            F.regexp_extract(file_uri, RESTORED_PATH_PATTERN, group) for group in (1, 2)
        )
        keyed_df = files_df.select(
            file_uri, shard.alias("shard"), file_number.cast(INT).alias("number")
        )
        return keyed_df.join(self.manifest, ["shard", "number"]).drop("shard", "number")

    def watch(self) -> DataFrame:
        """Return a streaming listing of new files. Pass each micro-batch to ``arrivals``."""
        return self._listing(self.spark.readStream)

    def arrivals(self, micro_batch_df: DataFrame | None = None) -> IncomingFiles:
        """Return all current files or, given a micro-batch, its files plus all zero-byte files."""
        listing_df = self._listing(self.spark.read)
        files_df, paths = listing_df, [self.path]
        if micro_batch_df is not None:
            # Safe to collect: Spark has just listed the same paths to plan the micro-batch.
            batch_files = [row.asDict() for row in micro_batch_df.collect()]
            files_df = create_local_df(self.spark, batch_files, LISTING_SCHEMA)
            paths = [unquote(row["file"]) for row in batch_files]
        return IncomingFiles(
            self._identified(files_df.union(self._empty_files(listing_df))), paths
        )


def _write_to_mounted_disk(
    files_df: DataFrame, root: Path, folder_per: Sequence[str]
) -> None:
    """Write files directly from the executors, mirroring the layout and numbering of Spark's text writer.

    Without its native library, Hadoop spawns a process for every file it creates on a mounted
    disk, which takes longer than loading a small file. Task retries are idempotent.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        temp_name = f".{uuid.uuid4().hex}"
        for relative_path, content in rows:
            target_path = root / relative_path
            target_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = target_path.with_name(temp_name)
            temp_path.write_bytes(content)
            temp_path.replace(target_path)

    partition_dirs = (
        F.format_string("%s=%s", F.lit(name), F.url_encode(name)) for name in folder_per
    )
    relative_path = F.concat_ws(
        "/", *partition_dirs, F.format_string("part.c%03d.txt", "number")
    )
    content = F.concat_ws("", TEXT, F.lit(TRAILING_LINE_SEP)).cast("binary")
    root.mkdir(parents=True)
    files_df.select(relative_path, content).foreachPartition(write_partition)


def restore_files(
    archive_df: DataFrame, folder: str, folder_per: Sequence[str] = ()
) -> DataFrame:
    """Write each row's ``csv_text`` to a separate file and return the file manifest.

    Files are sharded into one subfolder per task, which is much cheaper to list than one per file.
    """
    num_shards = archive_df.sparkSession.sparkContext.defaultParallelism
    shard = F.concat_ws("-", *folder_per, F.pmod(F.hash("file_id"), num_shards))
    sharded_df = archive_df.withColumn("shard", shard)
    file_number = (
        F.row_number().over(Window.partitionBy("shard").orderBy("file_id")) - 1
    )
    numbered_df = sharded_df.withColumn("number", file_number)
    partition_cols = [*folder_per, "shard"]
    path = Folder(archive_df.sparkSession, folder).path
    if path.startswith(MOUNTED):
        _write_to_mounted_disk(
            numbered_df, Path(path.removeprefix(MOUNTED)), partition_cols
        )
    else:
        (
            sharded_df.repartition(num_shards, "file_id")
            .sortWithinPartitions(*partition_cols, "file_id")
            .select(*partition_cols, TEXT)
            .write.options(**ONE_FILE_PER_ROW_OPTIONS)
            .partitionBy(*partition_cols)
            .text(folder)
        )
    return materialize(
        numbered_df.select("shard", "number", "file_id", "source_file", "received_at")
    )


def unpack_archive(archive_df: DataFrame) -> IncomingFiles:
    """Restore the files of an archive table to a temporary drop folder and list them."""
    folder = (ScratchDir(archive_df.sparkSession) / "drop").path
    return DropFolder(
        archive_df.sparkSession, folder, restore_files(archive_df, folder)
    ).arrivals()
