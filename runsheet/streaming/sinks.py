"""Streaming sinks that write to the warehouse with exactly-once semantics.

After a failure, Spark replays the last micro-batch with the same ID. Every writer here is
idempotent: it either overwrites that micro-batch's load or upserts its rows by key.
A ``stream_name`` is tied to one checkpoint, so a stream with a new checkpoint needs a new name.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from runsheet.functions.provenance import timestamp_literal, utc_now
from runsheet.operators.checks import FACT_CONSTRAINTS, NOT_NULL_CHECKS, split_by_checks
from runsheet.operators.dimensions import get_earliest_load_dates
from runsheet.operators.frames import join_null_safe
from runsheet.runtime import ScratchDir, run_concurrently, is_single_process
from runsheet.schema import BATCH, LOAD, LOADED_AT
from runsheet.session import BULK_WRITE_CONF, session_defaults
from runsheet.sources.catalog import LoadPartitionedTable
from runsheet.sources.csv_format import NO_HEADER
from runsheet.sources.drop_folder import IncomingFiles, DropFolder
from runsheet.warehouse.deliveries import land_folder, load_folder
from runsheet.warehouse.layout import with_shared_load, collect_load_names
from runsheet.warehouse.store import BRONZE_SCHEMA, Warehouse

# Without a watermark, state can outgrow the heap, so store it in RocksDB.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint. Session state store settings take precedence."""
    conf = STATE_STORE_CONF | BULK_WRITE_CONF
    if is_single_process(spark):
        # Each shuffle partition opens its own state store, and streams never coalesce partitions.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_defaults(spark, conf):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def build_append_writer(
    df: DataFrame, table: LoadPartitionedTable, stream_name: str
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to ``table`` as a separate load."""

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        table.write(with_shared_load(batch_df, f"{stream_name}-{micro_batch_id}"))

    return df.writeStream.foreachBatch(write_batch)


def build_upsert_writer(
    aggregates_df: DataFrame,
    table: LoadPartitionedTable,
    keys: Sequence[str],
    num_buckets: int = 16,
) -> DataStreamWriter:
    """Build a writer that upserts the updated groups of a streaming aggregation into ``table``.

    Groups are hash-partitioned into ``num_buckets`` loads, and a micro-batch rewrites only the
    affected ones. Choose ``num_buckets`` for the table's eventual size; it cannot be changed later.
    """
    bucket = F.format_string("bucket-%d", F.pmod(F.xxhash64(*keys), num_buckets))

    def write_batch(batch_df: DataFrame, _micro_batch_id: int) -> None:
        with ScratchDir(table.spark) as scratch:
            updates_df = scratch.keep(batch_df.withColumn(LOAD, bucket))
            unchanged_df = join_null_safe(
                table.read(collect_load_names(updates_df)),
                updates_df,
                keys,
                "left_anti",
            )
            table.write(unchanged_df.unionByName(updates_df).hint("rebalance", LOAD))

    return aggregates_df.writeStream.outputMode("update").foreachBatch(write_batch)


def build_row_staging_writer(
    feed_df: DataFrame, warehouse: Warehouse, stream_name: str
) -> DataStreamWriter:
    """Build a writer that lands raw rows in Bronze, then splits them into Silver and rejects."""

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        load = f"{stream_name}-{micro_batch_id}"
        bronze_df = batch_df.withColumn(LOADED_AT, timestamp_literal(utc_now())).to(
            BRONZE_SCHEMA
        )
        warehouse.bronze.write(with_shared_load(bronze_df, load))
        warehouse.write_silver(warehouse.bronze.read([load]))

    return feed_df.writeStream.foreachBatch(write_batch)


def _collect_batch_files(
    folder: DropFolder, batch_df: DataFrame, warehouse: Warehouse, load: str
) -> IncomingFiles:
    """Return a micro-batch's files, plus any zero-byte files not yet recorded by another load."""
    files_df, paths = folder.arrivals(batch_df)
    recorded_df = warehouse.intake.read().filter(
        (F.col(LOAD) != load) & (F.col("refusal") == NO_HEADER)
    )
    return IncomingFiles(
        files_df.join(recorded_df, files_df.file_id == recorded_df[BATCH], "left_anti"),
        paths,
    )


def build_file_staging_writer(
    folder: DropFolder, warehouse: Warehouse, stream_name: str
) -> DataStreamWriter:
    """Build a writer that validates files, logs each in the intake table and stages valid ones."""

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        load = f"{stream_name}-{micro_batch_id}"
        incoming_files = _collect_batch_files(folder, batch_df, warehouse, load)
        warehouse.write_silver(land_folder(warehouse, incoming_files, load))

    return folder.watch().writeStream.foreachBatch(write_batch)


def build_file_load_writer(
    folder: DropFolder,
    warehouse: Warehouse,
    stream_name: str,
    from_date: date | None = None,
) -> DataStreamWriter:
    """Build a writer that loads incoming files through to Gold.

    Each file is validated, checked by the quality gate and logged as its own batch.
    """

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        load = f"{stream_name}-{micro_batch_id}"
        load_folder(
            warehouse,
            _collect_batch_files(folder, batch_df, warehouse, load),
            load,
            from_date,
        )

    return folder.watch().writeStream.foreachBatch(write_batch)


def build_gold_writer(
    staged_df: DataFrame, warehouse: Warehouse, stream_name: str
) -> DataStreamWriter:
    """Build a writer that loads typed rows into the star schema, dimensions before facts.

    The quality gate needs a complete batch, which a stream lacks, so rows that violate a constraint
    are quarantined individually.
    """

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        load = f"{stream_name}-{micro_batch_id}"
        with ScratchDir(warehouse.spark) as scratch:
            load_df = with_shared_load(scratch.keep(batch_df), load)
            valid_df, invalid_df = split_by_checks(
                load_df, NOT_NULL_CHECKS + FACT_CONSTRAINTS
            )
            write_tasks = [
                partial(warehouse.quarantine.write, invalid_df),
                partial(
                    warehouse.write_dimensions,
                    valid_df,
                    get_earliest_load_dates(valid_df),
                ),
            ]
            run_concurrently(warehouse.spark, write_tasks)
            warehouse.write_facts(valid_df, [load])

    return staged_df.writeStream.foreachBatch(write_batch)
