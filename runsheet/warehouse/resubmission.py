"""Repair rejected rows and load them as follow-up batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.dates import OTHER_FORMATS, build_fixed_width_format, parse_date
from runsheet.functions.minutes import minutes_parse_status, parse_number
from runsheet.runtime import ScratchDir
from runsheet.schema import (
    BATCH,
    BATCH_ID_SCHEMA,
    BIGINT,
    COUNTY,
    DATE,
    DATE_COLUMNS,
    INCIDENT_DATE,
    LOAD,
    LOADED_AT,
    MINUTES_COLUMNS,
    SMALLINT,
    STRING,
    TYPED_RUN_SCHEMA,
    columns,
)
from runsheet.sources.catalog import LoadPartitionedTable
from runsheet.sources.csv_format import VERBATIM_CSV_OPTIONS
from runsheet.sources.filesystem import escape_glob
from runsheet.warehouse.layout import REJECT_FILE, with_shared_load
from runsheet.warehouse.load import RUN, SUCCESS
from runsheet.warehouse.recovery import promote
from runsheet.warehouse.store import REJECTS_SCHEMA, Warehouse

FOLLOW_UP_BATCH = "follow_up_batch_id"
RESUBMISSIONS_SCHEMA = columns(
    columns(BATCH_ID_SCHEMA, reject_file=STRING, reject_reason=STRING),
    TYPED_RUN_SCHEMA,
    outcome=STRING,
    follow_up_batch_id=BIGINT,
)


def repair_rejects(rejects_df: DataFrame, date_format: str) -> DataFrame:
    """Parse date and minutes columns, also accepting ``date_format``. Invalid values become null."""
    formats = (*OTHER_FORMATS, build_fixed_width_format(date_format))
    parsed_columns = {name: parse_date(F.col(name), formats) for name in DATE_COLUMNS}
    for name in MINUTES_COLUMNS:
        minutes = parse_number(F.col(name))
        parsed_columns[name] = F.when(
            minutes_parse_status(minutes) == "ok", minutes.try_cast(SMALLINT)
        )
    return rejects_df.withColumns(parsed_columns)


def _waiting(warehouse: Warehouse, processed_df: DataFrame) -> DataFrame:
    """Return the logged runs whose rejects are pending resubmission, with follow-up batch IDs."""
    file_name = F.regexp_replace("reject_path", f"(?s).*/({REJECT_FILE}=)?", "").alias(
        REJECT_FILE
    )
    follow_up_id = F.shiftrightunsigned(
        F.xxhash64(F.lit(FOLLOW_UP_BATCH), BATCH), 1
    ).alias(FOLLOW_UP_BATCH)
    return (
        warehouse.run_log.read()
        .dropna(subset=["reject_path"])
        .join(
            processed_df.select(BATCH).union(warehouse.rolled_back()).distinct(),
            BATCH,
            "left_anti",
        )
        .select(
            BATCH, "reject_path", file_name, follow_up_id, "source_year", "started_at"
        )
    )


def _read_rejects(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Read the rejected rows of the files listed in ``files_df``.

    Files in the rejects table are read through the table, because their paths change on rewrite.
    """
    is_in_table = F.col("reject_path").contains(f"/{REJECT_FILE}=")
    external_files_df = files_df.filter(~is_in_table)
    paths = external_files_df.select("reject_path").distinct().collect()
    reader = warehouse.spark.read.options(**VERBATIM_CSV_OPTIONS).schema(REJECTS_SCHEMA)
    external_rejects_df = reader.csv([escape_glob(path) for (path,) in paths]).join(
        external_files_df, BATCH
    )
    table_rejects_df = (
        warehouse.rejects.read()
        .select(*REJECTS_SCHEMA.names)
        .join(files_df.filter(is_in_table), BATCH)
    )
    return external_rejects_df.unionByName(table_rejects_df)


def resubmit(warehouse: Warehouse, date_format: str = "DD.MM.YYYY") -> DataFrame:
    """Load the recoverable rows of the reject files in the run log, processing each file only once.

    A batch's rows that have a date and a county after ``repair_rejects`` form a follow-up batch.
    It enters at Silver with the original batch's start time and is checked by the quality gate
    independently. Returns the ``resubmissions`` table: every reject processed so far, with its
    original batch and reject reason, its ``outcome`` ('loaded', 'held' by the quality gate, or
    still 'rejected') and its follow-up batch ID.
    """
    resubmissions_table = LoadPartitionedTable(
        warehouse.operations, "resubmissions", RESUBMISSIONS_SCHEMA
    )
    # Outcomes are written last, so retrying an interrupted call reuses the same load name.
    load = f"resubmitted.{len(resubmissions_table.loads()) + 1}"
    with ScratchDir(warehouse.spark) as scratch:
        pending_files_df = scratch.keep(_waiting(warehouse, resubmissions_table.read()))
        if pending_files_df.isEmpty():
            return resubmissions_table.read().drop(LOAD)
        rejects_df = _read_rejects(warehouse, pending_files_df)
        repaired_df = scratch.keep(
            with_shared_load(repair_rejects(rejects_df, date_format), load)
        )

        is_recoverable = F.isnotnull(INCIDENT_DATE) & F.isnotnull(COUNTY)
        lineage_mapping = {
            BATCH: FOLLOW_UP_BATCH,
            "source_file": "reject_path",
            LOADED_AT: "started_at",
        }
        staged_df = repaired_df.filter(is_recoverable).withColumns(
            {target: F.col(source) for target, source in lineage_mapping.items()}
        )
        warehouse.silver.write(staged_df, [load])
        runs_df = (
            staged_df.withColumn("from_date", F.lit(None).cast(DATE))
            .select(*RUN.names)
            .distinct()
        )
        summaries_df = promote(warehouse, scratch.keep(runs_df))
        run_status_df = summaries_df.select(
            F.col(BATCH).alias(FOLLOW_UP_BATCH), "status"
        )

        passed_gate = F.col("status") == SUCCESS
        outcome_columns = {
            "outcome": F.when(~is_recoverable, "rejected")
            .when(passed_gate, "loaded")
            .otherwise("held"),
            FOLLOW_UP_BATCH: F.when(is_recoverable, F.col(FOLLOW_UP_BATCH)),
        }
        resubmissions_table.write(
            repaired_df.join(run_status_df, FOLLOW_UP_BATCH, "left").withColumns(
                outcome_columns
            )
        )
    return resubmissions_table.read().drop(LOAD)
