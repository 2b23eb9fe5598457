"""The warehouse tables for one environment, and the write operations that keep them consistent."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.provenance import timestamp_literal, utc_now
from runsheet.operators.calendar import CALENDAR_SCHEMA, build_calendar
from runsheet.operators.checks import FACT_CONSTRAINTS
from runsheet.operators.cleaning import (
    RAW_VALUES_COLUMN,
    REJECT_REASON_COLUMN,
    get_rejected_rows,
    validate,
)
from runsheet.operators.constraints import enforce_checks, require_unique
from runsheet.operators.dimensions import (
    ADDED_BY_BATCH_COLUMN,
    get_distinct_dimension_values,
    normalized_natural_key,
    build_new_members,
    with_member_keys,
)
from runsheet.operators.keys import get_max_key, with_surrogate_keys
from runsheet.runtime import ScratchDir, run_concurrently
from runsheet.schema import (
    AGENCY,
    BATCH,
    BATCH_ID_SCHEMA,
    BIGINT,
    BOOLEAN,
    DATE,
    DIMENSIONS,
    DOUBLE,
    FACT_SCHEMA,
    INCIDENT_KEY,
    LOAD,
    LOADED_AT,
    PROVENANCE_SCHEMA,
    RAW_RUN_SCHEMA,
    SMALLINT,
    STRING,
    TIMESTAMP,
    TYPED_RUN_SCHEMA,
    Dimension,
    columns,
)
from runsheet.session import small_scan_partitions
from runsheet.sources.catalog import LoadPartitionedTable, Namespace, Table
from runsheet.sources.csv_format import VERBATIM_CSV_OPTIONS
from runsheet.sources.filesystem import Folder
from runsheet.warehouse.fact_table import ATTACHMENTS_SCHEMA, FactTable
from runsheet.warehouse.layout import (
    ADOPTED_SUFFIX,
    REJECT_FILE,
    date_sort_key,
    with_batch_load,
    reject_file_name,
)

ENVIRONMENTS = ("dev", "test", "prod")
# Reserved partition for rejected rows in a Silver draft. It cannot collide with a load name.
REJECTED_SUFFIX = "~rejected"

BRONZE_SCHEMA = columns(BATCH_ID_SCHEMA, RAW_RUN_SCHEMA, PROVENANCE_SCHEMA)
SILVER_SCHEMA = columns(BATCH_ID_SCHEMA, TYPED_RUN_SCHEMA, PROVENANCE_SCHEMA)
REJECTS_SCHEMA = columns(BATCH_ID_SCHEMA, RAW_RUN_SCHEMA, reject_reason=STRING)
QUARANTINE_SCHEMA = columns(BATCH_ID_SCHEMA, TYPED_RUN_SCHEMA, failed_checks=STRING)
INTAKE_SCHEMA = columns(
    BATCH_ID_SCHEMA, source_file=STRING, extracted=BIGINT, refusal=STRING
)
CHECK_RESULTS_SCHEMA = columns(
    BATCH_ID_SCHEMA,
    check_name=STRING,
    severity=STRING,
    observed=BIGINT,
    status=STRING,
    batch_passed=BOOLEAN,
    batch_rows=BIGINT,
    loaded_on=DATE,
)
RUN_COUNT_COLUMNS = ("extracted", "staged_raw", "staged_clean", "rejected", "loaded")
RUN_LOG_SCHEMA = columns(
    BATCH_ID_SCHEMA,
    source_file=STRING,
    source_year=SMALLINT,
    started_at=TIMESTAMP,
    from_date=DATE,
    status=STRING,
    failed_at=STRING,
    failure=STRING,
    warnings=STRING,
    **dict.fromkeys(RUN_COUNT_COLUMNS, BIGINT),
    reject_path=STRING,
    elapsed_seconds=DOUBLE,
    logged_at=TIMESTAMP,
)
ROLLBACKS_SCHEMA = columns(BATCH_ID_SCHEMA, rolled_back_at=TIMESTAMP)


class Warehouse:
    """An environment under ``root``. Opening it creates missing tables and never alters existing ones.

    ``<environment>_ems`` holds the seven analytics tables: Bronze, Silver, the calendar, three
    dimensions and the fact table. Operational tables, such as rejects and the run log, are created
    lazily in ``<environment>_ems_ops``. ``prefix`` avoids namespace collisions when several roots
    share a catalog. If ``reject_dir`` is set, every load also exports its reject files there.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "dev",
        prefix: str = "",
        reject_dir: str | None = None,
    ):
        if environment not in ENVIRONMENTS:
            raise ValueError(f"unknown environment {environment!r}")
        self.spark = spark
        self.root = root
        self.environment = environment
        self.prefix = prefix
        self.reject_dir = reject_dir
        self.namespace = self._open_namespace(f"{environment}_ems")
        self.bronze = LoadPartitionedTable(self.namespace, "bronze_runs", BRONZE_SCHEMA)
        self.silver = LoadPartitionedTable(self.namespace, "silver_runs", SILVER_SCHEMA)
        self.calendar = Table(self.namespace, "dim_calendar", CALENDAR_SCHEMA)
        self.dimensions = {
            dim: Table(
                self.namespace,
                dim.table,
                columns(dim.schema, **{ADDED_BY_BATCH_COLUMN: BIGINT}),
            )
            for dim in DIMENSIONS
        }
        self.facts = FactTable(
            self.namespace, "incident_facts", lambda: self._attachments
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a scratch directory that lasts until the application ends."""
        scratch = ScratchDir(spark)
        return cls(spark, scratch.path, prefix=scratch.catalog_prefix)

    def reopened(self) -> Warehouse:
        """Return a new instance for the same warehouse, without this one's in-memory state."""
        return Warehouse(
            self.spark, self.root, self.environment, self.prefix, self.reject_dir
        )

    def _open_namespace(self, name: str) -> Namespace:
        return Namespace(self.prefix + name, Folder(self.spark, self.root) / name)

    @cached_property
    def operations(self) -> Namespace:
        return self._open_namespace(f"{self.environment}_ems_ops")

    @cached_property
    def intake(self) -> LoadPartitionedTable:
        """Log of validated source files, with the record count and any rejection reason."""
        return LoadPartitionedTable(self.operations, "intake", INTAKE_SCHEMA)

    @cached_property
    def rejects(self) -> LoadPartitionedTable:
        """Rows that failed row-level validation, stored as CSV with headers for the data provider."""
        return LoadPartitionedTable(
            self.operations,
            "rejects",
            REJECTS_SCHEMA,
            "csv",
            VERBATIM_CSV_OPTIONS,
            REJECT_FILE,
        )

    @cached_property
    def check_results(self) -> LoadPartitionedTable:
        return LoadPartitionedTable(
            self.operations, "check_results", CHECK_RESULTS_SCHEMA
        )

    @cached_property
    def quarantine(self) -> LoadPartitionedTable:
        """Typed rows excluded from Gold because they failed a hard data quality check."""
        return LoadPartitionedTable(self.operations, "quarantine", QUARANTINE_SCHEMA)

    @cached_property
    def run_log(self) -> LoadPartitionedTable:
        return LoadPartitionedTable(self.operations, "run_log", RUN_LOG_SCHEMA)

    @cached_property
    def rollbacks(self) -> Table:
        return Table(self.operations, "rollbacks", ROLLBACKS_SCHEMA)

    def rolled_back(self) -> DataFrame:
        """Return the IDs of batches that were rolled back and have not been reloaded since."""
        rollbacks_df = self.rollbacks.read()
        run_log_df = self.run_log.read()
        is_reloaded = (rollbacks_df[BATCH] == run_log_df[BATCH]) & (
            run_log_df.logged_at > rollbacks_df.rolled_back_at
        )
        return rollbacks_df.join(run_log_df, is_reloaded, "left_anti").select(BATCH)

    @cached_property
    def _attachments(self) -> Table:
        return Table(self.operations, "attached_facts", ATTACHMENTS_SCHEMA)

    @cached_property
    def _key_mark(self) -> Table:
        return Table(self.operations, "incident_key_mark", columns(incident_key=BIGINT))

    def layers(self) -> list[list[LoadPartitionedTable]]:
        """Return the tables holding a load's rows and validation results, grouped in write order."""
        return [
            [self.bronze],
            [self.intake, self.silver, self.rejects, self.quarantine],
            [self.check_results],
            [self.facts],
        ]

    def retired_folders(self) -> list[str]:
        """Return the directories of superseded or failed writes, which can be deleted to free space."""
        tables = [*chain.from_iterable(self.layers()), self.run_log]
        tables += [self.calendar, *self.dimensions.values(), self._key_mark]
        return [folder.path for table in tables for folder in table.retired()]

    def members(self) -> dict[Dimension, DataFrame]:
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def adopt(
        self,
        dimensions: Mapping[Dimension, DataFrame] | None = None,
        facts: DataFrame | str | None = None,
        silver: DataFrame | None = None,
        bronze: DataFrame | None = None,
    ) -> Warehouse:
        """Import tables from another system, preserving keys and filling missing columns with null.

        Only empty tables are populated, so existing data is never overwritten. If ``facts`` is the
        path of a Parquet table, it is attached in place instead of copied.
        """
        write_tasks = []
        if facts is not None and not self.facts.loads():
            self._take_key_mark()
            if isinstance(facts, str):
                write_tasks.append(partial(self.facts.attach, facts))
            else:
                write_tasks.append(
                    partial(
                        self.facts.write,
                        with_batch_load(facts.to(FACT_SCHEMA), ADOPTED_SUFFIX),
                    )
                )
        for table, df in ((self.silver, silver), (self.bronze, bronze)):
            if df is not None and not table.loads():
                write_tasks.append(
                    partial(table.write, with_batch_load(df.to(table.schema)))
                )
        for dimension, members_df in (dimensions or {}).items():
            dim_table = self.dimensions[dimension]
            if dim_table.is_empty():
                write_tasks.append(
                    partial(dim_table.replace, members_df.to(dim_table.schema))
                )
        run_concurrently(self.spark, write_tasks)
        return self

    def write_rejects(self, rejects_df: DataFrame, loads: Collection[str] = ()) -> None:
        # Rejects are sparse, so rebalance to avoid writing one small file per task.
        self.rejects.write(
            rejects_df.hint("rebalance", LOAD).select("*", reject_file_name()), loads
        )

    def write_silver(self, bronze_df: DataFrame, loads: Collection[str] = ()) -> None:
        """Clean Bronze rows and write Silver and the rejects, overwriting the ``loads`` partitions.

        The input is read and cleaned in a single pass. The few rejected rows are staged in their own
        partition of the Silver draft, then moved to CSV files before the draft is published.
        """
        is_rejected = F.isnotnull(REJECT_REASON_COLUMN)
        load_col = F.col(LOAD)
        routed_df = validate(bronze_df).withColumns(
            {
                "origin": F.when(is_rejected, load_col),
                LOAD: F.when(is_rejected, REJECTED_SUFFIX).otherwise(load_col),
            }
        )
        with small_scan_partitions(routed_df.sparkSession):
            draft = self.silver.draft(
                routed_df, notes=[REJECT_REASON_COLUMN, RAW_VALUES_COLUMN, "origin"]
            )
        rejected_df = draft.read([REJECTED_SUFFIX]).withColumn(LOAD, F.col("origin"))
        self.write_rejects(get_rejected_rows(rejected_df), loads)
        draft.discard([REJECTED_SUFFIX])
        self.silver.publish(draft, loads)

    def fill_calendar(self) -> None:
        if self.calendar.is_empty():
            self.calendar.replace(build_calendar(self.spark))

    def merge_members(
        self,
        typed_df: DataFrame,
        load_dates_df: DataFrame,
        dimensions: Sequence[Dimension] = DIMENSIONS,
    ) -> None:
        """Insert new dimension members from ``typed_df``. Existing members are never updated.

        The input is read once. Nothing is written until the new members of every dimension have been
        computed and checked for uniqueness. A retry after a failure inserts only the missing members.
        """
        with ScratchDir(self.spark) as scratch:
            distinct_values_df = scratch.keep(
                get_distinct_dimension_values(typed_df, dimensions)
            )

            def prepare_new_members(dimension: Dimension) -> DataFrame | None:
                existing_df = self.dimensions[dimension].read()
                candidates_df = distinct_values_df.filter(
                    F.col("dimension") == dimension.name
                )
                new_members_df = scratch.keep(
                    build_new_members(
                        candidates_df, existing_df, dimension, load_dates_df
                    )
                )
                unique_keys = [dimension.key], normalized_natural_key(dimension)
                row_count = require_unique(
                    new_members_df, dimension.table, *unique_keys
                )
                return new_members_df if row_count else None

            new_member_dfs = run_concurrently(
                self.spark, (partial(prepare_new_members, dim) for dim in dimensions)
            )
            append_tasks = (
                partial(self.dimensions[dimension].append, new_members_df)
                for dimension, new_members_df in zip(dimensions, new_member_dfs)
                if new_members_df is not None
            )
            run_concurrently(self.spark, append_tasks)

    def write_dimensions(self, typed_df: DataFrame, load_dates_df: DataFrame) -> None:
        """Update all four dimensions, including the calendar, for the rows in ``typed_df``."""
        merge_task = partial(self.merge_members, typed_df, load_dates_df)
        run_concurrently(self.spark, [merge_task, self.fill_calendar])

    def write_facts(self, typed_df: DataFrame, loads: Collection[str]) -> None:
        """Write one fact per row of ``typed_df``, overwriting any existing facts for ``loads``."""
        max_key = self._take_key_mark()
        if max_key is None:
            max_key = get_max_key(self.facts.read(), INCIDENT_KEY).first()[INCIDENT_KEY]
        facts_df = with_member_keys(typed_df, self.members()).withColumns(
            {AGENCY: F.lit(None).cast(BIGINT), LOADED_AT: timestamp_literal(utc_now())}
        )
        # Sort by date within files so Parquet statistics let date-range queries skip most of a load.
        facts_df = with_surrogate_keys(
            facts_df.sortWithinPartitions(date_sort_key()), INCIDENT_KEY, max_key
        )
        with small_scan_partitions(facts_df.sparkSession):
            self.facts.write(
                enforce_checks(facts_df, FACT_CONSTRAINTS, through=INCIDENT_KEY), loads
            )

        max_written_key_df = get_max_key(self.facts.read(loads), INCIDENT_KEY)
        high_water_mark = F.greatest(INCIDENT_KEY, F.lit(max_key))
        self._key_mark.replace(
            max_written_key_df.withColumn(INCIDENT_KEY, high_water_mark)
        )

    def _take_key_mark(self) -> int | None:
        """Return and clear the fact key high-water mark, or return None if none is stored.

        The mark avoids a full scan of the fact table. It stays cleared while facts are written, so
        a crash cannot leave a stale value that is too low.
        """
        mark_df = self._key_mark.read()
        mark_row = mark_df.first()
        if mark_row is None:
            return None
        self._key_mark.replace(mark_df.filter(F.lit(False)))
        return mark_row[INCIDENT_KEY]
