"""Jobs that modify the star schema.

Each job writes to the given warehouse, or to a temporary one by default. Empty warehouse tables
are first seeded from the input directory, which is never written to.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runsheet.operators.corrections import resolve_county_corrections
from runsheet.operators.dimensions import ADDED_BY_BATCH_COLUMN, get_earliest_load_dates
from runsheet.operators.frames import union_all
from runsheet.plans.loads.jobs import FROM_DATE
from runsheet.plans.loads.star_schema import with_star_schema
from runsheet.runtime import materialize
from runsheet.schema import (
    BATCH,
    DIM_COMPLAINT,
    DIMENSION_KEYS,
    DIM_GEOGRAPHY,
    INCIDENT_DATE,
    INCIDENT_KEY,
    DIM_PROVIDER,
    RUN_COLUMNS,
    Dimension,
)
from runsheet.sources.extracts import (
    read_dimensions,
    read_facts,
    read_staged,
    read_table,
    table_path,
)
from runsheet.warehouse import restatement
from runsheet.warehouse.recovery import append_facts
from runsheet.warehouse.store import Warehouse
from runsheet.warehouse.summaries import MonthlySummary


def _merge_staged_into_dimension(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | None,
    dimension: Dimension,
) -> DataFrame:
    """Merge staged rows into a dimension and return it; ``stored_key`` is null for new members."""
    seed_dims = {dimension: read_table(spark, tables_dir, dimension.table)}
    warehouse = (warehouse or Warehouse.temporary(spark)).adopt(seed_dims)
    staged = read_staged(spark, tables_dir)
    warehouse.merge_members(staged, get_earliest_load_dates(staged), [dimension])
    stored_key = F.when(F.isnull(ADDED_BY_BATCH_COLUMN), F.col(dimension.key)).alias(
        "stored_key"
    )
    members = warehouse.dimensions[dimension].read()
    return members.select(*dimension.schema.names, stored_key, ADDED_BY_BATCH_COLUMN)


def _summarize_dimension_growth(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Return the ``inserted`` count and running ``members_after`` total per batch and dimension."""
    first_batch = batches.agg(F.min(BATCH)).scalar()
    dim_dfs = {
        "calendar": warehouse.calendar.read().withColumn(
            ADDED_BY_BATCH_COLUMN, first_batch
        )
    }
    dim_dfs |= {
        dimension.name: members for dimension, members in warehouse.members().items()
    }
    members = union_all(
        df.select(ADDED_BY_BATCH_COLUMN, F.lit(name), F.lit(1)).toDF(
            BATCH, "dimension", "members"
        )
        for name, df in dim_dfs.items()
    )
    zero_counts = batches.select(BATCH, F.explode(F.lit(list(dim_dfs))), F.lit(0))
    # Pre-existing members have a null batch ID, so they sort first in the running total.
    running_total = F.sum("inserted").over(
        Window.partitionBy("dimension").orderBy(BATCH)
    )
    return (
        members.union(zero_counts)
        .groupBy(BATCH, "dimension")
        .agg(F.sum("members").alias("inserted"))
        .withColumn("members_after", running_total)
        .dropna(subset=[BATCH])
    )


def merge_dim_geography(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert new counties from the staged rows into the geography dimension.

    Matching is case-insensitive. A new county keeps the spelling of the first batch containing it,
    and existing members are never updated. Returns the dimension: existing members with their
    ``stored_key``, new ones with the batch that inserted them.
    """
    return _merge_staged_into_dimension(spark, tables_dir, warehouse, DIM_GEOGRAPHY)


def merge_dim_complaint(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert new dispatch complaints into the complaint dimension, each with one body location.

    The location is the alphabetically first in the complaint's first batch, or null if it has none.
    Later batches never update it. Returns the dimension as ``merge_dim_geography`` does.
    """
    return _merge_staged_into_dimension(spark, tables_dir, warehouse, DIM_COMPLAINT)


def merge_dim_provider(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert provider types that have no current member into the provider dimension.

    The natural key is structure, service and level, of which the first two are nullable. A new
    member is effective from its batch's load date; this job never expires a member. Returns the
    dimension as ``merge_dim_geography`` does.
    """
    return _merge_staged_into_dimension(spark, tables_dir, warehouse, DIM_PROVIDER)


def load_dimensions(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse | None = None,
    from_date: date = FROM_DATE,
) -> DataFrame:
    """Populate the calendar and merge all three dimensions from staged incidents since a date.

    Nothing is merged until all new members pass the uniqueness check. Returns one row per staged
    batch and dimension, with the number of members inserted and the resulting dimension size.
    """
    warehouse = (warehouse or Warehouse.temporary(spark)).adopt(
        read_dimensions(spark, tables_dir)
    )
    staged = read_staged(spark, tables_dir)
    batches = materialize(get_earliest_load_dates(staged))
    warehouse.write_dimensions(
        staged.filter(F.col(INCIDENT_DATE) >= from_date), batches
    )
    return _summarize_dimension_growth(warehouse, batches)


def load_fact(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the staged rows to the fact table without updating the dimensions.

    An unmatched county, complaint or provider gets a null foreign key. A batch with negative
    minutes violates the table's constraint and loads nothing. Returns the inserted facts.
    """
    warehouse = with_star_schema(warehouse or Warehouse.temporary(spark), tables_dir)
    inserted = append_facts(warehouse, read_staged(spark, tables_dir))
    return inserted.select(INCIDENT_KEY, BATCH, *RUN_COLUMNS, *DIMENSION_KEYS)


def backfill_fact_keys(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill fact foreign keys left null by late-arriving dimension members.

    Non-null keys never change, and only loads with a backfilled key are rewritten. Returns the
    updated facts with their three keys and the number of keys filled.
    """
    warehouse = with_star_schema(warehouse or Warehouse.temporary(spark), tables_dir)
    return restatement.backfill_keys(warehouse)


def drop_reloaded_facts(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delete duplicate facts caused by a resent file or an overlapping load.

    If a run matches on all 22 fields across batches, only the latest batch's facts are retained.
    Identical facts within a batch are separate runs. Returns the deleted facts, each with the
    batch that retains the run and its number of copies there.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.adopt(facts=table_path(tables_dir, "incident_facts"))
    return restatement.drop_superseded_facts(warehouse)


def refresh_monthly_summary(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh the county-by-month dashboard table.

    Loaded facts are aggregated once. Staged batches are then merged in without rescanning those
    facts, with late-arriving incidents counted in their incident month. Negative minutes do not
    count as timed. Later calls aggregate only what has changed. Returns the stored summary.
    """
    summary = MonthlySummary((warehouse or Warehouse.temporary(spark)).operations)
    summary.refresh(loaded=read_facts(spark, tables_dir))
    summary.refresh(staged=read_staged(spark, tables_dir))
    return summary.read()


def overwrite_complaints(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert code-list revisions into the complaint dimension (SCD Type 1).

    A complaint's latest revision overwrites its body location, even with null, or inserts it if
    it is new. Surrogate keys are preserved and no history is kept. Returns every member with its
    ``change_kind``: 'inserted', 'updated' or 'unchanged'.
    """
    seed_dims = {DIM_COMPLAINT: read_table(spark, tables_dir, DIM_COMPLAINT.table)}
    warehouse = (warehouse or Warehouse.temporary(spark)).adopt(seed_dims)
    revisions = read_table(spark, tables_dir, "complaint_revisions")
    stored_key = F.when(F.col("change_kind") != "inserted", F.col(DIM_COMPLAINT.key))
    return restatement.revise_complaints(warehouse, revisions).select(
        *DIM_COMPLAINT.schema.names, stored_key.alias("stored_key"), "change_kind"
    )


def resolve_county_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve chains of county corrections to each county's final name.

    Only a name's latest correction applies, and mapping a name to itself cancels it. Returns one
    row per corrected name with its ``final_county`` and the number of ``hops``, or with ``loops``
    set if the chain contains a cycle.
    """
    return resolve_county_corrections(
        read_table(spark, tables_dir, "county_corrections")
    )


def apply_county_corrections(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rename corrected counties in the geography dimension and the facts (SCD Type 1).

    Members that resolve to the same name are merged, and their facts are remapped to the surviving
    key. Cyclic corrections are reported and skipped. Returns the updated facts with their old and
    new county and key.
    """
    seed_dims = {DIM_GEOGRAPHY: read_table(spark, tables_dir, DIM_GEOGRAPHY.table)}
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.adopt(seed_dims, table_path(tables_dir, "incident_facts"))
    corrections = read_table(spark, tables_dir, "county_corrections")
    return restatement.correct_counties(warehouse, corrections)
