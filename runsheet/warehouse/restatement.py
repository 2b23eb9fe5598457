"""Corrections to stored dimensions and facts.

Each operation computes its changes first, rewrites only the loads that contain a changed fact, and
returns the changes. All operations are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.operators.corrections import (
    resolve_county_corrections,
    get_latest_revisions,
    with_corrected_county,
    with_survivor_key,
)
from runsheet.operators.dimensions import apply_scd1_updates, with_member_keys
from runsheet.operators.repeats import find_superseded_facts
from runsheet.runtime import materialize
from runsheet.schema import (
    BATCH,
    DIM_COMPLAINT,
    COUNTY,
    DIMENSION_KEYS,
    DIM_GEOGRAPHY,
    INCIDENT_KEY,
    LOAD,
    RUN_COLUMNS,
)
from runsheet.sources.catalog import Table
from runsheet.warehouse.layout import collect_load_names
from runsheet.warehouse.store import Warehouse


def _restate_facts(
    warehouse: Warehouse,
    transform: Callable[[DataFrame], DataFrame],
    is_changed: Column,
    output_columns: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` to the stored facts and return ``output_columns`` for the changed rows."""
    changes_df = materialize(
        transform(warehouse.facts.read())
        .filter(is_changed)
        .select(*output_columns, LOAD)
    )
    warehouse.facts.write(
        transform(warehouse.facts.read(collect_load_names(changes_df)))
    )
    return changes_df.drop(LOAD)


def backfill_keys(warehouse: Warehouse, null_safe: bool = False) -> DataFrame:
    """Backfill foreign keys that are null because of late-arriving dimension members.

    With ``null_safe``, facts with a null provider structure or service are also matched.
    """
    stored_key_names = {key: f"_stored_{key}" for key in DIMENSION_KEYS}
    coalesced_keys = {
        key: F.coalesce(stored_key, key) for key, stored_key in stored_key_names.items()
    }
    filled_flags = [
        (F.isnull(stored_key) & F.isnotnull(key)).cast("int")
        for key, stored_key in stored_key_names.items()
    ]

    def fill_missing_keys(facts_df: DataFrame) -> DataFrame:
        keyed_df = with_member_keys(
            facts_df.withColumnsRenamed(stored_key_names),
            warehouse.members(),
            null_safe,
        )
        return keyed_df.withColumn("keys_filled", sum(filled_flags)).withColumns(
            coalesced_keys
        )

    output_columns = [INCIDENT_KEY, *DIMENSION_KEYS, "keys_filled"]
    return _restate_facts(
        warehouse, fill_missing_keys, F.col("keys_filled") > 0, output_columns
    )


def drop_superseded_facts(warehouse: Warehouse) -> DataFrame:
    """Delete facts that a later batch reloaded, first recording them in ``dropped_facts``."""
    facts_df = warehouse.facts.read().select(INCIDENT_KEY, BATCH, LOAD, *RUN_COLUMNS)
    superseded_df = find_superseded_facts(facts_df)
    dropped_df = superseded_df.drop(LOAD)
    affected_loads = collect_load_names(superseded_df)

    audit_table = Table(warehouse.operations, "dropped_facts", dropped_df.schema)
    audit_table.append(dropped_df.join(audit_table.read(), INCIDENT_KEY, "left_anti"))
    remaining_df = warehouse.facts.read(affected_loads).join(
        dropped_df, INCIDENT_KEY, "left_anti"
    )
    warehouse.facts.write(remaining_df, affected_loads)
    return dropped_df


def revise_complaints(warehouse: Warehouse, revisions_df: DataFrame) -> DataFrame:
    """Apply code list revisions (SCD Type 1) and return all members with their ``change_kind``."""
    table = warehouse.dimensions[DIM_COMPLAINT]
    revised_df = materialize(
        apply_scd1_updates(
            table.read(), get_latest_revisions(revisions_df), DIM_COMPLAINT
        )
    )
    table.replace(revised_df)
    return revised_df


def correct_counties(warehouse: Warehouse, corrections_df: DataFrame) -> DataFrame:
    """Rename counties in the dimension and facts (SCD Type 1), merging any resulting duplicate members.

    Cyclic corrections are skipped and written to the ``looping_corrections`` table.
    """
    geography_table = warehouse.dimensions[DIM_GEOGRAPHY]
    key = DIM_GEOGRAPHY.key
    county_mapping_df = resolve_county_corrections(corrections_df)
    members_df = materialize(
        with_survivor_key(
            with_corrected_county(geography_table.read(), county_mapping_df)
        )
    )

    def apply_corrections(facts_df: DataFrame) -> DataFrame:
        return (
            with_corrected_county(facts_df, county_mapping_df)
            .join(members_df.select(key, "survivor_key"), key, "left")
            .withColumns({"old_key": F.col(key), key: F.coalesce("survivor_key", key)})
        )

    is_unchanged = F.equal_null("old_county", COUNTY) & F.equal_null("old_key", key)
    output_columns = [INCIDENT_KEY, "old_county", "old_key", COUNTY, key]
    # Restate the facts first: the old dimension is needed to resolve their survivor keys.
    changes_df = _restate_facts(
        warehouse, apply_corrections, ~is_unchanged, output_columns
    )
    geography_table.replace(members_df.filter(F.col(key) == F.col("survivor_key")))

    cyclic_df = county_mapping_df.filter("loops").select("old_county")
    Table(warehouse.operations, "looping_corrections", cyclic_df.schema).replace(
        cyclic_df
    )
    return changes_df
