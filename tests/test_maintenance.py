"""Check that table updates are persisted, leave unrelated data unchanged, and are idempotent."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from runsheet.plans.history.jobs import apply_level_changes
from runsheet.plans.history.notices import merge_notices_into_history
from runsheet.runtime import materialize
from runsheet.schema import (
    DIM_COMPLAINT,
    DIM_GEOGRAPHY,
    LEVEL_VERSION_SCHEMA,
    DIM_PROVIDER,
    STRING,
    columns,
)
from runsheet.sources.catalog import Namespace, Table
from runsheet.sources.extracts import (
    read_dimensions,
    read_facts,
    read_staged,
    read_table,
)
from runsheet.warehouse import restatement
from runsheet.warehouse.summaries import MonthlySummary
from tests.builders import STARTED_AT, facts, make_df, make_staged_run, table, values
from tests.comparison import assert_matches_statement, assert_same_rows


def geography(spark, *counties):
    members = list(enumerate(counties, 1))
    return {
        DIM_GEOGRAPHY: make_df(
            spark, "geography_key bigint, incident_county string", members
        )
    }


def create_facts_with_geography(spark, *rows):
    column_names = ("incident_county", "geography_key", "etl_batch_id")
    return facts(spark, [dict(zip(column_names, row)) for row in rows])


def read_fact_geography(warehouse):
    return warehouse.facts.read().select(
        "incident_key", "incident_county", "geography_key"
    )


def test_backfill_rewrites_only_loads_with_newly_resolved_keys(spark, warehouse):
    facts_df = create_facts_with_geography(
        spark, ("alder", None, 1), ("alder", 9, 1), ("yew", None, 2)
    )
    warehouse.adopt(geography(spark, "ALDER", "Alder"), facts_df)
    [unchanged_file] = warehouse.facts.read(["batch-2.adopted"]).inputFiles()
    assert_same_rows(restatement.backfill_keys(warehouse), [(1, 1, None, None, 1)])
    assert_same_rows(
        read_fact_geography(warehouse),
        [(1, "alder", 1), (2, "alder", 9), (3, "yew", None)],
    )
    assert warehouse.facts.read(["batch-2.adopted"]).inputFiles() == [unchanged_file]
    assert restatement.backfill_keys(warehouse).isEmpty()


def test_null_safe_backfill_matches_provider_with_null_structure(spark, warehouse):
    provider = {
        "provider_type_service": "RESCUE",
        "provider_type_service_level": "BASIC",
    }
    provider_dim_df = table(
        spark, "dim_provider", [provider | {"provider_key": 7, "is_current": True}]
    )
    warehouse.adopt({DIM_PROVIDER: provider_dim_df}, facts(spark, [provider]))
    assert restatement.backfill_keys(warehouse).isEmpty()
    assert values(
        restatement.backfill_keys(warehouse, null_safe=True), "provider_key"
    ) == [7]


def test_adopt_does_not_overwrite_existing_data(spark, warehouse):
    for county in ("ALDER", "YEW"):
        warehouse.adopt(
            geography(spark, county), create_facts_with_geography(spark, (county, 1, 1))
        )
    assert_same_rows(warehouse.members()[DIM_GEOGRAPHY], [(1, "ALDER", None)])
    assert_same_rows(read_fact_geography(warehouse), [(1, "ALDER", 1)])


def test_fully_superseded_batch_is_deleted_and_logged(spark, warehouse):
    warehouse.adopt(
        facts=create_facts_with_geography(
            spark, (None, 1, 1), (None, 2, 2), (None, 3, 2), ("", 1, 3)
        )
    )
    assert_same_rows(restatement.drop_superseded_facts(warehouse), [(1, 1, 2, 2)])
    assert restatement.drop_superseded_facts(warehouse).isEmpty()
    assert values(warehouse.facts.read(), "incident_key") == [2, 3, 4]
    assert values(
        spark.table(f"{warehouse.operations.name}.dropped_facts"), "incident_key"
    ) == [1]


def test_corrected_counties_merge_into_existing_dimension_member(spark, warehouse):
    facts_df = create_facts_with_geography(
        spark, (" old", 1, 1), ("PING", 3, 1), (None, 1, 1)
    )
    warehouse.adopt(geography(spark, "OLD", "NEW", "PING"), facts_df)
    renames = [("old", "mid"), ("Mid ", "new"), ("ping", "pong"), ("pong", "ping")]
    corrections_df = make_df(
        spark,
        "correction_id bigint, old_county string, new_county string, corrected_at timestamp_ntz",
        [
            (correction_id, *rename, STARTED_AT)
            for correction_id, rename in enumerate(renames)
        ],
    )
    assert values(
        restatement.correct_counties(warehouse, corrections_df), "incident_key"
    ) == [1, 3]
    assert restatement.correct_counties(warehouse, corrections_df).isEmpty()
    assert_same_rows(
        read_fact_geography(warehouse), [(1, "NEW", 2), (2, "PING", 3), (3, None, 2)]
    )
    assert_same_rows(
        warehouse.members()[DIM_GEOGRAPHY], [(2, "NEW", None), (3, "PING", None)]
    )
    cyclic_corrections_df = spark.table(
        f"{warehouse.operations.name}.looping_corrections"
    )
    assert values(cyclic_corrections_df, "old_county") == ["PING", "PONG"]


def test_revise_complaints_is_idempotent(spark, warehouse, sample_dir):
    warehouse.adopt(read_dimensions(spark, sample_dir))
    revisions_df = read_table(spark, sample_dir, "complaint_revisions")
    restatement.revise_complaints(warehouse, revisions_df)
    revised_members = warehouse.members()[DIM_COMPLAINT].collect()
    rerun_df = restatement.revise_complaints(warehouse, revisions_df)
    assert set(values(rerun_df, "change_kind")) == {"unchanged"}
    assert_same_rows(warehouse.members()[DIM_COMPLAINT], revised_members)


def snapshot_tables(spark, *namespaces):
    """Return the sorted row reprs of every table in the namespaces, keyed by table name."""
    tables = [
        entry
        for namespace in namespaces
        for entry in spark.catalog.listTables(namespace.name)
    ]
    names = [f"{entry.database}.{entry.name}" for entry in tables]
    return {name: sorted(map(repr, spark.table(name).collect())) for name in names}


def test_summary_refresh_is_order_independent_and_idempotent(spark, odd_dir):
    summary = MonthlySummary(Namespace.temporary(spark))
    staged_df = read_staged(spark, odd_dir)
    wrong_batch_df = staged_df.withColumn("etl_batch_id", F.lit(777))
    summary.refresh(
        staged=staged_df.filter(F.hash("incident_dt") > 0).union(wrong_batch_df)
    )
    summary.refresh(loaded=read_facts(spark, odd_dir))
    for _ in range(2):
        summary.refresh(staged=staged_df)
    assert_matches_statement(summary.read(), "refresh_monthly_summary", odd_dir)


def test_batch_moving_from_staged_to_loaded_is_counted_once(spark):
    summary = MonthlySummary(Namespace.temporary(spark))
    runs_df = materialize(
        table(
            spark,
            "staged_runs",
            [make_staged_run(1), make_staged_run(2), make_staged_run(2)],
        )
    )
    summary.refresh(
        loaded=runs_df.filter("etl_batch_id = 1"),
        staged=runs_df.filter("etl_batch_id = 2"),
    )
    before = summary.read().collect()

    raise_on_old_batch = F.when(F.col("etl_batch_id") == 1, F.raise_error("read again"))
    loaded_df = runs_df.withColumn(
        "incident_county", raise_on_old_batch.otherwise("Alder")
    )
    summary.refresh(loaded=loaded_df, staged=runs_df.filter(F.lit(False)))
    assert summary.read().collect() == before and before[0].incidents == 3


def test_apply_level_changes_is_idempotent(spark, odd_dir):
    namespace = Namespace.temporary(spark)
    apply_level_changes(spark, odd_dir, namespace)
    first_snapshot = snapshot_tables(spark, namespace)
    apply_level_changes(spark, odd_dir, Namespace(namespace.name, namespace.folder))
    assert snapshot_tables(spark, namespace) == first_snapshot


def test_invalid_notices_are_quarantined_with_reason(spark):
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    notice_rows = [
        (None, days[2], "A"),
        (1, days[0], "B"),
        (1, days[1], "B"),
        (1, days[1], "C"),
        (1, days[2], "C"),
    ]
    column_names = ("agency_id", "change_date", "provider_type_service_level")
    notices = [
        dict(zip(column_names, notice), change_id=change_id)
        for change_id, notice in enumerate(notice_rows)
    ]
    notices = table(spark, "agency_changes", notices)
    namespace = Namespace.temporary(spark)
    history = Table(namespace, "history", LEVEL_VERSION_SCHEMA)
    quarantine = Table(namespace, "quarantine", columns(notices.schema, reason=STRING))
    processed_ids = Table(namespace, "judged", notices.select("change_id").schema)
    current_version = dict(
        zip(LEVEL_VERSION_SCHEMA.names, (5, 1, "A", days[0], None, True))
    )
    history.replace(table(spark, "agency_versions", [current_version]))

    merge_notices_into_history(history, quarantine, processed_ids, notices)
    reasons = ["incomplete", "late", "conflicting", "conflicting"]
    assert_same_rows(
        quarantine.read().select("change_id", "reason"), enumerate(reasons)
    )
    expected = [(1, "A", days[0], days[2], False), (1, "C", days[2], None, True)]
    assert_same_rows(history.read().drop("version_key"), expected)
