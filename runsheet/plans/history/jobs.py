"""Jobs that build and query the certification level history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.operators.keys import get_max_key
from runsheet.plans.history.notices import (
    VERSION_KEY,
    rebuild_history,
    merge_notices_into_history,
)
from runsheet.plans.history.versions import (
    lookup_certified_levels,
    compute_level_change_effects,
    find_interval_problems,
)
from runsheet.schema import BIGINT, LEVEL_VERSION_SCHEMA, STRING, columns
from runsheet.sources.catalog import Namespace, Table
from runsheet.sources.extracts import read_facts, read_table


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "agency_versions")


def apply_level_changes(
    spark: SparkSession, tables_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Apply certification notices to the stored SCD2 level history.

    A notice with a different level closes the agency's current version on the change date and opens
    a new one. Notices that are incomplete, conflict with another on the same day or are not later
    than the current version are quarantined. Returns the history, with a null ``stored_key`` for
    new versions.
    """
    namespace = namespace or Namespace.temporary(spark)
    versions = _versions(spark, tables_dir)
    notices = read_table(spark, tables_dir, "agency_changes")
    history_table = Table(namespace, "agency_versions", LEVEL_VERSION_SCHEMA)
    quarantine_table = Table(
        namespace, "quarantined_notices", columns(notices.schema, reason=STRING)
    )
    processed_table = Table(namespace, "judged_notices", columns(change_id=BIGINT))
    if history_table.is_empty():
        history_table.replace(versions)
    merge_notices_into_history(
        history_table, quarantine_table, processed_table, notices
    )
    is_existing = F.col(VERSION_KEY) <= get_max_key(versions, VERSION_KEY).scalar()
    return history_table.read().withColumn(
        "stored_key", F.when(is_existing, F.col(VERSION_KEY))
    )


def rebuild_level_history(
    spark: SparkSession, tables_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Rebuild every agency's level history from the full notice log.

    Unlike ``apply_level_changes``, this applies late-arriving notices in date order, so the result
    is independent of arrival order. Days with conflicting notices are skipped. Returns the stored
    versions, numbered per agency.
    """
    rebuilt = rebuild_history(read_table(spark, tables_dir, "agency_changes"))
    history_table = Table(
        namespace or Namespace.temporary(spark), "rebuilt_versions", rebuilt.schema
    )
    history_table.replace(rebuilt)
    return history_table.read()


def level_at_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the agency's certified level for each fact as of the incident date.

    An agency's first version also covers all earlier dates. Where versions overlap, the one with
    the latest start takes precedence. Returns one row per fact, with nulls for a gap in the history
    or an unknown agency. ``level_differs`` flags runs that reported a different level.
    """
    return lookup_certified_levels(
        read_facts(spark, tables_dir), _versions(spark, tables_dir)
    )


def version_interval_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the level history for problems that make point-in-time lookups unreliable.

    Returns one row per version and ``problem``: a 'gap' or 'overlap' with the agency's next
    version, with its length in ``days_off``; an 'empty' interval; or an ``is_current`` 'flag' that
    is inconsistent with the end date.
    """
    return find_interval_problems(_versions(spark, tables_dir))


def level_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare an agency's response times before and after each level change.

    Returns one row per change, with the number of timed runs and their mean minutes to the scene in
    the 180 days before the change and the 180 days starting on the change date.
    """
    return compute_level_change_effects(
        read_facts(spark, tables_dir), _versions(spark, tables_dir)
    )
