"""Convert certification notices into SCD2 versions.

Notices are aggregated to one row per agency and day before any window function. This limits skew:
even an agency that sends a third of all notices has at most one row per day in its partition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runsheet.functions.text import standardize_field
from runsheet.operators.frames import join_summary
from runsheet.operators.keys import get_max_key, with_surrogate_keys
from runsheet.schema import AGENCY, FIELDS, LEVEL, LEVEL_VERSION_SCHEMA, STRING
from runsheet.sources.catalog import Table

CHANGE_DATE = "change_date"
CHANGE_ID = "change_id"
VERSION_KEY = "version_key"


class NoticeMergeResult(NamedTuple):
    history: DataFrame
    quarantined: DataFrame


def _agency_date_window() -> WindowSpec:
    return Window.partitionBy(AGENCY).orderBy(CHANGE_DATE)


def clean_notices(notices: DataFrame) -> DataFrame:
    """Drop notices with a null agency or change date, and standardize the level."""
    complete_notices = notices.dropna(subset=[AGENCY, CHANGE_DATE])
    return complete_notices.withColumn(LEVEL, standardize_field(FIELDS[LEVEL]))


def _aggregate_daily_levels(notices: DataFrame) -> DataFrame:
    """Return the minimum level per agency and date, and whether all ``agree``, ignoring case."""
    levels_agree = F.min(F.lower(LEVEL)) == F.max(F.lower(LEVEL))
    return (
        clean_notices(notices)
        .groupBy(AGENCY, CHANGE_DATE)
        .agg(F.min(LEVEL).alias(LEVEL), levels_agree.alias("agree"))
    )


def _build_versions(daily_levels: DataFrame, initial_level: Column) -> DataFrame:
    """Build a version for each date on which the level differs from the previous level."""
    previous_level = F.coalesce(F.lag(LEVEL).over(_agency_date_window()), initial_level)
    return (
        daily_levels.withColumn(
            "changes", ~F.equal_null(F.lower(LEVEL), F.lower(previous_level))
        )
        .filter("changes")
        .withColumn("effective_from", F.col(CHANGE_DATE))
        .withColumn("effective_to", F.lead(CHANGE_DATE).over(_agency_date_window()))
        .withColumn("is_current", F.isnull("effective_to"))
    )


def rebuild_history(notices: DataFrame) -> DataFrame:
    """Rebuild each agency's numbered versions from the full log, regardless of arrival order."""
    versions = _build_versions(
        _aggregate_daily_levels(notices).filter("agree"), F.lit(None).cast(STRING)
    )
    version_no = F.row_number().over(_agency_date_window()).alias("version_no")
    return versions.select(
        AGENCY, version_no, LEVEL, "effective_from", "effective_to", "is_current"
    )


def apply_notices(history: DataFrame, notices: DataFrame) -> NoticeMergeResult:
    """Close each agency's head version and open new ones where notices change its level.

    The head is the latest current version. Notices that are incomplete, conflict with another on
    the same day, or are not later than the head are returned as quarantined, with a ``reason``.
    """
    latest_version = F.max(F.struct("effective_from", VERSION_KEY, LEVEL))
    head_versions = (
        history.filter("is_current").groupBy(AGENCY).agg(latest_version.alias("head"))
    )
    is_late = F.col(CHANGE_DATE) <= F.col("head.effective_from")
    daily_levels = (
        _aggregate_daily_levels(notices)
        .join(head_versions, AGENCY, "left")
        .withColumn(
            "reason", F.when(~F.col("agree"), "conflicting").when(is_late, "late")
        )
    )

    new_versions = _build_versions(
        daily_levels.filter(F.isnull("reason")), F.col(f"head.{LEVEL}")
    )
    end_dates = new_versions.groupBy(f"head.{VERSION_KEY}").agg(
        F.min(CHANGE_DATE).alias("closed_on")
    )
    updated_history = history.join(end_dates, VERSION_KEY, "left").withColumns(
        {
            "effective_to": F.coalesce("closed_on", "effective_to"),
            "is_current": F.col("is_current") & F.isnull("closed_on"),
        }
    )
    inserts = with_surrogate_keys(
        new_versions, VERSION_KEY, get_max_key(history, VERSION_KEY).scalar()
    )

    rejected_days = daily_levels.select(AGENCY, CHANGE_DATE, "reason").dropna()
    incomplete_reason = F.when(F.isnull(AGENCY) | F.isnull(CHANGE_DATE), "incomplete")
    validated_notices = join_summary(
        notices, rejected_days, [AGENCY, CHANGE_DATE], "left"
    ).select(*notices.columns, F.coalesce(incomplete_reason, "reason").alias("reason"))
    return NoticeMergeResult(
        history=updated_history.select(*LEVEL_VERSION_SCHEMA.names).union(
            inserts.select(*LEVEL_VERSION_SCHEMA.names)
        ),
        quarantined=validated_notices.dropna(subset=["reason"]),
    )


def merge_notices_into_history(
    history_table: Table,
    quarantine_table: Table,
    processed_table: Table,
    notices: DataFrame,
) -> None:
    """Merge notices into a stored history, committing closed and new versions in a single swap.

    An accepted notice would be classified as late on a rerun. To keep the merge idempotent,
    ``processed_table`` tracks the IDs already processed. It is written before the history so that
    a rerun can complete an interrupted merge.
    """
    result = apply_notices(history_table.read(), notices)
    processed_ids = processed_table.read()
    rejected_notices = result.quarantined.join(processed_ids, CHANGE_ID, "left_anti")
    quarantine_table.append(
        rejected_notices.join(quarantine_table.read(), CHANGE_ID, "left_anti")
    )
    processed_table.append(notices.select(CHANGE_ID).subtract(processed_ids))
    history_table.replace(result.history)
