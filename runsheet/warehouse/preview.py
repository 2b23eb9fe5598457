"""Dry run of a load, applying the same rules and checks without modifying any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.operators.checks import QUALITY_GATE_CHECKS, Check, build_check_report
from runsheet.operators.cleaning import (
    RAW_VALUES_COLUMN,
    REJECT_REASON_COLUMN,
    get_valid_rows,
    validate,
)
from runsheet.operators.dimensions import ADDED_BY_BATCH_COLUMN, find_missing_members
from runsheet.operators.frames import with_row_counts
from runsheet.runtime import ScratchDir, materialize
from runsheet.schema import BATCH, DIM_COMPLAINT, DIM_GEOGRAPHY, DIM_PROVIDER, Dimension
from runsheet.warehouse.load import (
    SUCCESS,
    screened,
    tripped_checks,
    with_fault,
    with_status,
    within_bounds,
)

NEW_MEMBER_COLUMNS = {
    DIM_GEOGRAPHY: "new_counties",
    DIM_COMPLAINT: "new_complaints",
    DIM_PROVIDER: "new_providers",
}


def preview_load(
    runs_df: DataFrame,
    raw_df: DataFrame,
    members: Mapping[Dimension, DataFrame],
    rejected_files_df: DataFrame | None = None,
    checks: Sequence[Check] = QUALITY_GATE_CHECKS,
) -> DataFrame:
    """Preview the result of loading ``raw_df`` against the existing dimension ``members``.

    Returns one row per run with its status, failure reason, extracted and ``invalid`` row counts,
    and the number of facts and members it would add. A new member is attributed to the first batch
    that contains it.
    """
    with ScratchDir(runs_df.sparkSession) as scratch:
        records_df = with_fault(raw_df.join(runs_df, BATCH, "left_semi"))
        validated_df = scratch.keep(validate(records_df).drop(RAW_VALUES_COLUMN))
        valid_df = get_valid_rows(validated_df)
        failed_checks_df = tripped_checks(build_check_report(valid_df, runs_df, checks))
        run_status_df = screened(runs_df, validated_df, rejected_files_df).join(
            failed_checks_df, BATCH, "left"
        )
        run_status_df = scratch.keep(with_status(run_status_df))

        gold_df = within_bounds(
            valid_df, run_status_df.filter(F.col("status") == SUCCESS)
        )
        dfs_to_count = {
            "invalid": validated_df.filter(F.isnotnull(REJECT_REASON_COLUMN)),
            "new_facts": gold_df,
        }
        for dimension, existing_df in members.items():
            new_members_df = find_missing_members(gold_df, existing_df, dimension)
            dfs_to_count[NEW_MEMBER_COLUMNS[dimension]] = (
                new_members_df.withColumnRenamed(ADDED_BY_BATCH_COLUMN, BATCH)
            )
        summary_df = run_status_df.select(
            BATCH, "status", "failed_at", "failure", "extracted"
        )
        return materialize(with_row_counts(summary_df, BATCH, **dfs_to_count))
