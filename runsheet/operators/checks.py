"""Batch-level data quality checks, evaluated in a single pass, and the quality gate built on them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import explode_with_label
from runsheet.schema import BATCH

HARD, WARN = "HARD", "WARN"
PASS, FAIL = "PASS", "FAIL"


@dataclass(frozen=True)
class Check:
    """A data quality check that counts the rows in a batch matching the SQL ``condition``.

    The check passes if no rows match or, when ``expects_rows`` is set, if at least one does. The
    condition can reference the row's columns and its batch's ``started_at``.
    """

    name: str
    condition: str
    severity: str = HARD
    expects_rows: bool = False

    def tripped(self) -> Column:
        """Return whether the check failed, based on the count column named after it."""
        observed = F.col(self.name)
        return observed == 0 if self.expects_rows else observed > 0


NOT_NULL_CHECKS = (
    Check("null_incident_dt", "incident_dt IS NULL"),
    Check("null_incident_cnty", "incident_county IS NULL"),
)
FACT_CONSTRAINTS = (
    Check("neg_scene_mins", "provider_to_scene_mins < 0"),
    Check("neg_dest_mins", "provider_to_destination_mins < 0"),
)
QUALITY_GATE_CHECKS = (
    Check("row_count", "TRUE", expects_rows=True),
    *NOT_NULL_CHECKS,
    *FACT_CONSTRAINTS,
    Check("future_incident_dt", "incident_dt > CAST(started_at AS DATE)"),
    Check("invalid_injury_flg", "injury_flg NOT IN ('YES', 'NO', 'UNKNOWN')"),
    Check("null_complaint_dispatch", "chief_complaint_dispatch IS NULL", severity=WARN),
)


def any_check_failed(checks: Sequence[Check], severity: str) -> Column:
    """Return whether any check of this severity failed, given the ``compute_check_counts`` columns."""
    failures = (check.tripped() for check in checks if check.severity == severity)
    return reduce(or_, failures, F.lit(False))


def compute_check_counts(
    df: DataFrame, checks: Sequence[Check] = QUALITY_GATE_CHECKS, **metrics: Column
) -> DataFrame:
    """Return one row per batch in ``df`` with a count column per check. Supports streaming input."""
    counts = (F.count_if(F.expr(check.condition)).alias(check.name) for check in checks)
    return df.groupBy(BATCH).agg(
        *counts, *(metric.alias(name) for name, metric in metrics.items())
    )


def evaluate_check_counts(
    counts_df: DataFrame,
    checks: Sequence[Check] = QUALITY_GATE_CHECKS,
    *extra_cols: str,
) -> DataFrame:
    """Unpivot ``compute_check_counts`` output to one row per batch and check, with ``batch_passed``."""
    results = {
        check.name: {
            "severity": F.lit(check.severity),
            "observed": F.col(check.name),
            "status": F.when(~check.tripped(), PASS).otherwise(
                FAIL if check.severity == HARD else WARN
            ),
        }
        for check in checks
    }
    batch_passed = (~any_check_failed(checks, HARD)).alias("batch_passed")
    return counts_df.select(
        BATCH, explode_with_label("check_name", results), batch_passed, *extra_cols
    )


def build_check_report(
    df: DataFrame,
    batches: DataFrame,
    checks: Sequence[Check] = QUALITY_GATE_CHECKS,
    **metrics: Column,
) -> DataFrame:
    """Run every check on each batch in ``batches``, including empty batches.

    ``metrics`` are additional per-batch aggregates, computed in the same pass.
    """
    start_times_df = batches.select(BATCH, "started_at")
    counts_df = compute_check_counts(df.join(start_times_df, BATCH), checks, **metrics)
    all_counts_df = batches.select(BATCH).join(counts_df, BATCH, "left").fillna(0)
    return evaluate_check_counts(all_counts_df, checks, *metrics)


def failed_checks(checks: Sequence[Check] = QUALITY_GATE_CHECKS) -> Column:
    """Return the comma-separated names of the hard checks a row fails, or an empty string if none."""
    names = (
        F.when(F.expr(check.condition), check.name)
        for check in checks
        if check.severity == HARD and not check.expects_rows
    )
    return F.concat_ws(",", *names)


def split_by_checks(
    df: DataFrame,
    checks: Sequence[Check] = QUALITY_GATE_CHECKS,
    batches: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and invalid rows, the latter with a ``failed_checks`` column.

    If ``batches`` is given, only rows in those batches are returned, and checks may use ``started_at``.
    """
    checked_df = (
        df if batches is None else df.join(batches.select(BATCH, "started_at"), BATCH)
    )
    checked_df = checked_df.select(
        *df.columns, failed_checks(checks).alias("failed_checks")
    )
    is_valid = F.col("failed_checks") == ""
    return checked_df.filter(is_valid).drop("failed_checks"), checked_df.filter(
        ~is_valid
    )
