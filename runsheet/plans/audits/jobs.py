"""Read-only jobs that measure data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runsheet.operators.checks import build_check_report, split_by_checks
from runsheet.operators.constraints import summarize_oversized_values
from runsheet.operators.repeats import find_overlapping_batches
from runsheet.plans.audits import feed, stored
from runsheet.plans.audits.bad_records import find_bad_records
from runsheet.plans.audits.silences import find_reporting_gaps
from runsheet.schema import DIM_GEOGRAPHY, LOADED_AT
from runsheet.sources.extracts import (
    read_batches,
    read_dimensions,
    read_facts,
    read_feed,
    read_staged,
    read_table,
)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows rejected by each row rule, per batch.

    A rejected row records only the first rule it fails, which masks later violations. Returns one
    row per batch and violated rule with its total ``violations``, the rows ``rejected`` for that
    reason, and their share of the batch.
    """
    return feed.count_rule_violations(read_feed(spark, tables_dir))


def unusable_value_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group unusable dates and durations by format pattern.

    A frequent pattern such as '99-aaa-9999' is a format worth supporting or raising with the
    sender. Also reports 'not_a_number' minutes, which become null without rejecting the row.
    Returns one row per column, problem and shape, with its row count, distinct count and an
    example.
    """
    return feed.summarize_unparsed_formats(read_feed(spark, tables_dir))


def width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find raw values that exceed their column's maximum length.

    Values are never truncated, so a single oversized value rejects the whole batch. Length is
    measured in code points, including padding. Returns one row per batch and column with the number
    of oversized values and the longest.
    """
    return summarize_oversized_values(read_feed(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each field in the raw feed.

    Returns one row per field with its null, blank and filled counts, its exact distinct count
    ignoring case and padding, and its maximum length.
    """
    return feed.profile_columns(read_feed(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct count of every field in every delivered batch.

    Estimates come from HyperLogLog sketches and are usually accurate to within two percent. Returns
    one row per batch and field; the filled count is exact.
    """
    return feed.approx_profile_columns(read_feed(spark, tables_dir))


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the 20 most frequent standardized values of each text field.

    Returns each value with its rank, row count, share of the field's filled rows, and the number of
    raw ``spellings`` that standardize to it.
    """
    return feed.find_top_values(read_feed(spark, tables_dir))


def batch_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find batches that share records and would create duplicate facts if both were loaded.

    Records match if all 22 raw fields are equal. Returns one row per overlapping pair of batches
    with their sizes and ``shared_rows``; ``same_content`` flags a file that was sent twice.
    """
    return find_overlapping_batches(read_feed(spark, tables_dir))


def resent_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find station files that duplicate the records of an earlier file.

    The comparison ignores file name, row and column order, quoting and line endings. Returns one
    row per resent file, with the original's ID in ``first_file_id``.
    """
    return feed.find_duplicate_files(read_table(spark, tables_dir, "feed_files"))


def suggest_county_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect misspelled counties in the feed before they become dimension members.

    Returns one row per feed county missing from the dimension, with its row count and the closest
    member within an edit distance of 2, if any.
    """
    geography = read_table(spark, tables_dir, DIM_GEOGRAPHY.table)
    return feed.find_unknown_counties(read_feed(spark, tables_dir), geography)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Determine whether each staged batch can be promoted to Gold.

    Seven blocking checks fail a batch if it is empty or has a row with a missing date, a missing
    county, negative minutes in either duration column, a date after the batch's start, or an
    unknown injury flag. Missing complaints only produce a warning. Returns one row per batch and
    check, with the count, the check status and whether the batch passed.
    """
    return build_check_report(
        read_staged(spark, tables_dir), read_batches(spark, tables_dir, "staged")
    )


def gate_offending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the staged rows that cause their batch to fail the quality gate, for triage.

    Returns each row unchanged, with the names of all blocking checks that it fails.
    """
    batches = read_batches(spark, tables_dir, "staged")
    _, failed_rows = split_by_checks(read_staged(spark, tables_dir), batches=batches)
    return failed_rows.drop(LOADED_AT)


def batch_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure distribution drift between each staged batch and the loaded history.

    Returns one row per batch and text field. ``distance`` is the total variation distance, from 0
    for identical distributions to 1 for disjoint ones. Values not seen in the history are also
    counted.
    """
    return stored.compute_drift(
        read_staged(spark, tables_dir), read_facts(spark, tables_dir)
    )


def unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify the unique keys that prevent join fan-out in fact lookups.

    Returns one row for each surrogate key, each dimension's natural key and the current agency
    versions, with the number of rows checked, duplicate keys and surplus rows, and a status.
    """
    facts = read_facts(spark, tables_dir)
    dimensions = read_dimensions(spark, tables_dir)
    return stored.unique_keys(
        facts, dimensions, read_table(spark, tables_dir, "agency_versions")
    )


def orphan_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the referential integrity of the facts' dimension keys, which is not enforced.

    Returns one row per batch and dimension with fact counts by key status: null, orphan (no
    matching member), wrong (the member's natural key differs from the fact's) or good.
    """
    return stored.check_referential_integrity(
        read_facts(spark, tables_dir), read_dimensions(spark, tables_dir)
    )


def locate_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the line number of each malformed or invalid station file record, for the sender.

    Returns one row per bad record in files with a usable header: its starting line, its data record
    number and its ``problem``. The problem is broken quoting, a wrong field count or the first
    failed row rule; rule failures also include the column name and raw value.
    """
    return find_bad_records(read_table(spark, tables_dir, "feed_files"))


def dimension_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many facts reference each dimension member and when it was last referenced.

    Members are retained after rollbacks and corrections, so data stewards should review those with
    few or no facts first. Returns one row per member of the three dimensions.
    """
    return stored.summarize_member_usage(
        read_facts(spark, tables_dir), read_dimensions(spark, tables_dir)
    )


def agency_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods in which an agency has no facts while other agencies reported as usual.

    Such a gap suggests a missing delivery. Returns one row per statistically significant gap with
    its expected number of active days; ``still_silent`` flags gaps that extend to the end of the
    data. Complete data returns no rows 95% of the time.
    """
    return find_reporting_gaps(read_facts(spark, tables_dir))


def unit_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods in which an agency's units submitted no records.

    Uses the same statistical test and output schema as ``agency_reporting_gaps``.
    """
    return find_reporting_gaps(read_table(spark, tables_dir, "unit_runs"))


def milestone_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the completeness and plausibility of each batch's milestone dates.

    Each milestone is compared with the previous non-null milestone of the same run. Returns one row
    per batch and milestone, counting how often it is filled, out of order (``backwards``) or
    ``delayed`` by more than a day.
    """
    return stored.check_milestone_order(read_facts(spark, tables_dir))
