"""Reporting jobs over the fact table. The underlying transforms accept any fact DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runsheet.operators.calendar import FIRST_DAY, LAST_DAY, with_calendar
from runsheet.operators.cleaning import split
from runsheet.plans.reports import clinical, demand, estimates, response
from runsheet.schema import INCIDENT_DATE, INCIDENT_KEY, DIM_PROVIDER
from runsheet.sources.catalog import Namespace, Table
from runsheet.sources.extracts import read_dimensions, read_facts, read_feed, read_table


def feed_to_county_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report incidents and response time per county and year directly from the raw feed.

    The feed is cleaned on the fly and nothing is persisted, so it can be previewed before a load.
    Invalid rows are excluded; dates outside the calendar are grouped under a null year.
    """
    return demand.summarize_county_year_response(
        split(read_feed(spark, tables_dir)).valid
    )


def county_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report volume, injuries, transports, agencies and response times per county and year.

    Every fact is counted once: a missing county or a date outside the calendar is grouped under
    null. ``year_share`` is the county's share of that year's incidents.
    """
    return demand.summarize_by_county_year(read_facts(spark, tables_dir))


def fact_calendar_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join calendar attributes to every fact on its incident date.

    The calendar covers 2020 to 2030. Facts with an out-of-range or null date get null attributes.
    """
    return with_calendar(read_facts(spark, tables_dir)).select(
        INCIDENT_KEY,
        INCIDENT_DATE,
        "date_key",
        "year",
        "quarter",
        "month_name",
        "day_name",
        "week_of_year",
        "is_weekend",
        "last_day_of_month",
    )


def calendar_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every calendar day with its attributes and incident count.

    Days with no incidents are included, so averages over any calendar attribute are unbiased.
    """
    return demand.calendar_days(read_facts(spark, tables_dir))


def rolling_county_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each county's daily demand with rolling 7-day and 28-day metrics.

    Returns every day from a county's first incident in the calendar to its last, including days
    with no incidents. The 28-day mean of scene minutes weights each run equally.
    """
    return demand.compute_rolling_volume(read_facts(spark, tables_dir))


def weekday_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each county's average demand per day of the week, for staffing.

    Incidents are divided by how often that weekday occurs in the overall date range, so days with
    no incidents count. Returns seven rows per county, numbered from 1 for Sunday.
    """
    return demand.compute_weekday_demand(read_facts(spark, tables_dir))


def star_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the facts by every combination of year, county, body location and service level.

    Attributes are looked up in the dimensions by foreign key. ``total_mask`` distinguishes a
    subtotal from a real null: its bits 8, 4, 2 and 1 flag the rolled-up attributes, in that order.
    """
    return demand.cube(
        read_facts(spark, tables_dir), read_dimensions(spark, tables_dir)
    )


def load_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how late incidents reach the warehouse, to choose an incremental load watermark.

    Returns one row per batch with the median and maximum lag in days. ``behind_mark`` counts the
    facts that a watermark at the latest incident date of all earlier batches would have skipped.
    """
    return demand.compute_load_lags(read_facts(spark, tables_dir))


def response_time_series(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report monthly volume and response times with a year-over-year comparison.

    Returns one row per month with facts between ``first_day`` and ``last_day``, inclusive.
    Prior-year metrics are null if that month has no row.
    """
    return response.build_monthly_series(
        read_facts(spark, tables_dir), first_day, last_day
    )


def provider_service_report(
    spark: SparkSession, tables_dir: str, target_mins: int = 8
) -> DataFrame:
    """Report volume, response times and on-time rate per provider type.

    Returns one row per provider member with facts, plus a null-keyed row for unmatched facts.
    ``on_time_share`` is the share of timed runs that reached the scene within ``target_mins``.
    """
    providers = read_table(spark, tables_dir, DIM_PROVIDER.table)
    return response.summarize_by_provider(
        read_facts(spark, tables_dir), providers, target_mins
    )


def response_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report exact median and tail response times per county and service level.

    The 50th, 90th and 99th percentiles use the nearest-rank method, without interpolation. Runs
    with null scene minutes are excluded.
    """
    return response.compute_exact_percentiles(read_facts(spark, tables_dir))


def slow_response_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the runs whose response time is a high outlier for their county.

    Many are seconds entered as minutes, which pass range validation. Returns each run above its
    county's ``fence_mins``, three interquartile ranges above the upper quartile.
    """
    return response.find_response_outliers(read_facts(spark, tables_dir))


def adjusted_county_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare county response times, adjusted for complaint mix.

    Scene minutes are fitted by least squares as a county effect plus a complaint effect, with
    complaint effects centered on zero. Returns one row per county with its raw and adjusted mean.
    """
    return response.adjust_for_complaint_mix(read_facts(spark, tables_dir))


def top_complaints_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the five most common dispatch complaints per county and year.

    Ties are broken by complaint name. ``county_share`` is relative to all incidents with a
    non-null complaint in that county and year.
    """
    return clinical.rank_top_complaints(read_facts(spark, tables_dir))


def treatment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the quarterly rates of injury, naloxone and other medication per county.

    Returns one row per county, quarter and flag with its yes, no and unknown counts. ``yes_rate``
    excludes unknown values from the denominator.
    """
    return clinical.compute_flag_rates(read_facts(spark, tables_dir))


def outcome_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace patients from their destination through the emergency department to the hospital.

    Returns one row per path, including unknown steps, with its share of incidents within the same
    destination and within the same destination and emergency department disposition.
    """
    return clinical.summarize_outcome_paths(read_facts(spark, tables_dir))


def impressions_by_complaint(
    spark: SparkSession, tables_dir: str, min_incidents: int = 5
) -> DataFrame:
    """Report the provider impressions recorded for each dispatch complaint.

    Returns the complaint and impression pairs with at least ``min_incidents``. ``lift`` is the
    ratio of the impression's rate for this complaint to its overall rate.
    """
    return clinical.compute_impression_lift(
        read_facts(spark, tables_dir), min_incidents
    )


def naloxone_spike_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag weekly spikes in a county's naloxone use, which may indicate an overdose cluster.

    Returns one row per county and week (starting Monday) with a naloxone run. A week is a spike if
    it has at least three such runs and more than twice the mean of the previous eight weeks.
    """
    return clinical.detect_naloxone_spikes(read_facts(spark, tables_dir))


def symptom_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group misspelled symptoms with their canonical spelling.

    Spellings at an edit distance of one are linked, and each connected component forms a group.
    Returns one row per lower-cased spelling with its group's most common spelling and the group's
    size.
    """
    return clinical.group_spelling_variants(read_facts(spark, tables_dir))


def approx_response_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report median and 90th-percentile travel times per county and year for dashboards.

    Returns separate rows for scene minutes and destination minutes, omitting a measure that has
    no values.
    """
    return estimates.compute_travel_time_percentiles(read_facts(spark, tables_dir))


def approx_frequent_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the frequent symptom and impression pairs in long-tailed free text.

    Uses a fixed-size sketch instead of counting every pair. Returns all pairs that make up at
    least 0.1% of the facts and none below 0.05%, each with its estimated count.
    """
    return estimates.estimate_frequent_findings(read_facts(spark, tables_dir))


def approx_distinct_rollup(
    spark: SparkSession, tables_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Estimate the number of active agencies per county, per year and overall.

    Distinct counts are not additive, but HLL sketches can be merged. One sketch is stored per
    county and month, and every ``grain`` is rolled up from those sketches alone.
    """
    sketches = estimates.agency_sketches(read_facts(spark, tables_dir))
    table = Table(
        namespace or Namespace.temporary(spark), "agency_sketches", sketches.schema
    )
    table.replace(sketches)
    return estimates.estimate_active_agencies(table.read())
