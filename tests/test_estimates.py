"""Check that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from runsheet.plans.audits.jobs import approx_column_profile
from runsheet.plans.reports import jobs
from runsheet.plans.reports.estimates import estimate_frequent_findings
from runsheet.statements import build_statement
from tests.comparison import connect_duckdb


def assert_estimates_within_tolerance(estimated, exact):
    estimated, exact = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for group, count in exact.items():
        assert abs(estimated[group] - count) <= min(count, max(2, 0.05 * count))


def test_approx_column_profile(spark, tables_dir):
    exact = (
        connect_duckdb(tables_dir)
        .execute(build_statement("distinct_values_per_batch"))
        .fetchall()
    )
    assert_estimates_within_tolerance(
        approx_column_profile(spark, tables_dir).collect(), exact
    )


def test_approx_distinct_rollup(spark, tables_dir):
    exact = (
        connect_duckdb(tables_dir)
        .execute(build_statement("distinct_agencies_by_grain"))
        .fetchall()
    )
    assert_estimates_within_tolerance(
        jobs.approx_distinct_rollup(spark, tables_dir).collect(), exact
    )


def test_approx_response_percentiles(spark, tables_dir):
    groups = connect_duckdb(tables_dir).execute("""
        SELECT incident_county, year(incident_dt), measure, list(mins ORDER BY mins)
        FROM incident_facts UNPIVOT (mins FOR measure IN (COLUMNS('_mins$')))
        WHERE incident_county NOTNULL AND incident_dt NOTNULL
        GROUP BY ALL
        """)
    sorted_minutes = {tuple(group): minutes for *group, minutes in groups.fetchall()}
    estimates_df = jobs.approx_response_percentiles(spark, tables_dir)
    for *group, count, median, p90 in estimates_df.collect():
        minutes = sorted_minutes.pop(tuple(group))
        assert count == len(minutes) and median <= p90
        for quantile, value in ((0.5, median), (0.9, p90)):
            ranks = range(
                bisect_left(minutes, value) + 1, bisect_right(minutes, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
    assert not sorted_minutes


def test_approx_frequent_findings(spark, tables_dir):
    pair_counts = connect_duckdb(tables_dir).execute(build_statement("finding_counts"))
    exact = {tuple(pair): count for *pair, count in pair_counts.fetchall()}
    total = sum(exact.values())
    for *pair, estimate, total_facts in jobs.approx_frequent_findings(
        spark, tables_dir
    ).collect():
        count = exact.pop(tuple(pair))
        assert total_facts == total
        assert count >= 0.0005 * total >= abs(estimate - count)
    assert all(count < 0.001 * total for count in exact.values())


def test_frequent_findings_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    symptom = F.when(row_id % 1000 == 0, "common").when(row_id % 2001 == 0, "too rare")
    facts_df = spark.range(400_000, numPartitions=4).select(
        symptom.otherwise(row_id.cast("string")).alias("primary_symptom"),
        F.lit("x").alias("provider_impression_primary"),
    )
    [finding] = estimate_frequent_findings(facts_df).collect()
    assert (
        finding.primary_symptom == "common"
        and abs(finding.approx_incidents - 400) <= 200
    )
