"""Tests that injected reporting gaps are detected and random data yields few false positives."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from runsheet.plans.audits.silences import find_reporting_gaps
from tests.builders import make_df

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2026, 12, 31)
# Daily probability of at least one run, indexed by agency ID.
ACTIVITY_RATES = [1.0, 0.9, 0.3, 0.3, *[0.1] * 20, *[0.02] * 60]


def generate_random_runs(seed):
    rng = Random(seed)
    days = [FIRST_DAY + timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1)]
    runs = [
        (agency_id, day)
        for agency_id, probability in enumerate(ACTIVITY_RATES)
        for day in days
        if rng.random() < probability
        for _ in range(rng.choice([1, 1, 5]))
    ]
    date_outliers = [
        (0, date(1900, 1, 1)),
        (1, date(2019, 5, 5)),
        (2, date(2099, 1, 1)),
    ]
    return [*runs, *date_outliers, (None, FIRST_DAY), (3, None)]


def collect_reporting_gaps(spark, runs):
    runs_df = make_df(spark, "agency_id bigint, incident_dt date", runs)
    return sorted(find_reporting_gaps(runs_df).collect())


def test_random_reporting_yields_few_false_positives(spark):
    assert (
        sum(
            len(collect_reporting_gaps(spark, generate_random_runs(seed)))
            for seed in range(3)
        )
        <= 1
    )


def test_detects_injected_gaps_in_any_year(spark):
    injected_gaps = {
        0: (date(2026, 3, 2), date(2026, 3, 8)),
        1: (date(2023, 7, 1), date(2023, 7, 21)),
        2: (date(2024, 1, 1), date(2025, 12, 31)),
        3: (date(2026, 9, 1), LAST_DAY),
    }

    def is_in_gap(agency_id, day):
        return (
            day
            and agency_id in injected_gaps
            and injected_gaps[agency_id][0] <= day <= injected_gaps[agency_id][1]
        )

    detected_gaps = collect_reporting_gaps(
        spark, [run for run in generate_random_runs(0) if not is_in_gap(*run)]
    )
    assert [(gap.agency_id, gap.still_silent) for gap in detected_gaps] == [
        (n, n == 3) for n in injected_gaps
    ]
    for gap, (start_date, end_date) in zip(detected_gaps, injected_gaps.values()):
        assert gap.first_silent_day <= start_date and end_date <= gap.last_silent_day


def test_empty_or_single_run_input_has_no_gaps(spark):
    assert (
        collect_reporting_gaps(spark, [])
        == collect_reporting_gaps(spark, [(1, FIRST_DAY)])
        == []
    )
