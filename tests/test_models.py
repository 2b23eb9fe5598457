"""Tests for model accuracy on the holdout set, data leakage and record linkage."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from runsheet.operators.frames import union_all
from runsheet.plans.models import jobs
from runsheet.plans.models.linkage import (
    SAME_DISPATCH_RULE,
    SAME_PATIENT_RULE,
    linked_runs,
)
from runsheet.plans.models.scenes import assign_emergency_keys
from runsheet.plans.models.volume import forecast_year
from runsheet.schema import DESTINATION_DATE, LOCATION, RUN_COLUMNS, SCENE_MINS
from runsheet.sources.extracts import read_facts
from tests.builders import facts, table
from tests.comparison import assert_matches_statement, assert_same_rows, connect_duckdb

TRAINING_FROM_CLAUSE = "FROM incident_facts WHERE incident_dt < DATE '2025-01-01'"


def scalar(tables_dir, query):
    return connect_duckdb(tables_dir).execute(query).fetchall()[0][0]


def test_scene_minutes_model_beats_median_baseline(spark, sample_dir):
    predictions = jobs.predict_scene_minutes(spark, sample_dir).toPandas()
    median = scalar(
        sample_dir, f"SELECT median(provider_to_scene_mins) {TRAINING_FROM_CLAUSE}"
    )
    model_mae = (predictions.actual_mins - predictions.predicted_mins).abs().mean()
    baseline_mae = (predictions.actual_mins - median).abs().mean()
    assert model_mae <= 0.85 * baseline_mae


def test_transport_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    predictions = jobs.predict_transport(spark, sample_dir).toPandas()
    positives = predictions.transported.sum()
    negatives = (~predictions.transported).sum()
    auc = (
        predictions.probability.rank()[predictions.transported].mean()
        - (positives + 1) / 2
    ) / negatives
    assert auc >= 0.8
    assert abs(predictions.probability.mean() - predictions.transported.mean()) <= 0.04


def test_location_imputation_beats_mode_baseline(spark, sample_dir):
    predictions = jobs.impute_anatomic_location(spark, sample_dir).dropna().toPandas()
    mode_location = scalar(
        sample_dir, f"SELECT mode(chief_complaint_anatomic_loc) {TRAINING_FROM_CLAUSE}"
    )
    accuracy = (predictions.recorded_location == predictions.suggested_location).mean()
    assert accuracy >= (predictions.recorded_location == mode_location).mean() + 0.35


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    monthly_result = connect_duckdb(sample_dir).execute(
        "SELECT incident_county, year(incident_dt), month(incident_dt), count(*)"
        " FROM incident_facts GROUP BY ALL"
    )
    counts = {
        tuple(county_month): count for *county_month, count in monthly_result.fetchall()
    }
    model_error = baseline_error = 0
    for county, month_start, actual, forecast in jobs.forecast_county_volume(
        spark, sample_dir
    ).collect():
        assert actual == counts.get((county, 2025, month_start.month), 0)
        model_error += abs(actual - forecast)
        baseline_error += abs(actual - counts.get((county, 2024, month_start.month), 0))
    assert model_error <= 0.95 * baseline_error


HOLDOUT_COUNT_QUERY = (
    "SELECT count(*) FROM incident_facts WHERE incident_dt >= DATE '2025-01-01'"
)
EXPECTED_ROW_COUNT_QUERIES = {
    jobs.predict_scene_minutes: HOLDOUT_COUNT_QUERY,
    jobs.predict_transport: HOLDOUT_COUNT_QUERY,
    jobs.forecast_county_volume: f"SELECT 12 * count(DISTINCT incident_county) {TRAINING_FROM_CLAUSE}",
    jobs.impute_anatomic_location: f"""
        SELECT count(*) - (SELECT count(chief_complaint_anatomic_loc) {TRAINING_FROM_CLAUSE})
        FROM incident_facts
    """,
}


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNT_QUERIES)
def test_predicts_all_edge_case_rows_without_label_leakage(
    spark, odd_dir, tmp_path, job
):
    is_holdout = F.col("incident_dt") >= jobs.CUTOFF
    masked_df = read_facts(spark, odd_dir).withColumns(
        {
            name: F.when(~is_holdout, F.col(name))
            for name in (SCENE_MINS, DESTINATION_DATE, LOCATION)
        }
    )
    if job is jobs.forecast_county_volume:
        masked_df = masked_df.where(~is_holdout)
    masked_df.write.parquet(str(tmp_path / "incident_facts.parquet"))

    full_output_df, masked_output_df = (
        job(spark, input_dir) for input_dir in (odd_dir, str(tmp_path))
    )
    label_col, prediction_col = full_output_df.columns[-2:]
    expected_count = scalar(odd_dir, EXPECTED_ROW_COUNT_QUERIES[job])
    assert (
        full_output_df.count()
        == full_output_df.dropna(subset=[prediction_col]).count()
        == expected_count
    )
    assert_same_rows(
        full_output_df.drop(label_col), masked_output_df.drop(label_col).collect()
    )


def test_agency_features(spark, tables_dir):
    agencies_df = jobs.cluster_agencies(spark, tables_dir)
    assert_matches_statement(
        agencies_df, "agency_features", tables_dir, open_columns=["peer_group"]
    )


def test_peer_groups_are_compact(spark, sample_dir):
    agencies = jobs.cluster_agencies(spark, sample_dir).toPandas()
    features = agencies[
        ["median_mins", "transport_share", "medication_share"]
    ].to_numpy(float)
    features = (features - features.mean(0)) / features.std(0)
    assert set(agencies.peer_group) == {0, 1, 2, 3}
    centroids = np.array(
        [features[agencies.peer_group == group].mean(0) for group in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == agencies.peer_group).mean() >= 0.95
    assert (
        squared_distances[range(len(agencies)), agencies.peer_group].sum()
        <= (features**2).sum() / 2
    )


def test_links_units_amendments_and_duplicates_but_not_chance_matches(spark):
    column_names = (
        "incident_dt",
        "agency_id",
        "chief_complaint_dispatch",
        "primary_symptom",
        "provider_impression_primary",
        "provider_to_scene_mins",
    )
    day = date(2024, 6, 1)
    cases = [
        ((day, 1, "WRECK", "bleeding", "fracture", 4), 1),
        ((day, 2, "WRECK", "bleeding", "fracture", 9), 1),
        ((day, 2, "WRECK", "bleeding", "open fracture", 9), 1),
        ((day, 3, "WRECK", "dizzy", "concussion", 6), 4),
        ((day + timedelta(1), 1, "WRECK", "bleeding", "fracture", 4), 5),
        ((day, 4, None, None, None, None), 6),
        ((day, 4, None, None, None, None), 6),
        ((day, 5, None, None, None, None), 8),
        ((day, 6, "FALL", "pain", "bruise", 5), 9),
        ((day, 7, "FALL", "pain", "bruise", 7), 10),
    ]
    background_runs = [
        (day - timedelta(days_ago), 8, "FALL", "pain", "bruise", 5)
        for days_ago in range(1, 300)
    ]
    runs = [run for run, _ in cases] + background_runs
    runs = [dict(zip(column_names, run), incident_county="ALDER") for run in runs]
    linked_rows = linked_runs(facts(spark, runs)).orderBy("incident_key").collect()
    assert [row.emergency_key for row in linked_rows[: len(cases)]] == [
        key for _, key in cases
    ]
    assert [row.linked_runs for row in linked_rows[:4]] == [3, 3, 3, 1]
    assert sum(row.is_first_run for row in linked_rows) == len(runs) - 3


def test_linkage_preserves_row_count_and_links_few_runs_beyond_exact_duplicates(
    spark, sample_dir
):
    linked_df = jobs.link_runs_of_one_incident(spark, sample_dir)
    distinct_query = (
        f"SELECT DISTINCT {', '.join(RUN_COLUMNS)}, agency_id FROM incident_facts"
    )
    distinct_count = scalar(sample_dir, f"SELECT count(*) FROM ({distinct_query})")
    assert linked_df.count() == scalar(
        sample_dir, "SELECT count(*) FROM incident_facts"
    )
    assert (
        0.99 * distinct_count
        <= linked_df.where("is_first_run").count()
        <= distinct_count
    )


def test_linkage_recall_on_injected_second_units_and_amendments(spark, sample_dir):
    facts_df = read_facts(spark, sample_dir)
    key = F.col("incident_key")
    second_unit = {
        "agency_id": -F.col("agency_id"),
        SCENE_MINS: F.lit(None).cast("smallint"),
    }
    amendment = {"provider_impression_primary": F.lit("revised")}
    complete_df = facts_df.dropna(
        subset=[*SAME_PATIENT_RULE.evidence, *SAME_DISPATCH_RULE.scope, SCENE_MINS]
    )
    injected_dfs = [
        complete_df.where(F.pmod(F.hash(key), 20) == bucket).withColumns(
            overrides | {"incident_key": -key}
        )
        for bucket, overrides in enumerate([second_unit, amendment])
    ]
    linked_df = linked_runs(union_all([facts_df, *injected_dfs]))
    emergency_keys = dict(linked_df.select("incident_key", "emergency_key").collect())
    matches = [
        emergency_keys[run_key] == emergency_keys[-run_key]
        for run_key in emergency_keys
        if run_key < 0
    ]
    assert len(matches) > 500 and sum(matches) >= 0.95 * len(matches)


def test_match_on_high_volume_day_is_flagged_as_ambiguous(spark):
    def make_run(day, agency_id, finding_id):
        findings = dict.fromkeys(SAME_PATIENT_RULE.evidence, f"finding {finding_id}")
        return {
            "incident_dt": day,
            "incident_county": "ALDER",
            "agency_id": agency_id,
            **findings,
        }

    quiet_day = date(2024, 6, 1)
    busy_day = date(2024, 6, 2)
    runs = [
        make_run(day, agency_id, 0)
        for day in (quiet_day, busy_day)
        for agency_id in (1, 2)
    ]
    runs += [make_run(busy_day, 3, finding_id) for finding_id in range(1, 400)]
    runs += [
        make_run(quiet_day - timedelta(days_ago), 4, 0) for days_ago in range(1, 30)
    ]
    linked_rows = linked_runs(facts(spark, runs)).orderBy("incident_key").collect()
    keys = [(row.emergency_key, row.ambiguous_key) for row in linked_rows[:5]]
    assert keys == [(1, None), (1, None), (3, 3), (4, 3), (5, None)]
    assert linked_rows[2].chance == linked_rows[3].chance > 0.005


def test_date_outliers_count_toward_county_forecast_without_distorting_trend(spark):
    def make_runs(county, year, count):
        days = (date(year, i % 12 + 1, 1) for i in range(count))
        return [{"incident_county": county, "incident_dt": day} for day in days]

    history = [*make_runs("YEW", 1900, 1), *make_runs("ELM", 2020, 5)]
    for year in range(2021, 2025):
        history += make_runs("ALDER", year, 500 + 100 * (year - 2021))
    forecast_by_county = forecast_year(facts(spark, history), 2025).groupBy(
        "incident_county"
    )
    totals = dict(forecast_by_county.sum("forecast_incidents").collect())
    assert totals["ELM"] > 0 and sum(totals.values()) == pytest.approx(900, rel=0.01)


def test_units_are_linked_by_scene_and_amendments_by_report_number(spark):
    column_names = ("agency_id", "report_no", "notified_at", "scene_east_m")
    notified_at = datetime(2024, 12, 31, 23, 58)
    minute = timedelta(minutes=1)
    cases = [
        ((1, "a-1", notified_at, -20), 1),
        ((2, "a-1", notified_at + 9 * minute, 50), 1),
        ((3, None, notified_at + 20 * minute, 130), 1),
        ((1, " A-1", notified_at + 600 * minute, 9000), 1),
        ((1, "a-1", notified_at + timedelta(days=300), -20), 5),
        ((4, " ", notified_at, 1000), 6),
        ((4, "", notified_at + 60 * minute, 1000), 7),
        ((5, None, None, None), 8),
        ((5, None, None, None), 8),
        ((6, None, None, None), 10),
    ]
    runs = [
        dict(zip(column_names, run), incident_key=key, scene_north_m=0)
        for key, (run, _) in enumerate(cases, start=1)
    ]
    linked_rows = (
        assign_emergency_keys(table(spark, "unit_runs", runs))
        .orderBy("incident_key")
        .collect()
    )
    assert [row.emergency_key for row in linked_rows] == [key for _, key in cases]
    assert [row.linked_runs for row in linked_rows] == [4, 4, 4, 4, 1, 1, 1, 2, 2, 1]


def test_every_unit_run_belongs_to_one_emergency(spark, tables_dir):
    linked_pdf = jobs.link_unit_runs(spark, tables_dir).toPandas()
    assert len(linked_pdf) == scalar(tables_dir, "SELECT count(*) FROM unit_runs")
    assert linked_pdf.linked_runs[linked_pdf.is_first_run].sum() == len(linked_pdf)
