"""Jobs that train models on the fact table. Predictions are made on held-out data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.plans.models.dispatch import (
    fit_predict_scene_minutes,
    fit_predict_transport,
)
from runsheet.plans.models.linkage import linked_runs
from runsheet.plans.models.location import with_suggested_location
from runsheet.plans.models.peers import agency_features, with_peer_group
from runsheet.plans.models.scenes import assign_emergency_keys
from runsheet.plans.models.volume import forecast_year
from runsheet.schema import INCIDENT_DATE, INCIDENT_KEY, LOCATION
from runsheet.sources.extracts import read_facts, read_table

CUTOFF = date(2025, 1, 1)


def predict_scene_minutes(
    spark: SparkSession, tables_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the minutes to the scene from features known at dispatch.

    The model is trained on runs before ``cutoff``, using service, county, complaint, level and
    agency as features. Returns every run on or after the cutoff with its actual and predicted
    minutes.
    """
    return fit_predict_scene_minutes(read_facts(spark, tables_dir), cutoff)


def predict_transport(
    spark: SparkSession, tables_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a dispatched run transports a patient to a destination.

    The model is trained on runs before ``cutoff``, using service, complaint and agency as features.
    Returns every run on or after the cutoff with its outcome and predicted probability.
    """
    return fit_predict_transport(read_facts(spark, tables_dir), cutoff)


def impute_anatomic_location(
    spark: SparkSession, tables_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Impute the anatomic location, which most runs lack, from the complaint and clinical text.

    The model is trained on runs before ``cutoff`` that have a location. Returns all remaining runs
    with their recorded location, if any, and the suggested one.
    """
    facts = read_facts(spark, tables_dir)
    is_training = (
        F.isnotnull(LOCATION)
        & F.isnotnull(INCIDENT_DATE)
        & (F.col(INCIDENT_DATE) < cutoff)
    )
    return with_suggested_location(
        facts.filter(~is_training), training=facts.filter(is_training)
    ).select(
        INCIDENT_KEY, F.col(LOCATION).alias("recorded_location"), "suggested_location"
    )


def forecast_county_volume(
    spark: SparkSession, tables_dir: str, year: int = CUTOFF.year
) -> DataFrame:
    """Forecast each county's monthly incident count for ``year`` from all earlier facts.

    Returns twelve rows for every county seen in earlier years, with the forecast and actual counts.
    """
    return forecast_year(read_facts(spark, tables_dir), year)


def cluster_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster agencies into four peer groups for benchmarking.

    Returns each agency that has at least 20 timed runs, with its median minutes to the scene, its
    transport and medication shares, and the ``peer_group`` assigned by k-means on these features.
    """
    return with_peer_group(agency_features(read_facts(spark, tables_dir)))


def link_runs_of_one_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link runs that describe the same emergency, so that it is counted only once.

    Runs match if they are exact duplicates, if several units report the same findings on the same
    day in the same county, or if a unit's dispatch is resubmitted with amended findings. Returns
    every fact with its ``emergency_key``; filter on ``is_first_run`` to count emergencies. Matches
    that could be coincidental are left unlinked and reported with a shared ``ambiguous_key`` and
    their ``chance`` score.
    """
    return linked_runs(read_facts(spark, tables_dir))


def link_unit_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link unit records of the same emergency by time, location and report number.

    Returns every record with its ``emergency_key`` and the emergency's ``linked_runs`` count;
    filter on ``is_first_run`` to count emergencies.
    """
    return assign_emergency_keys(read_table(spark, tables_dir, "unit_runs"))
