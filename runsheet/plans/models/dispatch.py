"""Predictions from dispatch-time features, with a train/test split at a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.plans.models.additive import fit
from runsheet.schema import (
    AGENCY,
    COMPLAINT,
    COUNTY,
    DESTINATION_DATE,
    INCIDENT_DATE,
    INCIDENT_KEY,
    LEVEL,
    SCENE_MINS,
    SERVICE,
)

# Coarse features come first, so an agency's effect captures only its deviation from its peers.
SCENE_MINUTES_INPUTS = (SERVICE, COUNTY, COMPLAINT, LEVEL, AGENCY)
TRANSPORT_INPUTS = (SERVICE, COMPLAINT, SERVICE, AGENCY)


def fit_predict_scene_minutes(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted minutes to the scene for runs on or after ``cutoff``.

    The label is log-transformed, so effects are multiplicative, the prediction is a typical time
    rather than an arithmetic mean, and outliers entered in seconds have little influence.
    """
    training = facts.filter(F.col(INCIDENT_DATE) < cutoff).dropna(subset=[SCENE_MINS])
    training = training.withColumn("label", F.log1p(F.greatest(SCENE_MINS, F.lit(0))))
    model = fit(training, "label", SCENE_MINUTES_INPUTS)
    return model.predict(facts.filter(F.col(INCIDENT_DATE) >= cutoff)).select(
        INCIDENT_KEY,
        F.col(SCENE_MINS).alias("actual_mins"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_mins"),
    )


def fit_predict_transport(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return the transport outcome and predicted probability for runs on or after ``cutoff``."""
    facts = facts.withColumn("transported", F.isnotnull(DESTINATION_DATE))
    training = facts.filter(F.col(INCIDENT_DATE) < cutoff)
    training = training.withColumn("label", F.col("transported").cast("int"))
    model = fit(training, "label", TRANSPORT_INPUTS, logistic=True)
    return model.predict(facts.filter(F.col(INCIDENT_DATE) >= cutoff)).select(
        INCIDENT_KEY, "transported", F.col("prediction").alias("probability")
    )
