"""Cluster agencies into peer groups, so each is compared with others that do similar work."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.text import is_yes
from runsheet.operators.ranks import build_histogram, percentile
from runsheet.runtime import run_concurrently, materialize
from runsheet.schema import AGENCY, DESTINATION_DATE, SCENE_MINS

FEATURES = ["median_mins", "transport_share", "medication_share"]
# k-means can converge to a poor local optimum, so keep the best of several initializations.
SEEDS = (1, 2, 3)


def agency_features(facts: DataFrame, min_runs: int = 20) -> DataFrame:
    """Compute each agency's median minutes to the scene, transport share and medication share.

    Agencies with fewer than ``min_runs`` timed runs are excluded.
    """
    histogram = build_histogram(
        facts.dropna(subset=[AGENCY, SCENE_MINS]),
        [AGENCY],
        SCENE_MINS,
        F.count(DESTINATION_DATE).alias("transports"),
        F.count_if(is_yes("medication_given_other_flg")).alias("medicated"),
    )
    timed_runs = F.sum("frequency")
    features = histogram.groupBy(AGENCY).agg(
        timed_runs.alias("timed"),
        percentile(SCENE_MINS, 50).alias("median_mins"),
        (F.sum("transports") / timed_runs).alias("transport_share"),
        (F.sum("medicated") / timed_runs).alias("medication_share"),
    )
    return features.filter(F.col("timed") >= min_runs)


def with_peer_group(agencies: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``peer_group``, the cluster assigned by k-means on the standardized features."""
    agencies = materialize(agencies)
    if agencies.isEmpty():
        return agencies.withColumn("peer_group", F.lit(0))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="measured").transform(
        agencies
    )
    scaler = StandardScaler(withMean=True, inputCol="measured", outputCol="features")
    scaled = scaler.fit(assembled).transform(assembled)
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=30, predictionCol="peer_group")
        for seed in SEEDS
    )
    models = run_concurrently(
        agencies.sparkSession,
        (partial(estimator.fit, scaled) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*agencies.columns, "peer_group")
