"""Impute the anatomic location from a run's text with a naive Bayes model held in DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.operators.frames import value_counts
from runsheet.runtime import materialize
from runsheet.schema import COMPLAINT, IMPRESSION, LOCATION, SYMPTOM

CODED_INPUTS = (COMPLAINT, "injury_flg")
FREE_TEXT_INPUTS = (SYMPTOM, IMPRESSION)
INPUTS = CODED_INPUTS + FREE_TEXT_INPUTS
# Pseudocount added to each term, split across locations in proportion to their priors.
SMOOTHING = 10.0


def _explode_terms() -> Column:
    """Explode a value into terms: distinct words for free text, or the whole value for a code."""
    value = F.lower("raw_value")
    words = F.array_distinct(F.regexp_extract_all(value, F.lit(r"([\p{L}\p{N}]+)")))
    is_free_text = F.col("column_name").isin(*FREE_TEXT_INPUTS)
    return F.explode(F.when(is_free_text, words).otherwise(F.array(value))).alias(
        "term"
    )


def _compute_term_weights(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute a smoothed log weight for each term and location pair seen in training."""
    return (
        value_counts(training, INPUTS, per=[LOCATION])
        .select("*", _explode_terms())
        .groupBy("column_name", "term", LOCATION)
        .agg(F.sum("row_count").alias("runs"))
        .join(priors, LOCATION)
        .withColumn("weight", F.log1p(F.col("runs") / (SMOOTHING * F.col("prior"))))
    )


def _score_input_values(
    df: DataFrame, weights: DataFrame, locations: Column
) -> DataFrame:
    """Sum the term weights of each distinct input value into an array ordered by ``locations``."""
    weight_map = F.map_from_entries(F.collect_list(F.struct(LOCATION, "weight")))
    weight_array = F.transform(
        "locations", lambda location: F.zeroifnull(F.col("by_location")[location])
    )
    return (
        value_counts(df, INPUTS)
        .select("column_name", "raw_value", _explode_terms())
        .join(weights, ["column_name", "term"])
        .groupBy("column_name", "raw_value", LOCATION)
        .agg(F.sum("weight").alias("weight"))
        .groupBy("column_name", "raw_value")
        .agg(weight_map.alias("by_location"))
        .withColumn("locations", locations)
        .select("column_name", "raw_value", weight_array.alias("evidence"))
    )


def with_suggested_location(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``suggested_location``, the most likely location among those seen in ``training``.

    Scores are computed once per distinct input value, so each row needs four lookups regardless of
    its text length. Null and unseen inputs do not affect the score.
    """
    location_counts = materialize(training.groupBy(LOCATION).count())
    location_share = F.col("count") / location_counts.agg(F.sum("count")).scalar()
    priors = location_counts.select(LOCATION, location_share.alias("prior"))
    candidate = F.struct(LOCATION, F.log("prior").alias("score"))
    candidates = priors.agg(F.sort_array(F.collect_list(candidate))).scalar()
    value_scores = materialize(
        _score_input_values(
            df, _compute_term_weights(training, priors), candidates[LOCATION]
        )
    )

    scored = df
    for name in INPUTS:
        column_scores = value_scores.filter(F.col("column_name") == name).drop(
            "column_name"
        )
        scored = scored.join(column_scores.toDF(name, f"evidence_{name}"), name, "left")

    def score_candidate(prior: Column, index: Column) -> Column:
        return sum(
            (F.zeroifnull(F.col(f"evidence_{name}")[index]) for name in INPUTS),
            prior["score"],
        )

    best_index = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    return (
        scored.withColumn("candidates", candidates)
        .withColumn("scores", F.transform("candidates", score_candidate))
        .select(
            *df.columns,
            F.get(candidates, best_index)[LOCATION].alias("suggested_location"),
        )
    )
