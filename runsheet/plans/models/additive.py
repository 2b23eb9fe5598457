"""Additive models over categorical features, with coefficients stored as DataFrames.

The number of agencies grows with the data, so a coefficient vector held on one machine would not
scale. Each feature's effects stay in a DataFrame: fitting uses aggregations and scoring uses joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.runtime import materialize

# Clip the Newton step on the log-odds, which can overshoot when a category is nearly all one class.
MAX_STEP = 3.0


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus one ``(feature, effect)`` table per fitted stage."""

    intercept: float
    logistic: bool
    stages: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null and unseen feature values have no effect."""
        scored = df.withColumn("prediction", F.lit(self.intercept))
        for effects in self.stages:
            scored = scored.join(effects, effects.columns[0], "left")
            scored = scored.withColumn(
                "prediction", F.col("prediction") + F.zeroifnull("effect")
            )
            scored = scored.drop("effect")
        if self.logistic:
            return scored.withColumn(
                "prediction", 1 / (1 + F.exp(-F.col("prediction")))
            )
        return scored


def fit(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    logistic: bool = False,
    reg_param: float = 5.0,
) -> AdditiveModel:
    """Fit a stagewise additive model, fitting each feature to the residuals of earlier stages.

    A feature may be repeated to refine its effects. ``reg_param`` is a ridge penalty that shrinks
    the effects of rare categories. With ``logistic``, the label is 0 or 1 and predictions are
    probabilities. The input is scanned once, and all stages use the row count and label sum per
    feature combination.
    """
    group_stats = materialize(
        df.groupBy(*dict.fromkeys(feature_cols)).agg(
            F.count("*").alias("size"), F.sum(label_col).alias("total")
        )
    )
    row_count, label_sum = group_stats.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("size", "total"))
    ).first()
    group_size = F.col("size")
    prediction = F.col("prediction")
    residual = F.sum(F.col("total") - group_size * prediction)
    if logistic:
        intercept = math.log((label_sum + 1) / (row_count - label_sum + 1))
        step = residual / (
            F.sum(group_size * prediction * (1 - prediction)) + reg_param
        )
        step = F.greatest(F.least(step, F.lit(MAX_STEP)), F.lit(-MAX_STEP))
    else:
        intercept = label_sum / max(row_count, 1)
        step = residual / (F.sum(group_size) + reg_param)

    model = AdditiveModel(intercept, logistic)
    for name in feature_cols:
        effects = model.predict(group_stats).groupBy(name).agg(step.alias("effect"))
        model = replace(model, stages=(*model.stages, materialize(effects)))
    return model
