"""Distributed least squares for a two-way fixed effects model with any number of factor levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.runtime import IterationCheckpointer, materialize

TOLERANCE = 1e-11
# Exact arithmetic needs at most one iteration per group; allow extra for floating-point error.
STEPS_PER_GROUP, SPARE_STEPS = 3, 20


class ConvergenceError(ArithmeticError):
    """Raised when the fit does not converge to the requested tolerance."""


def _weighted_mean(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.col("weight") * value) / F.sum("weight")


def _average_stratum_means(cells_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Take the weighted mean of ``value`` per stratum, then of those means per ``group``, as ``mixed``."""
    stratum_means_df = values_df.groupBy("stratum").agg(
        _weighted_mean("value").alias("value")
    )
    return (
        cells_df.join(stratum_means_df, "stratum")
        .groupBy("group")
        .agg(_weighted_mean("value").alias("mixed"))
    )


def fit_adjusted_means(cells_df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Fit ``mean = group value + stratum effect`` to ``(group, stratum, weight, mean)`` cells.

    Returns each ``group`` with its ``weight``, unadjusted ``mean`` and fitted ``adjusted`` value.

    The stratum effects are eliminated, and the reduced system is solved by the conjugate gradient
    method, starting from the unadjusted means. Each iteration preserves the weighted mean of every
    connected component of groups, so the effects average zero within each component without having
    to compute the components. The vectors are DataFrames; each iteration collects only four inner
    products and a convergence flag to the driver.
    """
    cells_df = materialize(cells_df)
    groups_df = cells_df.groupBy("group").agg(
        F.sum("weight").alias("total"), _weighted_mean("mean").alias("plain")
    )
    deviations_df = cells_df.join(groups_df, "group").withColumn(
        "value", F.col("plain") - F.col("mean")
    )
    state_df = groups_df.join(
        _average_stratum_means(cells_df, deviations_df), "group"
    ).select(
        "group",
        F.col("total").alias("weight"),
        F.col("plain").alias("mean"),
        F.col("plain").alias("adjusted"),
        F.col("mixed").alias("residual"),
        F.col("mixed").alias("direction"),
    )
    checkpointer = IterationCheckpointer()
    state_df = checkpointer.keep(state_df)
    max_iterations = STEPS_PER_GROUP * state_df.count() + SPARE_STEPS
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    for _ in range(max_iterations):
        cell_directions_df = cells_df.join(
            state_df.select("group", direction.alias("value")), "group"
        )
        state_df = state_df.join(
            _average_stratum_means(cells_df, cell_directions_df), "group"
        )
        state_df = checkpointer.keep(
            state_df.withColumn("image", direction - F.col("mixed")).drop("mixed")
        )
        stats = state_df.agg(
            _weighted_mean(residual * residual).alias("size"),
            _weighted_mean(direction * matvec).alias("curvature"),
            _weighted_mean(residual * matvec).alias("overlap"),
            _weighted_mean(matvec * matvec).alias("stretch"),
            (F.max(F.abs(residual)) > tolerance * F.max(F.abs("mean") + 1)).alias(
                "unfinished"
            ),
        ).first()
        if not stats.unfinished or stats.curvature <= 0:
            return state_df.select("group", "weight", "mean", "adjusted")
        alpha = stats.size / stats.curvature
        beta = (alpha * stats.stretch - stats.overlap) / stats.curvature
        state_df = state_df.withColumns(
            {
                "adjusted": F.col("adjusted") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        ).withColumn("direction", residual + beta * direction)
    raise ConvergenceError(
        f"the residuals exceed the tolerance after {max_iterations} steps"
    )
