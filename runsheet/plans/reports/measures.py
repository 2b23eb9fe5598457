"""Shared aggregate expressions that keep metric definitions consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from runsheet.functions.text import is_yes
from runsheet.schema import DESTINATION_MINS, SCENE_MINS


def incidents() -> Column:
    return F.count("*").alias("incidents")


def timed() -> Column:
    return F.count(SCENE_MINS).alias("timed")


def scene_mins() -> Column:
    return F.sum(SCENE_MINS).alias("scene_mins")


def mean_scene_mins() -> Column:
    return F.avg(SCENE_MINS).alias("mean_scene_mins")


def mean_destination_mins() -> Column:
    return F.avg(DESTINATION_MINS).alias("mean_destination_mins")


def naloxone_runs() -> Column:
    return F.count_if(is_yes("naloxone_given_flg")).alias("naloxone_runs")


def share_within(*partition_cols: str) -> Column:
    """Return an aggregated row's ``incidents`` as a share of its window partition's total."""
    return F.col("incidents") / F.sum("incidents").over(
        Window.partitionBy(*partition_cols)
    )
