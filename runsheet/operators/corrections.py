"""Resolve correction logs into their net changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.text import standardize_field
from runsheet.operators.cleaning import standardize
from runsheet.operators.frames import join_summary
from runsheet.operators.graphs import resolve_chains
from runsheet.schema import COMPLAINT, COUNTY, FIELDS, DIM_GEOGRAPHY, LOCATION


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return each complaint with the location from its latest revision, both standardized."""
    latest_revision = F.max(F.struct("revised_at", "revision_id", COMPLAINT, LOCATION))
    return (
        standardize(revisions_df, [FIELDS[COMPLAINT], FIELDS[LOCATION]])
        .dropna(subset=[COMPLAINT])
        .groupBy(F.lower(COMPLAINT))
        .agg(latest_revision.alias("newest"))
        .select(f"newest.{COMPLAINT}", f"newest.{LOCATION}")
    )


def resolve_county_corrections(corrections_df: DataFrame) -> DataFrame:
    """Resolve each ``old_county``'s correction chain to ``final_county``, ``hops`` and ``loops``.

    Only the latest correction for a name applies, and mapping a name to itself cancels its earlier
    corrections. ``final_county`` is null for a name that is in a cycle or leads into one.
    """
    county_field = FIELDS[COUNTY]
    latest_target = F.max(F.struct("corrected_at", "correction_id", "target"))["target"]
    edges_df = (
        corrections_df.withColumn(
            "source", standardize_field(county_field, "old_county")
        )
        .withColumn("target", standardize_field(county_field, "new_county"))
        .dropna(subset=["source", "target"])
        .groupBy("source")
        .agg(latest_target.alias("target"))
        .filter(F.col("source") != F.col("target"))
    )
    return resolve_chains(edges_df).select(
        F.col("source").alias("old_county"),
        F.col("target").alias("final_county"),
        "hops",
        F.isnull("target").alias("loops"),
    )


def with_corrected_county(df: DataFrame, county_mapping_df: DataFrame) -> DataFrame:
    """Replace each county with its ``final_county``, if any, keeping the original as ``old_county``."""
    lookup_df = county_mapping_df.select(
        F.col("old_county").alias("_name"), "final_county"
    )
    return (
        df.join(lookup_df, standardize_field(FIELDS[COUNTY]) == F.col("_name"), "left")
        .withColumns(
            {"old_county": F.col(COUNTY), COUNTY: F.coalesce("final_county", COUNTY)}
        )
        .drop("_name", "final_county")
    )


def with_survivor_key(corrected_members_df: DataFrame) -> DataFrame:
    """Add ``survivor_key``, the key of the member that each county is merged into.

    A member that already had the name takes priority; otherwise the lowest key is used.
    """
    is_renamed = F.col(COUNTY) != F.col("old_county")
    survivor_key = F.min(F.struct(is_renamed, DIM_GEOGRAPHY.key))[DIM_GEOGRAPHY.key]
    survivors_df = corrected_members_df.groupBy(COUNTY).agg(
        survivor_key.alias("survivor_key")
    )
    return join_summary(corrected_members_df, survivors_df, COUNTY)
