"""Duplicate detection across batches. Only fingerprints and IDs are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import fingerprint
from runsheet.operators.frames import join_summary
from runsheet.runtime import ScratchDir, materialize
from runsheet.schema import BATCH, RUN_COLUMNS


def find_superseded_facts(
    facts: DataFrame, key_cols: Sequence[str] = RUN_COLUMNS
) -> DataFrame:
    """Return the facts whose run also appears in a later batch.

    The ``key_cols`` that identify a run are replaced by ``kept_batch_id`` and ``kept_copies``.
    Identical facts within a batch count as separate runs and never supersede each other.
    """
    batch_id = F.col(BATCH)
    latest_batch_id = F.col("kept_batch_id")
    with ScratchDir(facts.sparkSession) as scratch:
        fingerprints = scratch.keep(
            facts.withColumn("_run", fingerprint(key_cols)).drop(*key_cols)
        )
        multi_batch_runs = scratch.keep(
            fingerprints.groupBy("_run")
            .agg(
                F.min(batch_id).alias("_oldest"), F.max(batch_id).alias("kept_batch_id")
            )
            .filter(F.col("_oldest") < latest_batch_id)
        )
        duplicates = scratch.keep(fingerprints.join(multi_batch_runs, "_run"))
        latest_counts = (
            duplicates.filter(batch_id == latest_batch_id)
            .groupBy("_run")
            .agg(F.count("*").alias("kept_copies"))
        )
        superseded = join_summary(
            duplicates.filter(batch_id < latest_batch_id), latest_counts, "_run"
        )
        return materialize(superseded.drop("_run", "_oldest"))


def find_overlapping_batches(
    df: DataFrame, key_cols: Sequence[str] = RUN_COLUMNS
) -> DataFrame:
    """Return each pair of batches that share records, with the shared row count and both sizes.

    Records are first grouped by occurrence pattern: which batches contain them and how many times.
    Batch pairs are generated per pattern rather than per record, which keeps a file sent twice
    cheap to process regardless of its size.
    """
    batch_counts = F.sort_array(
        F.collect_list(F.struct(BATCH, F.col("count").alias("copies")))
    )
    occurrence_patterns = (
        df.groupBy(fingerprint(key_cols).alias("record"), BATCH)
        .count()
        .groupBy("record")
        .agg(batch_counts.alias("holders"))
        .filter(F.size("holders") > 1)
        .groupBy("holders")
        .agg(F.count("*").alias("records"))
    )
    shared_copies = F.least("earlier.copies", "later.copies")
    overlaps = (
        occurrence_patterns.select(
            "*", F.posexplode("holders").alias("position", "later")
        )
        .withColumn("earlier", F.explode(F.slice("holders", 1, F.col("position"))))
        .groupBy(
            F.col(f"earlier.{BATCH}").alias("earlier_batch_id"),
            F.col(f"later.{BATCH}").alias("later_batch_id"),
        )
        .agg(F.sum(shared_copies * F.col("records")).alias("shared_rows"))
    )
    batch_sizes = df.groupBy(BATCH).count()
    same_content = F.col("shared_rows") == F.greatest("earlier_rows", "later_rows")
    return (
        overlaps.join(
            batch_sizes.toDF("earlier_batch_id", "earlier_rows"), "earlier_batch_id"
        )
        .join(batch_sizes.toDF("later_batch_id", "later_rows"), "later_batch_id")
        .select(
            *overlaps.columns,
            "earlier_rows",
            "later_rows",
            same_content.alias("same_content"),
        )
    )
