"""An incrementally refreshed dashboard table, aggregated by county and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.operators.frames import union_all
from runsheet.runtime import ScratchDir
from runsheet.schema import (
    BATCH,
    BATCH_ID_SCHEMA,
    BIGINT,
    COUNTY,
    DATE,
    DOUBLE,
    INCIDENT_DATE,
    SCENE_MINS,
    SMALLINT,
    STRING,
    columns,
)
from runsheet.sources.catalog import Namespace, Table

_COUNTY_MONTH_SCHEMA = columns(
    incident_county=STRING, month_start=DATE, incidents=BIGINT, timed=BIGINT
)
PARTIAL_AGGREGATES_SCHEMA = columns(
    BATCH_ID_SCHEMA,
    _COUNTY_MONTH_SCHEMA,
    origin=STRING,
    scene_mins=BIGINT,
    max_scene_mins=SMALLINT,
)
SUMMARY_SCHEMA = columns(
    _COUNTY_MONTH_SCHEMA,
    mean_scene_mins=DOUBLE,
    max_scene_mins=SMALLINT,
    last_batch_id=BIGINT,
)


def _parts(df: DataFrame) -> DataFrame:
    valid_minutes = F.when(F.col(SCENE_MINS) >= 0, F.col(SCENE_MINS))
    month_start = F.trunc(INCIDENT_DATE, "month").alias("month_start")
    return df.groupBy("origin", BATCH, F.upper(COUNTY).alias(COUNTY), month_start).agg(
        F.count("*").alias("incidents"),
        F.count(valid_minutes).alias("timed"),
        F.sum(valid_minutes).alias("scene_mins"),
        F.max(valid_minutes).alias("max_scene_mins"),
    )


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into the summary, excluding rows with a null date or county."""
    return (
        partials_df.dropna(subset=[COUNTY, "month_start"])
        .groupBy(COUNTY, "month_start")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("timed").alias("timed"),
            F.try_divide(F.sum("scene_mins"), F.sum("timed")).alias("mean_scene_mins"),
            F.max("max_scene_mins").alias("max_scene_mins"),
            F.max(BATCH).alias("last_batch_id"),
        )
    )


class MonthlySummary:
    """The monthly summary table and the per-batch partial aggregates it is built from.

    An unchanged batch is aggregated only once, so refreshes are idempotent and independent of batch
    order. Late-arriving incidents update the months they belong to.
    """

    def __init__(self, namespace: Namespace):
        self._parts = Table(
            namespace, "monthly_summary_parts", PARTIAL_AGGREGATES_SCHEMA
        )
        self._summary = Table(namespace, "monthly_summary", SUMMARY_SCHEMA)

    def read(self) -> DataFrame:
        return self._summary.read()

    def refresh(self, **source_dfs: DataFrame) -> None:
        """Refresh the summary from complete tables of typed rows, each named by its keyword.

        Only the batch ID is read for batches that are already aggregated. New batches and those
        whose row count changed are aggregated, and batches no longer in their table are removed. A
        batch promoted from one table to the next is therefore counted once, whereas rows present in
        both are counted twice. Tables that are not passed keep their existing aggregates.
        """
        combined_df = union_all(
            df.select(
                BATCH, COUNTY, INCIDENT_DATE, SCENE_MINS, F.lit(name).alias("origin")
            )
            for name, df in source_dfs.items()
        )
        partials_df = self._parts.read()
        batch_keys = ["origin", BATCH]
        negated_counts_df = partials_df.filter(
            F.col("origin").isin(*source_dfs)
        ).select(*batch_keys, -F.col("incidents"))
        count_deltas = (
            combined_df.select(*batch_keys, F.lit(1).alias("rows"))
            .union(negated_counts_df)
            .groupBy(*batch_keys)
        )
        with ScratchDir(combined_df.sparkSession) as scratch:
            changed_df = scratch.keep(
                count_deltas.agg(F.sum("rows").alias("excess")).filter("excess != 0")
            )
            min_batch, max_batch = changed_df.agg(F.min(BATCH), F.max(BATCH)).first()
            if min_batch is None:
                return
            # The range predicate is pushed down to the scan, which skips the files of older batches.
            incremental_df = combined_df.filter(
                F.col(BATCH).between(min_batch, max_batch)
            ).join(changed_df, batch_keys, "left_semi")
            partials_df = scratch.keep(
                partials_df.join(changed_df, batch_keys, "left_anti").unionByName(
                    _parts(incremental_df)
                )
            )
            # Write the partial aggregates last, because they track which batches have been processed.
            self._summary.replace(_merge_partial_aggregates(partials_df))
            self._parts.replace(partials_df)
