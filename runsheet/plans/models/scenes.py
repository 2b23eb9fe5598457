"""Record linkage for unit records that have a timestamp, coordinates and a report number.

Each match criterion assigns a record to one group. Records are linked to their group's minimum key,
and that key is linked to those of adjacent groups. This avoids pairwise comparison, so a disaster
with thousands of units costs about the same as thousands of separate calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.functions.records import fingerprint
from runsheet.functions.text import strip_to_null
from runsheet.operators.frames import join_summary, union_all
from runsheet.operators.graphs import connected_components
from runsheet.schema import AGENCY, COUNTY, INCIDENT_DATE, INCIDENT_KEY

# Tiles are partitioned into blocks of 2 ** BLOCK_BITS tiles per axis for the shuffle.
BLOCK_BITS = 5


def _build_exact_match_edges(runs: DataFrame, *match_keys: Column) -> DataFrame:
    nodes = runs.select(F.col(INCIDENT_KEY).alias("node"), *match_keys)
    group_cols = nodes.columns[1:]
    match_groups = nodes.groupBy(*group_cols).agg(
        F.min("node").alias("other"), F.count("*").alias("size")
    )
    edges = join_summary(nodes, match_groups.filter("size > 1"), group_cols)
    return edges.select("node", "other").filter("node != other")


def _link_adjacent_tiles(tiles: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Build edges connecting tiles that are at most one apart on all ``axes``.

    All other columns except ``node`` must match. Only tiles on a block boundary are replicated in
    the shuffle, and the number of tiles per block is bounded, which prevents skew.
    """
    partition_cols = tiles.drop("node", *axes).columns
    for axis in axes:
        block_ids = F.sequence(
            *(F.shiftright(F.col(axis) - offset, BLOCK_BITS) for offset in (1, 0))
        )
        tiles = tiles.withColumn(f"{axis}_block", F.explode(block_ids))
        partition_cols.append(f"{axis}_block")
    tiles = tiles.repartition(*partition_cols)

    # Each window partition is ordered by the last axis and spans two tiles on every other axis.
    *partition_axes, sort_axis = axes
    for axis in partition_axes:
        tiles = tiles.withColumn(axis, F.explode(F.array(F.col(axis) - 1, axis)))
    window = Window.partitionBy(*partition_cols, *partition_axes).orderBy(sort_axis)
    first_neighbour = F.min(F.struct(sort_axis, "node")).over(
        window.rangeBetween(-1, 0)
    )
    return tiles.select("node", first_neighbour["node"].alias("other")).filter(
        "node != other"
    )


def _build_proximity_edges(
    runs: DataFrame, axes: Sequence[tuple[Column, int]], *match_keys: Column
) -> DataFrame:
    """Build edges connecting records with equal ``match_keys`` in the same or adjacent grid tiles.

    Each axis is a ``(coordinate, tile_size)`` pair. Points within one tile size on all axes are
    always connected. Points at least twice that far apart on any axis only connect transitively.
    """
    tile_indices = {
        f"tile{i}": F.floor(coordinate / tile_size)
        for i, (coordinate, tile_size) in enumerate(axes)
    }
    tile_keys = [
        *match_keys,
        *(tile_index.alias(name) for name, tile_index in tile_indices.items()),
    ]
    keyed_runs = runs.dropna(subset=[INCIDENT_KEY])
    tiles = keyed_runs.groupBy(*tile_keys).agg(F.min(INCIDENT_KEY).alias("node"))
    return _build_exact_match_edges(keyed_runs, *tile_keys).union(
        _link_adjacent_tiles(tiles, list(tile_indices))
    )


def assign_emergency_keys(
    runs: DataFrame, metres: int = 100, minutes: int = 12, amendment_days: int = 7
) -> DataFrame:
    """Return each record with its ``emergency_key``, the minimum key among its linked records.

    Records are linked if they are exact duplicates, if they share an agency and report number
    within about ``amendment_days``, or if their units were notified within about ``minutes`` for
    scenes within about ``metres``. Links are transitive, so units that arrive in succession over
    hours form one emergency. Links can cross counties, complaints and midnight, and a null value
    only disables the match criteria that depend on it.
    """
    report_no = F.upper(strip_to_null("report_no"))
    epoch_day = F.unix_date(
        F.coalesce(INCIDENT_DATE, F.col("notified_at").cast("date"))
    )
    runs_with_report = runs.filter(
        F.isnotnull(AGENCY) & report_no.isNotNull() & epoch_day.isNotNull()
    )
    epoch_second = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "notified_at"
    )
    spatial_axes = [(F.col("scene_east_m"), metres), (F.col("scene_north_m"), metres)]
    runs_with_position = runs.dropna(
        subset=["notified_at", "scene_east_m", "scene_north_m"]
    )
    report_keys = F.col(AGENCY), report_no.alias("report")
    edge_dfs = [
        _build_exact_match_edges(
            runs, fingerprint(runs.drop(INCIDENT_KEY).columns).alias("record")
        ),
        _build_proximity_edges(
            runs_with_report, [(epoch_day, amendment_days)], *report_keys
        ),
        _build_proximity_edges(
            runs_with_position, [*spatial_axes, (epoch_second, 60 * minutes)]
        ),
    ]

    components = connected_components(union_all(edge_dfs).distinct())
    run_counts = components.groupBy("component").agg(F.count("*").alias("linked_runs"))
    run_components = join_summary(
        components, run_counts, "component"
    ).withColumnRenamed("node", INCIDENT_KEY)
    emergency_key = F.coalesce("component", INCIDENT_KEY)
    return runs.join(run_components, INCIDENT_KEY, "left").select(
        INCIDENT_KEY,
        INCIDENT_DATE,
        COUNTY,
        AGENCY,
        emergency_key.alias("emergency_key"),
        F.coalesce("linked_runs", F.lit(1)).alias("linked_runs"),
        (emergency_key == F.col(INCIDENT_KEY)).alias("is_first_run"),
    )
