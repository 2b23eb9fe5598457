"""Tests for the correctness and shuffle cost of linking unit runs by time and location."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from random import Random

import numpy as np

from runsheet.plans.models import scenes
from runsheet.session import session_defaults
from tests.builders import table
from tests.comparison import get_physical_plan


def create_runs_at_points(spark, points):
    runs = [
        {
            "incident_key": key,
            "scene_east_m": east,
            "scene_north_m": north,
            "notified_at": datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds),
        }
        for key, (east, north, epoch_seconds) in enumerate(points)
    ]
    return table(spark, "unit_runs", runs)


def test_links_runs_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(scenes, "BLOCK_BITS", 1)
    rng, tile_sizes = Random(1), (100, 100, 720)
    points = [
        [rng.randint(-9 * size, 9 * size) for size in tile_sizes] for _ in range(400)
    ]
    tiles = np.array(points) // tile_sizes
    component_ids = np.arange(len(points))
    adjacency = (abs(tiles[:, None] - tiles) <= 1).all(axis=2)
    for _ in points:
        component_ids = np.where(adjacency, component_ids, len(points)).min(axis=1)
    linked_rows = (
        scenes.assign_emergency_keys(create_runs_at_points(spark, points))
        .orderBy("incident_key")
        .collect()
    )
    assert [row.emergency_key for row in linked_rows] == component_ids.tolist()


def test_runs_are_not_shuffled_once_per_neighbouring_tile(spark, monkeypatch):
    shuffled_row_counts = []

    def record_shuffled_row_count(edges_df):
        edges_df.collect()
        stage_row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(edges_df)
        )
        shuffled_row_counts.append(sum(map(float, stage_row_counts)))
        return edges_df.toDF("node", "component")

    monkeypatch.setattr(scenes, "connected_components", record_shuffled_row_count)
    points = [(i // 2 * 700 + i % 2, 500, 5000) for i in range(1000)]
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scenes.assign_emergency_keys(create_runs_at_points(spark, points))
    assert len(points) < shuffled_row_counts[0] < 8 * len(points)
