"""Tests for warehouse state after successful and failed loads of small files on disk."""

from __future__ import annotations

import csv
from dataclasses import replace

import pytest
from runsheet.warehouse.store import Warehouse
from tests.builders import make_df, raw_run, values

REJECTED_RUN = raw_run(provider_to_scene_mins="-1")


def batches(spark, *batch_ids):
    return make_df(
        spark, "etl_batch_id bigint", [(batch_id,) for batch_id in batch_ids]
    )


def assert_contains_only_batch(warehouse, batch_id):
    """Assert that every layer contains only this batch, which has one valid row and one reject."""
    layers = warehouse.bronze, warehouse.silver, warehouse.rejects, warehouse.facts
    stored_batch_ids = [values(layer.read(), "etl_batch_id") for layer in layers]
    assert stored_batch_ids == [
        [batch_id, batch_id],
        [batch_id],
        [batch_id],
        [batch_id],
    ]


def test_environment_has_seven_tables_in_a_dedicated_namespace(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "prod")
    assert len(spark.catalog.listTables("prod_ems")) == 7
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "elsewhere"), "prod")
    with pytest.raises(ValueError, match="unknown environment"):
        Warehouse(spark, str(tmp_path), "staging")
