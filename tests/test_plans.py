"""Tests for physical plan properties that determine job performance on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from runsheet.operators.cleaning import split, validate
from runsheet.operators.dimensions import with_member_key, with_member_keys
from runsheet.plans.audits.feed import count_rule_violations, approx_profile_columns
from runsheet.plans.reports.jobs import response_time_series
from runsheet.schema import COUNTY, DIM_GEOGRAPHY
from runsheet.session import session_defaults
from runsheet.sources.extracts import read_dimensions, read_feed, read_staged
from runsheet.warehouse.reconciliation import reconcile
from tests.builders import raw_run
from tests.comparison import get_physical_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size; they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000


def test_cleaning_uses_single_scan_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(validate(read_feed(spark, sample_dir)), "simple")
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "step",
    [
        validate,
        lambda feed_df: split(feed_df).valid,
        lambda feed_df: split(feed_df).rejects,
        lambda feed_df: split(feed_df).valid.groupBy(COUNTY).count(),
        count_rule_violations,
    ],
    ids=["marked", "valid", "rejects", "report", "rule counts"],
)
def test_cleaning_codegen_stays_within_jit_method_size_limit(spark, sample_dir, step):
    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_physical_plan(
            step(read_feed(spark, sample_dir)), "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= MAX_COMPILED_METHOD_BYTES
    )


def test_approx_profile_shuffles_only_sketches(spark, sample_dir):
    plan = get_physical_plan(
        approx_profile_columns(read_feed(spark, sample_dir)), "simple"
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan) == [
        "etl_batch_id"
    ]
    assert plan.count("Exchange") == 1


def test_reading_one_load_uses_partition_pruning(spark, warehouse, sample_dir):
    load_id = min(warehouse.adopt(silver=read_staged(spark, sample_dir)).silver.loads())
    assert re.search(
        f"PartitionFilters: .*{load_id}",
        get_physical_plan(warehouse.silver.read([load_id])),
    )


def test_report_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(response_time_series(spark, sample_dir))
    assert "GreaterThanOrEqual(incident_dt,2020-01-01)" in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 3


def test_small_dimensions_use_broadcast_joins(spark, sample_dir):
    facts_df = with_member_keys(
        read_staged(spark, sample_dir), read_dimensions(spark, sample_dir)
    )
    assert get_physical_plan(facts_df, "simple").count("BroadcastHashJoin") == 3


def test_skewed_county_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark):
    county = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).cast("string")
    )
    skewed_df = spark.range(90_000, numPartitions=6).withColumn(COUNTY, county)
    dim_df = spark.range(5000).selectExpr(
        f"id AS {DIM_GEOGRAPHY.key}", f"string(id) AS {COUNTY}"
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_defaults(spark, low_threshold_conf):
        result_df = with_member_key(skewed_df, dim_df, DIM_GEOGRAPHY).agg(
            F.count(DIM_GEOGRAPHY.key), F.max("id")
        )
        assert result_df.collect() == [(90_000, 89_999)]
    assert "skew=true" in get_physical_plan(result_df)


def test_reconciliation_shuffles_checksums_instead_of_full_rows(spark, warehouse):
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(reconcile(warehouse))
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(COUNTY in columns for columns in shuffle_inputs)
