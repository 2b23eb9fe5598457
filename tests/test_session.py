"""Tests for the Spark session configuration used for bulk writes."""

from __future__ import annotations

from pyspark.sql import functions as F

from runsheet.runtime import materialize
from runsheet.session import BULK_WRITE_CONF, session_defaults


def test_bulk_write_splits_input_into_small_partitions(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text(("x" * 1023 + "\n") * 40 * 1024)
    with session_defaults(spark, {"spark.sql.files.minPartitionNum": "1"}):
        partition_ids_df = materialize(
            spark.read.text(str(path)).select(F.spark_partition_id().alias("task"))
        )
    assert partition_ids_df.distinct().count() == 3


def test_nested_session_defaults_do_not_override_outer_settings(spark):
    key = "spark.sql.files.openCostInBytes"
    session = spark.newSession()
    session.conf.unset(key)
    with session_defaults(session, {key: "100"}), session_defaults(
        session, BULK_WRITE_CONF
    ):
        assert session.conf.get(key) == "100"
