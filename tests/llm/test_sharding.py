"""Test shard assignment against a reference that uses a global running total."""

from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest

from runsheet.llm.jobs import build_balanced_shards
from runsheet.llm.sharding import assign_shards, write_shards
from runsheet.session import session_defaults
from runsheet.statements import build_statement
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.builders import EDGE_CASE_ROWS, documents, make_edge_case_documents


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Disable AQE coalescing, which would merge these small tables into one range partition."""
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_sample_shards_match_reference_sql_and_are_balanced(spark, sample_dir, corpus):
    shards_df = build_balanced_shards(spark, sample_dir)
    assignments_df = shards_df.select("doc_id", "size", "shard", "slot")
    assert_same_rows(
        assignments_df, corpus.execute(build_statement("shard_places")).fetchall()
    )
    assert "SinglePartition" not in get_physical_plan(shards_df)
    shards_pdf = shards_df.toPandas()
    shard_sizes = shards_pdf.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 40
        and (shard_sizes - shard_sizes.mean()).abs().max() <= shards_pdf["size"].max()
    )


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    shards_df = assign_shards(documents(spark, [(None, "same")] * 90), 9)
    assert_same_rows(
        shards_df.select("shard", "slot"), [divmod(n, 10) for n in range(90)]
    )


def test_edge_case_rows_are_assigned_and_written_in_order(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    shards_df = assign_shards(docs_df, 3)
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert_same_rows(shards_df.select("doc_id", "size", "text_crc32"), expected)

    write_shards(docs_df, shards_df, str(tmp_path / "shards"))
    written_rows = []
    for shard_dir in sorted(tmp_path.glob("shards/shard=*")):
        files = sorted(shard_dir.glob("*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows += [(row["doc_id"], row["text"]) for row in rows]
    assert [doc_id for doc_id, _ in written_rows] == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        2**62 + 1,
    ]
    assert_same_rows(written_rows, [row[:2] for row in EDGE_CASE_ROWS])


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()
