"""Test SimHash near-duplicate groups against brute-force pairwise fingerprint comparison."""

from __future__ import annotations

from functools import reduce
from operator import xor
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from runsheet.llm import anchors
from runsheet.llm.anchors import build_syndrome_table, find_hamming_components
from runsheet.llm.corpus import stored
from runsheet.llm.jobs import group_near_duplicates
from runsheet.llm.simhash import fingerprint, find_near_duplicates
from tests.builders import make_df
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.brute_force import group_by_hamming_distance, simhash
from tests.llm.builders import EDGE_CASE_ROWS, documents, make_edge_case_documents


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0\x00"), st.integers(1, 4))
def test_fingerprints_match_reference(text, shingle_size):
    assert fingerprint(text.encode(), shingle_size) % 2**64 == simhash(
        text, shingle_size
    )


def test_every_word_is_within_one_bit_of_an_anchor():
    for syndrome, masks in enumerate(build_syndrome_table(1)):
        assert 1 << syndrome in masks
    assert sum(map(len, build_syndrome_table(2))) == 1 + 32 + 32 * 31 // 2


@pytest.mark.parametrize(
    "distance, cell_residents", [(0, 512), (3, 512), (3, 3), (5, 512)]
)
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, monkeypatch, distance, cell_residents
):
    monkeypatch.setattr(anchors, "CELL_RESIDENTS", cell_residents)
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1]

    def flip_random_bits(value, count, positions=range(64)):
        return reduce(xor, (1 << bit for bit in rng.sample(positions, count)), value)

    for _ in range(600):
        fingerprints.append(
            flip_random_bits(
                rng.choice(fingerprints[-3:]), rng.randint(0, distance + 2)
            )
        )
    cluster_center = rng.getrandbits(64)
    fingerprints += [
        flip_random_bits(cluster_center, rng.randint(0, 6), range(32, 64))
        for _ in range(300)
    ]

    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "fingerprint bigint", list(zip(signed))
    ).repartition(3)
    components = dict(find_hamming_components(fingerprints_df, distance).collect())
    first_indices = {}
    actual = {
        i: first_indices.setdefault(components.get(bits, bits), i)
        for i, bits in enumerate(signed)
    }
    assert actual == group_by_hamming_distance(dict(enumerate(fingerprints)), distance)


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in sample_texts.items()}
    groups = group_by_hamming_distance(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id, doc_id == group_id)
        for doc_id, group_id in groups.items()
    ]
    assert_same_rows(group_near_duplicates(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    rows = find_near_duplicates(make_edge_case_documents(spark)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
        for row in rows
    ]
    expected = [
        (doc_id, simhash(text), 1 if doc_id in (2, 3) else doc_id, doc_id not in (2, 3))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(actual, expected)


def test_deduplication_prefers_non_null_doc_id(spark):
    groups_df = find_near_duplicates(documents(spark, [(None, "A b"), (7, "a  B")]))
    actual_df = groups_df.select("doc_id", "component_id", "kept")
    assert_same_rows(actual_df, [(None, 7, False), (7, 7, True)])


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_edge_join_avoids_broadcast_even_for_small_materialized_input(spark):
    fingerprints_df = stored(spark.range(100).selectExpr("xxhash64(id) AS fingerprint"))
    assert "Broadcast" not in get_physical_plan(
        anchors._build_edges(fingerprints_df, 3), "simple"
    )
