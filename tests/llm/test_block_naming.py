"""Tests that exact deduplication by block naming matches grouping by the full text."""

from __future__ import annotations

import re
from itertools import product

import pytest

from runsheet.llm import block_naming
from runsheet.llm.block_naming import find_exact_duplicates
from runsheet.llm.jobs import exact_duplicate_groups
from runsheet.statements import build_statement
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.brute_force import ascii_lower
from tests.llm.builders import LONG_TEXT, documents, make_edge_case_documents

OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_sample_groups_match_reference_sql(spark, sample_dir, corpus):
    groups_df = exact_duplicate_groups(spark, sample_dir)
    assert_same_rows(
        groups_df, corpus.execute(build_statement("exact_duplicate_groups")).fetchall()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(groups_df))


def test_identities_are_independent_of_hash_collisions_and_partitioning(
    spark, monkeypatch
):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("aA\x00É", repeat=length)
    ]
    ids_by_text = {}
    for doc_id, text in enumerate([*texts, "é"]):
        ids_by_text.setdefault(ascii_lower(text), []).append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in ids_by_text.values()
        for doc_id in ids
    ]

    monkeypatch.setattr(block_naming, "BUCKET_BITS", 2)
    docs_df = documents(spark, enumerate([*texts, "é"]))
    identities = []
    for skew_threshold, num_partitions in ((10**6, 1), (500, 5)):
        monkeypatch.setattr(block_naming, "CROWDED_BUCKET_ROWS", skew_threshold)
        result_df = find_exact_duplicates(
            docs_df.repartition(num_partitions), block_bytes=2
        )
        assert_same_rows(result_df.select(*OUTPUT_COLUMNS), expected)
        identities.append(dict(result_df.select("doc_id", "identity").collect()))
    assert identities[0] == identities[1]


def test_long_texts_differing_by_one_byte_are_not_duplicates(spark):
    texts = [LONG_TEXT, LONG_TEXT.upper(), LONG_TEXT[:-1] + "?", LONG_TEXT + " "]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), block_bytes=50_000
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id"), [(0, 1), (1, 1), (2, 2), (3, 3)]
    )


def test_edge_case_rows(spark):
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 5, None, None, -9, 2**62 + 1)
    ]
    expected = [(1, 2, 2, False), (2, 2, 2, True), *singletons]
    assert_same_rows(
        find_exact_duplicates(make_edge_case_documents(spark)).select(*OUTPUT_COLUMNS),
        expected,
    )


def test_keeps_one_document_when_ids_are_tied_or_null(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(None, "ab"), (1, "Ab"), (1, "aB")])
    )
    assert_same_rows(
        result_df.select(*OUTPUT_COLUMNS),
        [(None, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True)],
    )


def test_empty_input_and_invalid_block_size(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_exact_duplicates(documents(spark, []), block_bytes=0)
