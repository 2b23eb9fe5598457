"""Test tokenization against the reference tokenizer and bin packing against exhaustive swaps."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import accumulate, chain, combinations, permutations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runsheet.llm.bin_search import best_fit_decreasing, improve_by_swaps
from runsheet.llm.jobs import BYTE_PAIR_VOCABULARY, build_packed_sequences
from runsheet.llm.packing import assemble_sequences, pack_pieces
from runsheet.llm.tokens import (
    encode_token_ids,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.builders import EDGE_CASE_ROWS, documents, make_edge_case_documents


def encode_with_reference_tokenizer(texts, vocabulary=BYTE_PAIR_VOCABULARY):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_pieces(rows, capacity):
    for (doc_id, *_), ids in zip(
        rows, encode_with_reference_tokenizer([row[1] for row in rows])
    ):
        ids = np.array([*ids, 0], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def count_valid_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


@pytest.mark.parametrize("vocabulary", [BYTE_PAIR_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_edge_case_texts(spark, vocabulary):
    fragments = [*"    \n\n\t\r.,.,'!1é語\x00\x1c\x85\xa0\u2003\u3000😀"]
    fragments += ["the", "'s", "A", "<|endoftext|>"]
    rng = Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)]
    ids_col = encode_token_ids(resolve_tokenizer_path(vocabulary))
    encoded_df = documents(spark, enumerate(texts)).select("doc_id", ids_col)
    ids = [
        np.frombuffer(data, "<u4").tolist() for _, data in sorted(encoded_df.collect())
    ]
    assert ids == encode_with_reference_tokenizer(texts, vocabulary)


@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_swap_search_reaches_local_optimum(lengths, one_per_bin):
    initial_bins = (
        [[length] for length in lengths]
        if one_per_bin
        else best_fit_decreasing(lengths, 30)
    )
    bins = improve_by_swaps(initial_bins, 30)
    assert sorted(chain(*bins)) == sorted(lengths) and len(bins) <= len(initial_bins)
    assert all(0 < sum(contents) <= 30 for contents in bins)
    for target_bin, source_bin in permutations(bins, 2):
        for num_removed, num_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
            for removed in combinations(target_bin, num_removed):
                for added in combinations(source_bin, num_added):
                    new_load = sum(target_bin) + sum(added) - sum(removed)
                    assert not max(sum(target_bin), sum(source_bin)) < new_load <= 30


def test_swaps_reduce_bin_count_after_best_fit():
    lengths = [4, 4, 3, 3, 3, 3] * 30
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (len(initial_bins), len(improve_by_swaps(initial_bins, 10))) == (70, 60)


def test_sample_pieces_match_reference_and_are_tightly_packed(
    spark, sample_dir, sample_texts
):
    pieces = build_packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(list(sample_texts.items()), 2048)
    checksummed = [(*row, zlib.crc32(ids)) for *row, ids in expected]
    assert_same_rows([row[:5] for row in pieces], checksummed)
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert count_valid_sequences(pieces, 2048) <= 1.01 * min_sequences


def test_multiple_pools_pack_nearly_as_well_as_single_pool(spark):
    rng = Random(6)
    rows = [(None, 0, rng.choice([40, rng.randint(1, 60)])) for _ in range(3000)]
    pieces_df = make_df(spark, "doc_id bigint, piece int, length bigint", rows)
    packed_rows = pack_pieces(pieces_df, 100, pool_pieces=300).collect()
    assert_same_rows([row[:3] for row in packed_rows], rows)
    single_pool_count = count_valid_sequences(
        pack_pieces(pieces_df, 100).collect(), 100
    )
    assert count_valid_sequences(packed_rows, 100) <= single_pool_count + 10


def test_edge_case_rows_round_trip_through_sequences(spark):
    pieces_df = tokenize_into_pieces(
        make_edge_case_documents(spark),
        resolve_tokenizer_path(BYTE_PAIR_VOCABULARY),
        128,
        end_id=0,
    )
    packed_df = pack_pieces(pieces_df, 128)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert count_valid_sequences(packed_df.collect(), 128) == len(sequences)
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected_pieces(EDGE_CASE_ROWS, 128))


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    schema = "doc_id bigint, piece int, length bigint"
    assert pack_pieces(make_df(spark, schema, []), 8).isEmpty()
    with pytest.raises(Exception, match="length from 1 to 8"):
        pack_pieces(make_df(spark, schema, [(1, 0, 9)]), 8).collect()
