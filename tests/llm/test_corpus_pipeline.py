"""Per-stage and end-to-end tests of the corpus pipeline on synthetic, sample, edge-case and empty input."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, drop_exact_duplicates, drop_near_duplicates, run
from runsheet.llm.corpus import stored, workspace
from runsheet.llm.jobs import BYTE_PAIR_VOCABULARY
from runsheet.llm.tokens import resolve_tokenizer_path
from runsheet.runtime import ScratchDir
from tests.builders import values
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.brute_force import ascii_lower
from tests.llm.builders import documents, make_edge_case_documents, generate_text


def outputs(spark, docs_df):
    stage_dfs = [docs_df]
    for _, stage in STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs[1:]


def decode_texts(packed_df):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_VOCABULARY))
    tokens_by_doc = {}
    for row in packed_df.orderBy("doc_id", "piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    return {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark):
    clean_rows = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 8)
    ]
    passage = " ".join(clean_rows[3][1].split()[20:90])
    injected_texts = {
        100: "12 34 !!",
        101: " ".join(generate_text("babel", 30, lang) for lang in ("aa", "bb", "cc")),
        102: clean_rows[0][1].upper(),
        103: clean_rows[1][1].replace(" ", "\n"),
        104: f"Mokaki? {passage} Narito!",
        105: passage,
    }
    docs_df = documents(spark, [*clean_rows, *injected_texts.items()])
    lang_filtered_df, exact_dedup_df, near_dedup_df, span_dedup_df, packed_df = outputs(
        spark, docs_df
    )

    def get_dropped_ids(before_df, after_df):
        return values(before_df.join(after_df, "doc_id", "left_anti"), "doc_id")

    assert get_dropped_ids(docs_df, lang_filtered_df) == [100, 101]
    assert get_dropped_ids(lang_filtered_df, exact_dedup_df) == [0]
    assert get_dropped_ids(exact_dedup_df, near_dedup_df) == [103]
    assert get_dropped_ids(near_dedup_df, span_dedup_df) == [105]
    assert_same_rows(
        span_dedup_df.exceptAll(docs_df), [(104, "Mokaki? Narito!", None, None, 15)]
    )
    assert decode_texts(packed_df) == dict(
        span_dedup_df.select("doc_id", "text").collect()
    )


def test_pipeline_deduplicates_sample_and_keeps_most_documents(
    spark, sample_dir, sample_texts
):
    texts = decode_texts(run(spark, sample_dir))
    assert len({ascii_lower(sample_texts[doc_id]) for doc_id in texts}) == len(texts)
    assert sum(
        text == sample_texts[doc_id] for doc_id, text in texts.items()
    ) > 0.75 * len(sample_texts)


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs_df = make_edge_case_documents(spark)
    common_ids = [None, None, -9]
    expected = [
        [*common_ids, 4, 4, 5, 5],
        [*common_ids, 2, 3, 4, 5, 5, 2**62 + 1],
        [*common_ids, 1, 4, 5, 5, 2**62 + 1],
        values(docs_df, "doc_id"),
    ]
    for (_, stage), expected_ids in zip(STAGES, expected):
        result_df = stored(stage(spark, docs_df, ""))
        assert (
            result_df.dtypes == docs_df.dtypes
            and values(result_df, "doc_id") == expected_ids
        )
        assert result_df.exceptAll(docs_df).isEmpty()
    assert (
        values(STAGES[-1][1](spark, docs_df, "").filter("piece = 0"), "doc_id")
        == expected[-1]
    )


def test_empty_input(spark):
    assert all(df.isEmpty() for df in outputs(spark, documents(spark, [])))


def test_near_duplicate_search_does_not_broadcast(spark, monkeypatch):
    plans, original_keep = [], ScratchDir.keep

    def capture_plan_and_keep(scratch, df):
        plans.append(get_physical_plan(df, "simple"))
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchDir, "keep", capture_plan_and_keep)
    docs_df = documents(spark, [(1, "a b c"), (2, "A  b c"), (3, "d e f")])
    assert values(drop_near_duplicates(spark, docs_df, ""), "doc_id") == [1, 3]
    search_plans = [plan for plan in plans if "anchor#" in plan]
    assert search_plans and not any("Broadcast" in plan for plan in search_plans)


@pytest.mark.parametrize("stage", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_does_not_broadcast_document_tables(spark, monkeypatch, stage):
    plans, original_keep = [], ScratchDir.keep

    def capture_plan_and_keep(scratch, df):
        plans.append(get_physical_plan(df, "simple"))
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchDir, "keep", capture_plan_and_keep)
    docs_df = documents(spark, [(1, "a b c"), (2, "A b c"), (3, "d e f")])
    assert stored(stage(spark, docs_df, "")).count() == 2
    keyed_plans = [plan for plan in plans if "key#" in plan]
    assert keyed_plans and not any("Broadcast" in plan for plan in keyed_plans)


def test_stage_does_not_broadcast_large_compressible_tables(spark):
    with workspace(spark):
        large_df = stored(spark.range(500_000))
        small_df = stored(spark.range(5))
        assert "Broadcast" not in get_physical_plan(
            large_df.join(large_df, "id"), "simple"
        )
        assert "Broadcast" in get_physical_plan(large_df.join(small_df, "id"), "simple")
