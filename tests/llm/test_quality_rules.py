"""Test text counts against a reference and the false rejection bound of certified cutoffs."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from runsheet.llm.beta import beta_quantiles
from runsheet.llm.jobs import evaluate_quality_rules
from runsheet.llm.quality_rules import apply_quality_rules, compute_text_counts
from tests.comparison import assert_same_rows
from tests.llm.brute_force import compute_base_counts
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    make_edge_case_documents,
    generate_text,
)


def expected_base_metrics(key, text):
    counts = compute_base_counts(text)
    return key, *counts, counts[0] < 50 or 2 * counts[4] > counts[0]


@given(
    st.lists(
        st.sampled_from(
            ["a ", "b ", "é#", "\n", "\r", "a b a\n", "\x1c", "\xa0", "<😀"]
        )
    )
)
def test_text_counts_match_reference(fragments):
    text = "".join(fragments)
    assert compute_text_counts(text.encode())[:5] == compute_base_counts(text)


@pytest.mark.parametrize(
    "failures, trials", [(0, 1), (0, 59), (3, 200), (99, 100), (40, 1000)]
)
def test_upper_bounds_match_exact_binomial_tail(failures, trials):
    [rate] = beta_quantiles(
        *np.array([[0.99], [failures + 1], [trials - failures]], float)
    )
    tail_counts = range(failures + 1)
    terms = (
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n) for n in tail_counts
    )
    assert sum(terms) == pytest.approx(0.01, rel=1e-5)


def test_quantiles_are_accurate_for_extreme_parameters():
    a = np.array([1e-6, 1e9, 0.5, 1])
    b = np.array([5, 3e9, 0.5, 1])
    assert beta_quantiles(np.full(4, 0.5), a, b) == pytest.approx(
        [0, 0.25, 0.5, 0.5], abs=1e-6
    )


def test_per_stratum_cutoffs_meet_false_rejection_bound_on_unlabelled_rows(spark):
    # Synthetic data: good texts in the "code" stratum have as many symbols as bad texts elsewhere.
    rng, rows, is_good = Random(5), [], []
    for stratum, size, mean_symbols in (
        ("plain", 2400, 4),
        ("code", 2400, 90),
        (None, 40, 4),
    ):
        for _ in range(size):
            is_good.append(rng.random() < 0.8)
            num_symbols = round(rng.gauss(mean_symbols, mean_symbols**0.5)) + (
                0 if is_good[-1] else 90
            )
            rows.append(
                (len(rows), generate_text(len(rows), 100) + "#" * num_symbols, stratum)
            )
    labels_df = labels(
        spark,
        [(doc_id, int(good)) for doc_id, good in enumerate(is_good) if doc_id % 2],
    )
    verdicts = apply_quality_rules(documents(spark, rows), labels_df).toPandas()
    unlabelled = verdicts[verdicts.doc_id % 2 == 0].assign(
        good=lambda df: np.take(is_good, df.doc_id)
    )

    pass_rate = unlabelled.groupby(["stratum", "good"]).kept.mean()
    assert pass_rate["plain", True] >= 0.95 and pass_rate["code", True] >= 0.95
    assert pass_rate["plain", False] <= 0.05 and pass_rate["code", False] <= 0.05
    assert verdicts.false_rejection_bound.max() <= 0.05
    uncertified = verdicts[verdicts.stratum.isna()]
    assert uncertified.kept.all() and uncertified.false_rejection_bound.isna().all()


def test_sample_verdicts(spark, sample_dir, sample_texts, corpus):
    rows = evaluate_quality_rules(spark, sample_dir).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        map(expected_base_metrics, *zip(*sample_texts.items())),
    )
    assert not any(row.kept and row.base_failed for row in rows)
    true_labels = dict(corpus.execute("SELECT doc_id, quality FROM labels").fetchall())
    good_docs_kept = [
        row.kept
        for row in rows
        if true_labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    assert np.mean(good_docs_kept) >= 0.95


def test_edge_case_rows(spark):
    labels_df = labels(spark, [(4, 1), (4, 1), (5, 0), (5, 1), (None, 1), (-9, None)])
    verdicts = (
        apply_quality_rules(make_edge_case_documents(spark), labels_df)
        .drop("stratum")
        .collect()
    )
    expected = [
        expected_base_metrics(doc_id, text) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows([(*row[:6], row.base_failed) for row in verdicts], expected)
    assert all(row.kept != row.base_failed for row in verdicts)


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, []), labels(spark, [])).isEmpty()
