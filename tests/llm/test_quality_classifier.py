"""Test SVM optimality and the quality classifier's held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from runsheet.llm.corpus import is_held_out, read_corpus_table
from runsheet.llm.jobs import compute_quality_scores
from runsheet.llm.quality_classifier import (
    log_count_ratios,
    extract_ngram_features,
    score_quality,
    train_quality_model,
)
from runsheet.llm.svm import fit_hinge, fit_sigmoid, sigmoid
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    make_edge_case_documents,
    generate_text,
)


def test_fitted_weights_approximately_minimize_hinge_loss():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(200, 5)).astype(np.float32)
    signs = np.sign(points @ [1, -2, 0, 0, 1] + rng.normal(size=200))

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.1 * np.maximum(0, 1 - signs * (points @ weights)).sum()
        )

    fitted_weights = fit_hinge(
        [(np.arange(5), point) for point in points], signs > 0, 5, cost=0.1
    )
    perturbed_weights = fitted_weights + rng.normal(0, 0.05, (3000, 5))
    assert objective(fitted_weights) <= 1.01 * min(map(objective, perturbed_weights))


def test_calibration_recovers_known_sigmoid():
    rng = np.random.default_rng(3)
    margins = rng.normal(size=20_000)
    outcomes = rng.random(20_000) < sigmoid(3 * margins - 1)
    assert fit_sigmoid(margins, outcomes) == pytest.approx((3, -1), abs=0.1)


def test_features_are_binary_and_log_ratio_sign_matches_class():
    assert np.array_equal(
        extract_ngram_features(b"a b " * 20), extract_ngram_features(b"a b " * 30)
    )
    bad, neutral, good, unseen = log_count_ratios(
        np.array([[90, 10, 0, 0], [0, 30, 270, 0]])
    )
    assert (
        bad < -3 and good > 3 and neutral == pytest.approx(0, abs=0.01) and unseen == 0
    )


def test_counts_use_all_labelled_rows_regardless_of_sample_size(spark):
    # Synthetic data: every fourth text is uppercase.
    texts = {
        n: generate_text(n, 60).upper() if n % 4 == 0 else generate_text(n, 60)
        for n in range(240)
    }
    docs_df = documents(spark, texts)
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    model = train_quality_model(docs_df, labels_df, max_rows=60)
    assert np.array_equal(
        model.ratios, train_quality_model(docs_df, labels_df, max_features=1).ratios
    )
    unlabelled_scores = score_quality(docs_df.filter("doc_id >= 200"), model).collect()
    assert all(
        (score >= 0.7) == (doc_id % 4 > 0) for doc_id, score in unlabelled_scores
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, corpus, tmp_path):
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_corpus_table(spark, sample_dir, "documents").repartition(3)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    scores = compute_quality_scores(spark, sample_dir).collect()
    assert_same_rows(compute_quality_scores(spark, str(tmp_path)), scores)

    true_labels = dict(corpus.execute("SELECT doc_id, quality FROM labels").fetchall())
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in scores
            if row.held_out and true_labels.get(row[0]) == label
        ]
        assert np.mean(np.equal(predicted, label)) >= 0.9


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    labels_df = labels(
        spark, [(1, 0), (3, 0), (4, 1), (4, 1), (5, 0), (5, 1), (None, 1), (-9, 1)]
    )
    scores = score_quality(docs_df, train_quality_model(docs_df, labels_df)).collect()
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1


def test_handles_no_labels_single_class_and_empty_input(spark):
    docs_df = documents(spark, {n: generate_text(n, 20) for n in range(9)})
    no_labels_model = train_quality_model(docs_df, labels(spark, []))
    assert set(values(score_quality(docs_df, no_labels_model), "score")) == {0.5}
    positive_only_model = train_quality_model(
        docs_df, labels(spark, [(n, 1) for n in range(8)])
    )
    assert min(values(score_quality(docs_df, positive_only_model), "score")) > 0.7
    assert score_quality(documents(spark, []), no_labels_model).isEmpty()
