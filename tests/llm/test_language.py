"""Tests of the language identification CRF against brute-force enumeration and on held-out text."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from runsheet.llm.corpus import is_held_out, read_corpus_table
from runsheet.llm.crf import forward_backward
from runsheet.llm.jobs import predict_document_languages
from runsheet.llm.language import identify_languages, train_language_model
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)

TRAINING_ROWS = [
    (n, generate_text(n, 60, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS), per_language=10)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 3])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(sequence_scores)))
        weights = np.exp(
            [
                sum(map(np.take, sequence_scores, path))
                + sum(transitions[label_pair] for label_pair in pairwise(path))
                for path in paths
            ]
        )
        marginals.append(np.zeros_like(sequence_scores))
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[-1][range(len(sequence_scores)), path] += probability
            for label_pair in pairwise(path):
                transition_counts[label_pair] += probability
    result = forward_backward(scores, lengths, transitions)
    assert result.labels == pytest.approx(np.concatenate(marginals))
    assert result.transitions == pytest.approx(transition_counts)


def test_segments_code_switched_text_by_language(spark, model):
    segments = [("aa", 30), ("bb", 6), ("cc", 4), ("aa", 10)]
    text = " - ".join(
        generate_text("mixed", num_words, lang) for lang, num_words in segments
    ).title()
    [result] = identify_languages(documents(spark, {1: text}), model).collect()
    assert result.segments == [
        ("aa", 0, 30),
        ("bb", 30, 6),
        ("cc", 36, 4),
        ("aa", 40, 10),
    ]
    assert (result.lang, result.n_words) == (
        "aa",
        50,
    ) and result.score == pytest.approx(0.8, abs=0.02)


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 9000, 'bb')} {generate_text(2, 11_000, 'cc')}"
    assert identify_languages(documents(spark, {1: text}), model).first().lang == "cc"


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train_language_model(
        documents(spark, TRAINING_ROWS[::-1]).repartition(5), per_language=10
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_learns_language_whose_rows_are_all_duplicates(spark):
    duplicate_rows = [
        (n, generate_text("copied", 200, "cc"), "cc") for n in range(3000)
    ]
    docs_df = documents(
        spark, [*duplicate_rows, *(row for row in TRAINING_ROWS if row[2] == "aa")]
    )
    assert train_language_model(docs_df, per_language=10).languages == ("aa", "cc")


def test_predicts_held_out_languages_without_label_leakage(
    spark, sample_dir, corpus, tmp_path
):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = predict_document_languages(spark, sample_dir).collect()
    assert_same_rows(predict_document_languages(spark, str(tmp_path)), predictions)

    true_labels = dict(corpus.execute("SELECT doc_id, lang FROM documents").fetchall())
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and len(is_correct) > len(true_labels) / 5
        and np.mean(is_correct) >= 0.98
    )


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = identify_languages(docs_df, train_language_model(docs_df))
    undetermined_rows = [(doc_id, "und", False) for doc_id in (1, 2, 3, 2**62 + 1)]
    identified_rows = [
        (doc_id, "bb" if doc_id == 5 else "aa", True)
        for doc_id in (4, 4, 5, 5, None, None, -9)
    ]
    assert_same_rows(
        result_df.select("doc_id", "lang", F.col("score") > 0),
        undetermined_rows + identified_rows,
    )


def test_empty_training_or_inference_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, {1: "word"}), empty_model).first().lang
        == "und"
    )
    assert identify_languages(documents(spark, {1: None}), model).first()[1:] == (
        "und",
        0,
        0,
        [],
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
