"""Quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count
ratio between good and bad documents, which Spark computes over all labelled rows. A linear
hinge-loss model is then fitted to a bounded sample, and its margins are calibrated by
cross-validation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from runsheet.llm.batches import map_texts
from runsheet.llm.corpus import get_consistent_labels, stored, text_bytes, workspace
from runsheet.llm.svm import SparseRow, fit_hinge, fit_sigmoid, sigmoid
from runsheet.llm.word_features import HASH_MULTIPLIER

# Matches a run of letters, digits and non-ASCII characters, or a run of ASCII punctuation.
TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")
TOKEN_ORDER, TOKEN_BITS = 2, 20
SHAPE_ORDER, SHAPE_BITS = 6, 16
SHAPE_PREDICATES = (bytes.islower, bytes.isupper, bytes.istitle)
# Feature vector layout: token n-grams, then shape n-grams, then the bias term.
BIAS_INDEX = (1 << TOKEN_BITS) + (1 << SHAPE_BITS)

SMOOTHING = 1.0
CALIBRATION_FOLDS = 3
# About 40 MB as a hash table. Larger label sets use a shuffle join.
MAX_BROADCAST_LABELS = 1_000_000


def _hash_ngrams(codes: np.ndarray, order: int, num_bits: int) -> Iterator[np.ndarray]:
    hashes = np.ones(len(codes) + 1, np.uint64)
    for offset in range(order):
        hashes = (hashes[:-1] + codes[offset:]) * HASH_MULTIPLIER
        yield hashes >> np.uint64(64 - num_bits)


def extract_ngram_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct feature indices of a text's token n-grams and shape n-grams.

    A shape encodes a token's capitalization and whether it repeats the previous token. Shapes let
    the model detect all-caps text, lists and keyword stuffing even in out-of-vocabulary words.
    """
    tokens = TOKEN_PATTERN.findall(text)
    token_hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    shapes = np.zeros(len(tokens), np.uint8)
    shapes[1:] = token_hashes[1:] == token_hashes[:-1]
    for predicate in SHAPE_PREDICATES:
        shapes = 2 * shapes + np.frombuffer(bytes(map(predicate, tokens)), np.uint8)
    ngrams = [*_hash_ngrams(token_hashes, TOKEN_ORDER, TOKEN_BITS)]
    ngrams += [
        hashes + (1 << TOKEN_BITS)
        for hashes in _hash_ngrams(shapes, SHAPE_ORDER, SHAPE_BITS)
    ]
    features = np.sort(np.concatenate(ngrams).astype(np.int32))
    return features[np.diff(features, prepend=-1) > 0]


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio from its bad (row 0) and good (row 1) document counts.

    Smoothing is proportional to class size, so an unseen feature has a log-count ratio of zero.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    log_bad, log_good = np.log(
        counts / class_totals + 2 * SMOOTHING / class_totals.sum()
    )
    return (log_good - log_bad).astype(np.float32)


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> SparseRow:
    """Scale binary features by their log-count ratios, L2-normalize and append the bias term."""
    values = ratios.take(features)
    values /= np.sqrt(values @ values) or 1
    return np.append(features, np.int32(BIAS_INDEX)), np.append(values, np.float32(1))


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        indices, values = _scale_features(features, self.ratios)
        return float(self.weights.take(indices) @ values)

    def score(self, text: bytes) -> float:
        """Return the probability that the text would be labelled good."""
        return round(
            sigmoid(
                self.slope * self.margin(extract_ngram_features(text)) + self.intercept
            ),
            6,
        )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``good``, ``features`` and a hash-based sampling key ``draw`` for each labelled row."""
    labels = stored(get_consistent_labels(labels))
    if labels.count() <= MAX_BROADCAST_LABELS:
        labels = F.broadcast(labels)
    features = map_texts(text_bytes(), extract_ngram_features, "array<int>").alias(
        "features"
    )
    labelled_df = docs.select("doc_id", "text").join(labels, "doc_id")
    return stored(
        labelled_df.select("good", features, F.xxhash64("good", "text").alias("draw"))
    )


def _count_features(examples_df: DataFrame) -> np.ndarray:
    occurrences_df = examples_df.select("good", F.explode("features").alias("feature"))
    # Safe to collect: at most one row per hashed feature.
    counts_df = occurrences_df.groupBy("feature").agg(
        F.count_if(~F.col("good")), F.count_if("good")
    )
    features, *class_counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts = np.zeros((2, BIAS_INDEX), np.int64)
    counts[:, features] = class_counts
    return counts


def _sample_examples(
    examples_df: DataFrame, max_rows: int, max_features: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect features and labels of the distinct examples with the lowest ``draw``, within both limits."""
    sizes = (
        examples_df.select("draw", F.size("features"))
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    sample_size = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_features, side="right"
    )
    if not sample_size:
        return [], np.zeros(0, bool)
    sample_df = examples_df.filter(
        F.col("draw") <= sizes[sample_size - 1].draw
    ).dropDuplicates(["draw"])
    table = sample_df.toArrow().sort_by("draw")
    return [row.values.to_numpy() for row in table["features"]], table[
        "good"
    ].to_numpy()


def _fit(
    counts: np.ndarray, rows: Sequence[np.ndarray], is_good: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(counts)
    scaled_rows = [_scale_features(features, ratios) for features in rows]
    return QualityModel(ratios, fit_hinge(scaled_rows, is_good, BIAS_INDEX + 1, cost))


def _compute_out_of_fold_margins(
    counts: np.ndarray, rows: Sequence[np.ndarray], is_good: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each row's margin using a model whose counts and weights exclude that row's fold."""
    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % CALIBRATION_FOLDS
    for fold in np.unique(folds):
        test_indices, train_indices = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        train_counts = counts.copy()
        for i in test_indices:
            train_counts[int(is_good[i]), rows[i]] -= 1
        model = _fit(
            train_counts, [rows[i] for i in train_indices], is_good[train_indices], cost
        )
        margins[test_indices] = [model.margin(rows[i]) for i in test_indices]
    return margins


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_features: int = 8_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality model on labelled documents, resolving labels with ``get_consistent_labels``.

    Feature counts cover all labelled rows, including duplicates. The SVM is fitted to a random
    sample of at most ``max_rows`` distinct documents with at most ``max_features`` n-grams in
    total. Without labels, the model scores every text 0.5.
    """
    with workspace(docs.sparkSession):
        examples_df = _build_training_examples(docs, labels)
        counts = _count_features(examples_df)
        rows, is_good = _sample_examples(examples_df, max_rows, max_features)
    model = _fit(counts, rows, is_good, cost)
    calibration = fit_sigmoid(
        _compute_out_of_fold_margins(counts, rows, is_good, cost), is_good
    )
    return QualityModel(model.ratios, model.weights, *calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null and empty texts are scored as having no n-grams. Null and duplicate ids are passed through
    unchanged. Empty input returns an empty DataFrame.
    """
    return docs.select(
        "doc_id", map_texts(text_bytes(), model.score, "double").alias("score")
    )
