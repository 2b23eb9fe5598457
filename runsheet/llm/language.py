"""Word-level language identification with a linear-chain conditional random field (CRF).

Labels are only available per document, so the CRF is trained on synthetic code-switched chains
built by concatenating word spans from different documents. From these it learns both per-language
feature weights and transition costs. A document's language is the one with the highest expected
share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.llm.batches import map_slices
from runsheet.llm.corpus import valid_utf8_text, workspace
from runsheet.llm.crf import forward_backward
from runsheet.llm.lexicon import build_lexicon
from runsheet.llm.word_features import (
    FEATURE_BITS,
    Lexicon,
    Words,
    split_words,
    extract_word_features,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
RESULT_SCHEMA = (
    "lang string, score double, n_words bigint, "
    "segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)
# Inference is vectorized across the chains of a slice, so larger slices need fewer steps. Memory
# per word grows with the number of languages, so this budget is divided by that number.
SLICE_BYTES = 16 << 20
WORDS_PER_BATCH = 10_000

TRAINING_STEPS = 150
CHAINS_PER_STEP = 48
RUNS_PER_CHAIN = 3
MAX_RUN_LENGTH = 24
LEARNING_RATE = 0.1
L2_PENALTY = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``weights`` has one row per language and one column per hashed feature."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, word_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return log-potentials per word and language from the output of ``extract_word_features``."""
        language_scores = [
            np.bincount(word_indices, row.take(features)) for row in self.weights
        ]
        return np.stack(language_scores, axis=1, dtype=np.float32)


def _sample_training_texts(
    labelled_df: DataFrame, per_language: int, max_chars: int
) -> pa.Table:
    """Randomly sample distinct ``lang, text`` rows, limited by ``per_language`` and ``max_chars``."""
    lang_counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    # Downsample to roughly the limit first, so that there is little data to shuffle and rank.
    strides = F.map_from_arrays(
        F.lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        F.lit([max(1, count // per_language) for _, count in lang_counts]).cast(
            "array<bigint>"
        ),
    )
    text_hash = F.xxhash64("text")
    n_chars = F.length("text")
    char_limit = max_chars // max(1, len(lang_counts))
    candidates_df = labelled_df.filter(
        (F.pmod(text_hash, strides[F.col("lang")]) == 0) & (n_chars <= char_limit)
    )
    lang_window = Window.partitionBy("lang").orderBy(text_hash)
    ranked_df = candidates_df.distinct().withColumns(
        {
            "place": F.row_number().over(lang_window),
            "chars": F.sum(n_chars).over(lang_window),
        }
    )
    sample_df = ranked_df.filter(
        (F.col("place") <= per_language) & (F.col("chars") <= char_limit)
    )
    return sample_df.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def _build_code_switched_chains(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample one mini-batch of code-switched chains and return its word indices, labels and lengths."""
    text_ids = rng.choice(
        np.flatnonzero(words.counts), CHAINS_PER_STEP * RUNS_PER_CHAIN
    )
    run_lengths = np.minimum(
        rng.integers(1, MAX_RUN_LENGTH + 1, len(text_ids)), words.counts[text_ids]
    )
    run_ends = np.cumsum(words.counts)[text_ids] - rng.integers(
        words.counts[text_ids] - run_lengths + 1
    )
    indices = np.concatenate(
        [
            words.indices[end - length : end]
            for end, length in zip(run_ends, run_lengths)
        ]
    )
    return (
        indices,
        np.repeat(labels[text_ids], run_lengths),
        run_lengths.reshape(-1, RUNS_PER_CHAIN).sum(axis=1),
    )


def _maximize_likelihood(
    model: LanguageModel, words: Words, labels: np.ndarray
) -> None:
    """Fit the model's weights and transitions in place using AdaGrad."""
    rng = np.random.default_rng(0)
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    for _ in range(TRAINING_STEPS):
        indices, targets, lengths = _build_code_switched_chains(words, labels, rng)
        word_indices, features = extract_word_features(
            words.distinct.take(indices), model.lexicon
        )
        expected = forward_backward(
            model.scores(word_indices, features), lengths, model.transitions
        )
        observed = np.eye(len(model.languages))[targets]

        active_features, inverse = np.unique(features, return_inverse=True)
        residuals = (observed - expected.labels).T
        gradient = np.stack(
            [np.bincount(inverse, row[word_indices]) for row in residuals]
        )
        gradient -= L2_PENALTY * model.weights[:, active_features]
        weight_grad_sq[:, active_features] += gradient**2
        model.weights[:, active_features] += (
            LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active_features])
        )

        successors = np.delete(np.arange(len(targets)), np.cumsum(lengths) - lengths)
        gradient = (
            observed[successors - 1].T @ observed[successors] - expected.transitions
        )
        transition_grad_sq += gradient**2
        model.transitions[:] += (
            5 * LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
        )


def train_language_model(
    docs_df: DataFrame, per_language: int = 1000, max_chars: int = 8_000_000
) -> LanguageModel:
    """Train a model on the ``text`` of the rows in ``docs_df`` that have a non-null ``lang``.

    The lexicon is built from all such rows. The weights are fitted on a random sample of at most
    ``per_language`` whole texts per language and ``max_chars`` characters in total. The sample is
    deduplicated and depends only on the texts. With no labelled words, the model predicts only ``und``.
    """
    labelled_df = docs_df.select("lang", valid_utf8_text().alias("text")).dropna()
    sample = _sample_training_texts(labelled_df, per_language, max_chars)
    words = split_words(sample["text"].combine_chunks())
    sample_langs = np.array(sample["lang"].to_pylist(), object)
    languages = sorted(set(sample_langs[words.counts > 0])) or [UNDETERMINED]
    labels = np.searchsorted(np.array(languages, object), sample_langs)
    with workspace(docs_df.sparkSession):
        lexicon = build_lexicon(labelled_df)
    model = LanguageModel(
        tuple(languages),
        lexicon,
        np.zeros((len(languages), 1 << FEATURE_BITS), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
    )
    if len(languages) > 1:
        _maximize_likelihood(model, words, labels)
    return model


def _build_segments(
    labels: np.ndarray, text_starts: np.ndarray, lang_codes: pa.Array
) -> pa.Array:
    """Run-length encode the word ``labels`` of each text. Text ``i`` starts at ``text_starts[i]``."""
    is_boundary = np.ones(len(labels) + 1, bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_starts = boundaries[:-1]
    offsets = np.append(
        np.searchsorted(segment_starts, text_starts), len(segment_starts)
    )
    relative_starts = segment_starts - np.repeat(text_starts, np.diff(offsets))
    segments = pa.StructArray.from_arrays(
        [lang_codes.take(labels[segment_starts]), relative_starts, np.diff(boundaries)],
        ["lang", "first_word", "n_words"],
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), segments)


def _label_texts(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = split_words(texts)
    scores = np.empty((len(words.distinct), len(model.languages)), np.float32)
    for offset in range(0, len(scores), WORDS_PER_BATCH):
        batch = slice(offset, offset + WORDS_PER_BATCH)
        scores[batch] = model.scores(
            *extract_word_features(words.distinct[batch], model.lexicon)
        )
    marginals = forward_backward(
        scores[words.indices], words.counts, model.transitions
    ).labels

    text_starts = np.cumsum(words.counts) - words.counts
    has_words = words.counts > 0
    expected_counts = np.zeros((len(texts), len(model.languages)))
    expected_counts[has_words] = np.add.reduceat(
        marginals, text_starts[has_words], dtype=np.float64
    )
    top_share = expected_counts.max(axis=1) / np.maximum(words.counts, 1)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    fields = {
        "lang": lang_codes.take(
            np.where(has_words, expected_counts.argmax(axis=1), len(lang_codes) - 1)
        ),
        "score": np.minimum(top_share, 1).round(5),
        "n_words": words.counts,
        "segments": _build_segments(marginals.argmax(axis=1), text_starts, lang_codes),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def predict_language(model: LanguageModel) -> Column:
    """Predict the language of each word (whitespace-delimited token with a letter) in ``text``.

    Returns a struct of ``lang``, its expected share of the words as ``score``, ``n_words``, and the
    ``segments`` of consecutive words with the same most likely language. Text that is null or has no
    letters is ``und`` with score 0. Ties are broken by language sort order.
    """
    slice_bytes = SLICE_BYTES // max(4, len(model.languages))
    return map_slices(
        valid_utf8_text(),
        partial(_label_texts, model=model),
        RESULT_SCHEMA,
        slice_bytes,
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for every row, based only on its text.

    Null and duplicate IDs are passed through unchanged. Empty input produces empty output.
    """
    return docs_df.select("doc_id", predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )
