"""Batched forward-backward inference for a linear-chain conditional random field."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Expectations(NamedTuple):
    """Marginal label probabilities at each position, and the expected count of each transition."""

    labels: np.ndarray
    transitions: np.ndarray


def _to_time_major(lengths: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """Map concatenated chains to time-major order: all first positions, then all second, and so on.

    Longer chains come first within a step, so those that continue are a prefix of the previous step.
    Returns the new index of every position and the start offset of each step.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    step_offsets = np.concatenate([[0], np.cumsum(np.bincount(step))])
    return step_offsets[step] + np.repeat(rank, lengths), memoryview(step_offsets)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Expectations:
    """Compute exact marginals for chains of the given ``lengths``.

    ``scores`` holds one row of log-potentials per position, with the chains concatenated.
    ``transitions[a, b]`` is the log-potential of label ``b`` following ``a``. Messages are
    normalized at every step to avoid underflow, so chains may have any length.
    """
    permutation, step_offsets = _to_time_major(lengths)
    potentials = np.empty_like(scores)
    potentials[permutation] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions).astype(scores.dtype)
    # Right-multiplying by this matrix replaces every entry with its row sum.
    ones = np.ones_like(exp_transitions)
    steps = range(1, len(step_offsets) - 1)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the previous and current row slices of the chains still active at ``step``."""
        prev_start, start, end = step_offsets[step - 1 : step + 2]
        return slice(prev_start, prev_start + end - start), slice(start, end)

    beliefs = potentials / (potentials @ ones)
    predicted = np.empty_like(beliefs)
    for previous, current in map(get_step_slices, steps):
        predicted[current] = beliefs[previous] @ exp_transitions
        forward = predicted[current] * potentials[current]
        beliefs[current] = forward / (forward @ ones)

    pairwise_sums = np.zeros_like(exp_transitions)
    for previous, current in map(get_step_slices, reversed(steps)):
        backward = beliefs[current] / predicted[current]
        pairwise_sums += beliefs[previous].T @ backward
        beliefs[previous] *= backward @ exp_transitions.T
    return Expectations(
        (beliefs / (beliefs @ ones))[permutation], pairwise_sums * exp_transitions
    )
