"""Decoding and gradients for a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

Each run of tokens is split into labelled segments. Label 0 marks a single plain-text token; the other labels mark
entities of up to ``MAX_TOKENS`` tokens. ``weights`` has one column per label, and one row per span feature followed
by one row of outgoing transition weights per label. The dynamic program is vectorised across all runs in a batch.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cargomirror.llm.arrays import concat_ranges, run_start_mask, run_offsets
from cargomirror.llm.pii_features import MAX_TOKENS, TokenRuns

PLAIN = 0

_LENGTHS = np.arange(1, MAX_TOKENS + 1)
_IMPOSSIBLE_SCORE = -1e9
_ENDS_PER_BATCH = 2_048


class Segments(NamedTuple):
    """Token spans with their labels."""

    start: np.ndarray
    end: np.ndarray
    label: np.ndarray


def decode_entities(runs: TokenRuns, weights: np.ndarray) -> Segments:
    """Return the entities in each run's Viterbi segmentation. Boundaries and labels are decoded jointly."""
    transitions = weights[-weights.shape[1] :]
    path_scores = np.tile(transitions[PLAIN].astype(np.float64), (len(runs.bounds), 1))
    best_length, best_prev_label = np.zeros((2, *path_scores.shape), np.int8)
    all_ends, all_steps = _ends_by_step(runs)
    for offset in range(0, len(all_ends), _ENDS_PER_BATCH):
        ends = all_ends[offset : offset + _ENDS_PER_BATCH]
        steps = all_steps[offset : offset + _ENDS_PER_BATCH]
        scores = _score_segments(runs, ends, steps, weights)[0]
        for step in _step_slices(steps):
            totals = path_scores[_segment_starts(ends[step])] + scores[step]
            next_scores = totals.max(axis=1)[:, :, None] + transitions
            best_length[ends[step]], best_prev_label[ends[step]] = totals.argmax(
                axis=1
            ) + 1, next_scores.argmax(axis=1)
            path_scores[ends[step]] = next_scores.max(axis=1)

    entities = [np.zeros((3, 0), np.int64)]
    run_start = runs.starts
    end = runs.starts + runs.sizes
    label = np.full(len(runs.sizes), PLAIN)
    while (is_active := end > run_start).any():
        run_start = run_start[is_active]
        end = end[is_active]
        label = best_prev_label[end, label[is_active]]
        start = end - best_length[end, label]
        if label.any():
            entities.append(np.stack([start, end, label])[:, label != PLAIN])
        end = start
    return Segments(*np.hstack(entities))


def loss_gradient(
    runs: TokenRuns, gold: Segments, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices into ``weights`` and their negative log-likelihood gradients (expected minus observed counts).

    The ground-truth segments in ``gold`` must cover all runs, in order.
    """
    n_labels = weights.shape[1]
    transitions = weights[-n_labels:]
    ends, steps = _ends_by_step(runs)
    scores, valid_idx, features = _score_segments(runs, ends, steps, weights)

    # Forward pass: compute the probability of each last segment and last label over all paths to an end position.
    log_alpha = np.tile(transitions[PLAIN].astype(np.float64), (len(runs.bounds), 1))
    segment_probs = np.empty_like(scores)
    transition_probs = np.empty((len(ends), n_labels, n_labels))
    for step in _step_slices(steps):
        end_scores, segment_probs[step] = _logsumexp_and_softmax(
            log_alpha[_segment_starts(ends[step])] + scores[step]
        )
        log_alpha[ends[step]], transition_probs[step] = _logsumexp_and_softmax(
            end_scores[:, :, None] + transitions
        )

    # Backward pass: propagate those probabilities back from the end of each run to get the marginals.
    marginals = np.zeros_like(log_alpha)
    marginals[runs.starts + runs.sizes, PLAIN] = 1
    for step in reversed(_step_slices(steps)):
        transition_probs[step] *= marginals[ends[step], None, :]
        segment_probs[step] *= transition_probs[step].sum(axis=2)[:, None, :]
        in_bounds = _LENGTHS <= steps[step.start]
        marginals[_segment_starts(ends[step])[:, in_bounds]] += segment_probs[step][
            :, in_bounds
        ]

    end_index, next_label = np.zeros((2, len(log_alpha)), np.int64)
    end_index[ends], next_label[gold.start] = np.arange(len(ends)), gold.label
    segment_probs[end_index[gold.end], gold.end - gold.start - 1, gold.label] -= 1
    transition_grad = transition_probs.sum(axis=0)
    transition_grad[PLAIN] += marginals[runs.starts].sum(axis=0) - np.bincount(
        next_label[runs.starts], minlength=n_labels
    )
    np.subtract.at(transition_grad, (gold.label, next_label[gold.end]), 1)

    above_threshold = np.abs(segment_probs[valid_idx]).max(axis=1) > 1e-4
    return (
        np.concatenate(
            [
                features[above_threshold].ravel(),
                np.arange(len(weights) - n_labels, len(weights)),
            ]
        ),
        np.vstack(
            [
                np.repeat(
                    segment_probs[valid_idx][above_threshold], features.shape[1], axis=0
                ),
                transition_grad,
            ]
        ),
    )


def _ends_by_step(runs: TokenRuns) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible segment end positions and their steps (offsets from the run start), sorted by step."""
    steps = concat_ranges(1, runs.sizes)
    order = np.argsort(steps, kind="stable")
    return concat_ranges(runs.starts + 1, runs.sizes)[order], steps[order]


def _step_slices(steps: np.ndarray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(run_start_mask(steps)).tolist())
    ]


def _segment_starts(ends: np.ndarray) -> np.ndarray:
    return np.maximum(ends[:, None] - _LENGTHS, 0)


def _score_segments(
    runs: TokenRuns, ends: np.ndarray, steps: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return scores indexed by (end, length, label), the (end, length) indices of valid segments, and their features."""
    is_candidate = runs.may_be_entity(_segment_starts(ends), ends[:, None]) & (
        _LENGTHS <= steps[:, None]
    )
    valid_idx = np.nonzero(is_candidate | (_LENGTHS == 1))
    features = runs.features(_segment_starts(ends)[valid_idx], ends[valid_idx[0]])
    scores = np.empty((*is_candidate.shape, weights.shape[1]))
    scores[valid_idx] = sum(weights.take(column, axis=0) for column in features.T)
    scores[~is_candidate, PLAIN + 1 :] = scores[:, 1:, PLAIN] = _IMPOSSIBLE_SCORE
    return scores, valid_idx, features


def _logsumexp_and_softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of ``scores`` along axis 1."""
    max_score = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_score)
    total = exp_scores.sum(axis=1, keepdims=True)
    return (max_score + np.log(total))[:, 0], exp_scores / total
