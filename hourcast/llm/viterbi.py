"""Batched Viterbi decoding of word sequences with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

_CHUNK_WORDS = 64


def _forward_pass(scores: np.ndarray, has_prev: np.ndarray, penalty: int) -> np.ndarray:
    """Return each label's best path score after each word, relative to the overall best path.

    Chunks of words are processed in parallel from a guessed initial state, and a chunk is
    recomputed when the previous chunk's final state differs from that guess. The penalty caps the
    score gap carried between words, so the initial state soon stops mattering and two passes
    nearly always converge to the exact result.
    """
    n_labels, n_words = scores.shape
    padding = -n_words % _CHUNK_WORDS
    scores = np.pad(scores, ((0, 0), (0, padding))).reshape(n_labels, -1, _CHUNK_WORDS)
    scores = np.ascontiguousarray(scores.transpose(2, 0, 1))
    has_prev = np.pad(has_prev, (0, padding)).reshape(-1, _CHUNK_WORDS).T
    trellis = np.empty_like(scores)
    initial = np.zeros_like(scores[0])
    stale = np.arange(scores.shape[2])
    while len(stale):
        state = initial[:, stale]
        chunks = scores.take(stale, axis=2)
        masks = has_prev[:, stale]
        for step_scores, mask in zip(chunks, masks):
            step_scores += np.maximum(state, -penalty) * mask
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        trellis[:, :, stale] = chunks
        stale = 1 + np.flatnonzero((initial[:, 1:] != trellis[-1, :, :-1]).any(axis=0))
        initial[:, 1:] = trellis[-1, :, :-1]
    return trellis.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of every span on each sequence's highest-scoring path.

    ``scores`` is an integer matrix of shape (labels, words), and ``offsets`` marks the sequence
    boundaries. Ties are broken by keeping the current label, then by the lowest label index.
    """
    if not scores.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    n_words = scores.shape[1]
    has_prev = np.ones(n_words, bool)
    has_prev[offsets[non_empty]] = False
    trellis = _forward_pass(scores, has_prev, penalty)
    switches = np.flatnonzero((np.roll(trellis, 1, axis=1) < -penalty) | ~has_prev)

    starts = []
    labels = []
    end = offsets[non_empty + 1] - 1
    while len(end):
        label = trellis[:, end].argmax(axis=0)
        switch = switches[
            np.searchsorted(switches, label * n_words + end, side="right") - 1
        ]
        start = switch - label * n_words
        starts.append(start)
        labels.append(label)
        end = start[has_prev[start]] - 1
    starts = np.concatenate(starts)
    labels = np.concatenate(labels)
    order = np.argsort(starts)
    return starts[order], labels[order]
