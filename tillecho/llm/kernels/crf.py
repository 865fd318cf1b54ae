"""A linear-chain conditional random field (CRF) over emissions of shape [character, tag, window].

`transitions[a, b]` is the score of a transition from tag a to tag b. Tag 0 marks characters outside any span.
"""

from __future__ import annotations

import numpy as np

IMPOSSIBLE_SCORE = -1e4

_TOLERANCE = 1e-3


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `tags`, summed over windows, and its emission and transition gradients."""
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    scale = np.empty_like(exp_emissions[:, :1])
    for t in range(len(exp_emissions)):
        unnormalized = exp_emissions[t] * (
            exp_transitions.T @ forward[t - 1] if t else 1
        )
        scale[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / scale[t]
    exp_emissions /= scale
    for t in reversed(range(1, len(exp_emissions))):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        exp_emissions.dtype
    )
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (emissions * one_hot_tags).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_transitions - observed_transitions,
    )


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray, overlap: int
) -> np.ndarray:
    """Return the Viterbi path over the concatenated windows, assuming tag 0 before and after the sequence.

    Windows are decoded as a batch, each starting `overlap` characters before the end of the previous one. Windows
    whose boundary state disagrees with a neighbour are decoded again until they converge on the globally best path.
    """
    n_tags, n_windows = emissions.shape[1:]
    outside_scores = np.full((n_tags, n_windows), IMPOSSIBLE_SCORE, emissions.dtype)
    outside_scores[0] = 0

    def get_boundary_scores(scores: np.ndarray) -> np.ndarray:
        final_scores = scores[-1, :, :-1]
        return np.hstack(
            [outside_scores[:, :1], final_scores - final_scores.max(axis=0)]
        )

    initial_scores = get_boundary_scores(
        _viterbi_forward(emissions[-overlap:], transitions, outside_scores)
    )
    scores = _viterbi_forward(emissions, transitions, initial_scores)
    while len(
        stale := np.flatnonzero(
            (abs(get_boundary_scores(scores) - initial_scores) > _TOLERANCE).any(axis=0)
        )
    ):
        initial_scores[:, stale] = get_boundary_scores(scores)[:, stale]
        scores[:, :, stale] = _viterbi_forward(
            emissions[:, :, stale], transitions, initial_scores[:, stale]
        )

    tags = np.zeros((len(emissions), n_windows), np.uint8)
    next_tags = np.zeros(n_windows, np.uint8)
    # Skip windows where the best predecessor of tag 0 is always tag 0: backtracking from it would be a no-op.
    is_span_end = [
        scores[:, tag] + transitions[tag, 0] > scores[:, 0] + transitions[0, 0]
        for tag in range(1, n_tags)
    ]
    stale = np.flatnonzero(np.any(is_span_end, axis=(0, 1)))
    while len(stale):
        tags[:, stale] = _viterbi_backtrack(
            scores[:, :, stale], transitions, next_tags[stale]
        )
        assumed_tags = next_tags
        next_tags = np.append(tags[0, 1:], 0)
        stale = np.flatnonzero(assumed_tags != next_tags)
    return tags.T.ravel()


def _viterbi_forward(
    emissions: np.ndarray, transitions: np.ndarray, prev_scores: np.ndarray
) -> np.ndarray:
    scores = np.empty_like(emissions)
    for t, emission in enumerate(emissions):
        prev_scores = np.add(
            (prev_scores[:, None] + transitions[:, :, None]).max(axis=0),
            emission,
            out=scores[t],
        )
    return scores


def _viterbi_backtrack(
    scores: np.ndarray, transitions: np.ndarray, next_tags: np.ndarray
) -> np.ndarray:
    tags = np.empty((len(scores), len(next_tags)), np.uint8)
    for t in reversed(range(len(scores))):
        tags[t] = next_tags = (scores[t] + transitions[:, next_tags]).argmax(axis=0)
    return tags
