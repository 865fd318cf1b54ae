"""Forward and backward passes of a character-level bidirectional LSTM over batches of text windows.

A window is a column of character classes: a core with `MARGIN` characters of context on either side. Gates and
cells use hard sigmoid and hard tanh (clipping) instead of the standard activations, which is several times faster.
Direction is the first axis of the weights and states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

MARGIN = 32

Weights = dict[str, np.ndarray]


class LstmStep(NamedTuple):
    """Activations for one time step.

    `inputs` stacks the previous hidden state, the character embedding and a constant 1 for the bias. `gates` stacks
    the input, forget and output gates and the candidate cell state.
    """

    inputs: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def init_weights(
    rng: np.random.Generator,
    n_classes: int,
    n_tags: int,
    hidden_dim: int,
    embedding_dim: int,
) -> Weights:
    gates = rng.normal(0, 0.1, (2, 4, hidden_dim, hidden_dim + embedding_dim + 1))
    gates[..., -1] = np.array([0.5, 0.7, 0.7, 0.0])[:, None]
    weights = {
        "embedding": rng.normal(0, 0.7, (embedding_dim, n_classes)),
        "gates": gates.reshape(2, 4 * hidden_dim, -1),
        "output": rng.normal(0, 0.5, (2, n_tags, hidden_dim)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward_steps(weights: Weights, windows: np.ndarray) -> Iterator[LstmStep]:
    """Yield the activations of each time step, running each direction over its leading margin and then the core."""
    embeddings = weights["embedding"].take(windows, axis=1)
    hidden_dim = weights["output"].shape[2]
    n_windows = windows.shape[1]
    cell = hidden = np.zeros((2, hidden_dim, n_windows), embeddings.dtype)
    for t in range(len(windows) - MARGIN):
        inputs = np.empty((2, weights["gates"].shape[2], n_windows), embeddings.dtype)
        inputs[:, :hidden_dim], inputs[:, -1] = hidden, 1
        inputs[0, hidden_dim:-1], inputs[1, hidden_dim:-1] = (
            embeddings[:, t],
            embeddings[:, -1 - t],
        )
        gates = (weights["gates"] @ inputs).reshape(2, 4, hidden_dim, n_windows)
        gates[:, :3].clip(0, 1, out=gates[:, :3])
        gates[:, 3].clip(-1, 1, out=gates[:, 3])
        previous_cell, cell = cell, gates[:, 1] * cell
        cell += gates[:, 0] * gates[:, 3]
        hidden = gates[:, 2] * cell.clip(-1, 1, out=cell)
        yield LstmStep(inputs, gates, previous_cell, cell, hidden)


def compute_emissions(weights: Weights, steps: Iterable[LstmStep]) -> np.ndarray:
    """Return the emission scores of the core characters, with shape [character, tag, window]."""
    scores = np.stack(
        [weights["output"] @ step.hidden for step in islice(steps, MARGIN, None)]
    )
    return scores[:, 0] + scores[::-1, 1]


def compute_gradients(
    weights: Weights,
    windows: np.ndarray,
    steps: list[LstmStep],
    grad_emissions: np.ndarray,
) -> Weights:
    """Compute weight gradients by backpropagation through time, given the loss gradient for the emissions."""
    (embedding_dim, n_classes), hidden_dim = (
        weights["embedding"].shape,
        weights["output"].shape[2],
    )
    grad_scores = np.stack([grad_emissions, grad_emissions[::-1]], axis=1)
    grad_embeddings = np.zeros((embedding_dim, *windows.shape), grad_emissions.dtype)
    grads = {name: np.zeros_like(weights[name]) for name in ("gates", "output")}
    grad_hidden = grad_cell = np.zeros_like(steps[0].cell)
    lower_bounds = np.array([0, 0, 0, -1], grad_emissions.dtype)[:, None, None]
    for t, (inputs, gates, previous_cell, cell, hidden) in reversed(
        list(enumerate(steps))
    ):
        if t >= MARGIN:
            grads["output"] += grad_scores[t - MARGIN] @ hidden.mT
            grad_hidden = grad_hidden + weights["output"].mT @ grad_scores[t - MARGIN]
        grad_cell = (grad_cell + grad_hidden * gates[:, 2]) * (abs(cell) < 1)
        grad_gates = np.hstack(
            [
                grad_cell * gates[:, 3],
                grad_cell * previous_cell,
                grad_hidden * cell,
                grad_cell * gates[:, 0],
            ]
        )
        grad_gates *= ((gates > lower_bounds) & (gates < 1)).reshape(grad_gates.shape)
        grads["gates"] += grad_gates @ inputs.mT
        grad_inputs = weights["gates"].mT @ grad_gates
        grad_hidden = grad_inputs[:, :hidden_dim]
        grad_cell = grad_cell * gates[:, 1]
        grad_embeddings[:, t] += grad_inputs[0, hidden_dim:-1]
        grad_embeddings[:, -1 - t] += grad_inputs[1, hidden_dim:-1]
    grads["embedding"] = np.stack(
        [
            np.bincount(windows.ravel(), row.ravel(), n_classes)
            for row in grad_embeddings
        ]
    )
    return grads
