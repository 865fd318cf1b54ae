"""Training and inference for a character-level BiLSTM-CRF span tagger (Lample et al., 2016)."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillecho.llm.kernels import crf, lstm
from tillecho.llm.kernels.batches import code_points, run_starts

Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

# Class 0 is padding, followed by the shape classes below and a catch-all class. Every other character in the training
# data gets its own class, whose embedding is added to its shape embedding. Unseen characters use only their shape.
_PUNCTUATION_AND_SPACE = " " + string.punctuation
_CHAR_CLASS_PREDICATES = (str.isdecimal, str.isupper, str.isalpha, str.isspace)
_N_CLASSES = len(_PUNCTUATION_AND_SPACE) + len(_CHAR_CLASS_PREDICATES) + 2

_CORE_LENGTH = 448
_WINDOWS_PER_BATCH = 768
_TRAINING_CORE_LENGTH = 48
_TRAINING_BATCH_SIZE = 96

# Weight decay shrinks each character embedding toward its shape embedding unless the labels support a difference.
_DECAY = 0.5


class SpanTagger:
    """Tags spans of the given kinds in full texts. Predictions for a text are independent of the other texts."""

    def __init__(
        self,
        kinds: Sequence[str],
        n_hidden: int = 16,
        n_embedded: int = 12,
        seed: int = 0,
    ):
        self.kinds = tuple(kinds)
        self._random = np.random.default_rng(seed)
        self._classes = np.array(
            [_classify_char(chr(code)) for code in range(0x10000)], np.uint8
        )
        self._shapes = np.empty(0, int)
        self.weights = lstm.init_weights(
            self._random, _N_CLASSES, len(kinds) + 1, n_hidden, n_embedded
        )
        self.weights["transitions"] = 3 * np.eye(len(kinds) + 1, dtype=np.float32)

    def fit(
        self,
        examples: Sequence[Example],
        n_steps: int = 800,
        learning_rate: float = 0.02,
    ) -> SpanTagger:
        """Maximise the likelihood of the labelled spans with Adam, using windows sampled from the examples."""
        self._add_classes({char for text, _ in examples for char in text})
        stream, offsets = self._lay_out([text for text, _ in examples], 1)
        stream = np.pad(stream, (0, _TRAINING_CORE_LENGTH))
        tags = np.zeros_like(stream)
        for offset, (text, spans) in zip(offsets, examples):
            for kind, start, end in spans:
                tags[offset : offset + len(text)][start:end] = (
                    self.kinds.index(kind) + 1
                )

        windows = sliding_window_view(stream, _TRAINING_CORE_LENGTH + 2 * lstm.MARGIN)
        mean, variance = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_indices = self._random.integers(
                len(windows), size=_TRAINING_BATCH_SIZE
            )
            _, gradients = self.loss_and_gradients(
                windows[batch_indices].T,
                sliding_window_view(tags, _TRAINING_CORE_LENGTH)[batch_indices].T,
            )
            norm = (
                np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
                + 1e-9
            )
            step_size = (
                learning_rate
                * min(1, 2 * (1 - step / n_steps))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                mean[name] += 0.1 * (gradient / norm - mean[name])
                variance[name] += 0.01 * ((gradient / norm) ** 2 - variance[name])
                self.weights[name] -= (
                    step_size * mean[name] / (np.sqrt(variance[name]) + 1e-8)
                )
            self.weights["embedding"][:, _N_CLASSES:] *= 1 - _DECAY * step_size
        return self

    def loss_and_gradients(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, lstm.Weights]:
        weights = self._network()
        activations = list(lstm.forward_steps(weights, windows))
        emissions = lstm.compute_emissions(weights, activations)
        loss, emission_grads, transition_grads = crf.loss_and_gradients(
            emissions, weights["transitions"], tags
        )
        gradients = lstm.compute_gradients(
            weights, windows, activations, emission_grads
        )
        embedding_grads = gradients["embedding"].T
        np.add.at(embedding_grads, self._shapes, embedding_grads[_N_CLASSES:].copy())
        return loss, gradients | {"transitions": transition_grads}

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text. The BiLSTM runs on overlapping windows and the CRF decodes across them."""
        spans: list[list[Span]] = [[] for _ in texts]
        window_counts = np.array([len(text) // _CORE_LENGTH + 1 for text in texts], int)
        batch_starts = run_starts(
            (np.cumsum(window_counts) - window_counts) // (2 * _WINDOWS_PER_BATCH)
        )
        for batch_start, batch_end in pairwise([*batch_starts.tolist(), len(texts)]):
            stream, offsets = self._lay_out(texts[batch_start:batch_end], _CORE_LENGTH)
            tags = self._best_tags(stream)
            run_bounds = np.append(run_starts(tags), len(tags))
            for run in np.flatnonzero(tags[run_bounds[:-1]]):
                doc_index = np.searchsorted(offsets, run_bounds[run], "right") - 1
                start, end = (run_bounds[run : run + 2] - offsets[doc_index]).tolist()
                spans[batch_start + doc_index].append(
                    (self.kinds[tags[run_bounds[run]] - 1], start, end)
                )
        return spans

    def _add_classes(self, chars: set[str]) -> None:
        """Assign a dedicated class to each character that does not already have one."""
        codes = np.array(sorted(map(ord, chars - set(_PUNCTUATION_AND_SPACE))), int)
        # Higher code points are clipped to the last entry, so it must stay in the catch-all class.
        classes = np.pad(
            self._classes.astype(int),
            (0, max(0, codes.max(initial=0) + 2 - len(self._classes))),
            "edge",
        )
        codes = codes[classes[codes] < _N_CLASSES]
        self._shapes = np.append(self._shapes, classes[codes])
        classes[codes] = self.weights["embedding"].shape[1] + np.arange(len(codes))
        self._classes = classes.astype(np.min_scalar_type(classes.max()))
        self.weights["embedding"] = np.pad(
            self.weights["embedding"], ((0, 0), (0, len(codes)))
        )

    def _network(self) -> lstm.Weights:
        """Return the weights with each character's shape embedding added to its own embedding."""
        embedding = self.weights["embedding"].copy()
        embedding[:, _N_CLASSES:] += embedding[:, self._shapes]
        return self.weights | {"embedding": embedding}

    def _best_tags(self, stream: np.ndarray) -> np.ndarray:
        weights = self._network()
        windows = np.ascontiguousarray(
            sliding_window_view(stream, _CORE_LENGTH + 2 * lstm.MARGIN)[
                ::_CORE_LENGTH
            ].T
        )
        batches = np.array_split(
            windows, max(1, windows.shape[1] // _WINDOWS_PER_BATCH), axis=1
        )
        emissions = np.dstack(
            [
                lstm.compute_emissions(weights, lstm.forward_steps(weights, batch))
                for batch in batches
            ]
        )
        emissions -= emissions[:, :1].copy()
        np.copyto(
            emissions[:, 1:],
            crf.IMPOSSIBLE_SCORE,
            where=windows[lstm.MARGIN : -lstm.MARGIN, None] == 0,
        )
        transitions = self.weights["transitions"]
        return crf.viterbi_decode(
            emissions, transitions - transitions[0, 0], lstm.MARGIN
        )

    def _lay_out(
        self, texts: Sequence[str], alignment: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack the texts' class IDs into one padded stream, separated by at least one margin.

        Return the stream and each text's offset, measured from the end of the leading margin.
        """
        padded_lengths = np.array(
            [-(-(len(text) + lstm.MARGIN) // alignment) * alignment for text in texts],
            int,
        )
        offsets = np.cumsum(padded_lengths) - padded_lengths
        stream = np.zeros(padded_lengths.sum() + 2 * lstm.MARGIN, self._classes.dtype)
        for start, text in zip(offsets + lstm.MARGIN, texts):
            stream[start : start + len(text)] = self._classes.take(
                code_points(text), mode="clip"
            )
        return stream, offsets


def _classify_char(char: str) -> int:
    if char in _PUNCTUATION_AND_SPACE:
        return 1 + _PUNCTUATION_AND_SPACE.index(char)
    return (
        1
        + len(_PUNCTUATION_AND_SPACE)
        + next(
            (
                i
                for i, predicate in enumerate(_CHAR_CLASS_PREDICATES)
                if predicate(char)
            ),
            len(_CHAR_CLASS_PREDICATES),
        )
    )
