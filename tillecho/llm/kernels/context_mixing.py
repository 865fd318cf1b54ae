"""Bit-level text prediction by logistic context mixing, as in the PAQ compressors (Mahoney, 2005).

An order-k predictor looks up how often 0 and 1 followed the last k bytes and the preceding bits of the current byte.
The mixer computes a weighted sum of the predictors' log-odds, with weights selected by the bit position and a gate
indicating whether the highest-order context is known. An adaptive calibration map then corrects the mixed log-odds.
The mixer and the map are trained online: each block of text is predicted before it is used to update them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillecho.llm.kernels.context_table import (
    LOG_ODDS_UNIT,
    ORDERS,
    ContextTable,
    lookup_all_orders,
    byte_windows,
    distinct_ngrams,
    iter_slices_with_tables,
)

_BIT_MASKS = 128 >> np.arange(8, dtype=np.uint8)[:, None]
_BLOCK_SIZE = 256
_LEADING_ONES = np.tri(_BLOCK_SIZE + 1, _BLOCK_SIZE, -1, np.int8)
_TEXTS_PER_BATCH = 16
_MAX_LOG_ODDS = 10
_N_CALIBRATION_BINS = 2 * _MAX_LOG_ODDS + 1
_CALIBRATION_BIN_OFFSETS = _N_CALIBRATION_BINS * np.arange(
    8 * _TEXTS_PER_BATCH, dtype=np.int16
).reshape(-1, 8).T[:, :, None].repeat(_BLOCK_SIZE, 2)
_MIXER_RATE = 0.001
_MAP_RATE = 0.005
_MAX_STEP = 0.1

# States are quantized to integer multiples of this step so that their sum is order-independent.
_STATE_QUANTIZATION_STEP = 2.0**-16


class Mixer(NamedTuple):
    """Mixer state: `weights` has shape [bit position, text, gate, predictor], `corrections` [text, bit position, bin]."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def mean(cls, totals: Sequence[float]) -> Mixer:
        """Build the mean mixer state from aggregated `totals`."""
        state = (np.array(totals[1:]) / totals[0] * _STATE_QUANTIZATION_STEP).astype(
            np.float32
        )
        weights, corrections = np.split(state, [-8 * _N_CALIBRATION_BINS])
        return cls(weights.reshape(8, 1, 2, -1), corrections.reshape(1, 8, -1))

    def totals(self) -> np.ndarray:
        """Return the number of texts followed by the sum of their quantized states."""
        n_texts = len(self.corrections)
        states = np.hstack(
            [
                self.weights.swapaxes(0, 1).reshape(n_texts, -1),
                self.corrections.reshape(n_texts, -1),
            ]
        )
        return np.append(
            n_texts,
            np.rint(states / _STATE_QUANTIZATION_STEP).astype(np.int64).sum(axis=0),
        )


class _Predictions:
    """Context table predictions for an array of texts.

    A byte's highest-order n-gram determines all lower orders, so each distinct n-gram is looked up only once.
    """

    def __init__(self, table: ContextTable, texts: pa.Array):
        windows, self.starts, self.lengths = byte_windows(texts, _BLOCK_SIZE)
        ngrams, ngram_indices = distinct_ngrams(windows)
        self._pairs = lookup_all_orders(table.look_up, ngrams).view(np.int16)
        self._places, self._bytes = (
            sliding_window_view(array, _BLOCK_SIZE)
            for array in (ngram_indices, windows.astype(np.uint8))
        )

    def groups(self) -> list[np.ndarray]:
        """Return batches of text indices to encode together, sorted by descending text length."""
        longest_first = np.argsort(-self.lengths, kind="stable")
        return [
            longest_first[offset : offset + _TEXTS_PER_BATCH]
            for offset in range(0, len(self.lengths), _TEXTS_PER_BATCH)
        ]

    def for_blocks(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized log-odds, with shape [predictor, bit position, block, byte], and the target bits."""
        # Transposing copies one element at a time, so pack two log-odds per element and unpack them afterwards.
        pairs = np.ascontiguousarray(
            self._pairs.take(self._places[starts].ravel(), axis=0, mode="wrap").T
        )
        quantized_log_odds = np.empty((len(pairs), 2, pairs.shape[1]), np.int8)
        quantized_log_odds[:, 0] = pairs
        quantized_log_odds[:, 1] = np.right_shift(pairs, 8, out=pairs)
        target_bits = (self._bytes[starts].ravel() & _BIT_MASKS != 0).view(np.int8)
        return quantized_log_odds.reshape(
            len(ORDERS), 8, -1, _BLOCK_SIZE
        ), target_bits.reshape(8, -1, _BLOCK_SIZE)


def warm_up_mixer(table: ContextTable, texts: Sequence[str]) -> Mixer:
    """Train a mixer online on each text in turn and average its states, discarding the first quarter as burn-in."""
    weights = np.full((8, 1, 2, len(ORDERS)), 1.2 / len(ORDERS), np.float32)
    states = [Mixer(weights, np.zeros((1, 8, _N_CALIBRATION_BINS), np.float32))]
    for text in texts:
        states.extend(_iter_adapted_mixers(table, states[-1], pa.array([text])))
    return Mixer(
        *(
            np.mean(field_values, axis=0)
            for field_values in zip(*states[len(states) // 4 :])
        )
    )


def total_bits(table: ContextTable, initial_mixer: Mixer, texts: pa.Array) -> pa.Array:
    """Return each text's code length in bits, including its end-of-text marker.

    Each text adapts its own copy of `initial_mixer`.
    """
    predictions = _Predictions(table, texts)
    code_lengths = np.zeros(len(texts))
    for text_indices in predictions.groups():
        _encode_batch(predictions, initial_mixer, text_indices, code_lengths)
    return pa.array(code_lengths)


def warm_up_partition(
    base_table: ContextTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Warm up one mixer on the distinct texts in a partition of (text, rare n-grams) rows and yield its totals."""
    if all_batches := list(batches):
        texts, rare_ngrams = pa.Table.from_batches(all_batches).columns
        distinct_texts = list(dict.fromkeys(filter(None, texts.to_pylist())))
        yield _totals_to_record_batch(
            warm_up_mixer(
                base_table.extended(rare_ngrams.combine_chunks()), distinct_texts
            ).totals()
        )


def adapt_partition(
    base_table: ContextTable, initial_mixer: Mixer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Adapt a copy of `initial_mixer` to each (text, rare n-grams) row in a partition and yield the state totals."""
    totals = np.zeros_like(initial_mixer.totals())
    for batch in batches:
        for table, texts in iter_slices_with_tables(base_table, *batch.columns):
            totals += sum(
                mixer.totals()
                for mixer in _iter_adapted_mixers(table, initial_mixer, texts)
            )
    yield _totals_to_record_batch(totals)


def _totals_to_record_batch(totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"place": np.arange(len(totals)), "total": totals})


def _iter_adapted_mixers(
    table: ContextTable, initial_mixer: Mixer, texts: pa.Array
) -> Iterator[Mixer]:
    """Encode the texts in batches and yield the adapted mixer states of each batch."""
    predictions = _Predictions(table, texts)
    return (
        _encode_batch(predictions, initial_mixer, text_indices)
        for text_indices in predictions.groups()
    )


def _encode_batch(
    predictions: _Predictions,
    initial_mixer: Mixer,
    text_indices: np.ndarray,
    code_lengths: np.ndarray | None = None,
) -> Mixer:
    """Encode a batch of texts and return their adapted mixer states.

    `text_indices` must be sorted by descending text length. If `code_lengths` is given, each text's cost in bits is
    added to it in place.
    """
    mixer = Mixer(
        initial_mixer.weights.repeat(len(text_indices), axis=1),
        initial_mixer.corrections.repeat(len(text_indices), axis=0),
    )
    starts = predictions.starts[text_indices]
    lengths = predictions.lengths[text_indices]
    for offset in range(0, lengths[0], _BLOCK_SIZE):
        n_active = np.count_nonzero(lengths > offset)
        active_mixer = Mixer(mixer.weights[:, :n_active], mixer.corrections[:n_active])
        is_text = _LEADING_ONES.take(lengths[:n_active] - offset, axis=0, mode="clip")
        byte_probs = (
            None if code_lengths is None else np.empty(is_text.shape, np.float32)
        )
        _predict_and_update(
            active_mixer,
            *predictions.for_blocks(starts[:n_active] + offset),
            is_text,
            byte_probs,
        )
        if code_lengths is not None:
            code_lengths[text_indices[:n_active]] -= (
                np.log2(byte_probs) * is_text
            ).sum(axis=1, dtype=float)
    return mixer


def _predict_and_update(
    mixer: Mixer,
    quantized_log_odds: np.ndarray,
    target_bits: np.ndarray,
    is_text: np.ndarray,
    byte_probs: np.ndarray | None,
) -> None:
    """Predict one block of each text and update the mixer in place.

    If `byte_probs` is given, the predicted probability of each byte is written to it. Operations reuse their input
    buffers where possible to keep the block in the CPU cache.
    """
    scratch = np.empty((len(ORDERS) + 4, *target_bits.shape), np.float32)
    inputs = scratch[:-4].transpose(1, 2, 0, 3)
    by_gate = scratch[-4:-2].transpose(1, 2, 0, 3)
    miss_buffer, hit_buffer, gate, sign = scratch[-4:]
    gate[...] = (quantized_log_odds[-1] != 0).view(np.int8)
    sign[...] = (2 * target_bits - 1) * is_text
    scratch[:-4] = quantized_log_odds

    np.matmul(mixer.weights * LOG_ODDS_UNIT, inputs, out=by_gate)
    hit_buffer -= miss_buffer
    hit_buffer *= gate
    log_odds = _clip_log_odds(np.add(miss_buffer, hit_buffer, out=hit_buffer))

    bins = np.add(log_odds, _MAX_LOG_ODDS + 0.5, out=miss_buffer).astype(np.int16)
    bins += _CALIBRATION_BIN_OFFSETS[:, : len(is_text)]
    bins = bins.astype(np.intp)
    log_odds += mixer.corrections.take(bins, mode="wrap", out=miss_buffer)
    log_odds *= sign
    odds = np.exp(_clip_log_odds(log_odds), out=log_odds)
    denominator = np.add(odds, 1, out=miss_buffer)
    error = np.divide(sign, denominator, out=sign)
    if byte_probs is not None:
        np.divide(odds, denominator, out=odds).prod(axis=0, out=byte_probs)

    # Avoid `zeros_like`: with the dtype of an unpickled array, `add.at` takes a code path that is 20x slower.
    bin_errors = np.zeros(mixer.corrections.shape, np.float32)
    np.add.at(bin_errors.ravel(), bins.ravel(), error.ravel())
    mixer.corrections[...] += _MAP_RATE * bin_errors
    np.multiply(error, gate, out=hit_buffer)
    np.subtract(error, hit_buffer, out=miss_buffer)
    mixer.weights[...] += (_MIXER_RATE * LOG_ODDS_UNIT * (by_gate @ inputs.mT)).clip(
        -_MAX_STEP, _MAX_STEP
    )


def _clip_log_odds(log_odds: np.ndarray) -> np.ndarray:
    return log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, out=log_odds)
