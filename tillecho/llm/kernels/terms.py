"""Feature hashing for text. Terms are lower-cased words, plus prefix stems of longer words to match inflections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillecho.llm.kernels.batches import (
    MEGABYTE,
    code_points,
    to_list_array,
    run_starts,
    iter_text_slices,
)

TERM_BITS = 22
SLICE_BYTES = MEGABYTE // 4

_STEM_CHARS = 5
_HASH_BASE = 0x9E3779B97F4A7C15
_IS_ALPHANUMERIC = np.array([chr(code).isalnum() for code in range(0x10000)])

# Smoothing constant added to each word count, which limits the weight of a single word in a very short text.
_LENGTH_DAMPING = 50


def task_document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term within a partition."""
    counts = np.zeros(1 << TERM_BITS, np.int64)
    for texts in iter_text_slices(batches, SLICE_BYTES):
        doc_indices, terms, _ = _extract_terms(texts)
        np.add.at(counts, _count_doc_term_pairs(doc_indices, terms)[1], 1)
    observed_terms = np.flatnonzero(counts)
    yield pa.record_batch({"term": observed_terms, "n_docs": counts[observed_terms]})


class Vectorizer:
    """Encodes texts as sparse vectors holding the square root of each vocabulary term's length-normalised frequency."""

    def __init__(self, vocabulary: np.ndarray):
        self.chosen_terms = np.sort(vocabulary)
        self._is_chosen = np.zeros(1 << TERM_BITS, bool)
        self._is_chosen[vocabulary] = True

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero entries in COO format (row, feature index, value), sorted by row."""
        doc_indices, terms, n_words = _extract_terms(texts)
        match_indices = np.flatnonzero(self._is_chosen[terms])
        rows, terms, counts = _count_doc_term_pairs(
            doc_indices[match_indices], terms[match_indices]
        )
        values = np.sqrt(_LENGTH_DAMPING * counts / (n_words[rows] + _LENGTH_DAMPING))
        return rows, np.searchsorted(self.chosen_terms, terms), values

    def vectors(self, texts: pa.Array) -> pa.StructArray:
        rows, feature_indices, values = self.entries(texts)
        lengths = np.bincount(rows, minlength=len(texts))
        columns = [
            to_list_array(feature_indices.astype(np.int32), lengths),
            to_list_array(values.astype(np.float32), lengths),
        ]
        return pa.StructArray.from_arrays(columns, ["slots", "values"])

    def dot(self, weights: np.ndarray, texts: pa.Array) -> pa.Array:
        rows, feature_indices, values = self.entries(texts)
        return pa.array(
            np.bincount(rows, weights[feature_indices] * values, len(texts)),
            pa.float64(),
        )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index and hash of every term occurrence, and the word count of each document."""
    lowercased = [text.lower() for text in texts.to_pylist()]
    codes = code_points(" ".join(["", *lowercased, ""]))
    boundaries = run_starts(_IS_ALPHANUMERIC.take(codes, mode="clip"))
    starts, ends = boundaries[1::2], boundaries[2::2]
    n_words = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in lowercased)]))
    )
    doc_indices = np.repeat(np.arange(len(texts)), n_words)

    # The polynomial hash of a substring is the difference of two prefix sums, rescaled to its start offset.
    prefix_sums = np.cumsum(
        np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64)) * codes
    )
    scale = np.cumprod(np.full(len(codes), pow(_HASH_BASE, -1, 2**64), np.uint64))[
        starts - 1
    ]
    start_sums = prefix_sums[starts - 1]
    long_words = np.flatnonzero(ends - starts > _STEM_CHARS)
    word_hashes = (prefix_sums[ends - 1] - start_sums) * scale
    stem_hashes = ~(
        (prefix_sums[starts[long_words] + _STEM_CHARS - 1] - start_sums[long_words])
        * scale[long_words]
    )
    hashes = (np.concatenate([word_hashes, stem_hashes]) * np.uint64(_HASH_BASE)) >> (
        64 - TERM_BITS
    )
    return (
        np.concatenate([doc_indices, doc_indices[long_words]]),
        hashes.view(np.int64),
        n_words,
    )


def _count_doc_term_pairs(
    doc_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique((doc_indices << TERM_BITS) | terms, return_counts=True)
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1), counts
