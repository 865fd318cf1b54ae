"""Word counting and vocabulary lookup over batches of texts, with ASCII lower-casing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillecho.llm.kernels.batches import MEGABYTE, to_list_array, iter_text_slices

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
SLICE_BYTES = 8 * MEGABYTE


def task_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (token, count) rows, pre-aggregated within each slice of a partition."""
    for texts in iter_text_slices(batches, 2 * SLICE_BYTES):
        counts = pa.RecordBatch.from_struct_array(
            pc.value_counts(_split_on_whitespace(texts).flatten())
        )
        yield counts.rename_columns(["token", "count"]).filter(
            pc.not_equal(counts["values"], "")
        )
        yield pa.record_batch(
            {"token": pa.array([END_TOKEN], texts.type), "count": [len(texts)]}
        )


def look_up(common: pa.Array, logs: np.ndarray, texts: pa.Array) -> pa.StructArray:
    """Look up each text's words in the `common` vocabulary.

    For each text, return the matched and unmatched counts, the sum of `logs` over the matches, and the unmatched words.
    """
    word_lists = _split_on_whitespace(texts)
    words = word_lists.flatten()
    doc_indices = pc.list_parent_indices(word_lists).to_numpy()
    vocab_indices = pc.index_in(words, common).fill_null(-1).to_numpy()
    is_common = vocab_indices >= 0
    is_unmatched = ~is_common & (pc.binary_length(words).to_numpy() > 0)
    n_common, n_unmatched = (
        np.bincount(doc_indices[mask], minlength=len(texts))
        for mask in (is_common, is_unmatched)
    )
    log_sums = np.bincount(
        doc_indices[is_common], logs[vocab_indices[is_common]], len(texts)
    ).astype(float)
    return pa.StructArray.from_arrays(
        [
            n_common,
            n_unmatched,
            log_sums,
            to_list_array(words.filter(is_unmatched), n_unmatched),
        ],
        ["n_common", "n_others", "log_sum", "others"],
    )


def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Lower-case and split texts. Empty texts and leading or trailing whitespace produce empty tokens."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))
