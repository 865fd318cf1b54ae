"""Exact next-byte counts for each context, and the per-bit log-odds derived from them.

An n-gram is packed into one integer: the order in the high byte, then a context of that many bytes, and the next
byte in the low byte. Sorting therefore groups n-grams by context, then by the leading bits of the next byte. An
n-gram's log-odds are also packed into one integer, with a signed byte for each of the eight bit positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillecho.llm.kernels.batches import (
    MEGABYTE,
    to_list_array,
    run_starts,
    iter_slices,
    iter_text_slices,
)

ORDERS = (1, 2, 3, 5)
LOG_ODDS_UNIT = 1 / 12
SLICE_BYTES = 4 * MEGABYTE

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
_END_OF_TEXT = b"\xff"
_ORDER_MASKS = np.array([(1 << 8 * order + 8) - 1 for order in ORDERS])
_ORDER_TAGS = np.array([order << 56 for order in ORDERS])
_NGRAMS_PER_MERGE = 1 << 21

_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_CONTEXT_SLOT_BITS = 22
_WINDOWS_PER_BATCH = 1 << 15

# Maps the XOR of two n-grams to a mask of the bit positions whose preceding bits match.
# An XOR of 256 or more means that the contexts differ.
_COMMON_PREFIX_MASKS = np.array(
    [256 ** min(9 - xor.bit_length(), 8) - 1 for xor in range(257)], np.uint64
).view(np.int64)

NgramCounts = tuple[np.ndarray, np.ndarray]


class ContextTable:
    """Lookup table of n-gram log-odds, optionally layered over a `base` table with disjoint contexts.

    For each context, the table must contain either the nearest n-gram to every query or no n-grams at all. Lookups
    are several times faster when the queries are sorted in ascending order.
    """

    def __init__(
        self, ngrams: np.ndarray, log_odds: np.ndarray, base: ContextTable | None = None
    ):
        # Add a sentinel at each end so that every n-gram has a neighbour on both sides.
        sort_indices = np.argsort(ngrams)
        self.grams = np.concatenate([[0], ngrams[sort_indices], [1 << 62]])
        self.log_odds = np.concatenate([[0], log_odds[sort_indices], [0]])
        self.base = base

    def extended(self, entry_lists: pa.Array) -> ContextTable:
        """Return a table extended with the given lists of (gram, log_odds). This table is shared, not copied."""
        ngrams, log_odds = (
            field.to_numpy() for field in entry_lists.flatten().flatten()
        )
        return ContextTable(ngrams, log_odds, self) if len(ngrams) else self

    def lacks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose context is missing from the table."""
        is_missing = (
            self.grams[np.searchsorted(self.grams, ngrams & ~0xFF)] ^ ngrams > 0xFF
        )
        return is_missing & self.base.lacks(ngrams) if self.base else is_missing

    def may_lack(self, windows: np.ndarray) -> np.ndarray:
        """Flag windows whose highest-order context may be missing, using a hash lookup instead of a binary search.

        The result may contain a few false positives but no false negatives.
        """
        contexts = windows & (_ORDER_MASKS[-1] & ~0xFF)
        return (
            self._longest_contexts.take(
                _hash_to_slots(contexts, _CONTEXT_SLOT_BITS), mode="wrap"
            )
            != contexts
        )

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the packed log-odds of each n-gram.

        A missing n-gram uses its nearest neighbour's log-odds through the first differing bit, and 0 after that.
        """
        nearest = np.searchsorted(self.grams, ngrams)
        nearest -= self.grams[nearest - 1] ^ ngrams < self.grams[nearest] ^ ngrams
        log_odds = self.log_odds[nearest] & _COMMON_PREFIX_MASKS.take(
            self.grams[nearest] ^ ngrams, mode="clip"
        )
        return log_odds | self.base.look_up(ngrams) if self.base else log_odds

    @cached_property
    def _longest_contexts(self) -> np.ndarray:
        """Hash table of the highest-order contexts. On a collision, the context with the most n-grams is kept."""
        longest_ngrams = self.grams[np.searchsorted(self.grams, _ORDER_TAGS[-1]) : -1]
        context_starts = run_starts(longest_ngrams >> 8)
        contexts = longest_ngrams[
            context_starts[
                np.argsort(np.diff(context_starts, append=len(longest_ngrams)))
            ]
        ] & (_ORDER_MASKS[-1] & ~0xFF)
        hash_table = np.full(1 << _CONTEXT_SLOT_BITS, -1)
        hash_table[_hash_to_slots(contexts, _CONTEXT_SLOT_BITS)] = contexts
        return hash_table


def byte_windows(
    texts: pa.Array, padding: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return 8-byte sliding windows over the ASCII-lowercased texts, and each text's start offset and window count.

    Each window is an integer with the current byte in the low byte and the seven preceding bytes above it.
    """
    lowercased = [text.lower() for text in texts.cast(pa.binary()).to_pylist()]
    data = (_END_OF_TEXT * 7).join([b"", *lowercased, _END_OF_TEXT * padding])
    lengths = np.array([len(text) + 1 for text in lowercased], int)
    return (
        np.ndarray(len(data) - 7, ">i8", data, strides=(1,)),
        np.cumsum(lengths + 6) - lengths - 6,
        lengths,
    )


def distinct_ngrams(
    windows: np.ndarray, order_index: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of one order (the highest by default) and each window's index into them."""
    ngrams = windows & _ORDER_MASKS[order_index]
    unique_ngrams = _sorted_unique(ngrams)
    return unique_ngrams | _ORDER_TAGS[order_index], _find_indices(
        unique_ngrams, ngrams
    )


def lookup_all_orders(
    lookup_fn: Callable[[np.ndarray], np.ndarray], longest_ngrams: np.ndarray
) -> np.ndarray:
    """Apply `lookup_fn` to highest-order n-grams and their lower-order suffixes, returning shape [n-gram, predictor]."""
    lower_orders = (
        distinct_ngrams(longest_ngrams, order_index)
        for order_index in range(len(ORDERS) - 1)
    )
    return np.column_stack(
        [
            *(lookup_fn(ngrams).take(indices) for ngrams, indices in lower_orders),
            lookup_fn(longest_ngrams),
        ]
    )


def find_missing_ngrams(table: ContextTable, texts: pa.Array) -> pa.Array:
    """Return each text's n-grams whose contexts are missing from the table. Only lower orders may have duplicates.

    The table must contain the most frequent contexts. If it has a highest-order context, the lower-order suffixes
    are at least as frequent, so they do not need to be fetched.
    """
    windows, starts, lengths = byte_windows(texts)
    chunks = np.split(
        windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
    )
    candidates = np.flatnonzero(
        np.concatenate([table.may_lack(chunk) for chunk in chunks])
    )
    longest_ngrams, ngram_indices = distinct_ngrams(windows[candidates])
    is_missing = lookup_all_orders(table.lacks, longest_ngrams)
    text_indices = np.searchsorted(starts, candidates, side="right") - 1
    keep_mask = is_missing[ngram_indices, -1] & (
        candidates < (starts + lengths)[text_indices]
    )
    text_indices, ngram_indices = np.divmod(
        _sorted_unique((text_indices << 32 | ngram_indices)[keep_mask]), 1 << 32
    )
    row_indices, order_indices = np.nonzero(is_missing[ngram_indices])
    ngrams = (
        longest_ngrams[ngram_indices[row_indices]] & _ORDER_MASKS[order_indices]
        | _ORDER_TAGS[order_indices]
    )
    return to_list_array(
        ngrams, np.bincount(text_indices[row_indices], minlength=len(texts))
    )


def iter_slices_with_tables(
    table: ContextTable, texts: pa.Array, rare_ngrams: pa.Array
) -> Iterator[tuple[ContextTable, pa.Array]]:
    """Yield (table, text slice) pairs, extending the table with each slice's `rare_ngrams`."""
    offset = 0
    for text_slice in iter_slices(texts, SLICE_BYTES):
        yield table.extended(rare_ngrams[offset : offset + len(text_slice)]), text_slice
        offset += len(text_slice)


def task_gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial (gram, count) rows for a partition. To bound memory use, an n-gram may appear in several rows."""
    partial_counts: list[NgramCounts] = []
    for texts in iter_text_slices(batches, SLICE_BYTES):
        windows, starts, lengths = byte_windows(texts)
        text_windows = (
            windows[start : start + length] for start, length in zip(starts, lengths)
        )
        partial_counts.append(
            np.unique(
                np.concatenate([windows[:0], *text_windows]) & _ORDER_MASKS.max(),
                return_counts=True,
            )
        )
        if sum(len(ngrams) for ngrams, _ in partial_counts) > _NGRAMS_PER_MERGE:
            partial_counts = [_merge_counts(partial_counts)]
            if len(partial_counts[0][0]) > _NGRAMS_PER_MERGE // 2:
                yield from _rollup_counts_by_order(*partial_counts.pop())
    if partial_counts:
        yield from _rollup_counts_by_order(*_merge_counts(partial_counts))


def task_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate counts sorted by `gram`, yielding each n-gram's log-odds and context frequency (`seen`)."""
    ngrams = counts = np.empty(0, np.int64)
    for batch in filter(len, batches):
        ngrams, counts = _merge_counts(
            [(ngrams, counts), (batch["gram"].to_numpy(), batch["count"].to_numpy())]
        )
        # Carry over the last context, which may continue in the next batch.
        last_start = run_starts(ngrams >> 8)[-1]
        yield _compute_log_odds(ngrams[:last_start], counts[:last_start])
        ngrams = ngrams[last_start:]
        counts = counts[last_start:]
    yield _compute_log_odds(ngrams, counts)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def _hash_to_slots(
    values: np.ndarray, n_bits: int, multiplier: int = _HASH_MULTIPLIERS[0]
) -> np.ndarray:
    slots = values.view(np.uint64) * multiplier
    slots >>= 64 - n_bits
    return slots.view(np.int64)


def _find_indices(
    keys: np.ndarray, values: np.ndarray, multipliers: Sequence[int] = _HASH_MULTIPLIERS
) -> np.ndarray:
    """Find each value's index in the sorted, distinct `keys`: a hash-based equivalent of `np.searchsorted`.

    Every value must occur in `keys`, so collision-free slots need no equality check. Colliding values are rehashed
    with the next multiplier, and only the few that remain fall back to binary search.
    """
    if not multipliers or not len(keys):
        return np.searchsorted(keys, values)
    n_bits = (4 * len(keys)).bit_length()
    key_indices = np.arange(len(keys), dtype=np.int32)
    key_slots = _hash_to_slots(keys, n_bits, multipliers[0])
    hash_table = np.empty(1 << n_bits, np.int32)
    hash_table[key_slots] = key_indices
    hash_table[key_slots[hash_table[key_slots] != key_indices]] = -1
    indices = hash_table.take(
        _hash_to_slots(values, n_bits, multipliers[0]), mode="wrap"
    )
    colliding = np.flatnonzero(hash_table[key_slots] < 0)
    unresolved = np.flatnonzero(indices < 0)
    indices[unresolved] = colliding[
        _find_indices(keys[colliding], values[unresolved], multipliers[1:])
    ]
    return indices


def _merge_counts(partial_counts: Sequence[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[sort_indices]
    counts = counts[sort_indices]
    group_starts = run_starts(ngrams)
    return ngrams[group_starts], np.add.reduceat(counts, group_starts)


def _rollup_counts_by_order(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield counts from the highest order down, aggregating each from the previous one to process fewer rows."""
    for mask, tag in zip(_ORDER_MASKS[::-1], _ORDER_TAGS[::-1]):
        ngrams, counts = _merge_counts([(ngrams & mask | tag, counts)])
        yield pa.record_batch([ngrams, counts], ["gram", "count"])


def _compute_log_odds(ngrams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Compute the quantized per-bit log-odds of each n-gram.

    Counts are discounted by one so that a training text gains little from its own occurrences. N-grams with all-zero
    log-odds are dropped, since lookups return the same results without them.
    """

    def sum_over_groups(group_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        group_starts = run_starts(group_keys)
        return np.add.reduceat(values, group_starts, axis=-1).repeat(
            np.diff(group_starts, append=len(group_keys)), axis=-1
        )

    bit_log_odds = np.empty((len(ngrams), 8), np.int8)
    for bit_pos in range(8):
        bit_counts = counts * (ngrams >> 7 - bit_pos & 1 == [[0], [1]])
        zeros, ones = (
            np.maximum(sum_over_groups(ngrams >> 8 - bit_pos, bit_counts) - 1, 0) + 0.4
        )
        bit_log_odds[:, bit_pos] = np.rint(np.log(ones / zeros) / LOG_ODDS_UNIT).clip(
            -127, 127
        )
    log_odds = bit_log_odds.view(np.int64).ravel()
    batch = pa.record_batch(
        {
            "gram": ngrams,
            "log_odds": log_odds,
            "seen": sum_over_groups(ngrams >> 8, counts),
        }
    )
    return batch.filter(log_odds != 0)
