"""SimHash text fingerprints and near-duplicate detection using a count filter over short posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

from tillecho.llm.kernels.batches import run_starts
from tillecho.llm.kernels.forest import build_star_edges

N_BYTES = 8

_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Return the 64-bit SimHash fingerprint of each text as a signed integer."""
    return pa.array(
        [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def task_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield star edges connecting the near-duplicate fingerprints in each posting list.

    The input (mask, fingerprint) rows must be sorted by posting list.
    """
    masks = simhashes = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"].to_numpy())
        simhashes = np.append(simhashes, batch["fingerprint"].to_numpy())
        # Carry over the last posting list, which may continue in the next batch.
        last_start = _posting_list_starts(masks, simhashes).max(initial=0)
        yield _find_near_duplicate_edges(
            masks[:last_start], simhashes[:last_start], max_distance
        )
        masks = masks[last_start:]
        simhashes = simhashes[last_start:]
    yield _find_near_duplicate_edges(masks, simhashes, max_distance)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _posting_list_starts(masks: np.ndarray, simhashes: np.ndarray) -> np.ndarray:
    return np.union1d(run_starts(masks), run_starts(simhashes & masks))


def _find_near_duplicate_edges(
    masks: np.ndarray, simhashes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build star edges from the pairs in each posting list whose Hamming distance is at most `max_distance`.

    Each posting is compared with later ones at increasing offsets, vectorized across all lists.
    """
    bounds = np.append(_posting_list_starts(masks, simhashes), len(simhashes))
    active = np.arange(len(simhashes))
    n_remaining = np.repeat(bounds[1:], np.diff(bounds)) - active - 1
    src_chunks = [simhashes[:0]]
    dst_chunks = [simhashes[:0]]
    for offset in range(1, n_remaining.max(initial=0) + 1):
        active = active[n_remaining[active] >= offset]
        diff_bits = simhashes[active] ^ simhashes[active + offset]
        n_matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(n_matching_bytes >= N_BYTES - max_distance)
        verified = active[
            candidates[
                np.bitwise_count(diff_bits[candidates].view(np.uint64)) <= max_distance
            ]
        ]
        src_chunks.append(simhashes[verified])
        dst_chunks.append(simhashes[verified + offset])
    return build_star_edges(np.concatenate(src_chunks), np.concatenate(dst_chunks))
