"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i stores `rank * width + i` for the pair starting at position i, and each internal node stores the minimum of
its children. The root is therefore the leftmost pair with the lowest rank. A merge updates three leaves, each in
logarithmic time. Active positions form a circular doubly linked list that always includes a padding position, so
piece boundaries need no special handling.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

GAP = -1

# Pieces up to this width are common enough to merge in vectorized batches.
_LOCKSTEP_WIDTH = 128
_POSITIONS_PER_BATCH = 1 << 16


class MergeTable:
    """BPE merge rules as (left id, right id, merged id) rows, ranked by row index."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index((rules[:, 0] << 32) + rules[:, 1])
        self._rank_of = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._merged = rules[:, 2].copy()
        self._no_rank = len(rules)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply the merge rules to consecutive pieces of the given lengths.

        Each merged token is stored at its start position, and the other positions it covers are set to `GAP`.
        """
        merged = symbols.copy()
        starts = np.cumsum(lengths) - lengths
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            merge_fn = (
                self._merge_in_lockstep
                if width <= _LOCKSTEP_WIDTH
                else self._merge_alone
            )
            batch_size = (
                _POSITIONS_PER_BATCH // width if width <= _LOCKSTEP_WIDTH else 1
            )
            piece_indices = np.flatnonzero(widths == width)
            for batch_indices in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                valid_mask = np.arange(width) < lengths[batch_indices, None]
                positions = (starts[batch_indices, None] + np.arange(width))[valid_mask]
                padded = np.full(valid_mask.shape, GAP)
                padded[valid_mask] = symbols[positions]
                merged[positions] = merge_fn(padded)[valid_mask]
        return merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(((left << 32) + right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, self._no_rank, ranks)

    def _trees(self, symbols: np.ndarray) -> np.ndarray:
        """Build one segment tree per row of padded symbols, with the root at index 1."""
        width = symbols.shape[1]
        levels = [
            self._ranks(symbols, np.roll(symbols, -1, axis=1)) * width
            + np.arange(width)
        ]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, 0::2], levels[-1][:, 1::2]))
        return np.hstack([levels[-1], *reversed(levels)])

    def _merge_in_lockstep(self, pieces: np.ndarray) -> np.ndarray:
        """Merge a batch of pieces, applying one merge to every unfinished piece per iteration."""
        width = pieces.shape[1]
        depth = width.bit_length() - 1
        tree = self._trees(pieces).ravel()
        symbols = pieces.ravel()
        positions = np.arange(pieces.size).reshape(pieces.shape)
        prev_pos = np.roll(positions, 1, axis=1).ravel()
        next_pos = np.roll(positions, -1, axis=1).ravel()

        def update_tree(leaf_pos: np.ndarray, rank: np.ndarray | int) -> None:
            offset = leaf_pos & (width - 1)
            value = rank * width + offset
            node = width + offset
            base = 2 * (leaf_pos - offset)
            for _ in range(depth):
                index = base + node
                tree[index] = value
                value = np.minimum(value, tree[index ^ 1])
                node = node >> 1
            tree[base + 1] = value

        active_starts = positions[:, 0]
        while len(
            active_starts := active_starts[
                tree[2 * active_starts + 1] < self._no_rank * width
            ]
        ):
            root = tree[2 * active_starts + 1]
            pos = active_starts + (root & (width - 1))
            token = self._merged[root >> depth]
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[removed]
            symbols[pos], symbols[removed], next_pos[pos], prev_pos[right] = (
                token,
                GAP,
                right,
                pos,
            )
            update_tree(removed, self._no_rank)
            update_tree(left, self._ranks(symbols[left], token))
            update_tree(pos, self._ranks(token, symbols[right]))
        return symbols.reshape(pieces.shape)

    def _merge_alone(self, piece: np.ndarray) -> np.ndarray:
        """Merge a single long piece, using memoryviews for fast scalar access with the same footprint as arrays."""
        width = piece.shape[1]
        tree = memoryview(self._trees(piece)[0])
        symbols = memoryview(piece[0])
        prev_pos, next_pos = (
            memoryview(np.roll(np.arange(width, dtype=np.uint32), shift))
            for shift in (1, -1)
        )

        def update_tree(leaf_pos: int) -> None:
            pair = (symbols[leaf_pos] << 32) + symbols[next_pos[leaf_pos]]
            value = self._rank_of.get(pair, self._no_rank) * width + leaf_pos
            node = width + leaf_pos
            while node and tree[node] != value:
                tree[node] = value
                if (sibling := tree[node ^ 1]) < value:
                    value = sibling
                node >>= 1

        while tree[1] < self._no_rank * width:
            rank, pos = divmod(tree[1], width)
            removed = next_pos[pos]
            right = next_pos[removed]
            symbols[pos], symbols[removed], next_pos[pos], prev_pos[right] = (
                int(self._merged[rank]),
                GAP,
                right,
                pos,
            )
            for leaf_pos in (removed, prev_pos[pos], pos):
                update_tree(leaf_pos)
        return piece
