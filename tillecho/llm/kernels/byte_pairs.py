"""Byte-level BPE encoding and decoding kernels for Arrow arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillecho.llm.kernels.batches import to_list_array
from tillecho.llm.kernels.merge_tree import GAP, MergeTable


class BpeCodec:
    """Byte-level BPE encoder and decoder.

    `tokens` holds the bytes of each token ID, `merges` lists the merge pairs in rank order, and `special_tokens`
    maps special token strings to their IDs. Merges apply only within a single match of `pretokenizer_pattern`.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
        pretokenizer_pattern: str,
    ):
        ids_by_token = {token: token_id for token_id, token in enumerate(tokens)}
        merge_rules = [
            (ids_by_token[left], ids_by_token[right], ids_by_token[left + right])
            for left, right in merges
        ]
        self._merges = MergeTable(np.array(merge_rules, np.int64).reshape(-1, 3))
        self._byte_ids = np.array(
            [ids_by_token[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array([*tokens, b""], pa.binary())
        self._specials = dict(special_tokens)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._piece = regex.compile(pretokenizer_pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Pre-tokens are deduplicated so that each is encoded once per slice."""
        pretokens, end_offsets = [], []
        for text in texts.to_pylist():
            for segment in self._special.split(text, concurrent=False):
                pretokens += (
                    [segment]
                    if segment in self._specials
                    else self._piece.findall(segment, concurrent=False)
                )
            end_offsets.append(len(pretokens))
        pretokens = pa.array(pretokens, pa.string()).dictionary_encode()
        ids_per_pretoken = self._encode_pieces(pretokens.dictionary).take(
            pretokens.indices
        )
        return pa.ListArray.from_arrays(
            ids_per_pretoken.offsets.take([0, *end_offsets]), ids_per_pretoken.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
        )
        joined = pc.binary_join(
            to_list_array(
                tokens, pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        id_lists = self.encode(texts)
        digests = [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        ]
        return pa.StructArray.from_arrays(
            [id_lists, pa.array(digests, pa.string()), self.decode(id_lists)],
            ["token_ids", "ids_sha256", "decoded"],
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(pretokens).to_numpy()
        end_offsets = np.cumsum(lengths)
        raw_bytes = np.frombuffer(
            pretokens.buffers()[2] or b"", np.uint8, count=lengths.sum()
        )
        symbols = self._merges.apply(self._byte_ids[raw_bytes], lengths)
        for special_token, token_id in self._specials.items():
            if (index := pc.index(pretokens, special_token).as_py()) >= 0:
                symbols[end_offsets[index] - lengths[index] : end_offsets[index]] = [
                    token_id
                ] + [GAP] * (lengths[index] - 1)
        is_token = symbols != GAP
        return to_list_array(
            symbols[is_token], np.diff(np.cumsum(is_token)[end_offsets - 1], prepend=0)
        )
