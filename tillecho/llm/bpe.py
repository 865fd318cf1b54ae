"""Shuffle-free byte-level BPE encoding and decoding with a pretrained vocabulary.

Token IDs match the `tokenizers` library without added special tokens, truncation or padding. Merges are applied
using the segment trees in `kernels.merge_tree`. `tokenizers` is used only to determine which characters it treats
as letters and digits, which depends on its Unicode version; executors don't need it.
"""

from __future__ import annotations

import json
import os
import sys
from functools import cache
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillecho.llm.columns import sanitize_text, with_struct_fields
from tillecho.llm.kernels.batches import MEGABYTE, streaming_udf
from tillecho.llm.kernels.byte_pairs import BpeCodec

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_SLICE_BYTES = 3 * MEGABYTE

# Vocabulary files store these bytes as their Latin-1 characters and map the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Tokenizer:
    """Byte-level BPE tokenizer loaded from a `tokenizer.json` file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`.

    Only the driver reads the file; the vocabulary is serialized with the tasks.
    """

    def __init__(self, path: str | Path | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        config = json.loads(path.read_text("utf-8"))
        if not _is_standard_byte_level_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._codec = _codec(config)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text, including any special tokens, as token IDs. Null or empty text gives an empty array."""
        return streaming_udf(self._codec.encode, "array<int>", _SLICE_BYTES)(
            sanitize_text(text)
        )

    def decode(self, token_ids: Column | str = "token_ids") -> Column:
        """Decode token IDs to text, skipping nulls and unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        return streaming_udf(self._codec.decode, "string")(token_ids)

    def with_round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Encode and decode each `text` in one pass. All rows are kept, including duplicates.

        Adds `token_ids`, `n_tokens`, the `decoded` text, and the checksums `ids_sha256` (over the IDs as
        little-endian 32-bit integers) and `decoded_sha256`.
        """
        return_type = "token_ids array<int>, ids_sha256 string, decoded string"
        tokenized_df = with_struct_fields(
            docs_df,
            streaming_udf(self._codec.round_trip, return_type, _SLICE_BYTES)(
                sanitize_text()
            ),
        )
        return tokenized_df.withColumns(
            {
                "n_tokens": F.size("token_ids").cast("long"),
                "decoded_sha256": F.sha2("decoded", 256),
            }
        )


def _is_standard_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
    unsupported_options += [
        added_token.get(name)
        for added_token in config.get("added_tokens", [])
        for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
    ]
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _codec(config: dict) -> BpeCodec:
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
    )

    def to_bytes(token: str) -> bytes:
        return token.translate(code_point_to_byte).encode("latin-1")

    special_tokens = {
        added_token["content"]: added_token["id"]
        for added_token in config.get("added_tokens", [])
    }
    tokens_by_id = {
        token_id: to_bytes(token)
        for token, token_id in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    tokens_by_id |= {
        token_id: added_token.encode()
        for added_token, token_id in special_tokens.items()
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    merges = [(to_bytes(left), to_bytes(right)) for left, right in pairs]
    return BpeCodec(
        [tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 1)],
        merges,
        special_tokens,
        _pretokenizer_pattern(),
    )


@cache
def _pretokenizer_pattern() -> str:
    """Build the pre-tokenizer regex that splits text into contractions, words, numbers, symbols and whitespace."""
    # List the ASCII ranges first so that most characters skip the exclusion list.
    letter = f"[a-zA-Z{_supported_char_class('L')}]"
    digit = f"[0-9{_supported_char_class('N')}]"
    return rf"(?V1)'(?:[stmd]|re|ve|ll)| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"


def _supported_char_class(category: str) -> str:
    """Build a character class for a Unicode category, excluding characters too new for the `tokenizers` library."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    category_chars = "".join(regex.findall(rf"\p{{{category}}}+", all_chars))
    # The pre-tokenizer splits these into alternating runs of supported and unsupported characters.
    unsupported_runs = ByteLevel(add_prefix_space=False).pre_tokenize_str(
        category_chars
    )[1::2]
    excluded_ranges = "".join(
        f"{category_chars[start]}-{category_chars[end - 1]}"
        for _, (start, end) in unsupported_runs
    )
    return rf"[^\P{{{category}}}{excluded_ranges}]"
