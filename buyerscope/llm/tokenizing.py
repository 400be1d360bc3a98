"""Encode text to token IDs using a ``tokenizer.json`` definition."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex for byte-level BPE. The atomic group does not affect the matches, but
# keeps everything except whitespace off the backtracking engine.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Rank-based merging takes quadratic time on long runs of whitespace or non-whitespace.
LONG_RUN_PATTERN = r"[^ \n]{500}|\s{500}"
TOKEN_DTYPE = np.dtype("<u4")


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for plain byte-level BPE with IDs in merge order; otherwise None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
    ):
        return None
    # Printable bytes map to themselves; all other bytes map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*printable, *byte_decoder]), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in zip(tokens, ids)
    }


class TokenEncoder:
    """Produces the same IDs as ``tokenizers``, without adding special tokens or truncating.

    Plain byte-level BPE uses tiktoken, which is several times faster. Other tokenizer types, and
    texts that contain an added token or a very long run, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._added = [token["content"] for token in config.get("added_tokens", [])]
        self._general: Tokenizer | None = None
        self._fast = (ranks := _merge_ranks(config)) and tiktoken.Encoding(
            "corpus",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _encode_any(self, text: str) -> list[int]:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return self._general.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text."""
        fallback_mask = pc.match_substring_regex(
            texts.cast(pa.binary()), LONG_RUN_PATTERN
        )
        for token in self._added:
            fallback_mask = pc.or_(fallback_mask, pc.match_substring(texts, token))
        for text, needs_fallback in zip(texts.to_pylist(), fallback_mask.to_pylist()):
            if self._fast and not needs_fallback:
                yield self._fast.encode_to_numpy(text, disallowed_special=()).astype(
                    TOKEN_DTYPE
                )
            else:
                yield np.array(self._encode_any(text), TOKEN_DTYPE)
