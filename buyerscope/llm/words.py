"""Dictionary-encoded word tokenization, so that expensive steps run once per distinct word."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from buyerscope.llm.arrays import from_bytes, owners, to_byte_buffer, run_start_mask

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.lengths())


def _split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    is_boundary = np.append(run_start_mask(word_mask), True)
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(word_mask[run_offsets[:-1]])
    words = (
        from_bytes(data, run_offsets, pa.large_string())
        .take(word_runs)
        .dictionary_encode()
    )
    bounds = np.searchsorted(run_offsets[word_runs], offsets)
    return TokenizedTexts(
        words.dictionary.cast(pa.string()), np.asarray(words.indices), bounds
    )


def _byte_mask(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(lookup_table.tobytes()), bool)


def _category_mask(code_points: np.ndarray, categories: str) -> np.ndarray:
    matches = [
        unicodedata.category(chr(point))[0] in categories
        for point in code_points.tolist()
    ]
    return np.array(matches, bool)


def tokenize_unicode(texts: pa.Array, categories: str = "LMN") -> TokenizedTexts:
    """Tokenize texts into lowercase runs of characters in the given major Unicode categories.

    The default categories are letters (L), marks (M) and numbers (N).
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    word_mask = _byte_mask(data, _category_mask(np.arange(256), categories))
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_indices = np.cumsum(data[non_ascii] >= 0xC0) - 1
    word_mask[non_ascii] = _category_mask(unique_code_points, categories)[
        inverse[char_indices]
    ]
    return _split_words(data, offsets, word_mask)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    non_whitespace = ~np.isin(np.arange(256), list(ASCII_WHITESPACE.encode()))
    return _split_words(data, offsets, _byte_mask(data, non_whitespace))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
