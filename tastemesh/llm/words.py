"""Vectorized word splitting for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tastemesh.llm.batches import sizes_to_offsets, to_binary_array

# Sets of bytes that separate words. Non-ASCII characters are always part of a word.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, with A-Z lowercased. Text `i` spans `bounds[i]:bounds[i + 1]`.

    `starts` and `ends` are byte offsets into the buffer that `concat_utf8` returns for the texts.
    """

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.strings.dictionary_encode()
        digests = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64)[encoded.indices.to_numpy()]


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return b"", sizes_to_offsets([])
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split each text into words: maximal runs of bytes that are not in `separators`."""
    data, text_offsets = concat_utf8(texts)
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    strings = to_binary_array(
        data.translate(_LOWERCASE_TABLE, separators), sizes_to_offsets(ends - starts)
    )
    return TokenizedTexts(strings, starts, ends, starts.searchsorted(text_offsets))


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the new segment offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    keep_indices = np.flatnonzero(is_first[:-1])
    return values[keep_indices], keep_indices.searchsorted(offsets)
