"""Feature extraction for the quality classifier's two views: content and page."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tastemesh.llm.batches import offsets_to_segment_ids
from tastemesh.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    distinct_per_segment,
    concat_utf8,
    split_words,
)

# Number of feature hashing slots for metadata values, such as a source or a host.
METADATA_SLOTS = 1024

_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITESPACE,
    bytes(range(128, 256)),
    *(char.encode() for char in string.punctuation),
    bytes(range(256)),
]
_CLASS_OF_BYTE = bytes(
    next(class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)
# Inclusive upper bin edges, in bytes, for word, line and page sizes.
_WORD_SIZE_BINS = (1, 2, 3, 4, 6, 8, 11, 15, 24)
_LINE_SIZE_BINS = (8, 16, 32, 64, 128, 256, 512, 1024, 2048)
_PAGE_SIZE_BINS = (16, 32, 64, 128, 256, 512, 1024, 4096, 16384)
_LINE_ENDINGS = (b".", b"!", b"?", b",;:", b"\"')]")


def content_features(texts: pa.Array) -> np.ndarray:
    """Compute character class, word length and repetition features for each text."""
    data, offsets = concat_utf8(texts)
    classes = np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
    words = split_words(texts, WHITESPACE)
    codes = words.strings.dictionary_encode().indices.to_numpy().astype(np.int64)
    previous_codes = np.append(-1, codes)
    previous_codes[words.bounds] = -1
    return np.column_stack(
        [
            _sqrt_histogram(classes, offsets, len(_BYTE_CLASSES)),
            _size_histogram(words, _WORD_SIZE_BINS),
            _sqrt_histogram(codes == previous_codes[:-1], words.bounds, 2)[:, 1],
            _duplicate_fraction(codes, words.bounds),
            _duplicate_fraction((previous_codes[:-1] << 32) + codes, words.bounds),
        ]
    )


def layout_features(texts: pa.Array) -> np.ndarray:
    """Compute page size, line length, line ending and duplicate line features for each text."""
    data, offsets = concat_utf8(texts)
    lines = split_words(texts, b"\r\n")
    last_bytes = np.frombuffer(data, np.uint8)[lines.ends - 1]
    endings = np.select(
        [np.isin(last_bytes, list(chars)) for chars in _LINE_ENDINGS],
        range(len(_LINE_ENDINGS)),
        len(_LINE_ENDINGS),
    )
    return np.column_stack(
        [
            np.diff(offsets)[:, None] <= _PAGE_SIZE_BINS,
            _size_histogram(lines, _LINE_SIZE_BINS),
            _sqrt_histogram(endings, lines.bounds, len(_LINE_ENDINGS) + 1),
            _duplicate_fraction(
                lines.strings.dictionary_encode().indices.to_numpy(), lines.bounds
            ),
        ]
    )


def _sqrt_histogram(
    classes: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the square root of each segment's class proportions, which upweights rare classes."""
    flat_indices = offsets_to_segment_ids(offsets) * n_classes + classes
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * n_classes
    ).reshape(-1, n_classes)
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _size_histogram(tokens: TokenizedTexts, bin_edges: tuple[int, ...]) -> np.ndarray:
    size_to_bin = np.searchsorted(bin_edges, np.arange(bin_edges[-1] + 2))
    bin_indices = size_to_bin.take(tokens.ends - tokens.starts, mode="clip")
    return _sqrt_histogram(bin_indices, tokens.bounds, len(bin_edges) + 1)


def _duplicate_fraction(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_distinct = np.diff(distinct_per_segment(codes, offsets)[1])
    return (np.diff(offsets) - n_distinct) / np.maximum(np.diff(offsets), 1)
