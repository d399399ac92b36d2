"""Token ids from a `tokenizers` vocabulary file, reusing the ids of words that recur."""

from __future__ import annotations

import hashlib
import os
from array import array
from functools import cached_property
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tastemesh.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_binary_array,
)
from tastemesh.llm.words import WHITESPACE, concat_utf8

ID_TYPE = np.dtype("<u4")

# An encoder forgets the rarer half of the words that it knows when they take this much memory.
MAX_CACHE_BYTES = 16 * 1024**2

_OFFSET_BYTES = 16
_USAGE_DECAY = 0.75
_WORDS_PER_RUN = 64
_PUNCTUATION = b".,;:!?"
_PROBE_TEXT = (
    "It's 12  words, or so? No! Say: so.\n\n\t'Twas café\r\n«à  Σ» ́x;\vy\f- \n"
)


class Encoder:
    """A tokenizer that can be sent to tasks. Its `version` is its name and a digest of its file.

    Most tokenizers never join a word to the stop or space after it. For those, texts are cut there
    and the ids of repeated words are reused; any other is given whole texts.
    """

    def __init__(self, name: str, definition: str) -> None:
        self.version = f"{name}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        self._definition = definition
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.float32)
        self._cuts_at_words = _splits_at_word_ends(
            tokenizers.Tokenizer.from_str(definition)
        )

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> Encoder:
        """Read a vocabulary file from `folder`, by default the one that TOKENIZER_DIR names."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, without special tokens, and the bounds of each text."""
        data, text_bounds = concat_utf8(texts)
        is_cut = self._cuts(data)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary_array(data, cuts).dictionary_encode()
        ids, word_bounds = concat_utf8(
            self._ids_of(words.dictionary).take(words.indices)
        )
        id_bounds = word_bounds[cuts.searchsorted(text_bounds)] // ID_TYPE.itemsize
        return np.frombuffer(ids, np.uint32), id_bounds

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. Known ones are kept in arrays, far smaller than a dict."""
        if self._known_words.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            self._forget_rare_words()
        asked_at = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        asked = np.flatnonzero(asked_at >= 0)
        places = np.full(len(words), -1)
        places[asked_at[asked]] = asked
        new = np.flatnonzero(places < 0)
        places[new] = len(self._known_words) + np.arange(len(new))
        new_words = words.take(new)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        self._uses = np.pad(self._uses, (0, len(new)))
        self._uses[places] += 1
        return self._known_ids.take(places)

    def _forget_rare_words(self) -> None:
        """Keep the most used words that fit in half the cache. Past uses count less from now on."""
        order = np.argsort(-self._uses, kind="stable")
        lengths = pc.add(
            pc.binary_length(self._known_words), pc.binary_length(self._known_ids)
        )
        filled = np.cumsum(lengths.to_numpy()[order] + _OFFSET_BYTES)
        kept = np.sort(order[filled <= MAX_CACHE_BYTES // 2])
        self._known_words = self._known_words.take(kept)
        self._known_ids = self._known_ids.take(kept)
        self._uses = self._uses[kept] * _USAGE_DECAY

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """The ids of each word. A call costs as much as a word, so words go in runs.

        A run ends where two words would not be cut apart again. Offsets tell whose a token is.
        """
        decoded = [word.decode(errors="replace") for word in words]
        byte_bounds, char_bounds = (
            sizes_to_offsets(list(map(len, each))) for each in (words, decoded)
        )
        is_joined = self._cuts(b"".join(words))[byte_bounds]
        is_joined[::_WORDS_PER_RUN] = is_joined[-1] = False
        runs = np.flatnonzero(~is_joined)
        ids = array("I")
        offsets = array("q")
        run_sizes = []
        for first, end in pairwise(runs.tolist()):
            encoding = self._tokenizer.encode(
                "".join(decoded[first:end]), add_special_tokens=False
            )
            ids.extend(encoding.ids)
            offsets.extend(map(itemgetter(0), encoding.offsets))
            run_sizes.append(len(encoding))
        run_of = offsets_to_segment_ids(sizes_to_offsets(run_sizes))
        places = char_bounds[runs[run_of]] + np.array(offsets)
        owners = (
            np.minimum(char_bounds.searchsorted(places, side="right"), runs[run_of + 1])
            - 1
        )
        id_bounds = owners.searchsorted(np.arange(len(words) + 1))
        return to_binary_array(ids.tobytes(), id_bounds * ID_TYPE.itemsize)

    def _cuts(self, data: bytes) -> np.ndarray:
        return (
            _word_end_mask(data)
            if self._cuts_at_words
            else np.zeros(len(data) + 1, bool)
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._definition)


def _word_end_mask(data: bytes) -> np.ndarray:
    """Marks a stop after an ASCII letter, and ASCII white space after a character that is not.

    The characters known not to be white space are printable ASCII and two-byte ones from U+00C0.
    """
    values = np.frombuffer(data, np.uint8)
    marks = np.zeros(len(data) + 1, bool)
    marks[1:] = (values > 0x20) & (values < 0x7F)
    marks[2:] |= (values[:-1] >= 0xC3) & (values[:-1] <= 0xDF)
    marks[:-1] &= _byte_membership_mask(data, WHITESPACE)
    is_letter = (values | 0x20) - ord("a") < 26
    marks[1:-1] |= is_letter[:-1] & _byte_membership_mask(data, _PUNCTUATION)[1:]
    return marks


def _byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def _splits_at_word_ends(tokenizer: tokenizers.Tokenizer) -> bool:
    """Whether a text with every kind of word end is split alike, whole or cut at those ends."""
    added = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or tokenizer.truncation or tokenizer.padding:
        return False
    if any(
        token.rstrip or _word_end_mask(token.content.encode())[:-1].any()
        for token in added
    ):
        return False

    def split(text: str) -> list[str]:
        normal = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    probe = _PROBE_TEXT.encode()
    words = np.split(
        np.frombuffer(probe, np.uint8), np.flatnonzero(_word_end_mask(probe))
    )
    return split(_PROBE_TEXT) == [
        piece for word in words for piece in split(word.tobytes().decode())
    ]
