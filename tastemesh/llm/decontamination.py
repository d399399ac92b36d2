"""Detect and remove benchmark text in training documents.

Benchmark items are indexed in a word-level generalized suffix automaton. Documents are streamed
through it without a shuffle, yielding the longest match that ends at each word. Words are runs of
ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
`window` consecutive words from an item, or the entire item if it is shorter.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    expr,
    greatest,
    sort_array,
)

from tastemesh.llm import spans
from tastemesh.llm.batches import with_derived_columns
from tastemesh.llm.documents import unwrap_document, wrap_document
from tastemesh.llm.suffix_automaton import ROOT, SuffixAutomaton
from tastemesh.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    concat_utf8,
    split_words,
)
from tastemesh.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5

# The ellipsis is tokenized as a word, so the words around a removed span cannot form a new window.
REMOVAL_MARKER = "…"

# Approximate limit on benchmark text per automaton. Larger benchmarks are sharded across several
# automata, with one pass over the corpus per shard.
MAX_AUTOMATON_BYTES = 2 * 1024**2

_MATCH_SCHEMA = (
    "n_words bigint, found_length bigint, found_items array<string>, "
    f"found_words {spans.SPANS_SCHEMA}, found_chars {spans.SPANS_SCHEMA}"
)
_PAIR_SLOTS_PER_WORD = 32


class BenchmarkMatcher:
    """A suffix automaton over `item_id, text` rows that tracks the windows ending in each state."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        encoded = words.strings.dictionary_encode()
        self._vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy().astype(np.int64)
        sequences = [part.tolist() for part in np.split(codes, words.bounds[1:])[:-1]]
        self._automaton = SuffixAutomaton(sequences)
        self._windows = self._windows_by_state(
            items["item_id"].to_pylist(), sequences, window
        )

        # The extra code at the end is shared by all out-of-vocabulary words.
        self._shortest_window = np.full(
            len(self._vocabulary) + 1, np.iinfo(np.int64).max
        )
        sizes = np.diff(words.bounds)
        np.minimum.at(
            self._shortest_window, codes, np.repeat(np.minimum(sizes, window), sizes)
        )
        self._has_pair = np.zeros(
            2 ** (len(codes) * _PAIR_SLOTS_PER_WORD).bit_length(), bool
        )
        self._has_pair[self._pair_slots(codes)] = True

    def match(self, texts: pa.Array) -> list:
        """Return each text's word count, longest match, item IDs, word spans and code point spans."""
        words = split_words(texts, NON_ALPHANUMERIC)
        vocab_indices = pc.index_in(words.strings, value_set=self._vocabulary)
        codes = (
            vocab_indices.fill_null(len(self._vocabulary)).to_numpy().astype(np.int64)
        )
        longest_match = [0] * len(texts)
        item_sets = [set() for _ in texts]
        word_spans = [[] for _ in texts]
        for text_id, start, end in self._stretches(codes, words.bounds):
            hits = word_spans[text_id]
            word_offset = start - int(words.bounds[text_id])
            matches = self._automaton.longest_matches(codes[start:end].tolist())
            for hit_end, (state, match_length) in enumerate(matches, word_offset + 1):
                for size, items in self._windows[state]:
                    if size <= match_length:
                        longest_match[text_id] = max(
                            longest_match[text_id], match_length
                        )
                        item_sets[text_id].add(items)
                        hit_start = hit_end - size
                        while hits and hits[-1][1] > hit_start:
                            hit_start = min(hit_start, hits.pop()[0])
                        hits.append((hit_start, hit_end))
        item_ids = [list(set().union(*sets) - {None}) for sets in item_sets]
        char_spans = _to_code_point_spans(word_spans, words, texts)
        return [np.diff(words.bounds), longest_match, item_ids, word_spans, char_spans]

    def _windows_by_state(
        self, item_ids: list, sequences: list, window: int
    ) -> list[tuple]:
        """For each state, return the size and item IDs of every window that ends its longest string."""
        automaton = self._automaton
        edges = automaton.edges
        links = automaton.links
        lengths = automaton.lengths
        direct_windows = defaultdict(lambda: defaultdict(set))
        for item_id, sequence in zip(item_ids, sequences, strict=True):
            size, state = min(window, len(sequence)), ROOT
            for n_read, code in enumerate(sequence, 1):
                state = edges[state][code]
                while lengths[links[state]] >= size:
                    state = links[state]
                if n_read >= size:
                    direct_windows[state][size].add(item_id)
        windows = [()] * len(edges)
        for state in sorted(range(1, len(edges)), key=lengths.__getitem__):
            added = tuple(
                (size, frozenset(ids))
                for size, ids in direct_windows.pop(state, {}).items()
            )
            windows[state] = windows[links[state]] + added
        return windows

    def _stretches(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the text index, start and end of each word segment long enough to hold a window.

        A match cannot span a bigram that appears in no item, so the automaton can restart there.
        Segments shorter than every window containing any of their words are skipped.
        """
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self._has_pair[self._pair_slots(codes)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        min_lengths = np.minimum.reduceat(self._shortest_window[codes], boundaries[:-1])
        candidates = np.flatnonzero(np.diff(boundaries) >= min_lengths)
        text_ids = offsets.searchsorted(boundaries[candidates], side="right") - 1
        return zip(
            text_ids.tolist(),
            boundaries[candidates].tolist(),
            boundaries[candidates + 1].tolist(),
            strict=True,
        )

    def _pair_slots(self, codes: np.ndarray) -> np.ndarray:
        return (codes[:-1] * 2_654_435_761 + codes[1:]) & (len(self._has_pair) - 1)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find overlaps between each `doc_id, text` row and the `item_id, text` rows of `benchmark`.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by any matched window), `spans` (their
    ranges, in code points), `item_ids` (sorted as strings) and `longest_match` (in words, among
    matches that contain a window).

    Texts are not truncated, and a null or empty text has no words. A window shared by several items
    reports all their IDs. Item IDs are deduplicated; an item with a null ID still matches but is not
    listed. Duplicate documents are preserved and other columns are ignored. An empty benchmark
    matches nothing, and an empty `docs` returns no rows.
    """
    matched_df = _with_benchmark_matches(
        docs.select("doc_id", "text"), "text", benchmark, window
    )
    return matched_df.select(
        "doc_id", "n_words", "n_hit", "spans", "item_ids", "longest_match"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
) -> DataFrame:
    """Remove the spans reported by `find_overlaps` and drop heavily contaminated documents.

    A row is dropped if its fraction of matched words exceeds `max_coverage`. Otherwise, each span is
    replaced with `REMOVAL_MARKER` and `n_chars` is updated if present. Other columns are unchanged.
    """
    matched_df = _with_benchmark_matches(
        wrap_document(docs), "document.text", benchmark, window
    )
    filtered_df = matched_df.filter(col("n_hit") <= max_coverage * col("n_words"))
    return unwrap_document(
        filtered_df,
        spans.replace_spans(col("document.text"), col("spans"), REMOVAL_MARKER),
    )


def _with_benchmark_matches(
    df: DataFrame, text_col: str, benchmark: DataFrame, window: int
) -> DataFrame:
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    items_df = benchmark.selectExpr("string(item_id) AS item_id", "text").distinct()
    n_bytes = items_df.selectExpr("sum(octet_length(text))").first()[0] or 1
    n_shards = math.ceil(n_bytes / MAX_AUTOMATON_BYTES)
    empty_spans = array().cast(spans.SPANS_SCHEMA)
    df = df.withColumns(
        {
            "longest_match": expr("0L"),
            "item_ids": array().cast("array<string>"),
            "word_spans": empty_spans,
            "spans": empty_spans,
        }
    )
    retained_cols = df.columns
    for shard_id in range(n_shards):
        if shard_id:
            df = materialize(df.select(retained_cols), "partly_matched")
        shard_df = items_df.filter(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard_id}"
        )
        matcher = BenchmarkMatcher(shard_df.toArrow(), window)
        df = with_derived_columns(
            df, text_col, _MATCH_SCHEMA, matcher.match
        ).withColumns(
            {
                "longest_match": greatest("longest_match", "found_length"),
                "item_ids": sort_array(array_union("item_ids", "found_items")),
                "word_spans": spans.merge_overlapping(
                    concat("word_spans", "found_words")
                ),
                "spans": spans.merge_overlapping(concat("spans", "found_chars")),
            }
        )
    return df.withColumn("n_hit", spans.total_length(col("word_spans")))


def _to_code_point_spans(
    word_spans: list[list], words: TokenizedTexts, texts: pa.Array
) -> list[list]:
    data, text_offsets = concat_utf8(texts)
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)

    def convert_spans(
        text_id: int, hits: list[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        starts, ends = (np.array(hits) + words.bounds[text_id]).T
        byte_spans = np.column_stack([words.starts[starts], words.ends[ends - 1]])
        text_start = text_offsets[text_id] - continuations.searchsorted(
            text_offsets[text_id]
        )
        return list(
            map(
                tuple,
                (
                    byte_spans - continuations.searchsorted(byte_spans) - text_start
                ).tolist(),
            )
        )

    return [
        hits and convert_spans(text_id, hits) for text_id, hits in enumerate(word_spans)
    ]
