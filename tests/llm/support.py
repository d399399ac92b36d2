"""Synthetic documents and reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemesh.sources.tables import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "12 345 !?",
    "\ufeffÉtÉ İstanbul 😀 naïve\u00a0x\u2003y ß\x00z",
    "a" * 5000,
    "la " * 3000,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "document",
    "score",
    "rank",
    "spans",
    "findings",
    "blob_id",
    "n_shingles",
    "component_id",
    "length",
    "start",
    "offset",
    "host",
    "verdict",
    "vector",
    "toxic",
    "target",
    "counts",
    "new_text",
    "n_docs",
    "odd.name",
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "ne", "si", "po"],
    "bb": ["sch", "ung", "ei", "ber", "tz", "ach", "ö", "en"],
    "cc": ["да", "но", "ми", "сто", "ре", "ка", "лю", "вы"],
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate `n_words` random words in the synthetic language `lang`."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def docs_table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    padded = ((*row, None, None)[:4] for row in rows)
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded]
    return literal_table(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def near_duplicate_components(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component id using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (n_common := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_common
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
    ]
    return {
        a: (len(shingle_sets[a]), root)
        for a, root in find_connected_components(shingle_sets, edges).items()
    }


def benchmark_hits(
    text: str | None, items: Iterable[tuple]
) -> tuple[int, int, list[str]]:
    """Return word count, matched word count and matched item ids by brute-force n-gram search."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + size] for i in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))
