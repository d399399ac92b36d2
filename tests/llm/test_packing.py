"""Tests for the cutting-stock solver and document sequence packing."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import cutting_stock, packing, queries
from tastemesh.llm.tokenization import Encoder
from tastemesh.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    docs_table,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    path = Path(os.environ["TOKENIZER_DIR"], queries.PACKING_VOCABULARY)
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def packed_sequence_lengths(histogram, capacity):
    lengths = np.array(sorted(Counter(histogram).elements()), int)
    plan = cutting_stock.PackingPlan(histogram, capacity)
    return np.bincount(
        plan.sequence_of(np.arange(len(lengths))), lengths, plan.n_sequences
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 300), max_size=15))
def test_sequences_are_non_empty_and_within_capacity(histogram):
    assert all(0 < length <= 40 for length in packed_sequence_lengths(histogram, 40))


@given(st.dictionaries(st.integers(3, 20), st.floats(-1, 1), min_size=1, max_size=4))
def test_pricing_finds_optimal_pattern_per_length_class(price_by_size):
    sizes, prices = map(np.array, zip(*sorted(price_by_size.items()), strict=True))
    feasible = np.array(
        [p for p in product(*(range(20 // s + 1) for s in sizes)) if p @ sizes <= 20]
    )
    for index, pattern in enumerate(cutting_stock.price_patterns(sizes, prices, 20)):
        assert pattern @ sizes <= 20
        assert pattern @ prices == pytest.approx(
            (feasible[feasible[:, index] > 0] @ prices).max()
        )


def test_column_generation_improves_on_greedy_basis():
    histogram = {23: 1200, 26: 600, 27: 600, 51: 600}
    sizes, demand = cutting_stock.build_length_classes(histogram, 4)
    assert cutting_stock.build_greedy_basis(sizes, demand, 100)[1].sum() == 1100
    assert packed_sequence_lengths(histogram, 100).tolist() == [100] * 900


def test_utilization_is_high_with_thousands_of_distinct_lengths():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 300_000).astype(int) % 4096 + 1
    sequence_lengths = packed_sequence_lengths(Counter(lengths.tolist()), 4096)
    assert sequence_lengths.max() <= 4096
    assert sequence_lengths.mean() > 0.995 * 4096


def test_planning_does_not_hang_after_fork():
    script = (
        "import os; from tastemesh.llm.cutting_stock import PackingPlan; "
        "os.fork() or os._exit(0); PackingPlan(dict.fromkeys(range(1, 513), 10), 512)"
    )
    root = Path(cutting_stock.__file__).parents[2]
    subprocess.run([sys.executable, "-c", script], cwd=root, check=True, timeout=60)


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "the " * 63,
        "the " * 64,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(80)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoder = Encoder.load(queries.PACKING_VOCABULARY)
    docs = with_conflicting_columns(docs_table(spark, rows))
    assigned_df = packing.assign_to_sequences(
        packing.split_into_pieces(docs, encoder, 2, 64), 64
    )
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(assigned_df, 7, 64).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    restored = defaultdict(list)
    expected = defaultdict(list)
    for piece in assigned_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += ids_of(text)
    assert restored == expected
    for sequence in sequences.values():
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :]
        assert padding.tolist() == [7] * (64 - sequence.n_tokens)


def test_assignment_handles_empty_input_and_rejects_oversized_pieces(spark):
    schema = "doc_id bigint, start bigint, length bigint, offset string"
    empty_df = packing.assign_to_sequences(literal_table(spark, [], schema))
    assert empty_df.isEmpty()
    assert empty_df.columns == ["doc_id", "start", "length", "sequence_id", "offset"]
    with pytest.raises(ValueError, match="length"):
        packing.assign_to_sequences(literal_table(spark, [(1, 0, 5000, "")], schema))


def test_packs_sample_corpus_without_losing_tokens(spark, sample_dir, ids_of):
    ids_by_doc = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in read_stored_rows(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    sequence_lengths = Counter()
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : doc_offsets[piece.doc_id]], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= sequence_lengths.total() // 4096 + 2
