"""Tests for each stage of the corpus pipeline. The credential used here is fake."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tastemesh.llm.queries import PACKING_VOCABULARY
from tastemesh.llm.tokenization import Encoder
from tastemesh.sources.scratch import materialize
from tastemesh.sources.tables import literal_table
from tests.llm.support import docs_table, generate_text, with_conflicting_columns


def test_each_stage_transforms_target_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    rng = random.Random(14)
    clean = [
        (i, generate_text(rng, 120, lang), lang, "web")
        for i, lang in enumerate(["aa", "bb"] * 8)
    ]
    clean += [(20, generate_text(rng, 30_000), None, None)]
    benchmark_text = generate_text(rng, 25)
    leak_prefix = generate_text(rng, 60)
    secret_prefix = generate_text(rng, 60)
    unreadable = [(30, None, "aa"), (31, "", "aa"), (32, "404 500", "bb")]
    duplicates = [clean[0], (40, clean[1][1], "bb"), (41, f"{clean[2][1]} kalo", "aa")]
    contaminated = [
        (50, f"{leak_prefix} {benchmark_text}", "aa"),
        (51, benchmark_text, "aa"),
    ]
    with_secret = [(60, f"{secret_prefix} password=made-up-for-a-test", "aa")]
    decontaminated = [(50, f"{leak_prefix} …", "aa")]
    redacted = [(60, f"{secret_prefix} [REDACTED]", "aa")]
    benchmark = literal_table(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = with_conflicting_columns(
        docs_table(spark, clean + unreadable + duplicates + contaminated + with_secret)
    )
    expected_by_stage = [
        duplicates + contaminated + with_secret,
        contaminated + with_secret,
        decontaminated + with_secret,
        decontaminated + redacted,
    ]
    for (name, stage), expected_rows in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        expected_df = with_conflicting_columns(docs_table(spark, clean + expected_rows))
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == expected_df.dtypes
        assert sorted(docs.collect()) == sorted(expected_df.collect())

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).orderBy(
        "doc_id", "start"
    )
    texts = pa.array([row[1] for row in clean + expected_by_stage[-1]])
    ids, offsets = Encoder.load(PACKING_VOCABULARY).encode(texts)
    assert (
        b"".join(piece.ids for piece in pieces.collect())
        == np.insert(ids, offsets[1:], 2).tobytes()
    )


def test_language_filter_keeps_readable_documents_in_unlabeled_corpus(spark, tmp_path):
    docs = with_conflicting_columns(
        docs_table(spark, enumerate(["kalo mitu", "ö", None, "", "404"]))
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert filtered_df.collect() == docs.filter("doc_id < 2").collect()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    docs_table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = literal_table(spark, [], "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.isEmpty()
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(pieces.columns)
