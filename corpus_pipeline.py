"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. Texts are never truncated, and empty input yields empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemesh.llm import decontamination, language_id, near_duplicates, packing
from tastemesh.llm.documents import read_corpus_table
from tastemesh.llm.queries import END_OF_DOCUMENT_ID, PACKING_VOCABULARY
from tastemesh.llm.secret_scan import BlobLedger
from tastemesh.llm.tokenization import Encoder
from tastemesh.sources.scratch import materialize_alone, new_scratch_location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents confidently identified as one of the corpus's declared languages.

    Null texts and texts without letters are dropped. A null `lang` does not exclude a document.
    """
    return language_id.filter_by_language(docs, language_id.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate identical rows.

    Near duplicates have a similarity of at least 0.8 over five-word shingles. Null or blank texts
    never match, and rows with a null id are retained.
    """
    return near_duplicates.deduplicate(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the `benchmark` table, and drop mostly contaminated documents."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null texts stay null."""
    return BlobLedger(spark, new_scratch_location(spark, "ledger")).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every document, and assign each chunk a sequence and an offset."""
    encoder = Encoder.load(PACKING_VOCABULARY)
    return packing.assign_to_sequences(
        packing.split_into_pieces(docs, encoder, END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor requires recomputing at most part of one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_alone(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
