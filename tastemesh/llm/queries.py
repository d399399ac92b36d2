"""Corpus queries over the tables in a data directory, each a function of `(spark, data_dir)`.

The tables are `documents (doc_id, text, lang, source)`, `labels (doc_id, quality)`,
`benchmark (item_id, text)`, `pages (page_id, url)` and `embeddings (vec_id, embedding)`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from tastemesh.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    quality,
)
from tastemesh.llm.documents import read_corpus_table
from tastemesh.llm.minhash import MinHasher
from tastemesh.llm.nearest_neighbors import find_nearest_neighbors
from tastemesh.llm.secret_scan import BASE_RULES, BlobLedger
from tastemesh.llm.tokenization import Encoder
from tastemesh.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from tastemesh.sources.scratch import new_scratch_location

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

QUERY_STRIDE = 20
N_NEIGHBORS = 20

NEAR_DUPLICATE_HASHER = MinHasher(min_percent=85, n_bands=36)

SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 = 2")
    predicted = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), *predicted.columns[1:]
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = packing.split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        Encoder.load(PACKING_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.assign_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model co-trained on labelled and unlabelled data."""
    views = quality.extract_views(read_corpus_table(spark, data_dir, "documents"))
    model = quality.co_train(views, read_corpus_table(spark, data_dir, "labels"))
    return quality.score_quality(views, model)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of base kinds.

    Pass the `ledger_dir` of an earlier run to scan incrementally, skipping texts already scanned.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = BlobLedger(
        spark, ledger_dir or new_scratch_location(spark, "ledger")
    ).find(docs)
    kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *(
            size(_filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_findings(_filter_findings(*kinds)), 256).alias("base_sha256"),
        _format_findings(col("findings")).alias("spans"),
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbors of each embedding whose id is a multiple of `QUERY_STRIDE`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbors(queries, embeddings, N_NEIGHBORS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matching items."""
    overlaps = decontamination.find_overlaps(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `SITE_RULES`, falling back to URL keywords."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with `NEAR_DUPLICATE_HASHER` and flag the one kept in each component."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components = near_duplicates.find_components(docs, NEAR_DUPLICATE_HASHER)
    return components.withColumn("kept", expr("doc_id <=> component_id"))


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    formatted = transform(
        findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return array_join(formatted, ",")
