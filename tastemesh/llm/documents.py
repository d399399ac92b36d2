"""Helpers for reading documents, preserving their columns through operators, and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tastemesh.sources.scratch import materialize_with_metrics

# Broadcast lookup tables up to this size to avoid shuffling document text.
MAX_BROADCAST_BYTES = 4 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def wrap_document(docs: DataFrame) -> DataFrame:
    """Nest all columns in a `document` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("document"))


def unwrap_document(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Undo `wrap_document`. A non-null `new_text` replaces `text` and updates `n_chars` if present."""
    if new_text is not None:
        schema = df.schema["document"].dataType
        document = col("document").withField(
            "text", coalesce("new_text", "document.text")
        )
        if "n_chars" in schema.names:
            length = F.length("new_text").cast(schema["n_chars"].dataType)
            document = document.withField(
                "n_chars", coalesce(length, "document.n_chars")
            )
        df = df.withColumn("new_text", new_text).withColumn("document", document)
    return df.select("document.*")


def broadcast_if_small(df: DataFrame, row_bytes: str = "8") -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if total `row_bytes` is within the limit."""
    lookup_df, (n_bytes,) = materialize_with_metrics(df, "lookup", f"sum({row_bytes})")
    return broadcast(lookup_df) if n_bytes <= MAX_BROADCAST_BYTES else lookup_df


def hash_uniform(*keys: str) -> Column:
    """Hash the `keys` columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def sample_up_to(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return up to `size` rows with the lowest `hash_uniform` values.

    Rows are prefiltered so the data sent to a single task does not grow with the partition count.
    """
    candidates_df = df.filter(hash_uniform(*keys) * df.count() < 2 * size + 100)
    return candidates_df.orderBy(hash_uniform(*keys), *keys).limit(size)
