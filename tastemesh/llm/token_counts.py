"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

A batch never triggers a recount of the corpus. It is converted to signed deltas that retract its
documents' previous counts and add their new ones, and the summed deltas are applied to the totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays

from tastemesh.llm.batches import (
    cache_on_workers,
    matrix_to_list_array,
    with_derived_columns,
)
from tastemesh.llm.tokenization import Encoder
from tastemesh.operators.ordering import top_k
from tastemesh.sources.location import Location
from tastemesh.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tastemesh.sources.tables import literal_table

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, "
    "n_docs bigint, n_tokens bigint, n_bytes bigint"
)
_DELTAS_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


class TokenRollup:
    """A directory of numbered commits, each with its signed `deltas` and the resulting `totals`.

    Commits are atomic. Supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: object) -> None:
        self.spark = spark
        self.location = Location(spark, folder)

    def totals(self) -> DataFrame:
        """Return `n_docs`, `n_tokens` and `n_bytes` for every non-empty group."""
        return self._read(
            self.location.complete_children()[-1:], "totals", _TOTALS_SCHEMA
        )

    def deltas(self) -> DataFrame:
        """Return all signed deltas. The deltas for a `doc_id` sum to its current counts."""
        return self._read(self.location.complete_children(), "deltas", _DELTAS_SCHEMA)

    def commit(
        self,
        batch_id: str,
        encoders: Sequence[Encoder] = (),
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently, returning False if its `batch_id` was already committed.

        `upserts` (`doc_id, text, source, lang`) are inserted or updated for each of the `encoders`;
        their counts for other tokenizer versions are unchanged. `deletes` (`doc_id`) apply to every
        version. A document in both is deleted first, and deleting an unknown one is a no-op.

        Texts are counted in full, and a null or empty text is a document with zero tokens. A null
        source or language forms its own group. Rows are deduplicated by `doc_id`, preferring the
        longest, then the one with the most tokens, then the last by source and language. A row
        with a null `doc_id` is counted but cannot be changed later. Other columns are ignored,
        and an empty batch is recorded without changing the totals.
        """
        if upserts is not None and not encoders:
            raise ValueError("upserts need at least one encoder to be counted with")
        escaped_id = quote(batch_id, safe="")
        if any(
            name.partition("-")[2] == escaped_id
            for name in self.location.complete_children()
        ):
            return False

        def write(staging: Location) -> None:
            deltas = self._signed_rows(encoders, upserts, deletes)
            deltas.sortWithinPartitions("doc_id").write.parquet(f"{staging}/deltas")
            staged = self.spark.read.schema(_TOTALS_SCHEMA).parquet(f"{staging}/deltas")
            _sum_deltas(self.totals().union(staged), GROUP_COLUMNS).write.parquet(
                f"{staging}/totals"
            )

        with scratch_scope(self.spark):
            (
                self.location / f"{len(self.location.children()):09d}-{escaped_id}"
            ).publish(write)
        return True

    def _signed_rows(
        self,
        encoders: Sequence[Encoder],
        upserts: DataFrame | None,
        deletes: DataFrame | None,
    ) -> DataFrame:
        additions = literal_table(self.spark, [], _DELTAS_SCHEMA)
        if upserts is not None:
            additions = _count_document_tokens(upserts, encoders)
        id_dfs = [additions.selectExpr("doc_id", "false AS deleted")]
        if deletes is not None:
            id_dfs.append(
                deletes.selectExpr("bigint(doc_id) AS doc_id", "true AS deleted")
            )
        affected_ids, (min_id, max_id) = materialize_with_metrics(
            reduce(DataFrame.union, id_dfs)
            .groupBy("doc_id")
            .agg(F.max("deleted").alias("deleted")),
            "touched",
            "min(doc_id)",
            "max(doc_id)",
        )
        # The files are sorted by id, so the range predicate lets the scan skip most of them.
        prior_deltas = self.deltas().filter(col("doc_id").between(min_id, max_id))
        is_updated = col("tokenizer_version").isin(
            [encoder.version for encoder in encoders]
        )
        stale = prior_deltas.join(affected_ids, "doc_id").filter(
            col("deleted") | is_updated
        )
        retractions = stale.selectExpr(
            "doc_id", *GROUP_COLUMNS, *(f"-{m} AS {m}" for m in MEASURE_COLUMNS)
        )
        return _sum_deltas(
            additions.unionByName(retractions), ("doc_id", *GROUP_COLUMNS)
        )

    def _read(self, commits: Sequence[str], table: str, schema: str) -> DataFrame:
        if not commits:
            return literal_table(self.spark, [], schema)
        paths = (f"{self.location}/{name}/{table}" for name in commits)
        return self.spark.read.schema(schema).parquet(*paths)


def _count_document_tokens(docs: DataFrame, encoders: Sequence[Encoder]) -> DataFrame:
    """Return one positive delta per document and distinct tokenizer version."""
    by_version = {encoder.version: encoder for encoder in encoders}
    projected = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        "string(lang) AS lang",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "text",
    )
    count_tokens = partial(_count_tokens_kernel, encoders=list(by_version.values()))
    kernel = cache_on_workers(docs.sparkSession, count_tokens)
    counts = with_derived_columns(
        projected, "text", "counts array<bigint>", kernel
    ).drop("text")
    counts = materialize(counts, "token_counts")
    order_by = ["n_bytes", "counts", "source", "lang"]
    deduplicated = top_k(
        counts.filter("doc_id IS NOT NULL"), ["doc_id"], order_by, 1
    ).drop("rank")
    per_version = explode(map_from_arrays(lit(list(by_version)), "counts"))
    return deduplicated.union(counts.filter("doc_id IS NULL")).select(
        "doc_id",
        "source",
        "lang",
        per_version.alias("tokenizer_version", "n_tokens"),
        expr("1L AS n_docs"),
        "n_bytes",
    )


def _count_tokens_kernel(
    texts: pa.Array, encoders: Sequence[Encoder]
) -> list[pa.Array]:
    return [
        matrix_to_list_array(
            np.column_stack([np.diff(e.encode(texts)[1]) for e in encoders])
        )
    ]


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the deltas by `keys`, dropping groups whose measures all net to zero."""
    summed = deltas.groupBy(*keys).agg(*(F.sum(m).alias(m) for m in MEASURE_COLUMNS))
    return summed.filter(" OR ".join(f"{m} != 0" for m in MEASURE_COLUMNS))
