"""Approximate nearest neighbor search by inner product, using multiprobe cross-polytope LSH.

In each hash table, a vector is assigned to one bucket and a query probes its nearest few. Pairs
that collide in a bucket are scored exactly. Bucket granularity and probe count are tuned
empirically: a bounded sample of queries is searched by brute force, and the cheapest configuration
that reaches the target recall on that sample is used.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, dense_rank, desc, expr

from tastemesh.llm.batches import matrix_to_list_array, to_matrix, with_derived_columns
from tastemesh.llm.cross_polytope import CrossPolytopeHash
from tastemesh.llm.documents import sample_up_to
from tastemesh.operators.ordering import top_k
from tastemesh.operators.tiling import Tiling
from tastemesh.sources.scratch import materialize, materialize_with_metrics

TARGET_RECALL = 0.97
MAX_TUNING_QUERIES = 256

# Probing one more bucket costs about as much as scoring a query against this many vectors.
_PROBE_COST = 200
_SCORES_PER_BLOCK = 1_000_000
_SCORED_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SCORED_PAIR_ARROW_SCHEMA = pa.schema(
    [("query_id", "int64"), ("vec_id", "int64"), ("score", "double")]
)


@dataclass(frozen=True)
class ProbeConfig:
    """LSH tables and the number of buckets a query probes in each table."""

    hashing: CrossPolytopeHash
    n_probes: int

    def cost(self, n_vectors: int) -> float:
        """Estimate the cost of one query in one table, in units of vectors scored."""
        return self.n_probes * (
            _PROBE_COST + n_vectors / self.hashing.buckets_per_table
        )

    def buckets(self, vectors: pa.Array) -> list[pa.Array]:
        """Return the buckets each vector probes across all tables."""
        probes = self.hashing.probes(
            to_matrix(vectors, self.hashing.dimensions), self.n_probes
        )
        return [matrix_to_list_array(probes.reshape(len(vectors), -1))]


def find_nearest_neighbors(
    queries: DataFrame, corpus: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`, and self-matches are excluded. Scores are inner
    products of the input vectors in double precision, with ties broken by lowest `vec_id`. A query
    with fewer than `k` candidates in its buckets falls back to a brute-force search.

    Rows are dropped if the id or vector is null, or the vector is zero or contains a null or
    non-finite value. Shorter vectors are zero-padded. For duplicate ids, the greatest vector is
    used. Other columns are ignored, and empty input gives no rows.
    """
    corpus, (n_vectors, corpus_dimensions) = materialize_with_metrics(
        _cap_duplicate_vectors(_clean_vectors(corpus), k),
        "vectors",
        "count(*)",
        "max(size(vector))",
    )
    valid_queries = _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
    queries, (n_queries, query_dimensions) = materialize_with_metrics(
        valid_queries, "queries", "count(*)", "max(size(vector))"
    )
    dimensions = max(corpus_dimensions, query_dimensions, 1)
    probe_config = _tune_probe_config(
        queries, corpus, k, target_recall, n_vectors, dimensions
    )
    probes = _assign_buckets(queries, probe_config)
    index_entries = _assign_buckets(corpus, replace(probe_config, n_probes=1))
    neighbors, (n_complete,) = materialize_with_metrics(
        _search_buckets(probes, index_entries, k, dimensions),
        "neighbors",
        f"count_if(rank = {k})",
    )
    if n_complete == n_queries:
        return neighbors

    incomplete_queries = queries.join(
        neighbors.filter(f"rank = {k}"), "query_id", "left_anti"
    )
    single_bucket_inputs = (
        df.withColumn("bucket", expr("0L")) for df in (incomplete_queries, corpus)
    )
    fallback_neighbors = _search_buckets(*single_bucket_inputs, k, dimensions)
    return neighbors.join(incomplete_queries, "query_id", "left_anti").union(
        fallback_neighbors
    )


def choose_probe_config(
    queries: np.ndarray, neighbors: np.ndarray, n_vectors: int, target_recall: float
) -> ProbeConfig:
    """Return the cheapest config that reaches `target_recall` on row-aligned query-neighbor pairs.

    One always exists, since probing every bucket gives full recall.
    """
    queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    best = None
    candidate = ProbeConfig(CrossPolytopeHash(queries.shape[1]), 1)
    while best is None or candidate.cost(n_vectors) < best.cost(n_vectors):
        hashing = candidate.hashing
        collisions = hashing.probes(queries, candidate.n_probes)[
            query_indices
        ] == hashing.probes(neighbors)
        recalls = np.logical_or.accumulate(collisions.any(axis=1), axis=1).mean(axis=0)
        if recalls[-1] < target_recall:
            candidate = ProbeConfig(hashing, 2 * candidate.n_probes)
            continue
        best = ProbeConfig(hashing, 1 + int(np.argmax(recalls >= target_recall)))
        if hashing.buckets_per_table >= n_vectors:
            break
        candidate = ProbeConfig(replace(hashing, depth=hashing.depth + 1), 1)
    return best


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    valid = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    by_id = valid.groupBy(expr("bigint(vec_id) AS vec_id"))
    return by_id.agg(F.max("embedding").alias("vector"))


def _cap_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Keep only the `k + 1` lowest ids for each distinct vector.

    Identical vectors tie on score, so higher ids can never reach the top `k`, even when one of the
    retained ids is excluded as a self-match.
    """
    return top_k(corpus, ["vector"], ["~vec_id"], k + 1).drop("rank")


def _tune_probe_config(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    target_recall: float,
    n_vectors: int,
    dimensions: int,
) -> ProbeConfig:
    sample = materialize(
        sample_up_to(queries, MAX_TUNING_QUERIES, "query_id"), "tuning_queries"
    )
    search = partial(_top_k_pairs, sample.toArrow(), k=k, dimensions=dimensions)
    scored = corpus.mapInArrow(
        lambda batches: (
            result for batch in batches for result in search(batch).to_batches()
        ),
        _SCORED_PAIR_SCHEMA,
    )
    # Safe to broadcast: there are at most `k` rows per sampled query.
    ground_truth = broadcast(_rank_top_k(scored, k).join(broadcast(sample), "query_id"))
    pairs = corpus.toDF("vec_id", "neighbor").join(ground_truth, "vec_id").toArrow()
    if not pairs.num_rows:
        return ProbeConfig(CrossPolytopeHash(dimensions), 1)
    matrices = (
        to_matrix(pairs[column], dimensions) for column in ("vector", "neighbor")
    )
    return choose_probe_config(*matrices, n_vectors, target_recall)


def _assign_buckets(vectors: DataFrame, probe_config: ProbeConfig) -> DataFrame:
    hashed = with_derived_columns(
        vectors, "vector", "buckets array<bigint>", probe_config.buckets
    )
    return materialize(hashed, "hashed").select(
        *vectors.columns, expr("explode(buckets) bucket")
    )


def _search_buckets(
    probes: DataFrame, index_entries: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Score queries against vectors in the same `bucket`, splitting large buckets into tiles."""
    tiling = Tiling(probes, index_entries, "bucket")
    tiled = tiling.deal(probes, left_by="query_id").unionByName(
        tiling.deal(index_entries, right_by="vec_id"), allowMissingColumns=True
    )

    def rerank(tile: pa.Table) -> pa.Table:
        sides = (tile.filter(tile[key].is_valid()) for key in ("query_id", "vec_id"))
        return _top_k_pairs(*sides, k, dimensions)

    return _rank_top_k(
        tiling.gather(tiled)
        .groupBy(tiling.tile_keys)
        .applyInArrow(rerank, _SCORED_PAIR_SCHEMA),
        k,
    )


def _top_k_pairs(
    queries: pa.Table, corpus: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's `k` highest-scoring matches in `corpus`.

    A matrix product selects candidates, which are then rescored pair by pair so that a pair's score
    is bitwise identical in every tile or batch it appears in.
    """
    if not queries.num_rows or not corpus.num_rows:
        return _SCORED_PAIR_ARROW_SCHEMA.empty_table()
    vec_ids = corpus["vec_id"].to_numpy()
    vectors = to_matrix(corpus["vector"], dimensions)
    tolerance = dimensions * np.finfo(float).eps * np.linalg.norm(vectors, axis=1).max()
    results = []
    for block in queries.to_batches(max(_SCORES_PER_BLOCK // len(vec_ids), 1)):
        query_ids, query_vectors = block["query_id"].to_numpy(), to_matrix(
            block["vector"], dimensions
        )
        is_not_self = query_ids[:, None] != vec_ids
        approx_scores = np.where(is_not_self, query_vectors @ vectors.T, -np.inf)
        kth = max(len(vec_ids) - k, 0)
        cutoffs = np.partition(approx_scores, kth)[:, kth] - tolerance * np.linalg.norm(
            query_vectors, axis=1
        )
        rows, columns = np.nonzero(is_not_self & (approx_scores >= cutoffs[:, None]))
        chunks = np.array_split(
            np.arange(len(rows)), len(rows) * dimensions // _SCORES_PER_BLOCK + 1
        )
        scores = np.concatenate(
            [
                (query_vectors[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        order = np.lexsort((vec_ids[columns], -scores, rows))
        top_indices = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
        pairs = [
            query_ids[rows[top_indices]],
            vec_ids[columns[top_indices]],
            scores[top_indices],
        ]
        results.append(pa.table(pairs, schema=_SCORED_PAIR_ARROW_SCHEMA))
    return pa.concat_tables(results)


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Rank and keep each query's top `k`, deduplicating pairs found in multiple hash tables."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scored.withColumn("rank", dense_rank().over(rank_window)).filter(
        f"rank <= {k}"
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()
