"""Plans for item and user Jaccard similarity, computed exactly or with MinHash LSH."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.numeric import is_finite
from tastemesh.operators import grouping, jaccard, lsh, minhash
from tastemesh.operators.evaluation import precision_recall
from tastemesh.operators.lsh import FOUR_BANDS, TEN_BANDS, Banding
from tastemesh.operators.overlaps import USERS
from tastemesh.operators.ratings import has_both_ids, normalize_pairs
from tastemesh.operators.reshaping import union_with_label
from tastemesh.operators.similarities import ITEM_PAIR
from tastemesh.plans.dataset import Dataset
from tastemesh.session import map_concurrently, run_concurrently
from tastemesh.sources.scored_pairs import SIMILARITY_FILE

SWEPT_BANDINGS = (Banding(8, 4), Banding(10, 10), Banding(40, 20))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with Jaccard similarity >= 0.5 using LSH (8 positional hashes, 4 bands)."""
    return lsh.similar_items(Dataset(spark, data_dir).interactions, FOUR_BANDS)


def similar_items_high_recall(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a similarity file with near-perfect recall, using many independent hashes."""
    dataset = Dataset(spark, data_dir)
    target = dataset.output(output, "similar_items_high_recall") / "similarities"
    return SIMILARITY_FILE.publish(lsh.similar_items(dataset.interactions), target)


def exact_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all item pairs with Jaccard similarity >= 0.5, the ground truth for evaluating LSH."""
    return jaccard.find_similar_pairs(Dataset(spark, data_dir).interactions)


def similar_users_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with at least two co-rated items and Jaccard similarity >= 0.5."""
    return jaccard.find_similar_pairs(
        Dataset(spark, data_dir).interactions, axis=USERS, min_common=2
    )


def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's top 10 neighbors by Jaccard similarity, for a 'more like this' list."""
    return jaccard.find_nearest_items(Dataset(spark, data_dir).interactions)


def similar_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the item similarity graph, such as the episodes of a series."""
    return grouping.group_similar_items(Dataset(spark, data_dir).interactions)


def jaccard_of_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each item pair in `stored_similarities`."""
    dataset = Dataset(spark, data_dir)
    return jaccard.score_listed_pairs(dataset.interactions, _load_item_pairs(dataset))


def minhash_jaccard_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each stored item pair from MinHash signatures."""
    dataset = Dataset(spark, data_dir)
    return minhash.estimate_jaccard(
        _load_interactions(dataset), _load_item_pairs(dataset)
    )


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's MinHash signature from 8 positional hashes."""
    interactions = _load_interactions(Dataset(spark, data_dir))
    return minhash.signatures(interactions, FOUR_BANDS.family, FOUR_BANDS.n_hashes)


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH bucket and its size for each of the 4 bands of an item's signature."""
    return lsh.band_index(minhash_signatures(spark, data_dir), FOUR_BANDS)


def lsh_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize LSH bucket sizes for each of the 4 bands."""
    return lsh.bucket_load(minhash_signatures(spark, data_dir), FOUR_BANDS)


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate unverified LSH candidate pairs (8 independent hashes, 4 bands)."""
    banding = Banding(8, 4)
    return lsh.candidates(
        lsh.sign(_load_interactions(Dataset(spark, data_dir)), banding), banding
    )


def lsh_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both positional LSH bandings and the stored similarities against the exact pairs."""
    dataset = Dataset(spark, data_dir)
    # The 4-band search uses the first 8 of these 10 hashes, so the signatures can be shared.
    ground_truth, signatures = _compute_ground_truth_and_signatures(dataset, TEN_BANDS)
    stored = dataset.table("stored_similarities").filter(is_finite("similarity"))
    pairs_by_source = {
        "lsh_8_4": lsh.sharing_a_bucket(ground_truth, signatures, FOUR_BANDS),
        "lsh_10_10": lsh.sharing_a_bucket(ground_truth, signatures, TEN_BANDS),
        "stored": stored.filter(
            f"item_a < item_b AND similarity >= {jaccard.DEFAULT_THRESHOLD}"
        ),
    }
    return union_with_label(
        {
            name: precision_recall(pairs, ground_truth)
            for name, pairs in pairs_by_source.items()
        },
        "source",
    )


def lsh_banding_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate counts and measured versus expected recall across LSH bandings."""
    largest_banding = max(SWEPT_BANDINGS, key=lambda banding: banding.n_hashes)
    ground_truth, signatures = _compute_ground_truth_and_signatures(
        Dataset(spark, data_dir), largest_banding
    )
    metrics = map_concurrently(
        spark,
        SWEPT_BANDINGS,
        partial(lsh.banding_recall, signatures, truth=ground_truth),
    )
    return reduce(DataFrame.union, metrics.values())


def _load_interactions(dataset: Dataset) -> DataFrame:
    return dataset.log.filter(has_both_ids())


def _load_item_pairs(dataset: Dataset) -> DataFrame:
    return normalize_pairs(dataset.table("stored_similarities"), *ITEM_PAIR)


def _compute_ground_truth_and_signatures(
    dataset: Dataset, banding: Banding
) -> list[DataFrame]:
    return run_concurrently(
        dataset.spark,
        [
            lambda: dataset.exact_similar_items,
            lambda: lsh.sign(_load_interactions(dataset), banding),
        ],
    )
