"""Multi-label toxicity scoring with a classifier chain (Read et al., 2011) of linear models.

Each classifier predicts one category from the words of a text and the probabilities from the
preceding classifiers. During training those probabilities are out-of-fold, so later classifiers
learn how reliable the earlier ones are on unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, broadcast, col, lit, xxhash64

from tastemesh.llm.batches import sizes_to_offsets, to_list_array, with_derived_columns
from tastemesh.llm.documents import sample_up_to
from tastemesh.llm.logistic import LinearModel, SparseMatrix, fit_logistic, sigmoid
from tastemesh.llm.words import NON_ALPHANUMERIC, distinct_per_segment, split_words
from tastemesh.sources.scratch import materialize_with_metrics, scratch_scope

MAX_ROWS_PER_CLASS = 5000
MAX_WORDS_PER_CLASSIFIER = 4096
N_FOLDS = 3

# Minimum likelihood-ratio (G) statistic for a word to be selected as a feature for a category.
_MIN_G_STATISTIC = 6.0
_PENALTY = 3.0
# Scale probabilities to the range of the word features, so one regularization penalty suits both.
_PROBABILITY_SCALE = 4.0


@dataclass(frozen=True)
class _BagsOfWords:
    """Dictionary-encoded distinct words per text: text `i` has `codes[bounds[i]:bounds[i + 1]]`."""

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, word_sets: pa.ListArray) -> _BagsOfWords:
        encoded = word_sets.flatten().dictionary_encode()
        sizes = word_sets.value_lengths().to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )

    def text_counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency among the texts selected by `text_mask`."""
        codes = self.codes[np.repeat(text_mask, np.diff(self.bounds))]
        return np.bincount(codes, minlength=len(self.words))

    def features(
        self, words: pa.Array, scales: np.ndarray, prev_probs: np.ndarray
    ) -> SparseMatrix:
        """Build each text's features: scaled indicators of `words`, log length and `prev_probs`."""
        code_to_column = (
            pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero((code_to_column >= 0)[self.codes])
        rows = self.bounds.searchsorted(positions, side="right") - 1
        columns = code_to_column[self.codes[positions]]
        word_features = SparseMatrix(
            rows, columns, scales[columns], (len(prev_probs), len(words))
        )
        log_length = np.log1p(np.diff(self.bounds))
        return word_features.beside(
            np.column_stack([log_length, _PROBABILITY_SCALE * prev_probs])
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """A classifier for one category, using word log-count ratios (Wang and Manning, 2012)."""

    words: pa.Array
    scales: np.ndarray
    model: LinearModel

    def probabilities(self, bags: _BagsOfWords, prev_probs: np.ndarray) -> np.ndarray:
        log_odds = self.model.log_odds(
            bags.features(self.words, self.scales, prev_probs)
        )
        return np.where(np.diff(bags.bounds) > 0, sigmoid(log_odds), 0.0)


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier per category, in prediction order."""

    categories: Sequence[str]
    links: Sequence[CategoryClassifier]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of probabilities per category. Texts are lowercased before scoring."""
        bags = _BagsOfWords.of(*_extract_word_sets(texts))
        probs = np.empty((len(texts), 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.probabilities(bags, probs)])
        return list(probs.T)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
) -> ClassifierChain:
    """Fit a chain to `docs` (`doc_id, text`) and `labels` (`doc_id` and a 0/1 column per category).

    Training uses a stratified sample of up to `max_rows_per_class` documents with a positive label
    and as many without, reweighted to the true class proportions. Texts are deduplicated. A null
    label is ignored for its category, and conflicting labels resolve to positive. A category with
    no positive labels gets probabilities near 0.
    """
    if not categories:
        raise ValueError("a chain needs at least one category")
    with scratch_scope(docs.sparkSession):
        sample = _sample_training_docs(
            docs, labels, categories, max_rows_per_class
        ).toArrow()
    sample = sample.sort_by("digest")
    bags = _BagsOfWords.of(sample["word_set"].combine_chunks())
    folds = sample["digest"].to_numpy() % N_FOLDS
    weights = sample["weight"].to_numpy()
    classifiers = []
    prev_probs = np.empty((sample.num_rows, 0))
    for i in range(len(categories)):
        targets = sample[f"label_{i}"].to_numpy()
        fit_weights = np.where(np.isnan(targets), 0.0, weights)
        classifiers.append(
            _fit_category_classifier(bags, prev_probs, targets == 1, fit_weights)
        )
        if i + 1 < len(categories):
            out_of_fold = np.zeros(sample.num_rows)
            for fold in range(N_FOLDS):
                classifier = _fit_category_classifier(
                    bags, prev_probs, targets == 1, fit_weights * (folds != fold)
                )
                out_of_fold += classifier.probabilities(bags, prev_probs) * (
                    folds == fold
                )
            prev_probs = np.column_stack([prev_probs, out_of_fold])
    return ClassifierChain(tuple(categories), classifiers)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `toxic`, `toxicity` and a probability `p_<name>` per category for each row.

    `toxicity` is the maximum probability, and a document is `toxic` at or above the threshold.
    Texts are scored in full, and a text that is null or has no words scores 0. Duplicate rows are
    preserved, other columns are ignored, and empty input yields empty output.
    """
    prob_cols = [f"p{i}" for i in range(len(chain.categories))]
    schema = ", ".join(f"{prob_col} double" for prob_col in prob_cols)
    scored = with_derived_columns(
        docs.select("doc_id", "text"), "text", schema, chain.predict
    )
    toxicity = array_max(array(prob_cols))
    return scored.select(
        "doc_id",
        (toxicity >= threshold).alias("toxic"),
        toxicity.alias("toxicity"),
        *(
            col(p).alias(f"p_{name}")
            for p, name in zip(prob_cols, chain.categories, strict=True)
        ),
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    label_cols = [f"label_{i}" for i in range(len(categories))]
    flags = (col(category).cast("boolean").cast("double") for category in categories)
    doc_labels = (
        labels.groupBy("doc_id").agg(*map(F.max, flags)).toDF("doc_id", *label_cols)
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with_class, class_counts = materialize_with_metrics(
        matched_labels.withColumn("in_any", array_max(array(label_cols))),
        "toxicity_labels",
        "count_if(in_any = 0)",
        "count_if(in_any = 1)",
    )
    class_samples = (
        sample_up_to(
            with_class.filter(col("in_any") == value), max_rows, "doc_id"
        ).withColumn(
            "weight",
            lit(max(n_rows / max_rows, 1.0) / max(min(class_counts) / max_rows, 1.0)),
        )
        for value, n_rows in enumerate(class_counts)
    )
    sampled_labels = broadcast(reduce(DataFrame.union, class_samples))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    distinct = texts.groupBy("text").agg(
        *(F.max(name).alias(name) for name in [*label_cols, "weight"])
    )
    with_words = with_derived_columns(
        distinct, "text", "word_set array<bigint>", _extract_word_sets
    )
    return with_words.withColumn("digest", xxhash64("text")).drop("text")


def _extract_word_sets(texts: pa.Array) -> list[pa.ListArray]:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lowercased = pa.array(
        [text.decode(errors="replace").lower() for text in encoded], pa.string()
    )
    words = split_words(lowercased, NON_ALPHANUMERIC)
    return [
        to_list_array(
            *distinct_per_segment(words.hashes().view(np.int64), words.bounds)
        )
    ]


def _fit_category_classifier(
    bags: _BagsOfWords,
    prev_probs: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
) -> CategoryClassifier:
    """Select word features and fit a logistic regression, ignoring rows with zero weight."""
    class_masks = [(weights > 0) & is_positive, (weights > 0) & ~is_positive]
    totals = np.array([[mask.sum()] for mask in class_masks])
    counts = np.array([bags.text_counts(mask) for mask in class_masks])
    candidates = np.flatnonzero(counts[0] > 1)
    counts = counts[:, candidates]
    g_stats = _likelihood_ratio(counts, totals) + _likelihood_ratio(
        totals - counts, totals
    )
    rates = (counts + 0.5) / (totals + 1)
    log_ratios = np.log(rates[0] / rates[1])
    significant = np.flatnonzero((g_stats >= _MIN_G_STATISTIC) & (log_ratios > 0))
    selected = significant[
        np.argsort(-g_stats[significant], kind="stable")[:MAX_WORDS_PER_CLASSIFIER]
    ]
    words = bags.words.take(candidates[selected])
    scales = log_ratios[selected]
    features = bags.features(words, scales, prev_probs)
    if not class_masks[0].any():
        return CategoryClassifier(
            words, scales, LinearModel(np.zeros(features.shape[1]), -np.inf)
        )
    return CategoryClassifier(
        words,
        scales,
        fit_logistic(features, is_positive.astype(float), _PENALTY, weights),
    )


def _likelihood_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return one column's contribution to the G statistic of each word's 2x2 contingency table."""
    expected = counts.sum(axis=0) * totals / max(totals.sum(), 1)
    return 2 * (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-12))
    ).sum(axis=0)
