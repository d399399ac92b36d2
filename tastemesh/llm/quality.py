"""A document quality classifier, co-trained (Blum and Mitchell, 1998) on two views.

One linear model uses content features. The other uses only page features: metadata such as the
source, plus size and line layout. In each round, both score all unlabelled documents, and each
model's most confident predictions become pseudo-labels for the other. Finally, both are calibrated
on held-out labelled rows and their log odds are combined.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, pmod, struct

from tastemesh.llm.batches import matrix_to_list_array, with_derived_columns
from tastemesh.llm.documents import sample_up_to
from tastemesh.llm.logistic import (
    Features,
    LinearModel,
    SparseMatrix,
    fit_logistic,
    sigmoid,
)
from tastemesh.llm.quality_views import (
    METADATA_SLOTS,
    content_features,
    layout_features,
)
from tastemesh.session import run_concurrently
from tastemesh.sources.scratch import materialize, scratch_scope

VIEWS = ("content", "page")
METADATA_COLUMNS = ("source", "lang")

# Sample weight of a pseudo-label relative to a true label.
PSEUDO_LABEL_WEIGHT = 0.25

_PENALTIES = {"content": 0.02, "page": 0.5}
_CALIBRATION_PENALTY = 0.01
# One in this many labelled rows of each class is held out for calibration.
_CALIBRATION_STRIDE = 4
_FEATURE_COLUMNS = ["wording", "layout", "slots"]


@dataclass(frozen=True)
class CoTrainingParams:
    """Co-training parameters, which also bound the training rows collected to the driver.

    Training uses up to `max_labelled` labelled rows. In each of the `rounds`, each view adds up to
    `labels_per_round` pseudo-labels with a confidence of at least `min_confidence`.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    labels_per_round: int = 1000
    min_confidence: float = 0.95


DEFAULT_TRAINING_PARAMS = CoTrainingParams()


@dataclass(frozen=True)
class QualityModel:
    """A classifier and a calibration for each view, and the model that combines the views."""

    classifiers: Mapping[str, LinearModel]
    calibrations: Mapping[str, LinearModel]
    combination: LinearModel
    n_pseudo_labels: Mapping[str, int]

    def predict(self, rows: pa.StructArray) -> list[np.ndarray]:
        """Return the combined probability of good quality, followed by each view's probability."""
        raw_logits = _raw_log_odds(rows, self.classifiers)
        calibrated = _calibrated_log_odds(raw_logits, self.calibrations)
        return [sigmoid(self.combination.log_odds(calibrated)), *sigmoid(calibrated.T)]


def extract_views(
    docs: DataFrame, metadata: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Materialize both views of each `doc_id, text` row; `metadata` lists extra page columns."""
    slots = (pmod(F.hash(lit(name), col(name)), METADATA_SLOTS) for name in metadata)
    pages = docs.select(
        "doc_id", "text", array(*slots).cast("array<int>").alias("slots")
    )
    features = with_derived_columns(
        pages, "text", "wording array<float>, layout array<float>", _describe
    )
    return materialize(features.drop("text"), "quality_views")


def co_train(
    views: DataFrame,
    labels: DataFrame,
    params: CoTrainingParams = DEFAULT_TRAINING_PARAMS,
) -> QualityModel | None:
    """Fit on `extract_views` output and `doc_id, quality` labels; return None if no label matches."""
    labels_by_doc = labels.dropna(subset="quality").groupBy("doc_id")
    targets = materialize(
        labels_by_doc.agg(expr("avg(int(boolean(quality))) AS target")), "targets"
    )
    matched_targets = materialize(
        targets.join(views, "doc_id", "left_semi"), "usable_targets"
    )
    sampled_targets = broadcast(
        sample_up_to(matched_targets, params.max_labelled, "doc_id")
    )
    deduplicated = (
        views.join(sampled_targets, "doc_id")
        .groupBy("doc_id", "target")
        .agg(_max_features_struct())
    )
    labelled = deduplicated.select("doc_id", "features.*", "target").toArrow()
    if not labelled.num_rows:
        return None
    labelled = labelled.sort_by([("target", "ascending"), ("doc_id", "ascending")])
    is_held_out = np.arange(labelled.num_rows) % _CALIBRATION_STRIDE == 1
    train_set = labelled.filter(~is_held_out)

    unlabelled = materialize(
        views.join(targets, "doc_id", "left_anti").dropna(), "unlabelled"
    )
    positive_rate = labelled["target"].to_numpy().mean()
    n_labels = min(params.labels_per_round, train_set.num_rows)
    quotas = {
        1.0: math.ceil(n_labels * positive_rate),
        0.0: math.ceil(n_labels * (1 - positive_rate)),
    }
    pseudo_labels = dict.fromkeys(VIEWS, train_set.slice(0, 0))
    classifiers = {
        view: _fit_view(view, train_set, pseudo_labels[view]) for view in VIEWS
    }
    for _ in range(params.rounds):
        pseudo_labels = _exchange_pseudo_labels(
            unlabelled, classifiers, pseudo_labels, quotas, params.min_confidence
        )
        classifiers = {
            view: _fit_view(view, train_set, pseudo_labels[view]) for view in VIEWS
        }

    calibration_set = labelled.filter(is_held_out) if is_held_out.any() else labelled
    n_pseudo_labels = {view: rows.num_rows for view, rows in pseudo_labels.items()}
    return QualityModel(
        classifiers, *_fit_calibration(classifiers, calibration_set), n_pseudo_labels
    )


def score_quality(
    views: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `quality_score`, `keep` and the calibrated per-view scores for each row.

    A score is the probability that the document is good, and the `keep` threshold is inclusive.
    Texts are not truncated. Null text is treated as empty, and null metadata as its own category.
    Null labels are ignored in training and conflicting ones are averaged. Without a model, every
    score is 0.5. Duplicate rows are preserved, other columns are ignored, and empty input gives no
    rows.
    """
    score_columns = ["quality_score", *(f"{view}_score" for view in VIEWS)]
    if model is None:
        scored = views.withColumns(dict.fromkeys(score_columns, lit(0.5)))
    else:
        schema = ", ".join(f"{name} double" for name in score_columns)
        scored = with_derived_columns(
            views, struct(_FEATURE_COLUMNS), schema, model.predict
        )
    keep = (col("quality_score") >= threshold).alias("keep")
    return scored.select("doc_id", score_columns[0], keep, *score_columns[1:])


def _describe(texts: pa.Array) -> list[pa.Array]:
    return [
        matrix_to_list_array(extract(texts).astype(np.float32))
        for extract in (content_features, layout_features)
    ]


def _max_features_struct() -> Column:
    return F.max(struct(_FEATURE_COLUMNS)).alias("features")


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Mapping[str, LinearModel],
    pseudo_labels: Mapping[str, pa.Table],
    quotas: Mapping[float, int],
    min_confidence: float,
) -> dict[str, pa.Table]:
    """Extend each view's `pseudo_labels` with the other's most confident predictions per class."""
    spark = unlabelled.sparkSession
    schema = ", ".join(f"{view} double" for view in VIEWS)
    kernel = partial(_raw_log_odds, classifiers=classifiers)
    min_log_odds = math.log(min_confidence / (1 - min_confidence))

    def add_pseudo_labels(scores: DataFrame, teacher: str, student: str) -> pa.Table:
        existing_ids = spark.createDataFrame(pseudo_labels[student].select(["doc_id"]))
        candidates = scores.join(broadcast(existing_ids), "doc_id", "left_anti")
        selected = []
        for target, quota in quotas.items():
            margin = col(teacher) * (2 * target - 1)
            confident = candidates.filter(margin >= min_log_odds).orderBy(
                margin.desc(), "doc_id"
            )
            selected.append(
                confident.limit(quota).select("doc_id", lit(target).alias("target"))
            )
        rows = unlabelled.join(broadcast(selected[0].union(selected[1])), "doc_id")
        deduplicated = rows.groupBy("doc_id", "target").agg(_max_features_struct())
        new_labels = (
            deduplicated.select("doc_id", "features.*", "target")
            .toArrow()
            .sort_by("doc_id")
        )
        return pa.concat_tables(
            [pseudo_labels[student], new_labels.cast(pseudo_labels[student].schema)]
        )

    with scratch_scope(spark):
        scored = with_derived_columns(
            unlabelled, struct(_FEATURE_COLUMNS), schema, kernel
        )
        scores = materialize(scored.select("doc_id", *VIEWS), "view_scores")
        tasks = (
            partial(add_pseudo_labels, scores, *pair) for pair in (VIEWS[::-1], VIEWS)
        )
        return dict(zip(VIEWS, run_concurrently(spark, tasks), strict=True))


def _fit_view(view: str, labelled: pa.Table, pseudo_labelled: pa.Table) -> LinearModel:
    rows = (
        pa.concat_tables([labelled, pseudo_labelled]).to_struct_array().combine_chunks()
    )
    weights = np.repeat(
        [1.0, PSEUDO_LABEL_WEIGHT], [labelled.num_rows, pseudo_labelled.num_rows]
    )
    targets = rows.field("target").to_numpy()
    return fit_logistic(
        _build_feature_matrix(rows, view), targets, _PENALTIES[view], weights
    )


def _fit_calibration(
    classifiers: Mapping[str, LinearModel], labelled: pa.Table
) -> tuple[dict[str, LinearModel], LinearModel]:
    """Fit Platt scaling for each view with smoothed targets, then a model combining the views."""
    labels = labelled["target"].to_numpy()
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    raw_logits = _raw_log_odds(labelled.to_struct_array().combine_chunks(), classifiers)
    calibrations = {
        view: fit_logistic(logits[:, None], targets, _CALIBRATION_PENALTY)
        for view, logits in zip(VIEWS, raw_logits, strict=True)
    }
    return calibrations, fit_logistic(
        _calibrated_log_odds(raw_logits, calibrations), targets, _CALIBRATION_PENALTY
    )


def _calibrated_log_odds(
    raw_logits: Sequence[np.ndarray], calibrations: Mapping[str, LinearModel]
) -> np.ndarray:
    by_view = zip(VIEWS, raw_logits, strict=True)
    return np.column_stack(
        [calibrations[view].log_odds(logits[:, None]) for view, logits in by_view]
    )


def _raw_log_odds(
    rows: pa.StructArray, classifiers: Mapping[str, LinearModel]
) -> list[np.ndarray]:
    return [
        classifiers[view].log_odds(_build_feature_matrix(rows, view)) for view in VIEWS
    ]


def _build_feature_matrix(rows: pa.StructArray, view: str) -> Features:
    def field_to_matrix(name: str) -> np.ndarray:
        return rows.field(name).flatten().to_numpy().reshape(len(rows), -1)

    if view == "content":
        return field_to_matrix("wording").astype(float)
    slots = field_to_matrix("slots")
    row_indices = np.repeat(np.arange(len(rows)), slots.shape[1])
    one_hot = SparseMatrix(
        row_indices, slots.ravel(), np.ones(slots.size), (len(rows), METADATA_SLOTS)
    )
    return one_hot.beside(field_to_matrix("layout"))
