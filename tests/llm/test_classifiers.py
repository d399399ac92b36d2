"""Tests for logistic regression, quality co-training and the toxicity classifier chain.

All low-quality texts and abusive terms are synthetic.
"""

from __future__ import annotations

import random
from statistics import fmean

import numpy as np
import pytest

from tastemesh.llm import quality, queries, toxicity
from tastemesh.llm.documents import read_corpus_table
from tastemesh.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tastemesh.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    docs_table,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key

INSULTS = ["zorp", "blarg", "ÉFFIX"]
THREATS = ["grunx", "wazzt"]


def test_logistic_regression_recovers_weights_from_dense_and_sparse_features():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    targets = rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5)
    empty_sparse = SparseMatrix(
        np.zeros(0, int), np.zeros(0, int), np.zeros(0), (20_000, 0)
    )
    for matrix in (features, empty_sparse.beside(features)):
        model = fit_logistic(matrix, targets, 0.1)
        assert [*model.weights, model.intercept] == pytest.approx(
            [2, -1, 0, 0.5], abs=0.1
        )


def test_co_training_learns_from_few_labels_with_edge_case_rows(spark):
    rng = random.Random(11)

    def make_text(is_good):
        if is_good:
            return "\n".join(
                f"{generate_text(rng, rng.randint(6, 15)).capitalize()}."
                for _ in range(6)
            )
        return generate_text(rng, 60).replace(" ", rng.choice(["$$$ ", " | "]))

    expected = {doc_id: doc_id % 3 > 0 for doc_id in range(400)}
    rows = [
        (doc_id, make_text(is_good), "aa", ["spam", "books"][is_good])
        for doc_id, is_good in expected.items()
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 500),
        rows[0],
        rows[300],
        (None, "no id"),
        (600, make_text(True) * 3000),
    ]
    label_rows = [(doc_id, int(expected[doc_id])) for doc_id in range(60)]
    label_rows += [label_rows[0], (70, None), (None, 1), (999, 0), (503, 0), (503, 1)]
    labels = with_conflicting_columns(
        literal_table(spark, label_rows, "doc_id bigint, quality int")
    )

    views = quality.extract_views(with_conflicting_columns(docs_table(spark, rows)))
    model = quality.co_train(views, labels, quality.CoTrainingParams(rounds=2))
    assert all(n > 60 for n in model.n_pseudo_labels.values())
    scored = quality.score_quality(views, model).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.quality_score <= 1 for row in scored)
    for row in (row for row in scored if row.doc_id in expected):
        assert (
            row.keep
            == (row.content_score > 0.5)
            == (row.page_score > 0.5)
            == expected[row.doc_id]
        )


def test_quality_scoring_with_zero_or_one_label(spark):
    views = quality.extract_views(docs_table(spark, [(1, "some text"), (2, None)]))
    labels = literal_table(spark, [(1, 1)], "doc_id bigint, quality int")
    assert quality.co_train(views, labels.limit(0)) is None
    assert collect_by_key(quality.score_quality(views, None), 1)[2] == (
        0.5,
        True,
        0.5,
        0.5,
    )
    model = quality.co_train(views, labels, quality.CoTrainingParams(rounds=1))
    assert all(row.keep for row in quality.score_quality(views, model).collect())
    assert quality.score_quality(views.limit(0), model).isEmpty()


def test_quality_recall_on_held_out_labels(spark, larger_sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )
    labels = read_corpus_table(spark, larger_sample_dir, "labels")
    labels.filter("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    predictions = collect_by_key(
        queries.quality_scores(spark, str(tmp_path)).select("doc_id", "keep"), 1
    )
    held_out = [
        row
        for row in read_stored_rows(larger_sample_dir, "labels")
        if row["doc_id"] % 3 == 0
    ]
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        correct = [
            predictions[row["doc_id"]] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert fmean(correct) >= min_recall


def test_classifier_chain_predicts_held_out_categories_with_edge_case_rows(spark):
    rng, expected, rows = random.Random(12), {}, []
    for doc_id in range(900):
        insult = rng.random() < 0.25
        threat = rng.random() < 0.2
        terms = rng.choices(INSULTS, k=3 * insult) + rng.choices(THREATS, k=2 * threat)
        expected[doc_id] = (insult, threat, insult or threat)
        rows.append(
            (doc_id, " ".join([generate_text(rng, rng.randint(10, 60)), *terms]))
        )
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        rows[0],
        (None, "no id"),
        (2000, "ka " * 90_000 + "éffix zorp"),
    ]
    label_rows = [(doc_id, *expected[doc_id]) for doc_id in range(600)]
    label_rows += [
        (0, False, False, False),
        (700, None, None, None),
        (1000, None, False, False),
    ]
    schema = "doc_id bigint, insult boolean, threat boolean, abuse boolean"
    docs = with_conflicting_columns(docs_table(spark, rows))
    labels = with_conflicting_columns(literal_table(spark, label_rows, schema))

    chain = toxicity.fit_chain(
        docs, labels, ["insult", "threat", "abuse"], max_rows_per_class=300
    )
    assert (chain.links[2].model.weights[-2:] > 0.1).all()
    scored = toxicity.score_toxicity(docs, chain).collect()
    assert len(scored) == len(rows)
    by_id = {row.doc_id: row for row in scored}
    assert (
        fmean(
            tuple(p >= 0.5 for p in by_id[i][3:]) == expected[i]
            for i in range(600, 900)
        )
        > 0.98
    )
    assert by_id[2000].toxic
    assert [by_id[doc_id].toxicity for doc_id in (1000, 1001, 1002)] == [0, 0, 0]
    assert not any(
        by_id[doc_id].toxic
        for doc_id in (None, *range(1000, 1000 + len(EDGE_CASE_TEXTS)))
    )


def test_overfit_classifier_gets_low_weight_in_chain(spark):
    rng = random.Random(13)
    docs = docs_table(
        spark, [(doc_id, generate_text(rng, 400)) for doc_id in range(300)]
    )
    random_labels = [(doc_id, *[rng.random() < 0.5] * 2) for doc_id in range(300)]
    labels = literal_table(
        spark, random_labels, "doc_id bigint, first boolean, second boolean"
    )
    chain = toxicity.fit_chain(docs, labels, ["first", "second"])
    assert chain.links[1].model.weights[-1] < 0.05


def test_toxicity_without_labels(spark):
    labels = literal_table(spark, [], "doc_id bigint, toxic int, insult int")
    chain = toxicity.fit_chain(docs_table(spark, []), labels, ["insult", "toxic"])
    assert toxicity.score_toxicity(docs_table(spark, []), chain).isEmpty()
    scored = toxicity.score_toxicity(docs_table(spark, [(1, "zorp")]), chain)
    assert collect_by_key(scored, 1) == {1: (False, 0, 0, 0)}
