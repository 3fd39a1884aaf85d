"""Tests for the factorisation machine and the quality classifier."""

from itertools import combinations

import numpy as np
import pytest

from cellweave.llm import jobs, training
from cellweave.llm.factorisation import FactorisationMachine, SparseRows
from cellweave.llm.quality import QualityModel
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import make_df, collect_sorted_rows, run_sql

LABELS_SCHEMA = "doc_id bigint, label int"
SPARSE_ROWS = SparseRows(
    np.array([0, 4, 4, 6]), np.array([0, 2, 3, 5, 2, 4]), np.linspace(-1, 2, 6)
)


def test_linear_time_logits_match_pairwise_sum():
    params = np.random.default_rng(0).normal(size=(6, 4))
    for row_idx, logit in enumerate(FactorisationMachine(params).logits(SPARSE_ROWS)):
        row = SPARSE_ROWS.take(np.array([row_idx]))
        entries = list(zip(row.features, row.values))
        interactions = (
            params[i, 1:] @ params[j, 1:] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert logit == pytest.approx(
            sum(params[i, 0] * x for i, x in entries) + sum(interactions)
        )


def test_gradient_matches_finite_differences():
    params = np.random.default_rng(1).normal(size=(6, 4))
    labels = np.array([1, 0, 0])

    def compute_loss(weights: np.ndarray) -> float:
        logits = FactorisationMachine(weights).logits(SPARSE_ROWS)
        return (np.logaddexp(0, logits) - labels * logits).sum()

    features, gradient = FactorisationMachine(params).gradient(SPARSE_ROWS, labels)
    for (row_idx, col_idx), derivative in np.ndenumerate(gradient):
        perturbed = params.copy()
        perturbed[features[row_idx], col_idx] += 1e-7
        assert derivative == pytest.approx(
            (compute_loss(perturbed) - compute_loss(params)) / 1e-7, abs=1e-4
        )


def test_feature_interactions_learn_xor():
    first, second = np.random.default_rng(2).integers(0, 2, (2, 400))
    features = np.column_stack([first, 2 + second]).ravel()
    rows = SparseRows(np.arange(0, 801, 2), features, np.ones(800, np.float32))
    model = FactorisationMachine.fit(rows, first ^ second, n_features=4, rank=4, seed=0)
    assert np.array_equal(model.logits(rows) > 0, first ^ second)


def test_holdout_recall_meets_threshold(spark, corpus_dir):
    true_labels = dict(
        collect_sorted_rows(run_sql("SELECT doc_id, quality FROM labels", corpus_dir))
    )
    scored = collect_sorted_rows(jobs.quality_scores(spark, corpus_dir))
    for label in (0, 1):
        predictions = [
            pred
            for i, held_out, _, pred in scored
            if held_out and true_labels.get(i) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_scoring_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 0), (3, 0), (6, 1), (7, None), (None, 1), (99, 1)],
    )
    scored = collect_sorted_rows(QualityModel.fit(odd_docs, labels).score(odd_docs))
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert dict(scored)[3] == dict(scored)[4] < 0.5


def test_metadata_features_separate_identical_texts(spark):
    docs = make_documents(
        spark, [(k, "same text", ("web", None)[k % 2]) for k in range(40)]
    )
    labels = make_df(spark, LABELS_SCHEMA, [(k, k % 2) for k in range(20)])
    model = QualityModel.fit(docs, labels, ["source"])
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in collect_sorted_rows(model.score(docs))
    )


def test_scores_default_to_half_without_training_data(spark, odd_docs, no_docs):
    model = QualityModel.fit(no_docs, make_df(spark, LABELS_SCHEMA, []), ["n_chars"])
    assert {score for _, score in collect_sorted_rows(model.score(odd_docs))} == {0.5}
    assert model.score(no_docs).collect() == []


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = make_documents(spark, [(k, "ten bytes!") for k in range(50)]).select(
        "doc_id", "text"
    )
    sample = training.sample_by_hash(docs.select("doc_id"), max_rows=20, seed=0)
    assert training.fetch_training_examples(docs, sample).rows.count() == 20
    assert (
        training.fetch_training_examples(docs, sample, max_bytes=75).rows.count() == 7
    )
