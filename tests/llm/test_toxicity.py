"""Tests for toxicity labeling functions, label model and classifier. All abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellweave.llm import jobs
from cellweave.llm.label_model import LabelModel
from cellweave.llm.toxicity import ToxicityModel
from cellweave.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LexiconLabelingFunction,
    compute_vote_masks,
)
from cellweave.sources.tables import table_path
from tests.conftest import sample_dir
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import make_df, collect_sorted_rows, run_sql


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("You are such an IDIOT.", {"insults", "name_calling"}),
        ("stupid, stupid scum", {"contempt", "degrading", "varied_abuse"}),
        (
            "Shut up or I will hurt you, sh*t",
            {"dismissal", "threat", "masked_profanity"},
        ),
        ("Thank you for the foolproof trashcan", {"courtesy"}),
        ("Grmblax and grmblox", {"slang"}),
        ("grmblax grmbl ungrmblax", set()),
        (None, set()),
    ],
)
def test_labeling_functions_match_whole_words_stems_and_patterns(text, names):
    labeling_functions = [
        *DEFAULT_LABELING_FUNCTIONS,
        LexiconLabelingFunction("slang", ["grmbl*"], min_hits=2),
    ]
    (vote_mask,) = compute_vote_masks(pa.array([text], pa.string()), labeling_functions)
    assert {
        lf.name for bit, lf in enumerate(labeling_functions) if vote_mask >> bit & 1
    } == names


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.01, 0.02, 0.01, 0.05, 0.05]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(is_toxic)) < 0.9)])
    vote_masks, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = LabelModel.fit(
        vote_masks, counts, np.full(len(vote_masks), np.nan), [True] * 6
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[lf_votes].mean() for lf_votes in votes.T], abs=0.02
    )
    assert model.correlations[4, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    p_single, p_correlated, p_independent = model.posterior(
        np.array([0b010000, 0b110000, 0b010001])
    )
    assert (
        p_correlated == pytest.approx(p_single, abs=0.03)
        and p_single < 0.1
        and p_independent > 0.7
    )


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rng = random.Random(0)
    toxic_words = "idiot moron stupid pathetic scum trash grmblax zorkface".split()
    toxic_rows = [
        (k, f"{generate_text(k)} {' '.join(rng.sample(toxic_words, 5))}")
        for k in range(80)
    ]
    model = ToxicityModel.fit(
        make_documents(
            spark, [*toxic_rows, *((k, generate_text(k)) for k in range(80, 500))]
        )
    )
    texts = ["grmblax zorkface", f"{LONG_TEXT} stupid idiot scum", LONG_TEXT, ""]
    p_slang, p_toxic_suffix, p_clean, p_empty = model.chances(pa.array(texts))
    assert p_slang > 10 * p_empty and p_toxic_suffix > 0.5 and p_clean < 0.1


def test_holdout_recall_meets_threshold(spark):
    data_dir = sample_dir("sf0.1")
    true_labels = dict(
        collect_sorted_rows(run_sql("SELECT doc_id, toxic FROM labels", data_dir))
    )
    scored = collect_sorted_rows(jobs.toxicity_scores(spark, data_dir))
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [
            pred
            for i, held_out, _, pred in scored
            if held_out and true_labels.get(i) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_recall_is_robust_to_heavily_duplicated_toxic_text(spark):
    paths = (table_path(sample_dir("sf0.1"), name) for name in ("documents", "labels"))
    docs, labels = map(spark.read.parquet, paths)
    labeled_df = docs.join(labels, "doc_id", "left").select("doc_id", "text", "toxic")
    fold = jobs.TOXICITY_HOLDOUT_FOLD
    toxic_text = (
        labeled_df.filter(~fold.holds())
        .filter("toxic = 1")
        .orderBy("doc_id")
        .first()
        .text
    )
    duplicates_df = spark.range(-docs.count() // 2, 0).select(
        "id", F.lit(toxic_text), F.lit(1)
    )
    skewed_df = labeled_df.union(duplicates_df)
    model = ToxicityModel.fit(skewed_df, fold.others(skewed_df, "toxic"))
    scored = collect_sorted_rows(
        labeled_df.filter(fold.holds()).select("toxic", model.column() >= 0.5)
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [pred for true_label, pred in scored if true_label == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_scoring_handles_edge_case_rows_and_labels(spark, odd_docs):
    edge_case_labels = [(1, 1), (1, 0), (3, 0), (7, None), (None, 1)]
    labels = make_df(spark, "doc_id bigint, label int", edge_case_labels)
    scored = collect_sorted_rows(ToxicityModel.fit(odd_docs, labels).score(odd_docs))
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in scored
    )


def test_keeps_all_documents_without_training_data(odd_docs, no_docs):
    model = ToxicityModel.fit(no_docs)
    assert model.score(no_docs).collect() == []
    assert model.drop_toxic(odd_docs).count() == len(EDGE_CASE_ROWS)
