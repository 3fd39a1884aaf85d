"""Tests for the ML models, using held-out subscribers and synthetic cell types."""

import random

import numpy as np

from cellweave.operators import cell_types, fraud
from cellweave.plans import models
from cellweave.sources.tables import read_table
from tests.support import assert_rows, at, make_df, collect_sorted_rows, write_inputs

TRAINING_TIME = at(days=10)
TEST_TIME = at(days=14)


def auc(scores: dict, is_fraud: dict) -> float:
    positive_scores = [scores[imsi] for imsi in is_fraud if is_fraud[imsi]]
    negative_scores = [scores[imsi] for imsi in is_fraud if not is_fraud[imsi]]
    return np.mean(
        [
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        ]
    )


def test_fraud_model_generalises_without_label_leakage(spark, tmp_path):
    # Synthetic subscribers: fraudulent ones make shorter calls to somewhat more peers.
    rng, calls = random.Random(9), []
    is_fraud = {imsi: rng.random() < 0.3 for imsi in range(240)}
    n_peers = {
        imsi: rng.randint(4, 20) if is_fraud[imsi] else rng.randint(1, 12)
        for imsi in is_fraud
    }
    for imsi in is_fraud:
        for peer in rng.sample(range(1000, 2000), n_peers[imsi]):
            seconds = rng.randint(0, 90 if is_fraud[imsi] else 200)
            calls.append(
                (
                    len(calls),
                    imsi,
                    at(),
                    "GSM",
                    "voice",
                    peer,
                    None,
                    seconds,
                    None,
                    at(),
                )
            )
    test_labels = {imsi: is_fraud[imsi] for imsi in is_fraud if imsi % 2}

    def run_classifier(name, flip_test_labels):
        verdicts = [
            (imsi, is_fraud[imsi], TRAINING_TIME)
            for imsi in is_fraud
            if imsi not in test_labels
        ]
        verdicts += [
            (imsi, is_fraud[imsi] != flip_test_labels, TEST_TIME)
            for imsi in test_labels
        ]
        input_dir = write_inputs(
            tmp_path / name, connections=calls, fraud_verdicts=verdicts
        )
        return models.fraud_line_classifier(spark, input_dir, input_dir)

    predictions = collect_sorted_rows(run_classifier("honest", flip_test_labels=False))
    model_auc = auc({imsi: score for imsi, _, score in predictions}, test_labels)
    assert model_auc > max(0.9, auc(n_peers, test_labels))
    metrics_df = spark.read.parquet(str(tmp_path / "honest" / "fraud_model_quality"))
    assert_rows(
        metrics_df,
        [(120, sum(test_labels.values()), model_auc, auc(n_peers, test_labels))],
    )
    assert_rows(run_classifier("flipped", flip_test_labels=True), predictions)


def test_label_is_latest_non_null_verdict(spark):
    verdicts = [
        *[(1, True, TRAINING_TIME), (1, False, TEST_TIME)],
        *[(2, False, TRAINING_TIME), (2, True, TRAINING_TIME), (2, None, TEST_TIME)],
        (3, None, TRAINING_TIME),
    ]
    subscribers_df = spark.range(1, 4).toDF("imsi")
    labelled_df = fraud.with_labels(
        subscribers_df, make_df(spark, "fraud_verdicts", verdicts), TEST_TIME
    )
    assert_rows(
        labelled_df, [(1, 0.0, "test"), (2, 1.0, "train"), (3, None, "unlabelled")]
    )
    default_scores_df = fraud.score_subscribers(
        fraud.fit_model(labelled_df), subscribers_df
    )
    assert_rows(
        default_scores_df, [(imsi, fraud.DEFAULT_FRAUD_SCORE) for imsi in (1, 2, 3)]
    )


def test_clustering_has_lower_sse_than_night_share_quartiles(spark, data_dir, tmp_path):
    clustered_df = models.cell_profile_clusters(spark, data_dir, str(tmp_path))
    profiles_df = cell_types.hourly_profiles(read_table(spark, data_dir, "positions"))
    cells = (
        profiles_df.join(clustered_df, profiles_df.columns[:-1])
        .orderBy("night_share")
        .collect()
    )
    shares = np.array([cell.profile for cell in cells])
    labels = np.array([cell.cluster_no for cell in cells])

    def compute_sse(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert len(cells) == clustered_df.count() >= 100
    assert set(labels) == {0, 1, 2, 3}
    assert compute_sse(shares[labels == label] for label in range(4)) < compute_sse(
        np.array_split(shares, 4)
    )
    centroids_df = spark.read.parquet(str(tmp_path / "cluster_profiles"))
    assert_rows(
        centroids_df.select("cluster_no", "hour_of_day", "share"),
        [
            (k, hour, shares[labels == k, hour].mean())
            for k in range(4)
            for hour in range(24)
        ],
    )


def test_identical_profiles_share_a_cluster(spark):
    hours_by_cell = {
        cell: [23, 23, 12] if cell < 5 else [12, 13, 14] for cell in range(9)
    } | {9: [1]}
    rows = [
        (imsi, at(hours=hour), 1, 1, cell, None, None, at())
        for cell in hours_by_cell
        for imsi, hour in enumerate(hours_by_cell[cell])
    ]
    profiles_df = cell_types.hourly_profiles(
        make_df(spark, "positions", rows * 3), min_fixes=3
    )
    clusters = cell_types.cluster_profiles(profiles_df).groupBy(
        "cluster_no", "n_fixes", "night_share"
    )
    assert_rows(clusters.count().drop("cluster_no"), [(3, 2 / 3, 5), (3, 0.0, 4)])
