"""Subscriber fraud scoring with a model trained on analyst verdicts."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.clock import timestamp_literal, is_night
from cellweave.operators.calls import build_contact_graph
from cellweave.operators.records import (
    is_call,
    deduplicate_connections,
    sum_non_negative,
)
from cellweave.operators.traces import count_cell_visits

# Model features as SQL expressions over per-subscriber counts. The IMSI is never a feature.
FEATURES = {
    "calls": "ln(1 + n_calls)",
    "peers_called": "ln(1 + out_degree)",
    "callers": "ln(1 + in_degree)",
    "called_back_share": "n_mutual / greatest(out_degree, 1)",
    "peers_per_call": "out_degree / greatest(n_calls, 1)",
    "night_call_share": "n_night_calls / greatest(n_calls, 1)",
    "seconds_per_connection": "ln(1 + total_s / n_connections)",
    "data_share": "n_data / n_connections",
    "cells": "ln(1 + n_cells)",
    "top_cell_share": "top_cell_fixes / greatest(n_fixes, 1)",
}
# Fallback score for all subscribers when the training set does not contain both classes.
DEFAULT_FRAUD_SCORE = 0.5


def build_subscriber_features(
    connections: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute ``FEATURES`` for every subscriber with at least one connection."""
    records = deduplicate_connections(
        connections.filter(F.isnotnull("imsi")),
        "imsi",
        "ts",
        "conn_type",
        "peer",
        "duration_s",
    )
    usage = records.groupBy("imsi").agg(
        F.count("*").alias("n_connections"),
        F.count_if(is_call()).alias("n_calls"),
        F.count_if(is_call() & is_night()).alias("n_night_calls"),
        F.count_if(F.col("conn_type") == "GPRS").alias("n_data"),
        sum_non_negative("duration_s").alias("total_s"),
    )
    contacts = (
        build_contact_graph(connections).reciprocity().withColumnRenamed("id", "imsi")
    )
    mobility = (
        count_cell_visits(positions)
        .groupBy("imsi")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n_fixes").alias("n_fixes"),
            F.max("n_fixes").alias("top_cell_fixes"),
        )
    )
    counts = (
        usage.join(contacts, "imsi", "left").join(mobility, "imsi", "left").fillna(0)
    )
    return counts.select(
        "imsi", *(F.expr(sql).alias(name) for name, sql in FEATURES.items())
    )


def with_labels(
    subscribers: DataFrame, verdicts: DataFrame, test_from: date
) -> DataFrame:
    """Add each subscriber's latest non-null verdict as ``label`` (1 for fraud) and ``label_set``.

    Ties resolve to fraud. Verdicts on or after ``test_from`` are held out as 'test', earlier ones
    are 'train', and subscribers without a verdict are 'unlabelled'.
    """
    latest_verdicts = (
        verdicts.filter(F.isnotnull("is_fraud"))
        .groupBy("imsi")
        .agg(F.max(F.struct("decided_at", "is_fraud")).alias("verdict"))
    )
    label_set = (
        F.when(F.isnull("verdict"), "unlabelled")
        .when(F.col("verdict.decided_at") < timestamp_literal(test_from), "train")
        .otherwise("test")
    )
    return subscribers.join(latest_verdicts, "imsi", "left").select(
        *subscribers.columns,
        F.col("verdict.is_fraud").cast("double").alias("label"),
        label_set.alias("label_set"),
    )


def fit_model(labelled: DataFrame, regularization: float = 0.05) -> PipelineModel:
    """Fit a logistic regression on the 'train' rows; return an empty model if a class is absent."""
    train_set = labelled.filter(F.col("label_set") == "train")
    if train_set.agg(F.count_distinct("label")).first()[0] < 2:
        return PipelineModel([])
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=regularization, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(train_set)


def score_subscribers(model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """Add ``fraud_score``, the predicted probability of fraud."""
    if not model.stages:
        return subscribers.withColumn("fraud_score", F.lit(DEFAULT_FRAUD_SCORE))
    score = vector_to_array(F.col("probability"))[1].alias("fraud_score")
    return model.transform(subscribers).select(*subscribers.columns, score)


def evaluate_on_test_set(scored: DataFrame) -> DataFrame:
    """Return one row with the 'test' set's subscriber count, fraud count and two ROC AUC values.

    ``model_auc`` evaluates the model, and ``peers_auc`` a baseline that ranks subscribers by the
    number of peers called. Both are null unless both classes are present.
    """
    test_set = scored.filter(F.col("label_set") == "test")
    is_fraud = F.col("label") == 1
    counts = test_set.agg(
        F.count("*").alias("n_lines"), F.count_if(is_fraud).alias("n_fraud")
    )
    n_subscribers, n_fraud = counts.first()

    def compute_auc(score_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        return evaluator.evaluate(test_set) if 0 < n_fraud < n_subscribers else None

    metrics = {
        "model_auc": compute_auc("fraud_score"),
        "peers_auc": compute_auc("peers_called"),
    }
    return counts.withColumns(
        {name: F.lit(auc).cast("double") for name, auc in metrics.items()}
    )
