"""Machine learning jobs."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cellweave.functions.clock import WEEK
from cellweave.operators import cell_types, fraud
from cellweave.plans.periods import COMING_WEEK
from cellweave.sources.files import write_parquet
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import materialize, new_scratch_path
from cellweave.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def fraud_line_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: date = COMING_WEEK + WEEK,
) -> DataFrame:
    """Train a classifier on analyst verdicts and score each subscriber for dialer or SIM box fraud.

    Verdicts on or after ``test_from`` form the test set. Saves ``fraud_model``, scores with the
    reloaded model, logs the test set metrics and writes them to ``fraud_model_quality``.
    """
    output_dir = output_dir or new_scratch_path(spark)
    features = fraud.build_subscriber_features(
        *read_tables(spark, data_dir, "connections", "positions")
    )
    verdicts = read_table(spark, data_dir, "fraud_verdicts")
    labelled = materialize(fraud.with_labels(features, verdicts, test_from))
    model_path = join_path(output_dir, "fraud_model")
    fraud.fit_model(labelled).write().overwrite().save(model_path)
    scored = fraud.score_subscribers(PipelineModel.load(model_path), labelled)
    metrics = write_parquet(fraud.evaluate_on_test_set(scored), f"{model_path}_quality")
    log.info("fraud model on held-out lines: %s", metrics.first().asDict())
    return scored.select("imsi", "label_set", "fraud_score")


def cell_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 4,
    min_fixes: int = 50,
    zone: str = "UTC",
) -> DataFrame:
    """Cluster cells by hourly activity profile and write each cluster's mean profile."""
    profiles = cell_types.hourly_profiles(
        read_table(spark, data_dir, "positions"), min_fixes, zone
    )
    clustered = cell_types.cluster_profiles(profiles, k)
    output_path = join_path(output_dir or new_scratch_path(spark), "cluster_profiles")
    write_parquet(cell_types.cluster_means(clustered), output_path)
    return clustered.drop("profile")
