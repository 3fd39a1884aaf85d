"""SparkSession builder with defaults tuned for these jobs.

Results do not depend on these settings, so callers can also supply their own session.
"""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let the iterations of a graph algorithm reuse one compiled codegen class.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    The master URL is resolved in order from ``master``, ``SPARK_MASTER`` and spark-submit, falling
    back to all local cores. ``settings`` and the cluster configuration override ``SQL_DEFAULTS``.
    The Spark UI is disabled unless ``settings`` enables it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master_url := master or os.environ.get("SPARK_MASTER"):
        builder = builder.master(master_url)
    spark = builder.config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    ).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
