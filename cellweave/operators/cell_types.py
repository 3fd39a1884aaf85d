"""Cluster cells into types, such as residential, office or transit, by hourly activity profile."""

import json
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL
from cellweave.functions.clock import hour_of_day, is_night
from cellweave.operators.ranking import exact_quantiles
from cellweave.operators.records import get_distinct_fixes
from cellweave.sources.scratch import snapshot

HOURS = range(24)


def hourly_profiles(
    positions: DataFrame, min_fixes: int = 50, zone: str = "UTC"
) -> DataFrame:
    """Compute ``n_fixes``, ``night_share`` and a ``profile`` of 24 hourly shares for each cell.

    Cells with fewer than ``min_fixes`` fixes are dropped.
    """
    total = F.count("*")
    shares = [F.count_if(F.col("hour_of_day") == hour) / total for hour in HOURS]
    return (
        get_distinct_fixes(positions)
        .select(*CELL, hour_of_day("ts", zone), is_night("ts", zone).alias("at_night"))
        .groupBy(*CELL)
        .agg(
            total.alias("n_fixes"),
            (F.count_if("at_night") / total).alias("night_share"),
            F.array(*shares).alias("profile"),
        )
        .filter(F.col("n_fixes") >= min_fixes)
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, max_iterations: int = 20, tolerance: float = 1e-3
) -> DataFrame:
    """Run k-means on :func:`hourly_profiles` and add ``cluster_no``, from 0 to ``k - 1``.

    Clusters are initialised as ``k`` equal-sized groups ordered by ``night_share``. The result is
    therefore deterministic, and never worse than that heuristic, as no iteration raises the cost.
    Iteration stops once the relative cost improvement is at most ``tolerance``.
    """
    sorted_profiles = profiles.orderBy("night_share", *CELL)
    profile_snapshot = snapshot(
        sorted_profiles.withColumn("seat", F.monotonically_increasing_id())
    )
    cells = profile_snapshot.rows.drop("seat")
    if profile_snapshot.measure == 0:
        return cells.withColumn("cluster_no", F.lit(0))
    boundaries = exact_quantiles(
        profile_snapshot.rows, "seat", [i / k for i in range(k)]
    )
    initial_cluster = sum(
        (F.col("seat") >= boundary).cast("int") for boundary in boundaries
    )
    clustered = profile_snapshot.rows.withColumn("cluster_no", initial_cluster)
    previous_cost = float("inf")
    for _ in range(max(max_iterations, 1)):
        hourly_stats = sorted(cluster_means(clustered).collect())
        centroids = [
            [row.share for row in cluster]
            for cluster in batched(hourly_stats, len(HOURS))
        ]
        clustered = cells.withColumn("cluster_no", _nearest_centroid(centroids))
        cost = sum(row.n_cells * row.variance for row in hourly_stats)
        if cost >= previous_cost * (1 - tolerance):
            break
        previous_cost = cost
    return clustered


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Compute ``n_cells`` and the mean and variance of ``share`` per cluster and hour of day."""
    return (
        clustered.select(
            "cluster_no", F.posexplode("profile").alias("hour_of_day", "share")
        )
        .groupBy("cluster_no", "hour_of_day")
        .agg(
            F.count("*").alias("n_cells"),
            F.avg("share").alias("share"),
            F.var_pop("share").alias("variance"),
        )
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), index.alias("index"))

    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return F.array_min(F.transform(centroid_array, score_centroid))["index"]
