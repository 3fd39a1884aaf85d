"""Subscriber data usage by gateway (APN), volume and time of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.clock import hour_start, is_night, is_office_hours, utc_day
from cellweave.functions.rows import explode_pairs
from cellweave.operators.anomaly import rolling_scores
from cellweave.operators.graph.model import Graph, to_bidirectional_edges
from cellweave.operators.graph.pagerank import pagerank
from cellweave.operators.groups import SkewAwareGroups
from cellweave.operators.records import (
    is_session,
    deduplicate_connections,
    sum_non_negative,
)
from cellweave.operators.skew import lookup_join
from cellweave.sources.scratch import materialize, snapshot


def build_apn_edges(connections: DataFrame) -> DataFrame:
    """Aggregate ``n_sessions`` and ``total_bytes`` per subscriber and APN."""
    return (
        deduplicate_connections(
            connections.filter(is_session()), "imsi", "apn", "n_bytes"
        )
        .groupBy("imsi", "apn")
        .agg(
            F.count("*").alias("n_sessions"),
            sum_non_negative("n_bytes").alias("total_bytes"),
        )
    )


def compute_apn_pagerank(connections: DataFrame) -> DataFrame:
    """Compute each APN's subscriber count and PageRank in the undirected subscriber-APN graph."""
    usage = materialize(
        connections.filter(is_session()).select("imsi", "apn").distinct()
    )
    # Numeric ids prevent IMSI/APN collisions and keep long strings out of the PageRank loop.
    endpoints = usage.select(
        explode_pairs(imsi=("imsi", F.lit(None)), apn=(F.lit(None), "apn"))
    )
    degrees = endpoints.groupBy("imsi", "apn").count()
    vertices = materialize(degrees.withColumn("id", F.monotonically_increasing_id()))
    edges = usage.join(vertices.selectExpr("imsi", "id AS src"), "imsi")
    edges = edges.join(vertices.selectExpr("apn", "id AS dst"), "apn")
    ranks = pagerank(Graph(vertices, materialize(to_bidirectional_edges(edges))))
    apn_ranks = vertices.filter(F.isnotnull("apn")).join(ranks, "id")
    return apn_ranks.select("apn", F.col("count").alias("n_subscribers"), "pagerank")


def apn_profile(
    connections: DataFrame, n: int = 3, rare_share: float = 0.05
) -> DataFrame:
    """Return each subscriber's top ``n`` APNs, plus any used by under ``rare_share`` of users."""
    usage = build_apn_edges(connections).select("imsi", "apn", "n_sessions")
    ranked = (
        SkewAwareGroups.of(usage, ["imsi"])
        .with_place([F.desc("n_sessions"), "apn"])
        .rows()
    )
    ranking = snapshot(ranked, F.count_if(F.col("place") == 1))
    shares = ranking.rows.groupBy("apn").agg(
        (F.count("*") / ranking.measure).alias("user_share")
    )
    return (
        lookup_join(ranking.rows, shares, ["apn"])
        .withColumn("is_rare", F.col("user_share") < rare_share)
        .filter((F.col("place") <= n) | F.col("is_rare"))
        .select("imsi", "apn", "n_sessions", "place", "user_share", "is_rare")
    )


def detect_apn_fanout(connections: DataFrame, min_apns: int = 5) -> DataFrame:
    """Find the clock hours in which a subscriber used at least ``min_apns`` distinct APNs."""
    return (
        deduplicate_connections(
            connections.filter(is_session()), "imsi", hour_start(), "apn"
        )
        .groupBy("imsi", "hour_start")
        .agg(F.count_distinct("apn").alias("n_apns"), F.count("*").alias("n_sessions"))
        .filter(F.col("n_apns") >= min_apns)
    )


def score_daily_volume(connections: DataFrame, min_days: int = 7) -> DataFrame:
    """Score each subscriber's bytes per UTC day against all of its earlier days with sessions."""
    has_volume = (
        (F.col("conn_type") == "GPRS") & F.isnotnull("imsi") & (F.col("n_bytes") >= 0)
    )
    daily = (
        deduplicate_connections(
            connections.filter(has_volume), "imsi", utc_day(), "n_bytes"
        )
        .groupBy("imsi", "utc_day")
        .agg(F.sum("n_bytes").alias("total_bytes"))
    )
    return rolling_scores(
        daily, "total_bytes", ["imsi"], F.unix_date("utc_day"), min_days
    ).select(
        *daily.columns,
        F.col("n_history").alias("n_days"),
        F.col("x_base").alias("usual_bytes"),
        "mad_score",
    )


def build_time_of_day_profile(
    connections: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    """Count connections per subscriber and type, with their night and office-hours shares."""
    total = F.count("*")
    return (
        deduplicate_connections(
            connections.filter(F.isnotnull("imsi")), "imsi", "conn_type", "ts"
        )
        .groupBy("imsi", "conn_type")
        .agg(
            total.alias("n_connections"),
            (F.count_if(is_night("ts", timezone)) / total).alias("night_share"),
            (F.count_if(is_office_hours("ts", timezone)) / total).alias("office_share"),
        )
    )
