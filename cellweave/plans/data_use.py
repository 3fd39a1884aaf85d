"""Data session and APN (access point name) usage jobs."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators import colocation, gateways
from cellweave.plans.periods import Period, read_period


def apn_edges(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Aggregate data sessions into weighted subscriber-to-APN edges."""
    return gateways.build_apn_edges(_read_connections(spark, data_dir, period))


def apn_pagerank(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Rank APNs by PageRank in the subscriber-to-APN graph."""
    return gateways.compute_apn_pagerank(_read_connections(spark, data_dir, period))


def apn_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 3,
    rare_share: float = 0.05,
    **period: Unpack[Period],
) -> DataFrame:
    """List each subscriber's top ``n`` APNs, plus any that few other subscribers use."""
    return gateways.apn_profile(
        _read_connections(spark, data_dir, period), n, rare_share
    )


def apn_fanout(
    spark: SparkSession, data_dir: str, *, min_apns: int = 5, **period: Unpack[Period]
) -> DataFrame:
    """Detect scanners and modems that connect to many distinct APNs in the same hour."""
    return gateways.detect_apn_fanout(
        _read_connections(spark, data_dir, period), min_apns
    )


def shared_apn_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    max_size: int = colocation.MAX_BIN_SIZE,
    **period: Unpack[Period],
) -> DataFrame:
    """Pair subscribers who used the same APN in the same hour, skipping bins over ``max_size``."""
    return colocation.find_shared_gateway_pairs(
        _read_connections(spark, data_dir, period), max_size=max_size
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, *, min_days: int = 7, **period: Unpack[Period]
) -> DataFrame:
    """Score each subscriber's daily data volume against their own historical baseline."""
    return gateways.score_daily_volume(
        _read_connections(spark, data_dir, period), min_days
    )


def connection_rhythm(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC", **period: Unpack[Period]
) -> DataFrame:
    """Profile each subscriber's data and call activity by time of day.

    Automated devices can be identified because they remain active at night.
    """
    return gateways.build_time_of_day_profile(
        _read_connections(spark, data_dir, period), zone
    )


def _read_connections(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return read_period(spark, data_dir, "connections", period)
