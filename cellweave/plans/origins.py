"""Jobs that join connections to positions.

Positions just outside the period are also read, to locate connections near its boundaries.
"""

from datetime import date, timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.operators import origins
from cellweave.operators.asof import DEFAULT_TTL
from cellweave.plans.periods import REPORT_WEEK, Period, read_period, extend_period
from cellweave.sources.tables import read_table


def connection_origins(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Add each connection's origin, or nulls if the last position is older than ``ttl``."""
    stations = read_table(spark, data_dir, "base_stations")
    return origins.with_origin_coordinates(
        *_read_connections_and_positions(spark, data_dir, period, ttl),
        stations,
        ttl=ttl,
    )


def nearest_position(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Join each connection to the subscriber's position nearest in time, before or after."""
    return origins.join_nearest_positions(
        *_read_connections_and_positions(spark, data_dir, period, ttl, ahead=ttl),
        ttl=ttl,
    )


def session_teleports(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl: timedelta = DEFAULT_TTL,
    plane: Plane = DEFAULT_PROJECTION,
    **period: Unpack[Period],
) -> DataFrame:
    """Check each connection's adjacent positions for impossible travel or missing data."""
    inputs = _read_connections_and_positions(spark, data_dir, period, ttl, ahead=ttl)
    stations = read_table(spark, data_dir, "base_stations")
    return origins.flag_impossible_travel(*inputs, stations, ttl=ttl, plane=plane)


def cell_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Build the subscriber-to-origin-cell graph, with separate edges for calls and data."""
    return origins.build_cell_edges(
        *_read_connections_and_positions(spark, data_dir, period, ttl), ttl=ttl
    )


def cell_erlangs(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Compute voice Erlangs and distinct callers per cell and hour for capacity planning."""
    return origins.compute_cell_erlangs(
        *_read_connections_and_positions(spark, data_dir, period, ttl), ttl=ttl
    )


def joint_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 3.0,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Detect hours in which a cell's connection count and subscriber count both spike."""
    inputs = _read_connections_and_positions(spark, data_dir, period, ttl)
    return origins.detect_joint_spikes(
        *inputs, min_score, ttl=ttl, start=period.get("start")
    )


def data_heavy_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 3.0,
    min_sessions: int = 10,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Detect days on which a cell's data sessions per subscriber spike above its baseline."""
    inputs = _read_connections_and_positions(spark, data_dir, period, ttl)
    start = period.get("start")
    return origins.detect_data_usage_spikes(
        *inputs, min_score, min_sessions, ttl=ttl, start=start
    )


def away_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = "UTC",
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """List data sessions originating outside the subscriber's night cells."""
    return origins.find_away_sessions(
        *_read_connections_and_positions(spark, data_dir, period, ttl),
        zone=zone,
        ttl=ttl,
    )


def foreign_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    split: date = REPORT_WEEK,
    min_sessions: int = 5,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Detect session bursts from a new location area and a new APN, which can indicate a proxy."""
    inputs = _read_connections_and_positions(spark, data_dir, period, ttl)
    return origins.detect_new_origin_bursts(*inputs, split, min_sessions, ttl=ttl)


def origin_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Compare each subscriber's share of connections with their share of fixes per cell."""
    return origins.build_origin_profile(
        *_read_connections_and_positions(spark, data_dir, period, ttl), ttl=ttl
    )


def unusual_origins(
    spark: SparkSession,
    data_dir: str,
    *,
    n_usual: int = 5,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """List connections originating outside the subscriber's ``n_usual`` most visited cells."""
    return origins.find_unusual_origins(
        *_read_connections_and_positions(spark, data_dir, period, ttl), n_usual, ttl=ttl
    )


def simbox_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    min_degree: int = 10,
    min_subscribers: int = 20,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Detect likely SIM box sites: cells with star-topology callers and many subscribers."""
    inputs = _read_connections_and_positions(spark, data_dir, period, ttl)
    return origins.detect_simbox_sites(
        *inputs, min_degree, min_subscribers, ttl, period.get("start")
    )


def single_site_callers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_calls: int = 5,
    min_subscribers: int = 20,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Find subscribers whose calls on a given day all originate from one high-occupancy cell."""
    inputs = _read_connections_and_positions(spark, data_dir, period, ttl)
    start = period.get("start")
    return origins.find_single_site_callers(
        *inputs, min_calls, min_subscribers, ttl, start
    )


def _read_connections_and_positions(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    back: timedelta,
    ahead: timedelta = timedelta(0),
) -> tuple[DataFrame, DataFrame]:
    connections = read_period(spark, data_dir, "connections", period)
    return connections, read_period(
        spark, data_dir, "positions", extend_period(period, back, ahead)
    )
