"""Jobs that analyse subscriber mobility."""

from datetime import date, timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.operators import density, patterns, records, sets, traces
from cellweave.operators.asof import DEFAULT_TTL
from cellweave.plans.periods import REPORT_WEEK, Period, read_period
from cellweave.sources.tables import read_table, read_tables


def trajectory_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    plane: Plane = DEFAULT_PROJECTION,
    **period: Unpack[Period],
) -> DataFrame:
    """Build each subscriber's time-ordered trajectory, with elapsed time and distance per step."""
    stations = read_table(spark, data_dir, "base_stations")
    return traces.build_trajectory(
        _read_positions(spark, data_dir, period), stations, plane
    )


def cell_stays(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap: timedelta | None = None,
    **period: Unpack[Period],
) -> DataFrame:
    """Sessionize trajectories by merging consecutive fixes in the same cell into a stay."""
    return traces.detect_stays(_read_positions(spark, data_dir, period), max_gap)


def cell_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    quick: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Build the directed graph of all cell-to-cell transitions, regardless of their duration."""
    return traces.count_transitions(_read_positions(spark, data_dir, period), quick)


def mobility_regions(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Rank transit cells by PageRank and group cells into regions by label propagation."""
    return traces.detect_regions(_read_positions(spark, data_dir, period))


def teleports(
    spark: SparkSession,
    data_dir: str,
    *,
    max_kmh: float = traces.MAX_KMH,
    plane: Plane = DEFAULT_PROJECTION,
    **period: Unpack[Period],
) -> DataFrame:
    """Detect impossible travel between cells, which can indicate cloned SIMs or bad cell data."""
    stations = read_table(spark, data_dir, "base_stations")
    return traces.detect_impossible_travel(
        _read_positions(spark, data_dir, period), stations, max_kmh, plane
    )


def top_cells_per_subscriber(
    spark: SparkSession, data_dir: str, *, n: int = 5, **period: Unpack[Period]
) -> DataFrame:
    """List each subscriber's most visited cells and their share of the subscriber's fixes."""
    return traces.get_most_visited_cells(_read_positions(spark, data_dir, period), n)


def activity_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 3,
    zone: str = "UTC",
    **period: Unpack[Period],
) -> DataFrame:
    """Build each subscriber's weekly profile: the top cells per day of week and hour."""
    return traces.build_weekly_profile(
        _read_positions(spark, data_dir, period), n, zone
    )


def home_work_cells(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC", **period: Unpack[Period]
) -> DataFrame:
    """Infer each subscriber's home and work cells from fixes at night and during office hours."""
    return traces.infer_home_and_work(_read_positions(spark, data_dir, period), zone)


def subscriber_place_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    km: float = 0.3,
    min_points: int = 5,
    plane: Plane = DEFAULT_PROJECTION,
    **period: Unpack[Period],
) -> DataFrame:
    """Cluster each subscriber's coordinates with DBSCAN to find frequently visited locations."""
    points = records.get_distinct_points(_read_positions(spark, data_dir, period))
    return density.dbscan(points, ["imsi"], km, min_points, plane)


def frequent_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: int = 10,
    max_length: int = 3,
    **period: Unpack[Period],
) -> DataFrame:
    """Mine frequent cell sequences from daily trajectories."""
    return patterns.mine_frequent_routes(
        _read_positions(spark, data_dir, period), min_support, max_length
    )


def frequent_cell_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: int = 10,
    **period: Unpack[Period],
) -> DataFrame:
    """Mine frequent itemsets of cells visited on the same day."""
    return patterns.mine_frequent_cell_sets(
        _read_positions(spark, data_dir, period), min_support
    )


def same_cell_set(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC", **period: Unpack[Period]
) -> DataFrame:
    """Group subscribers with exactly the same night cells or weekday cells."""
    return sets.find_identical_cell_sets(
        _read_positions(spark, data_dir, period), zone=zone
    )


def approx_similar_cell_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = 0.5,
    bands: int = 16,
    **period: Unpack[Period],
) -> DataFrame:
    """Run an approximate Jaccard join on subscribers' cell sets, e.g. to find second phones."""
    return sets.find_similar_subscribers(
        _read_positions(spark, data_dir, period), min_jaccard, bands=bands
    )


def sim_change(
    spark: SparkSession,
    data_dir: str,
    *,
    split: date = REPORT_WEEK,
    min_jaccard: float = 0.5,
    zone: str = "UTC",
) -> DataFrame:
    """Match IMSIs first seen on or after ``split`` to earlier IMSIs with similar night cells."""
    positions, connections = read_tables(spark, data_dir, "positions", "connections")
    return sets.changed_numbers(positions, connections, split, min_jaccard, zone=zone)


def window_novelty(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK, zone: str = "UTC"
) -> DataFrame:
    """List each subscriber's peers, APNs and night cells not seen in the previous week."""
    connections, positions = read_tables(spark, data_dir, "connections", "positions")
    return sets.find_new_items(connections, positions, week, zone=zone)


def _read_positions(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return read_period(spark, data_dir, "positions", period)
