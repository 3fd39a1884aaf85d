"""Geospatial jobs: distances, zones, geofences, density and hotspots."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.clock import utc_day
from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.operators import load, records, spatial
from cellweave.plans.periods import Period, read_period
from cellweave.sources.tables import read_table, read_tables


def landmark_distances(
    spark: SparkSession, data_dir: str, *, plane: Plane = DEFAULT_PROJECTION
) -> DataFrame:
    """Compute the distance from every station to every landmark, ranked nearest first."""
    stations, zones = read_tables(spark, data_dir, "base_stations", "zones")
    return spatial.compute_landmark_distances(stations, zones, plane)


def station_zones(
    spark: SparkSession, data_dir: str, *, plane: Plane = DEFAULT_PROJECTION
) -> DataFrame:
    """Assign each station to the highest-priority circular zone that contains it."""
    stations, zones = read_tables(spark, data_dir, "base_stations", "zones")
    zoned_stations = spatial.assign_zones(stations, zones, plane=plane)
    return zoned_stations.select(
        F.col("id").alias("station_id"), "zone_id", "zone_name", "km"
    )


def neighbour_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    km: float = 1.0,
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Return all unordered pairs of stations within ``km`` of each other."""
    pairs = spatial.find_neighbour_pairs(
        read_table(spark, data_dir, "base_stations"), km, plane
    )
    return pairs.filter(F.col("a") < F.col("b"))


def radius_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    plane: Plane = DEFAULT_PROJECTION,
    **period: Unpack[Period],
) -> DataFrame:
    """List subscribers seen within each landmark's radius, with first and last timestamps."""
    zones = read_table(spark, data_dir, "zones")
    matched_points = spatial.join_within_circles(
        _read_coordinates(spark, data_dir, period), zones, plane
    )
    return spatial.summarize_visitors(matched_points, "zone.zone_id")


def geofence_visitors(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """List subscribers seen inside each geofence polygon, with first and last timestamps."""
    geofences = read_table(spark, data_dir, "geofences")
    matched_points = spatial.join_within_polygons(
        _read_coordinates(spark, data_dir, period), geofences
    )
    return spatial.summarize_visitors(matched_points, "fence_id")


def geohash_density(
    spark: SparkSession, data_dir: str, *, precision: int = 6, **period: Unpack[Period]
) -> DataFrame:
    """Count positions and distinct subscribers per geohash tile."""
    return spatial.geohash_density(
        _read_coordinates(spark, data_dir, period).distinct(), precision
    )


def station_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    km: float = 1.0,
    plane: Plane = DEFAULT_PROJECTION,
    **period: Unpack[Period],
) -> DataFrame:
    """Compute daily Getis-Ord Gi* of station load to find hot and cold spots that top-N misses."""
    stations = read_table(spark, data_dir, "base_stations")
    facts = read_period(spark, data_dir, "gprs_data", period)
    daily_load = load.station_load(stations, facts, utc_day()).drop("n_gprs")
    return spatial.gi_star(daily_load, "uniq_ident", km, ["utc_day"], plane).select(
        "utc_day",
        F.col("id").alias("station_id"),
        "uniq_ident",
        "n_neighbours",
        "gi_star",
    )


def _read_coordinates(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return records.get_valid_coordinates(
        read_period(spark, data_dir, "positions", period)
    )
