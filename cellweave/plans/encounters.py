"""Subscriber co-location and co-travel jobs."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.operators import colocation
from cellweave.operators.colocation import MAX_BIN_SIZE
from cellweave.plans.periods import Period, read_period
from cellweave.sources.tables import read_table


def colocations(
    spark: SparkSession,
    data_dir: str,
    *,
    max_size: int = MAX_BIN_SIZE,
    **period: Unpack[Period],
) -> DataFrame:
    """Pair subscribers in the same cell in the same hour, skipping bins over ``max_size``."""
    return colocation.find_colocations(
        _read_positions(spark, data_dir, period), max_size=max_size
    )


def co_travel(
    spark: SparkSession,
    data_dir: str,
    *,
    max_size: int = MAX_BIN_SIZE,
    **period: Unpack[Period],
) -> DataFrame:
    """Find pairs co-located across multiple cells and days, and flag those linked by a call."""
    pairs = colocation.find_recurring_pairs(
        colocations(spark, data_dir, max_size=max_size, **period)
    )
    return colocation.with_call_contact_flag(
        pairs, read_period(spark, data_dir, "connections", period)
    )


def co_travel_nearby(
    spark: SparkSession,
    data_dir: str,
    *,
    km: float = 0.2,
    plane: Plane = DEFAULT_PROJECTION,
    **period: Unpack[Period],
) -> DataFrame:
    """Find pairs who travel together, even when their phones attach to neighbouring cells."""
    positions = _read_positions(spark, data_dir, period)
    stations = read_table(spark, data_dir, "base_stations")
    nearby_colocations = colocation.find_nearby_colocations(
        positions, stations, km, plane=plane
    )
    return colocation.find_co_moving_pairs(nearby_colocations)


def watchlist_co_travel(
    spark: SparkSession, data_dir: str, *, n_cells: int = 5, **period: Unpack[Period]
) -> DataFrame:
    """Find recurring co-locations with each watchlist subscriber in that subscriber's top cells."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return colocation.find_co_travelers(
        _read_positions(spark, data_dir, period), watchlist, n_cells
    )


def convenings(
    spark: SparkSession, data_dir: str, *, min_size: int = 3, **period: Unpack[Period]
) -> DataFrame:
    """Find co-located groups by cell and hour, with counts of watchlist and linked members."""
    input_dfs = (
        read_period(spark, data_dir, name, period)
        for name in ("positions", "connections")
    )
    return colocation.find_gatherings(
        *input_dfs, read_table(spark, data_dir, "watchlist"), min_size
    )


def contact_graph(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Combine calls and co-locations into one graph with typed edges."""
    connections = read_period(spark, data_dir, "connections", period)
    return colocation.contact_graph(connections, colocations(spark, data_dir, **period))


def _read_positions(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return read_period(spark, data_dir, "positions", period)
