"""Data cleaning rules shared by all analyses.

* A *valid position* has a subscriber, a timestamp and a complete cell; a *fix* is a distinct one.
* A *point* is a distinct combination of subscriber, timestamp and in-range coordinates.
* A *call* is a GSM record, voice or text, between two different non-null numbers.
* A *session* is a GPRS record with a subscriber and an APN. APNs are compared by exact match.

Connection records can be delivered twice, and rows with the same ``conn_id`` are exact duplicates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL
from cellweave.functions.clock import epoch_micros, timestamp_literal, is_night, utc_day
from cellweave.operators.skew import join_dimension


def get_valid_positions(positions: DataFrame) -> DataFrame:
    """Select ``imsi, ts`` and the cell columns, dropping rows with nulls but keeping duplicates."""
    return select_non_null(positions, "imsi", "ts", *CELL)


def get_distinct_fixes(positions: DataFrame) -> DataFrame:
    """Return the deduplicated result of :func:`get_valid_positions`."""
    return get_valid_positions(positions).distinct()


def get_night_cells(positions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return the distinct ``imsi`` and cell pairs observed at night."""
    return (
        get_valid_positions(positions)
        .filter(is_night("ts", zone))
        .select("imsi", *CELL)
        .distinct()
    )


def get_valid_coordinates(positions: DataFrame) -> DataFrame:
    """Select non-null ``imsi, ts, lat, lon`` rows with in-range coordinates, keeping duplicates."""
    is_in_range = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return select_non_null(positions, "imsi", "ts", "lat", "lon").filter(is_in_range)


def get_distinct_points(positions: DataFrame) -> DataFrame:
    """Return the deduplicated result of :func:`get_valid_coordinates`."""
    return get_valid_coordinates(positions).distinct()


def is_call() -> Column:
    """Return whether a connection record is a call; null for a GSM record missing a number."""
    return (F.col("conn_type") == "GSM") & (F.col("imsi") != F.col("peer"))


def is_session() -> Column:
    """Return whether a connection record is a session."""
    return (
        (F.col("conn_type") == "GPRS")
        & F.col("imsi").isNotNull()
        & F.col("apn").isNotNull()
    )


def deduplicate_connections(
    connections: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``conn_id`` and ``columns``, dropping duplicate records."""
    return connections.select("conn_id", *columns).distinct()


def sum_non_negative(column: str) -> Column:
    """Sum a column, treating null and negative values as 0."""
    return F.sum(F.greatest(F.col(column), F.lit(0)))


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and drop rows with nulls, using a filter that supports pushdown."""
    return df.select(*columns).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )


def filter_time_range(
    df: DataFrame, start: date | None, end: date | None, column: str = "ts"
) -> DataFrame:
    """Filter rows to the time range ``[start, end)``; None leaves that side unbounded.

    When filtering on ``ts``, any ``utc_day`` column is also filtered to enable partition pruning.
    """
    can_prune_partitions = column == "ts" and "utc_day" in df.columns
    if start is not None:
        df = df.filter(F.col(column) >= timestamp_literal(start))
        if can_prune_partitions:
            df = df.filter(F.col("utc_day") >= utc_day(timestamp_literal(start)))
    if end is not None:
        df = df.filter(F.col(column) < timestamp_literal(end))
        if can_prune_partitions:
            inclusive_end = F.timestamp_micros(F.lit(epoch_micros(end) - 1))
            df = df.filter(F.col("utc_day") <= utc_day(inclusive_end))
    return df


def filter_by_seeds(df: DataFrame, seeds: DataFrame, key: str = "imsi") -> DataFrame:
    """Return the rows whose ``key`` appears in ``seeds``, keeping duplicates."""
    seed_keys = seeds.select(key).distinct()
    return join_dimension(df, seed_keys, [key], "left_semi").select(*df.columns)
