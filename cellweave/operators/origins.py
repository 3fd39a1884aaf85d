"""Connection origin lookup and location-based anomaly detection.

A connection's *origin* is the cell of its subscriber's latest fix, if that is at most ``ttl`` old.
Connections without such a fix have an unknown origin and are never reported as anomalous. When
``start`` is given, earlier positions are only used to locate connections and are excluded from
subscriber counts.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.cells import AREA, CELL, cell_fields
from cellweave.functions.clock import (
    DAY,
    HOUR,
    as_datetime,
    bin_number,
    bin_offset,
    hour_start,
    hours_between,
    seconds_between,
    utc_day,
)
from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.functions.rows import explode_pairs
from cellweave.operators.anomaly import SCORE_TOLERANCE, rolling_scores
from cellweave.operators.asof import DEFAULT_TTL, asof_join, bracket_join, nearest_join
from cellweave.operators.calls import build_call_graph
from cellweave.operators.graph.triangles import classify_neighbourhoods
from cellweave.operators.groups import SkewAwareGroups
from cellweave.operators.records import (
    filter_by_seeds,
    is_call,
    is_session,
    get_night_cells,
    get_valid_positions,
    filter_time_range,
    sum_non_negative,
)
from cellweave.operators.skew import lookup_join
from cellweave.operators.traces import (
    MAX_KMH,
    join_stations,
    count_cell_visits,
    rank_cells_by_visits,
)
from cellweave.sources.scratch import materialize


def locate_connections(
    connections: DataFrame,
    positions: DataFrame,
    *columns: str,
    ttl: timedelta = DEFAULT_TTL
) -> DataFrame:
    """Return ``conn_id, imsi, ts``, ``columns`` and the origin of each distinct connection.

    Connections with an unknown origin are dropped.
    """
    events = connections.filter(F.isnotnull("imsi")).select(
        "conn_id", "imsi", "ts", *columns
    )
    matched = asof_join(events, get_valid_positions(positions), ttl=ttl).filter(
        F.isnotnull("before")
    )
    return matched.select(*events.columns, *cell_fields("before"))


def with_origin_cells(
    connections: DataFrame, positions: DataFrame, ttl: timedelta = DEFAULT_TTL
) -> DataFrame:
    """Return each connection with its origin's fix timestamp and cell, or nulls if unknown."""
    events = connections.select("conn_id", "imsi", "ts", "conn_type", "peer", "apn")
    matched = asof_join(events, get_valid_positions(positions), ttl=ttl)
    origin_cols = F.col("before.ts").alias("fix_ts"), *cell_fields("before")
    return matched.select(*events.columns, *origin_cols)


def with_origin_coordinates(
    connections: DataFrame,
    positions: DataFrame,
    stations: DataFrame,
    ttl: timedelta = DEFAULT_TTL,
) -> DataFrame:
    """Return :func:`with_origin_cells` with coordinates for the cells found in ``stations``."""
    origins = with_origin_cells(connections, positions, ttl)
    return origins.join(stations, list(CELL), "left").select(
        *origins.columns, "lat", "lon"
    )


def join_nearest_positions(
    connections: DataFrame, positions: DataFrame, ttl: timedelta = DEFAULT_TTL
) -> DataFrame:
    """Left join each connection to the fix nearest in time and add the signed ``offset_s``."""
    events = connections.select("conn_id", "imsi", "ts")
    return nearest_join(events, get_valid_positions(positions), ttl=ttl).select(
        *events.columns,
        F.col("nearest.ts").alias("fix_ts"),
        *cell_fields("nearest"),
        seconds_between("ts", "nearest.ts").alias("offset_s"),
    )


def flag_impossible_travel(
    connections: DataFrame,
    positions: DataFrame,
    stations: DataFrame,
    ttl: timedelta = DEFAULT_TTL,
    max_kmh: float = MAX_KMH,
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Label each connection 'ok', 'teleport' or 'gap' based on the stations before and after it."""
    distance_km = plane.distance(F.col("before"), F.col("after"))
    status = (
        F.when(F.isnull("before") | F.isnull("after"), "gap")
        .when(
            distance_km > max_kmh * hours_between("before.ts", "after.ts"), "teleport"
        )
        .otherwise("ok")
    )
    events = connections.select("conn_id", "imsi", "ts")
    return bracket_join(events, join_stations(positions, stations), ttl=ttl).select(
        "conn_id",
        F.col("before.ts").alias("before_ts"),
        F.col("before.id").alias("before_station"),
        F.col("after.ts").alias("after_ts"),
        F.col("after.id").alias("after_station"),
        distance_km.alias("km"),
        status.alias("status"),
    )


def build_cell_edges(
    connections: DataFrame, positions: DataFrame, ttl: timedelta = DEFAULT_TTL
) -> DataFrame:
    """Count connections per subscriber, type and origin, with their first and last timestamps."""
    return (
        locate_connections(connections, positions, "conn_type", ttl=ttl)
        .groupBy("imsi", "conn_type", *CELL)
        .agg(
            F.count("*").alias("n_connections"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def compute_cell_erlangs(
    connections: DataFrame, positions: DataFrame, ttl: timedelta = DEFAULT_TTL
) -> DataFrame:
    """Aggregate voice calls, distinct callers and Erlangs per origin and hour.

    Each call is attributed entirely to the cell and hour in which it starts.
    """
    voice_calls = connections.filter(
        (F.col("conn_type") == "GSM") & (F.col("service") == "voice")
    )
    return (
        locate_connections(voice_calls, positions, "duration_s", ttl=ttl)
        .groupBy(*CELL, hour_start())
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct("imsi").alias("n_subscribers"),
            (sum_non_negative("duration_s") / HOUR.total_seconds()).alias("erlangs"),
        )
    )


def detect_joint_spikes(
    connections: DataFrame,
    positions: DataFrame,
    min_score: float = 3.0,
    min_days: int = 7,
    ttl: timedelta = DEFAULT_TTL,
    start: date | None = None,
) -> DataFrame:
    """Find cell-hours whose subscriber and connection counts both score at least ``min_score``.

    The baseline for each series is the same cell and hour on earlier days that have a fix there.
    """
    join_keys = [*CELL, "hour_start"]
    connection_counts = (
        locate_connections(connections, positions, ttl=ttl)
        .groupBy(*CELL, hour_start())
        .count()
    )
    hourly_counts = (
        _count_subscribers_per_cell(positions, start, hour_start())
        .join(
            connection_counts.withColumnRenamed("count", "n_connections"),
            join_keys,
            "left",
        )
        .fillna(0, ["n_connections"])
    )
    is_subscriber_series = F.col("of_crowd")
    series = hourly_counts.select(
        "*",
        explode_pairs(
            of_crowd=(F.lit(True), F.lit(False)), x=("n_subscribers", "n_connections")
        ),
    )
    baseline_keys = [*CELL, bin_offset("hour_start", DAY), is_subscriber_series]
    return (
        rolling_scores(
            series, "x", baseline_keys, bin_number("hour_start", DAY), min_days
        )
        .filter(F.col("mad_score") >= min_score - SCORE_TOLERANCE)
        .groupBy(*hourly_counts.columns)
        .agg(
            F.max(F.when(is_subscriber_series, F.col("mad_score"))).alias(
                "subscriber_score"
            ),
            F.max(F.when(~is_subscriber_series, F.col("mad_score"))).alias(
                "connection_score"
            ),
        )
        .dropna()
    )


def detect_data_usage_spikes(
    connections: DataFrame,
    positions: DataFrame,
    min_score: float = 3.0,
    min_sessions: int = 10,
    min_users: int = 3,
    min_days: int = 7,
    ttl: timedelta = DEFAULT_TTL,
    start: date | None = None,
) -> DataFrame:
    """Find days when a cell's data connections per subscriber spike above its own baseline.

    A crowd raises both counts, so it does not affect the ratio. To exclude a single busy modem, a
    day needs at least ``min_sessions`` sessions from ``min_users`` users. A subscriber who connects
    from a cell counts as present in it.
    """
    data_connections = locate_connections(
        connections.filter(F.col("conn_type") == "GPRS"), positions, ttl=ttl
    )
    daily_usage = (
        data_connections.unionByName(
            get_valid_positions(filter_time_range(positions, start, None)),
            allowMissingColumns=True,
        )
        .groupBy(utc_day(), *CELL, "imsi")
        .agg(F.count("conn_id").alias("n"))
        .groupBy("utc_day", *CELL)
        .agg(
            F.sum("n").alias("n_sessions"),
            F.count_if(F.col("n") > 0).alias("n_users"),
            F.count("*").alias("n_subscribers"),
        )
        .withColumn("per_subscriber", F.col("n_sessions") / F.col("n_subscribers"))
    )
    return (
        rolling_scores(
            daily_usage, "per_subscriber", CELL, F.unix_date("utc_day"), min_days
        )
        .filter(F.col("mad_score") >= min_score - SCORE_TOLERANCE)
        .filter((F.col("n_sessions") >= min_sessions) & (F.col("n_users") >= min_users))
        .select(
            *daily_usage.columns,
            F.col("x_base").alias("usual_per_subscriber"),
            "mad_score",
        )
    )


def find_away_sessions(
    connections: DataFrame,
    positions: DataFrame,
    ttl: timedelta = DEFAULT_TTL,
    zone: str = "UTC",
) -> DataFrame:
    """Find data connections from cells where the subscriber was never seen at night."""
    data_connections = locate_connections(
        connections.filter(F.col("conn_type") == "GPRS"), positions, "apn", ttl=ttl
    )
    away_sessions = lookup_join(
        data_connections, get_night_cells(positions, zone), ["imsi", *CELL], "left_anti"
    )
    return away_sessions.select(*data_connections.columns)


def detect_new_origin_bursts(
    connections: DataFrame,
    positions: DataFrame,
    split_date: date,
    min_sessions: int = 5,
    ttl: timedelta = DEFAULT_TTL,
) -> DataFrame:
    """Find subscriber-days with at least ``min_sessions`` sessions from both a new area and APN.

    Sessions from ``split_date`` onwards are compared with the history before it. Subscribers not
    seen before ``split_date`` have no baseline and are excluded.
    """
    sessions = connections.filter(is_session())
    known_apns = (
        filter_time_range(sessions, None, split_date).select("imsi", "apn").distinct()
    )
    known_areas = (
        get_valid_positions(filter_time_range(positions, None, split_date))
        .select("imsi", *AREA)
        .distinct()
    )
    recent_sessions = (
        filter_time_range(sessions, split_date, None)
        .select("conn_id", "imsi", "ts", "apn")
        .distinct()
    )
    new_apn_sessions = materialize(
        lookup_join(recent_sessions, known_apns, ["imsi", "apn"], "left_anti")
    )
    recent_positions = filter_time_range(positions, as_datetime(split_date) - ttl, None)
    located_sessions = locate_connections(
        new_apn_sessions, recent_positions, "apn", ttl=ttl
    )
    new_area_sessions = lookup_join(
        located_sessions, known_areas, ["imsi", *AREA], "left_anti"
    )
    return (
        new_area_sessions.groupBy("imsi", utc_day())
        .agg(
            F.count("*").alias("n_sessions"),
            F.count_distinct(*AREA).alias("n_areas"),
            F.count_distinct("apn").alias("n_apns"),
        )
        .filter(F.col("n_sessions") >= min_sessions)
        .join(known_areas, "imsi", "left_semi")
    )


def build_origin_profile(
    connections: DataFrame, positions: DataFrame, ttl: timedelta = DEFAULT_TTL
) -> DataFrame:
    """Compute each cell's share of a subscriber's fixes and of their located connections."""
    join_keys = ["imsi", *CELL]
    connection_counts = (
        locate_connections(connections, positions, ttl=ttl).groupBy(*join_keys).count()
    )
    counts = (
        count_cell_visits(positions)
        .join(
            connection_counts.withColumnRenamed("count", "n_connections"),
            join_keys,
            "left",
        )
        .fillna(0, ["n_connections"])
    )
    return (
        SkewAwareGroups.of(counts, ["imsi"])
        .with_shares(fix_share="n_fixes", connection_share="n_connections")
        .rows()
        .select(*join_keys, "n_fixes", "fix_share", "n_connections", "connection_share")
    )


def find_unusual_origins(
    connections: DataFrame,
    positions: DataFrame,
    n_top_cells: int = 5,
    ttl: timedelta = DEFAULT_TTL,
) -> DataFrame:
    """Find connections from outside the subscriber's ``n_top_cells`` most visited cells."""
    located = locate_connections(connections, positions, "conn_type", ttl=ttl)
    rare_cells = (
        rank_cells_by_visits(positions)
        .filter(F.col("place") > n_top_cells)
        .select("imsi", *CELL, "place")
    )
    return lookup_join(located, rare_cells, ["imsi", *CELL]).select(
        *located.columns, "place"
    )


def detect_simbox_sites(
    connections: DataFrame,
    positions: DataFrame,
    min_degree: int = 10,
    min_subscribers: int = 20,
    ttl: timedelta = DEFAULT_TTL,
    start: date | None = None,
) -> DataFrame:
    """Find busy cells with calls from subscribers whose call-graph neighbourhood is a star."""
    neighbourhoods = classify_neighbourhoods(build_call_graph(connections), min_degree)
    star_callers = materialize(
        neighbourhoods.filter(F.col("shape") == "star").select(
            F.col("id").alias("imsi")
        )
    )
    star_calls = filter_by_seeds(connections.filter(is_call()), star_callers)
    busy_cells = _count_subscribers_per_cell(positions, start).filter(
        F.col("n_subscribers") >= min_subscribers
    )
    return (
        locate_connections(
            star_calls,
            filter_by_seeds(get_valid_positions(positions), star_callers),
            ttl=ttl,
        )
        .groupBy(*CELL)
        .agg(
            F.count_distinct("imsi").alias("n_stars"),
            F.count("*").alias("n_star_calls"),
        )
        .join(busy_cells, list(CELL))
    )


def find_single_site_callers(
    connections: DataFrame,
    positions: DataFrame,
    min_calls: int = 5,
    min_subscribers: int = 20,
    ttl: timedelta = DEFAULT_TTL,
    start: date | None = None,
) -> DataFrame:
    """Find days on which all of a subscriber's located calls came from a single busy cell."""
    busy_cells = _count_subscribers_per_cell(positions, start, utc_day()).filter(
        F.col("n_subscribers") >= min_subscribers
    )
    single_cell_days = (
        locate_connections(connections.filter(is_call()), positions, ttl=ttl)
        .groupBy("imsi", utc_day())
        .agg(
            *(F.min(column).alias(column) for column in CELL),
            F.count("*").alias("n_calls"),
            F.count_distinct(*CELL).alias("n_cells"),
        )
        .filter((F.col("n_cells") == 1) & (F.col("n_calls") >= min_calls))
    )
    return lookup_join(single_cell_days, busy_cells, [*CELL, "utc_day"]).select(
        "imsi", "utc_day", *CELL, "n_calls", "n_subscribers"
    )


def _count_subscribers_per_cell(
    positions: DataFrame, start: date | None, *periods: Column
) -> DataFrame:
    grouped = get_valid_positions(filter_time_range(positions, start, None)).groupBy(
        *CELL, *periods
    )
    return grouped.agg(F.count_distinct("imsi").alias("n_subscribers"))
