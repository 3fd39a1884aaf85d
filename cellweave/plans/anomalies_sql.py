"""DuckDB reference queries for the anomaly jobs."""

from cellweave.plans.records_sql import (
    HOURLY_COUNTERS,
    REPORT_START,
    build_baseline_sql,
    build_distance_sql,
    build_min_label_cte,
)
from cellweave.plans.warehouse_sql import HOURLY_STATION_LOAD_SQL

IN_REPORT_WEEK = (
    f"hour_start >= {REPORT_START} AND hour_start < {REPORT_START} + INTERVAL 7 DAY"
)

_HISTORIES = """
    SELECT station_id, make_timestamptz(epoch_us(hour_start) + age * 604800000000) AS hour_start,
           ln(1 + x) AS v
    FROM readings, range(1, 53) AS ages(age)
"""

# Requires a ``readings`` table or CTE.
_SCORED = f"""
baselines AS ({build_baseline_sql(_HISTORIES, "station_id, hour_start")}),
scores AS MATERIALIZED (
    SELECT station_id, hour_start, x, n_history AS n_weeks, (ln(1 + x) - m) / s AS mad_score,
           exp(m) - 1 AS x_base, x - x_base AS delta
    FROM readings JOIN baselines USING (station_id, hour_start) WHERE n_history >= 40
)"""

SCORES = f"{HOURLY_COUNTERS}, {_SCORED}"

STATION_ANOMALY_RUN_SQL = f"""
WITH counters AS (WITH {HOURLY_COUNTERS} SELECT station_id, hour_start, x FROM readings), readings AS (
    SELECT *, 'counter' AS source FROM counters
    UNION ALL
    SELECT station_id, hour_start, x, 'events'
    FROM ({HOURLY_STATION_LOAD_SQL}) ANTI JOIN counters USING (station_id, hour_start)
), {_SCORED}
SELECT station_id, hour_start, source, x, coalesce(n_history, 0) AS n_weeks,
       mad_score, x_base, delta
FROM readings LEFT JOIN baselines USING (station_id, hour_start)
LEFT JOIN scores USING (station_id, hour_start, x)
WHERE {IN_REPORT_WEEK}
"""

ANOMALY_SCORE_BACKFILL_SQL = f"WITH {SCORES} SELECT * FROM scores"

STATION_ANOMALY_SCORES_SQL = f"""
WITH {SCORES}
SELECT station_id, hour_start, x, coalesce(n_history, 0) AS n_weeks,
       if(n_history >= 40, 'ok', 'insufficient_history') AS status,
       mad_score, x_base, delta, (1 + x) / (1 + x_base) AS ratio
FROM readings LEFT JOIN baselines USING (station_id, hour_start)
LEFT JOIN scores USING (station_id, hour_start, x)
WHERE {IN_REPORT_WEEK}
"""

SEASONAL_BASELINE_SQL = f"""
WITH {SCORES}
SELECT station_id, hour_start AS target_hour, n_history AS n_weeks, m, mad, s,
       exp(m) - 1 AS x_base, if(n_history >= 40, 'ok', 'insufficient_history') AS status
FROM baselines WHERE hour_start::DATE BETWEEN DATE '2026-09-28' AND DATE '2026-10-04'
"""

ANOMALY_FLAGS_SQL = f"""
WITH {SCORES}, limits AS (
    SELECT quantile_cont(mad_score, 0.005) AS low_limit,
           quantile_cont(mad_score, 0.995) AS high_limit
    FROM scores
    WHERE hour_start >= {REPORT_START} - INTERVAL 364 DAY AND hour_start < {REPORT_START}
)
SELECT station_id, hour_start, x, mad_score, low_limit, high_limit,
       CASE WHEN mad_score > high_limit + 1e-6 THEN 'surge'
            WHEN mad_score < low_limit - 1e-6 THEN 'drop' ELSE 'normal' END AS flag
FROM scores, limits WHERE {IN_REPORT_WEEK}
"""

SORTED_SCORES_BY_HOUR_SQL = f"""
WITH {SCORES}
SELECT hour(hour_start) AS hour_of_day, list(mad_score ORDER BY mad_score) AS scores FROM scores
WHERE hour_start::DATE BETWEEN DATE '2026-09-28' - 364 AND DATE '2026-09-27' GROUP BY ALL
"""

ANOMALY_INCIDENTS_SQL = f"""
WITH RECURSIVE {SCORES}, extremes AS MATERIALIZED (
    SELECT row_number() OVER () AS id, hour_start, station_id, delta, lat, lon,
           if(mad_score > 0, 'surge', 'drop') AS direction
    FROM scores JOIN base_stations b ON b.id = station_id WHERE abs(mad_score) >= 5 - 1e-9
), near AS MATERIALIZED (
    SELECT a.id AS src, b.id AS dst FROM extremes a JOIN extremes b USING (hour_start, direction)
    WHERE {build_distance_sql("a", "b")} <= 1
), {build_min_label_cte("grouped", "extremes", "near")}
SELECT hour_start, direction, min(station_id) AS first_station, count(*) AS n_stations,
       sum(delta) AS total_delta
FROM extremes JOIN grouped USING (id) GROUP BY hour_start, direction, label
"""
