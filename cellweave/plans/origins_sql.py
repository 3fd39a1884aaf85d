"""DuckDB reference queries for the jobs that join connections to positions."""

from cellweave.plans.records_sql import (
    CALL_GRAPH,
    CELL,
    LOCATED_CONNECTIONS,
    NIGHT_CELLS,
    RANKED_CELLS,
    REPORT_START,
    SESSIONS,
    TRIANGLES,
    build_baseline_sql,
    build_distance_sql,
)

_FIXES_WITHIN_TTL = f"""
in_reach AS (
    SELECT conn_id, f.ts AS fix_ts, {CELL}, (epoch_us(f.ts) - epoch_us(r.ts)) / 1e6 AS offset_s
    FROM records r JOIN fixes f USING (imsi) WHERE abs(offset_s) <= 7200
)"""

_DAILY_SUBSCRIBER_COUNTS = f"""
crowds AS (
    SELECT ts::DATE AS utc_day, {CELL}, count(DISTINCT imsi) AS n_subscribers
    FROM fixes GROUP BY ALL
)"""

CONNECTION_ORIGINS_SQL = f"""
WITH {LOCATED_CONNECTIONS}
SELECT conn_id, r.imsi, r.ts, r.conn_type, r.peer, r.apn, fix_ts, {CELL}, lat, lon
FROM records r LEFT JOIN located USING (conn_id) LEFT JOIN base_stations USING ({CELL})
"""

NEAREST_POSITION_SQL = f"""
WITH {LOCATED_CONNECTIONS}, {_FIXES_WITHIN_TTL}
SELECT conn_id, imsi, ts, fix_ts, {CELL}, offset_s FROM records LEFT JOIN in_reach USING (conn_id)
QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY abs(offset_s), fix_ts, {CELL}) = 1
"""

SESSION_TELEPORTS_SQL = f"""
WITH {LOCATED_CONNECTIONS}, {_FIXES_WITHIN_TTL}, sides AS (
    FROM in_reach JOIN base_stations USING ({CELL})
    QUALIFY row_number() OVER (
        PARTITION BY conn_id, offset_s > 0 ORDER BY abs(offset_s), {CELL}
    ) = 1
)
SELECT conn_id, b.fix_ts AS before_ts, b.id AS before_station,
       a.fix_ts AS after_ts, a.id AS after_station, {build_distance_sql("a", "b")} AS km,
       CASE WHEN km IS NULL THEN 'gap'
            WHEN km > 200 * (a.offset_s - b.offset_s) / 3600 THEN 'teleport' ELSE 'ok' END AS status
FROM records LEFT JOIN (FROM sides WHERE offset_s <= 0) b USING (conn_id)
LEFT JOIN (FROM sides WHERE offset_s > 0) a USING (conn_id)
"""

CELL_EDGES_SQL = f"""
WITH {LOCATED_CONNECTIONS}
SELECT imsi, conn_type, {CELL}, count(*) AS n_connections, min(ts) AS first_ts, max(ts) AS last_ts
FROM located GROUP BY ALL
"""

CELL_ERLANGS_SQL = f"""
WITH {LOCATED_CONNECTIONS}
SELECT {CELL}, date_trunc('hour', ts) AS hour_start, count(*) AS n_calls,
       count(DISTINCT imsi) AS n_subscribers,
       sum(greatest(coalesce(duration_s, 0), 0)) / 3600 AS erlangs
FROM located WHERE conn_type = 'GSM' AND service = 'voice' GROUP BY ALL
"""


def _build_spike_sql(metric_col: str, score_col: str) -> str:
    history_sql = f"""
        SELECT {CELL}, t.hour_start, t.{metric_col}, ln(1 + h.{metric_col}) AS v
        FROM hours t JOIN hours h USING ({CELL}, hour_of_day) WHERE h.hour_start < t.hour_start
    """
    return f"""
        SELECT {CELL}, hour_start, {metric_col}, (ln(1 + {metric_col}) - m) / s AS {score_col}
        FROM ({build_baseline_sql(history_sql, f"{CELL}, hour_start, {metric_col}")})
        WHERE n_history >= 7 AND {score_col} >= 3 - 1e-9
    """


JOINT_SPIKES_SQL = f"""
WITH {LOCATED_CONNECTIONS}, crowds AS (
    SELECT {CELL}, date_trunc('hour', ts) AS hour_start, count(DISTINCT imsi) AS n_subscribers
    FROM fixes GROUP BY ALL
), made AS (
    SELECT {CELL}, date_trunc('hour', ts) AS hour_start, count(*) AS n FROM located GROUP BY ALL
), hours AS MATERIALIZED (
    SELECT crowds.*, coalesce(n, 0) AS n_connections, hour(hour_start) AS hour_of_day
    FROM crowds LEFT JOIN made USING ({CELL}, hour_start)
)
SELECT {CELL}, hour_start, n_subscribers, n_connections, subscriber_score, connection_score
FROM ({_build_spike_sql("n_subscribers", "subscriber_score")})
JOIN ({_build_spike_sql("n_connections", "connection_score")}) USING ({CELL}, hour_start)
"""

_EARLIER_DAYS = f"""
    SELECT {CELL}, t.utc_day, ln(1 + h.per_subscriber) AS v
    FROM days t JOIN days h USING ({CELL}) WHERE h.utc_day < t.utc_day
"""

DATA_HEAVY_CELLS_SQL = f"""
WITH {LOCATED_CONNECTIONS}, days AS MATERIALIZED (
    SELECT ts::DATE AS utc_day, {CELL}, count(conn_id) AS n_sessions,
           count(DISTINCT imsi) FILTER (conn_id IS NOT NULL) AS n_users,
           count(DISTINCT imsi) AS n_subscribers, n_sessions / n_subscribers AS per_subscriber
    FROM (FROM located WHERE conn_type = 'GPRS' UNION ALL BY NAME FROM fixes)
    GROUP BY utc_day, {CELL}
)
SELECT days.*, exp(m) - 1 AS usual_per_subscriber, (ln(1 + per_subscriber) - m) / s AS mad_score
FROM days JOIN ({build_baseline_sql(_EARLIER_DAYS, f"{CELL}, utc_day")}) USING ({CELL}, utc_day)
WHERE n_history >= 7 AND mad_score >= 3 - 1e-9 AND n_sessions >= 10 AND n_users >= 3
"""

AWAY_SESSIONS_SQL = f"""
WITH {LOCATED_CONNECTIONS}, {NIGHT_CELLS}
SELECT conn_id, imsi, ts, apn, {CELL} FROM located ANTI JOIN night_cells USING (imsi, {CELL})
WHERE conn_type = 'GPRS'
"""

FOREIGN_BURSTS_SQL = f"""
WITH {LOCATED_CONNECTIONS}, {SESSIONS}, old_fixes AS (FROM fixes WHERE ts < {REPORT_START})
SELECT imsi, ts::DATE AS utc_day, count(*) AS n_sessions,
       count(DISTINCT (code, lac)) AS n_areas, count(DISTINCT apn) AS n_apns
FROM located SEMI JOIN sessions USING (conn_id)
SEMI JOIN old_fixes known USING (imsi) ANTI JOIN old_fixes USING (imsi, code, lac)
ANTI JOIN (FROM sessions WHERE ts < {REPORT_START}) USING (imsi, apn)
WHERE ts >= {REPORT_START} GROUP BY ALL HAVING n_sessions >= 5
"""

ORIGIN_PROFILE_SQL = f"""
WITH {LOCATED_CONNECTIONS}, {RANKED_CELLS}
SELECT imsi, {CELL}, n_fixes, fix_share, coalesce(n, 0) AS n_connections,
       n_connections / sum(n) OVER (PARTITION BY imsi) AS connection_share
FROM ranked_cells
LEFT JOIN (SELECT imsi, {CELL}, count(*) AS n FROM located GROUP BY ALL) USING (imsi, {CELL})
"""

UNUSUAL_ORIGINS_SQL = f"""
WITH {LOCATED_CONNECTIONS}, {RANKED_CELLS}
SELECT conn_id, imsi, ts, conn_type, {CELL}, place
FROM located JOIN ranked_cells USING (imsi, {CELL}) WHERE place > 5
"""

SIMBOX_SITES_SQL = f"""
WITH {LOCATED_CONNECTIONS}, {CALL_GRAPH}, {TRIANGLES}, stars AS (
    SELECT src AS imsi FROM links GROUP BY src HAVING count(*) >= 10 EXCEPT SELECT id FROM triangles
), crowds AS (SELECT {CELL}, count(DISTINCT imsi) AS n_subscribers FROM fixes GROUP BY ALL)
SELECT {CELL}, count(DISTINCT imsi) AS n_stars, count(*) AS n_star_calls, n_subscribers
FROM located SEMI JOIN calls USING (conn_id) JOIN stars USING (imsi) JOIN crowds USING ({CELL})
WHERE n_subscribers >= 20 GROUP BY ALL
"""

SINGLE_SITE_CALLERS_SQL = f"""
WITH {LOCATED_CONNECTIONS}, sites AS (
    SELECT imsi, ts::DATE AS utc_day, {CELL}, count(*) AS n_calls
    FROM located WHERE conn_type = 'GSM' AND imsi <> peer GROUP BY ALL
), single AS (FROM sites QUALIFY count(*) OVER (PARTITION BY imsi, utc_day) = 1),
{_DAILY_SUBSCRIBER_COUNTS}
SELECT single.*, n_subscribers FROM single JOIN crowds USING (utc_day, {CELL})
WHERE n_calls >= 5 AND n_subscribers >= 20
"""
