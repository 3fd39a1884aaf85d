"""DuckDB SQL equivalents of the data session jobs."""

from cellweave.plans.call_graph_sql import build_pagerank_ctes
from cellweave.plans.records_sql import (
    AT_NIGHT,
    IN_OFFICE_HOURS,
    SESSIONS,
    build_baseline_sql,
)

APN_EDGES_SQL = f"""
WITH {SESSIONS}
SELECT imsi, apn, count(*) AS n_sessions,
       sum(greatest(coalesce(n_bytes, 0), 0))::BIGINT AS total_bytes
FROM sessions GROUP BY ALL
"""

APN_PAGERANK_SQL = f"""
WITH {SESSIONS},
used AS (SELECT DISTINCT apn, 'imsi ' || imsi AS s, 'apn ' || apn AS g FROM sessions),
two_way AS (SELECT 0 AS part, unnest([s, g]) AS src, unnest([g, s]) AS dst FROM used),
{build_pagerank_ctes("FROM two_way", "SELECT DISTINCT part, src AS id, 1 AS start FROM two_way")}
SELECT apn, count(*) AS n_subscribers, r AS pagerank FROM used JOIN ranks ON id = g GROUP BY ALL
"""

APN_PROFILE_SQL = f"""
WITH used AS ({APN_EDGES_SQL})
SELECT imsi, apn, n_sessions,
       row_number() OVER (PARTITION BY imsi ORDER BY n_sessions DESC, apn)::INT AS place,
       count(*) OVER (PARTITION BY apn) / count(DISTINCT imsi) OVER () AS user_share,
       user_share < 0.05 AS is_rare
FROM used QUALIFY place <= 3 OR is_rare
"""

APN_FANOUT_SQL = f"""
WITH {SESSIONS}
SELECT imsi, date_trunc('hour', ts) AS hour_start, count(DISTINCT apn) AS n_apns,
       count(*) AS n_sessions
FROM sessions GROUP BY ALL HAVING n_apns >= 5
"""

SHARED_APN_PAIRS_SQL = f"""
WITH {SESSIONS}, bins AS (
    SELECT * FROM (SELECT DISTINCT apn, date_trunc('hour', ts) AS hour_start, imsi FROM sessions)
    QUALIFY count(*) OVER (PARTITION BY apn, hour_start) <= 20
)
SELECT x.imsi AS a, y.imsi AS b, count(*) AS n_bins, count(DISTINCT apn) AS n_apns
FROM bins x JOIN bins y USING (apn, hour_start) WHERE x.imsi < y.imsi GROUP BY ALL
"""

_EARLIER_DAYS = """
    SELECT imsi, d.utc_day, d.total_bytes, ln(1 + h.total_bytes) AS v
    FROM days d JOIN days h USING (imsi) WHERE h.utc_day < d.utc_day
"""

VOLUME_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT imsi, ts::DATE AS utc_day, sum(n_bytes)::BIGINT AS total_bytes
    FROM (SELECT DISTINCT * FROM connections)
    WHERE conn_type = 'GPRS' AND imsi IS NOT NULL AND n_bytes >= 0 GROUP BY ALL
)
SELECT imsi, utc_day, total_bytes, n_history AS n_days, exp(m) - 1 AS usual_bytes,
       (ln(1 + total_bytes) - m) / s AS mad_score
FROM ({build_baseline_sql(_EARLIER_DAYS, "imsi, utc_day, total_bytes")}) WHERE n_history >= 7
"""

CONNECTION_RHYTHM_SQL = f"""
SELECT imsi, conn_type, count(*) AS n_connections, avg({AT_NIGHT}::INT) AS night_share,
       avg({IN_OFFICE_HOURS}::INT) AS office_share
FROM (SELECT DISTINCT * FROM connections) WHERE imsi IS NOT NULL GROUP BY imsi, conn_type
"""
