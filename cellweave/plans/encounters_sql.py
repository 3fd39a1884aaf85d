"""DuckDB reference queries for the co-location jobs."""

from cellweave.plans.records_sql import (
    CALL_GRAPH,
    CELL,
    FIXES,
    RANKED_CELLS,
    build_distance_sql,
)

_BINS = f"""{FIXES},
present AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY {CELL}, hour_start) AS n_subscribers
    FROM (SELECT DISTINCT {CELL}, date_trunc('hour', ts) AS hour_start, imsi FROM fixes)
),
uncrowded AS (FROM present WHERE n_subscribers <= 20),
meetings AS (
    SELECT x.imsi AS a, y.imsi AS b, {CELL}, hour_start
    FROM uncrowded x JOIN uncrowded y USING ({CELL}, hour_start) WHERE x.imsi <> y.imsi
)"""

_COLOCATION_AGGREGATES = f"""
    count(*) AS n_bins, count(DISTINCT ({CELL})) AS n_cells,
    count(DISTINCT hour_start::DATE) AS n_days
"""

COLOCATIONS_SQL = f"WITH {_BINS} SELECT * FROM meetings WHERE a < b"

CO_TRAVEL_SQL = f"""
WITH {_BINS}, {CALL_GRAPH}
SELECT a, b, {_COLOCATION_AGGREGATES}, bool_or(src IS NOT NULL) AS in_touch
FROM meetings LEFT JOIN links ON src = a AND dst = b WHERE a < b
GROUP BY a, b HAVING n_cells >= 2 AND n_days >= 2
"""

CO_TRAVEL_NEARBY_SQL = f"""
WITH {_BINS}, placed AS (FROM uncrowded JOIN base_stations USING ({CELL})), near AS (
    SELECT a.id AS src, b.id AS dst FROM base_stations a, base_stations b
    WHERE {build_distance_sql("a", "b")} <= 0.2
)
SELECT x.imsi AS a, y.imsi AS b, count(DISTINCT x.hour_start) AS n_hours,
       count(DISTINCT x.hour_start::DATE) AS n_days
FROM placed x JOIN near ON src = x.id JOIN placed y ON dst = y.id AND x.hour_start = y.hour_start
WHERE x.imsi < y.imsi GROUP BY a, b
HAVING n_days >= 2 AND count(DISTINCT x.id) >= 2 AND count(DISTINCT y.id) >= 2
"""

WATCHLIST_CO_TRAVEL_SQL = f"""
WITH {_BINS}, {RANKED_CELLS}, usual AS (
    SELECT imsi AS a, {CELL} FROM ranked_cells SEMI JOIN watchlist USING (imsi) WHERE place <= 5
)
SELECT a AS ego, b AS companion, {_COLOCATION_AGGREGATES} FROM meetings JOIN usual USING (a, {CELL})
GROUP BY a, b HAVING n_cells >= 2 AND n_days >= 2
"""

CONVENINGS_SQL = f"""
WITH {_BINS}, {CALL_GRAPH}, gatherings AS (
    SELECT {CELL}, hour_start, n_subscribers,
           count(*) FILTER (imsi IN (SELECT imsi FROM watchlist)) AS n_watched
    FROM present WHERE n_subscribers >= 3 GROUP BY ALL
), linked AS (
    SELECT {CELL}, hour_start, count(*) AS n
    FROM present x JOIN present y USING ({CELL}, hour_start)
    JOIN links ON src = x.imsi AND dst = y.imsi WHERE src < dst GROUP BY ALL
)
SELECT gatherings.*, coalesce(n, 0) AS n_linked_pairs
FROM gatherings LEFT JOIN linked USING ({CELL}, hour_start)
"""

CONTACT_GRAPH_SQL = f"""
WITH {_BINS}, {CALL_GRAPH}
SELECT least(src, dst) AS a, greatest(src, dst) AS b, 'call' AS edge_type, count(*) AS weight
FROM calls GROUP BY a, b
UNION ALL SELECT a, b, 'colocation', count(*) FROM meetings WHERE a < b GROUP BY a, b
"""
