"""DuckDB reference queries for the mobility jobs."""

from cellweave.plans.call_graph_sql import (
    build_label_propagation_ctes,
    build_pagerank_ctes,
)
from cellweave.plans.records_sql import (
    AT_NIGHT,
    CALLS,
    CELL,
    CELL_LABEL,
    FIXES,
    IN_OFFICE_HOURS,
    NIGHT_CELLS,
    POINTS,
    RANKED_CELLS,
    REPORT_START,
    SESSIONS,
    build_distance_sql,
    build_min_label_cte,
)

TRAJECTORY_STEPS_SQL = f"""
WITH {FIXES}, steps AS (
    SELECT imsi, row_number() OVER w AS step_no, ts, {CELL}, lag(code) OVER w AS prev_code,
           lag(lac) OVER w AS prev_lac, lag(cellid) OVER w AS prev_cellid,
           (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS gap_s
    FROM fixes WINDOW w AS (PARTITION BY imsi ORDER BY ts, {CELL})
)
SELECT steps.*, {build_distance_sql("a", "b")} AS km FROM steps LEFT JOIN base_stations a USING ({CELL})
LEFT JOIN base_stations b ON b.code = prev_code AND b.lac = prev_lac AND b.cellid = prev_cellid
"""

CELL_STAYS_SQL = f"""
WITH {FIXES}, runs AS (
    SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY ts, {CELL}) AS step,
           step - row_number() OVER (PARTITION BY imsi, {CELL} ORDER BY ts) AS run
    FROM fixes
)
SELECT imsi, row_number() OVER (PARTITION BY imsi ORDER BY min(step)) AS stay_no, {CELL},
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_fixes
FROM runs GROUP BY imsi, {CELL}, run
"""

CELL_TRANSITIONS_SQL = f"""
SELECT prev_code, prev_lac, prev_cellid, {CELL},
       count(*) AS n_moves, count(DISTINCT imsi) AS n_subscribers,
       count(*) FILTER (gap_s <= 7200) AS n_quick_moves
FROM ({TRAJECTORY_STEPS_SQL})
WHERE step_no > 1 AND [prev_code, prev_lac, prev_cellid] <> [{CELL}] GROUP BY ALL
"""

MOBILITY_REGIONS_SQL = f"""
WITH {FIXES},
vertices AS (SELECT DISTINCT {CELL}, dense_rank() OVER (ORDER BY {CELL}) AS id FROM fixes),
moves AS MATERIALIZED (
    SELECT lag(id) OVER (PARTITION BY imsi ORDER BY ts, id) AS src, id AS dst
    FROM fixes JOIN vertices USING ({CELL}) QUALIFY src <> dst
), votes AS MATERIALIZED (FROM moves UNION ALL SELECT dst, src FROM moves),
{build_pagerank_ctes("SELECT 0 AS part, * FROM moves", "SELECT 0 AS part, id, 1 AS start FROM vertices")},
{build_label_propagation_ctes("votes")}, named AS (SELECT id AS label, {CELL_LABEL} AS region FROM vertices)
SELECT {CELL}, r / avg(r) OVER () AS pagerank, region, count(*) OVER (PARTITION BY label) AS n_cells
FROM vertices JOIN ranks USING (id) JOIN labels_5 USING (id) JOIN named USING (label)
"""

# Requires the ``fixes`` CTE.
IMPOSSIBLE_TRAVEL_STEPS = f"""
placed AS (
    SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY ts, {CELL}) AS step
    FROM fixes JOIN base_stations USING ({CELL})
), teleports AS (
    SELECT a.imsi, a.ts AS from_ts, a.id AS from_station, b.ts AS to_ts, b.id AS to_station,
           {build_distance_sql("a", "b")} AS km, (epoch_us(b.ts) - epoch_us(a.ts)) / 3600e6 AS elapsed
    FROM placed a JOIN placed b ON a.imsi = b.imsi AND a.step + 1 = b.step
    WHERE km > 200 * elapsed
)"""

TELEPORTS_SQL = f"""
WITH {FIXES}, {IMPOSSIBLE_TRAVEL_STEPS}
SELECT * EXCLUDE elapsed, km / nullif(elapsed, 0) AS speed_kmh FROM teleports
"""

TOP_CELLS_PER_SUBSCRIBER_SQL = f"""
WITH {FIXES}, {RANKED_CELLS} SELECT * FROM ranked_cells WHERE place <= 5
"""

ACTIVITY_PROFILE_SQL = f"""
WITH {FIXES}, slots AS (
    SELECT imsi, isodow(ts)::INT AS day_of_week, hour(ts)::INT AS hour_of_day, {CELL},
           count(*) AS n_fixes
    FROM fixes GROUP BY ALL
)
SELECT imsi, day_of_week, hour_of_day, row_number() OVER (
           PARTITION BY imsi, day_of_week, hour_of_day ORDER BY n_fixes DESC, {CELL}
       )::INT AS place, {CELL}, n_fixes
FROM slots QUALIFY place <= 3
"""

HOME_WORK_CELLS_SQL = f"""
WITH {FIXES}, counted AS (
    SELECT imsi, {CELL}, {AT_NIGHT} AS at_home, count(*) AS n FROM fixes
    WHERE {AT_NIGHT} OR {IN_OFFICE_HOURS} GROUP BY ALL
), best AS (
    FROM counted QUALIFY row_number() OVER (PARTITION BY imsi, at_home ORDER BY n DESC, {CELL}) = 1
)
SELECT imsi, h.code AS home_code, h.lac AS home_lac, h.cellid AS home_cellid,
       coalesce(h.n, 0) AS home_fixes, w.code AS work_code, w.lac AS work_lac,
       w.cellid AS work_cellid, coalesce(w.n, 0) AS work_fixes
FROM (SELECT DISTINCT imsi FROM fixes)
LEFT JOIN (FROM best WHERE at_home) h USING (imsi)
LEFT JOIN (FROM best WHERE NOT at_home) w USING (imsi)
"""

SUBSCRIBER_PLACE_CLUSTERS_SQL = f"""
WITH RECURSIVE {POINTS}, spots AS MATERIALIZED (
    SELECT imsi, row_number() OVER (PARTITION BY imsi ORDER BY lat, lon)::INT AS spot_no, lat, lon,
           count(*) AS n_points, row_number() OVER (ORDER BY imsi, lat, lon) AS id
    FROM points GROUP BY imsi, lat, lon
), near AS MATERIALIZED (
    SELECT a.id AS src, b.id AS dst, b.n_points FROM spots a JOIN spots b USING (imsi)
    WHERE {build_distance_sql("a", "b")} <= 0.3
), cores AS (SELECT src AS id FROM near GROUP BY src HAVING sum(n_points) >= 5),
core_links AS MATERIALIZED (FROM near WHERE src IN (FROM cores) AND dst IN (FROM cores)),
{build_min_label_cte("clusters", "cores", "core_links")},
joined AS (SELECT src AS id, min(label) AS label FROM near JOIN clusters ON id = dst GROUP BY src)
SELECT s.* EXCLUDE id,
       CASE WHEN s.id IN (FROM cores) THEN 'core'
            WHEN label IS NOT NULL THEN 'border' ELSE 'noise' END AS spot_kind,
       leader.spot_no AS cluster_no
FROM spots s LEFT JOIN joined USING (id) LEFT JOIN spots leader ON leader.id = label
"""

FREQUENT_ROUTES_SQL = f"""
WITH {FIXES}, visits AS MATERIALIZED (
    SELECT imsi, ts::DATE AS utc_day, {CELL_LABEL} AS cell, row_number() OVER w AS step FROM fixes
    WINDOW w AS (PARTITION BY imsi, ts::DATE ORDER BY ts, {CELL})
    QUALIFY cell IS DISTINCT FROM lag(cell) OVER w
), followed AS (
    SELECT imsi, utc_day, a.cell || '>' || b.cell AS route, 2 AS n_cells
    FROM visits a JOIN visits b USING (imsi, utc_day) WHERE a.step < b.step
    UNION
    SELECT imsi, utc_day, a.cell || '>' || b.cell || '>' || c.cell, 3
    FROM visits a JOIN visits b USING (imsi, utc_day) JOIN visits c USING (imsi, utc_day)
    WHERE a.step < b.step AND b.step < c.step
)
SELECT route, n_cells, count(*) AS support FROM followed GROUP BY ALL HAVING support >= 10
"""

FREQUENT_CELL_SETS_SQL = f"""
WITH RECURSIVE {FIXES}, baskets AS MATERIALIZED (
    SELECT DISTINCT imsi, ts::DATE AS utc_day, [{CELL}] AS cell, {CELL_LABEL} AS label FROM fixes
), held(imsi, utc_day, last_cell, cells, n_cells) AS (
    SELECT imsi, utc_day, cell, label, 1 FROM baskets
    QUALIFY count(*) OVER (PARTITION BY label) >= 10
    UNION ALL
    SELECT imsi, utc_day, cell, cells || ',' || label, n_cells + 1
    FROM held JOIN baskets USING (imsi, utc_day) WHERE cell > last_cell
    QUALIFY count(*) OVER (PARTITION BY cells, label) >= 10
)
SELECT cells, n_cells, count(*) AS support FROM held GROUP BY ALL
"""

SAME_CELL_SET_SQL = f"""
WITH {FIXES}, members AS (
    SELECT 'night' AS set_kind, imsi, {CELL_LABEL} AS cell FROM fixes WHERE {AT_NIGHT}
    UNION SELECT 'weekday', imsi, {CELL_LABEL} FROM fixes WHERE isodow(ts) <= 5
), listed AS (SELECT set_kind, imsi, list(cell ORDER BY cell) AS cells FROM members GROUP BY ALL)
SELECT set_kind, imsi, min(imsi) OVER w AS group_id, count(*) OVER w AS n_members,
       len(cells) AS n_cells
FROM listed WHERE len(cells) >= 2 WINDOW w AS (PARTITION BY set_kind, cells) QUALIFY n_members >= 2
"""

EXACT_SIMILAR_CELL_SETS_SQL = f"""
WITH {FIXES}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY imsi) AS n
    FROM (SELECT DISTINCT imsi, {CELL} FROM fixes) QUALIFY n >= 5
)
SELECT x.imsi AS a, y.imsi AS b, count(*) AS n_shared, n_shared / (x.n + y.n - n_shared) AS jaccard
FROM sized x JOIN sized y USING ({CELL}) WHERE x.imsi < y.imsi
GROUP BY a, b, x.n, y.n HAVING jaccard >= 0.5
"""

SIM_CHANGE_SQL = f"""
WITH {FIXES}, {NIGHT_CELLS}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY imsi) AS n FROM night_cells
    JOIN (SELECT imsi, min(ts) >= {REPORT_START} AS is_new FROM fixes GROUP BY imsi) USING (imsi)
    QUALIFY n >= 2
), matched AS (
    SELECT x.imsi AS new_imsi, y.imsi AS old_imsi, count(*) / (x.n + y.n - count(*)) AS jaccard
    FROM sized x JOIN sized y USING ({CELL}) WHERE x.is_new AND NOT y.is_new
    GROUP BY new_imsi, old_imsi, x.n, y.n HAVING jaccard >= 0.5
), peers AS (SELECT DISTINCT imsi, peer FROM connections WHERE conn_type = 'GSM'),
apns AS (SELECT DISTINCT imsi, apn FROM connections WHERE conn_type = 'GPRS')
SELECT *,
       (SELECT count(*) FROM (FROM peers WHERE imsi = new_imsi)
        JOIN (FROM peers WHERE imsi = old_imsi) USING (peer)) AS shared_peers,
       (SELECT count(*) FROM (FROM apns WHERE imsi = new_imsi)
        JOIN (FROM apns WHERE imsi = old_imsi) USING (apn)) AS shared_apns
FROM matched
"""

WINDOW_NOVELTY_SQL = f"""
WITH {FIXES}, {CALLS}, {SESSIONS}, uses AS (
    SELECT src AS imsi, 'peer' AS item_kind, dst::VARCHAR AS item, ts FROM calls
    UNION ALL SELECT imsi, 'apn', apn, ts FROM sessions
    UNION ALL SELECT imsi, 'night_cell', {CELL_LABEL}, ts FROM fixes WHERE {AT_NIGHT}
)
SELECT imsi, item_kind, item, min(ts) AS first_ts
FROM (FROM uses WHERE ts::DATE BETWEEN DATE '2026-09-21' AND DATE '2026-09-27')
ANTI JOIN (FROM uses WHERE ts::DATE BETWEEN DATE '2026-09-14' AND DATE '2026-09-20')
USING (imsi, item_kind, item) GROUP BY ALL
"""
