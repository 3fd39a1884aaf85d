"""DuckDB reference query for the watchlist subscriber summary."""

from cellweave.plans.mobility_sql import IMPOSSIBLE_TRAVEL_STEPS, WINDOW_NOVELTY_SQL
from cellweave.plans.records_sql import CALLS, CELL, CELL_LABEL, LOCATED_CONNECTIONS

_IN_WEEK = "::DATE BETWEEN DATE '2026-09-21' AND DATE '2026-09-27'"

SUBSCRIBER_SUMMARY_SQL = f"""
WITH {LOCATED_CONNECTIONS}, {CALLS}, {IMPOSSIBLE_TRAVEL_STEPS}, novelties AS MATERIALIZED ({WINDOW_NOVELTY_SQL}),
made AS (FROM records WHERE ts{_IN_WEEK}),
seen AS (FROM fixes WHERE ts{_IN_WEEK}),
answered AS (
    SELECT src AS imsi, dst FROM calls WHERE ts{_IN_WEEK}
    INTERSECT SELECT dst, src FROM calls WHERE ts{_IN_WEEK}
)
SELECT w.imsi,
    (SELECT count(*) FROM made WHERE imsi = w.imsi AND conn_type = 'GSM') AS n_gsm,
    (SELECT count(*) FROM made WHERE imsi = w.imsi AND conn_type = 'GPRS') AS n_gprs,
    (SELECT count(*) FROM located WHERE imsi = w.imsi AND ts{_IN_WEEK}) AS n_located,
    (SELECT count(*) FROM seen WHERE imsi = w.imsi) AS n_fixes,
    (SELECT {CELL_LABEL} FROM seen WHERE imsi = w.imsi
     GROUP BY {CELL} ORDER BY count(*) DESC, {CELL} LIMIT 1) AS top_cell,
    (SELECT count(*) FROM teleports
     WHERE imsi = w.imsi AND from_ts{_IN_WEEK} AND to_ts{_IN_WEEK}) AS n_teleports,
    (SELECT count(*) FROM answered WHERE imsi = w.imsi) AS n_mutual,
    (SELECT count(*) FROM novelties WHERE imsi = w.imsi AND item_kind = 'peer') AS new_peers,
    (SELECT count(*) FROM novelties WHERE imsi = w.imsi AND item_kind = 'apn') AS new_apns,
    (SELECT count(*) FROM novelties
     WHERE imsi = w.imsi AND item_kind = 'night_cell') AS new_night_cells
FROM (SELECT DISTINCT imsi FROM watchlist) w
"""
