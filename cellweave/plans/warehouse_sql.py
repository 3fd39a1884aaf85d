"""DuckDB reference queries for the warehouse jobs."""

from cellweave.plans.records_sql import CELL, FIXES

_DAILY_LOAD = f"""
daily_load AS (
    SELECT ts::DATE AS utc_day, id, lat, lon,
           count(*) AS n_gprs, count(DISTINCT identificator) AS uniq_ident
    FROM gprs_data JOIN base_stations USING ({CELL}) GROUP BY ALL
)"""

_TRAFFIC = f"""
traffic AS (
    SELECT {CELL}, count(*) AS gprs_rows, count(DISTINCT identificator) AS uniq_ident
    FROM gprs_data GROUP BY ALL
)"""

STATION_LOAD_DAILY_TABLE_SQL = f"WITH {_DAILY_LOAD} SELECT * FROM daily_load"

STATION_LOAD_SQL = f"""
WITH {_DAILY_LOAD} SELECT * EXCLUDE utc_day FROM daily_load WHERE utc_day = DATE '2026-09-21'
"""

WAREHOUSE_INIT_SQL = f"""
SELECT 'gprs_data' AS object_name, strftime(ts, '%Y%m%d') AS stored_day, count(*) AS n_rows
FROM gprs_data GROUP BY stored_day
UNION ALL SELECT 'base_stations', 'all', count(*) FROM base_stations
UNION ALL SELECT 'bs_load', 'all', count(*) FROM ({STATION_LOAD_SQL})
"""

CATALOG_PREVIEW_SQL = f"""
WITH {_TRAFFIC}
SELECT 'stations' AS listing, row_number() OVER (ORDER BY id)::INT AS row_no, *
FROM base_stations QUALIFY row_no <= 20
UNION ALL BY NAME
SELECT 'top_cells' AS listing, row_number() OVER (ORDER BY gprs_rows DESC, {CELL})::INT AS row_no, *
FROM traffic QUALIFY row_no <= 15
UNION ALL BY NAME
SELECT 'total' AS listing, 1 AS row_no, count(*) AS gprs_rows FROM gprs_data
"""

CELL_TRAFFIC_SQL = f"""
WITH {_TRAFFIC}
SELECT traffic.*, id AS station_id FROM traffic LEFT JOIN base_stations USING ({CELL})
"""

TOP_CELLS_BY_SUBSCRIBERS_SQL = f"""
WITH {FIXES}, crowds AS (
    SELECT ts::DATE AS utc_day, {CELL}, count(DISTINCT imsi) AS n_subscribers, count(*) AS n_fixes
    FROM fixes GROUP BY ALL
)
SELECT utc_day,
       row_number() OVER (PARTITION BY utc_day ORDER BY n_subscribers DESC, {CELL})::INT AS place,
       {CELL}, n_subscribers, n_fixes
FROM crowds QUALIFY place <= 15
"""

HOURLY_STATION_LOAD_SQL = f"""
WITH counted AS (
    SELECT id AS station_id, date_trunc('hour', ts) AS hour_start,
           count(DISTINCT identificator) AS x
    FROM gprs_data JOIN base_stations USING ({CELL}) GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS h
    FROM gprs_data
), observed AS (
    SELECT DISTINCT station_id, h AS hour_start FROM station_uptime JOIN hours
      ON h >= up_from AND (up_to IS NULL OR h + INTERVAL 1 HOUR <= up_to)
)
SELECT station_id, hour_start, isodow(hour_start)::INT AS day_of_week,
       hour(hour_start)::INT AS hour_of_day, lat, lon, coalesce(x, 0) AS x
FROM counted FULL JOIN observed USING (station_id, hour_start)
JOIN base_stations ON id = station_id
"""

EXACT_AREA_SUBSCRIBERS_SQL = """
SELECT code, lac, coalesce(utc_day, 'all') AS time_span,
       count(*) AS n_rows, count(DISTINCT imsi) AS n_subscribers
FROM (SELECT *, strftime(ts, '%Y-%m-%d') AS utc_day FROM positions)
WHERE imsi IS NOT NULL AND code IS NOT NULL AND lac IS NOT NULL
GROUP BY GROUPING SETS ((code, lac, utc_day), (code, lac))
"""
