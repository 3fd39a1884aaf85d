"""DuckDB reference queries for the geospatial jobs."""

from cellweave.functions.geo import GEOHASH_ALPHABET
from cellweave.plans.records_sql import POINTS, build_distance_sql
from cellweave.plans.warehouse_sql import STATION_LOAD_DAILY_TABLE_SQL

_VISIT_AGGREGATES = (
    "imsi, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts"
)

LANDMARK_DISTANCES_SQL = f"""
SELECT id AS station_id, zone_id, {build_distance_sql("s", "z")} AS km,
       row_number() OVER (PARTITION BY id ORDER BY km, zone_id)::INT AS place
FROM base_stations s, zones z
"""

STATION_ZONES_SQL = f"""
SELECT id AS station_id, zone_id, coalesce(zone_name, 'elsewhere') AS zone_name,
       {build_distance_sql("s", "z")} AS km
FROM base_stations s LEFT JOIN zones z ON {build_distance_sql("s", "z")} < radius_km
QUALIFY row_number() OVER (PARTITION BY id ORDER BY priority, zone_id) = 1
"""

NEIGHBOUR_CELLS_SQL = f"""
SELECT x.id AS a, y.id AS b, {build_distance_sql("x", "y")} AS km
FROM base_stations x, base_stations y WHERE x.id < y.id AND km <= 1
"""

RADIUS_VISITORS_SQL = f"""
WITH {POINTS}
SELECT zone_id, {_VISIT_AGGREGATES} FROM points p JOIN zones z ON {build_distance_sql("p", "z")} < radius_km GROUP BY ALL
"""

GEOFENCE_VISITORS_SQL = f"""
WITH {POINTS}, sides AS (
    SELECT fence_id, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q FROM geofences
    WHERE len(ring) >= 3 AND len(list_filter(ring, lambda c: c.lat IS NULL OR c.lon IS NULL)) = 0
), inside AS (
    SELECT fence_id, lat, lon FROM (SELECT DISTINCT lat, lon FROM points), sides
    WHERE (p.lat > lat) <> (q.lat > lat)
      AND lon < p.lon + (lat - p.lat) / (q.lat - p.lat) * (q.lon - p.lon)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT fence_id, {_VISIT_AGGREGATES} FROM points JOIN inside USING (lat, lon) GROUP BY ALL
"""

GEOHASH_DENSITY_SQL = f"""
WITH RECURSIVE {POINTS}, halved(lat, lon, n, bits, south, west) AS (
    SELECT DISTINCT lat, lon, 0, 0::BIGINT, -90::DOUBLE, -180::DOUBLE FROM points
    UNION ALL
    SELECT lat, lon, n + 1, 4 * bits + 2 * (lon >= mid_lon)::INT + (lat >= mid_lat)::INT,
           if(lat >= mid_lat, mid_lat, south), if(lon >= mid_lon, mid_lon, west)
    FROM (SELECT *, south + 90 / 2 ^ n AS mid_lat, west + 180 / 2 ^ n AS mid_lon FROM halved)
    WHERE n < 15
), spelt AS (
    SELECT lat, lon, string_agg(
        '{GEOHASH_ALPHABET}'[(bits >> (5 * i)) % 32 + 1], '' ORDER BY i DESC
    ) AS geohash
    FROM halved, range(6) AS digits(i) WHERE n = 15 GROUP BY ALL
)
SELECT geohash, count(*) AS n_points, count(DISTINCT imsi) AS n_subscribers
FROM points JOIN spelt USING (lat, lon) GROUP BY ALL
"""

STATION_HOTSPOTS_SQL = f"""
WITH days AS (
    SELECT *, count(*) OVER w AS n, avg(uniq_ident) OVER w AS mean,
           stddev_pop(uniq_ident) OVER w AS sd, count(DISTINCT uniq_ident) OVER w AS n_values
    FROM ({STATION_LOAD_DAILY_TABLE_SQL}) WINDOW w AS (PARTITION BY utc_day)
)
SELECT utc_day, a.id AS station_id, a.uniq_ident, count(*) AS n_neighbours,
       CASE WHEN n_neighbours < a.n AND a.n_values > 1 THEN
           (sum(b.uniq_ident) - a.mean * n_neighbours)
           / (a.sd * sqrt((a.n * n_neighbours - n_neighbours ^ 2) / (a.n - 1))) END AS gi_star
FROM days a JOIN days b USING (utc_day) WHERE {build_distance_sql("a", "b")} <= 1
GROUP BY utc_day, a.id, a.uniq_ident, a.n, a.mean, a.sd, a.n_values
"""
