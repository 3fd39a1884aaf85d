"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries.

All SQL in this package expects the input tables to be registered as views and a UTC time zone.
"""

CELL = "code, lac, cellid"
CELL_LABEL = "concat_ws(':', code, lac, cellid)"
AT_NIGHT = "(hour(ts) >= 22 OR hour(ts) < 6)"
IN_OFFICE_HOURS = "(isodow(ts) <= 5 AND hour(ts) BETWEEN 9 AND 17)"
REPORT_START = "TIMESTAMPTZ '2026-09-21 00:00:00+00'"


def build_distance_sql(left_alias: str, right_alias: str) -> str:
    """Build an expression for the distance in km between two table aliases' ``lat``/``lon``."""
    return f"sqrt(pow(111.32 * ({left_alias}.lat - {right_alias}.lat), 2) + pow(62.65 * ({left_alias}.lon - {right_alias}.lon), 2))"


def build_baseline_sql(history_sql: str, group_cols: str) -> str:
    """Build a query for baseline statistics of ``v`` in ``history_sql`` per ``group_cols``.

    The query returns the row count (``n_history``), median (``m``), median absolute deviation
    (``mad``) and scale (``s``, the MAD with a lower bound of 0.05).
    """
    return f"""
        SELECT {group_cols}, count(*)::INT AS n_history, m, median(abs(v - m)) AS mad,
               greatest(0.05, mad) AS s
        FROM (SELECT *, median(v) OVER (PARTITION BY {group_cols}) AS m FROM ({history_sql}))
        GROUP BY {group_cols}, m
    """


def build_min_label_cte(cte_name: str, vertices: str, edges: str) -> str:
    """Build a recursive CTE ``(id, label)`` propagating minimum ids along ``edges(src, dst)``."""
    return f"""
        {cte_name}(id, label) USING KEY (id) AS (
            SELECT id, id FROM {vertices}
            UNION ALL
            SELECT l.dst, min(sent.label) FROM {cte_name} sent JOIN {edges} l ON l.src = sent.id
            JOIN recurring.{cte_name} held ON held.id = l.dst
            WHERE sent.label < held.label GROUP BY l.dst
        )
    """


FIXES = f"""
fixes AS (
    SELECT DISTINCT imsi, ts, {CELL} FROM positions
    WHERE imsi IS NOT NULL AND code IS NOT NULL AND lac IS NOT NULL AND cellid IS NOT NULL
)"""

POINTS = """
points AS (
    SELECT DISTINCT imsi, ts, lat, lon FROM positions
    WHERE imsi IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
)"""

NIGHT_CELLS = (
    f"night_cells AS (SELECT DISTINCT imsi, {CELL} FROM fixes WHERE {AT_NIGHT})"
)

RANKED_CELLS = f"""
ranked_cells AS (
    SELECT imsi, row_number() OVER (PARTITION BY imsi ORDER BY n DESC, {CELL})::INT AS place,
           {CELL}, n AS n_fixes, n / sum(n) OVER (PARTITION BY imsi) AS fix_share
    FROM (SELECT imsi, {CELL}, count(*) AS n FROM fixes GROUP BY ALL)
)"""

CALLS = """
calls AS (
    SELECT DISTINCT conn_id, imsi AS src, peer AS dst, ts, service,
           greatest(coalesce(duration_s, 0), 0) AS seconds
    FROM connections WHERE conn_type = 'GSM' AND imsi <> peer
)"""

SESSIONS = """
sessions AS (
    SELECT DISTINCT * FROM connections
    WHERE conn_type = 'GPRS' AND imsi IS NOT NULL AND apn IS NOT NULL
)"""

CALL_GRAPH = f"""{CALLS},
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM calls),
links AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
mutual AS (SELECT src, dst FROM edges INTERSECT SELECT dst, src FROM edges),
vertices AS MATERIALIZED (
    SELECT src AS id FROM links UNION SELECT imsi FROM connections WHERE imsi IS NOT NULL
)"""

TRIANGLES = """
triangles AS (
    SELECT x.src AS id, count(*) AS triangles
    FROM links x JOIN links y ON x.dst = y.src JOIN links z ON y.dst = z.src AND z.dst = x.src
    WHERE y.src < y.dst GROUP BY ALL
)"""

HOURLY_COUNTERS = """
readings AS (
    SELECT station_id, hour_start, uniq_conn AS x, received_at FROM station_hours
    WHERE uniq_conn >= 0
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_start ORDER BY received_at DESC, uniq_conn DESC
    ) = 1
)"""

LOCATED_CONNECTIONS = f"""{FIXES},
records AS (SELECT DISTINCT * FROM connections),
located AS (
    SELECT r.*, f.ts AS fix_ts, {CELL}
    FROM records r JOIN fixes f
      ON f.imsi = r.imsi AND epoch_us(r.ts) - epoch_us(f.ts) BETWEEN 0 AND 7200e6
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY f.ts DESC, {CELL}) = 1
)"""
