"""DuckDB reference query for the mobility report over the default report window."""

from cellweave.plans.encounters_sql import CO_TRAVEL_SQL
from cellweave.plans.mobility_sql import CELL_STAYS_SQL
from cellweave.plans.origins_sql import CONNECTION_ORIGINS_SQL
from cellweave.plans.records_sql import CELL

_IN_WINDOW = (
    "ts >= TIMESTAMPTZ '2026-09-22 01:00:00' AND ts < TIMESTAMPTZ '2026-09-25 13:00:00'"
)

WINDOW_MOBILITY_REPORT_SQL = f"""
WITH seen AS (FROM positions WHERE {_IN_WINDOW}), stayed AS (
    SELECT imsi, count(DISTINCT ({CELL})) AS n_cells, count(*) AS n_stays
    FROM ({CELL_STAYS_SQL.replace("FROM positions", "FROM seen")}) GROUP BY imsi
), connected AS (
    SELECT imsi, count(*) AS n_connections, count(fix_ts) AS n_located
    FROM ({CONNECTION_ORIGINS_SQL}) WHERE imsi IS NOT NULL AND {_IN_WINDOW} GROUP BY imsi
), accompanied AS (
    SELECT imsi, count(*) AS n_companions
    FROM ({CO_TRAVEL_SQL.replace("FROM positions", "FROM seen")}), unnest([a, b]) AS ends(imsi)
    GROUP BY imsi
)
SELECT imsi, coalesce(COLUMNS('^n_'), 0)
FROM stayed FULL JOIN connected USING (imsi) FULL JOIN accompanied USING (imsi)
"""
