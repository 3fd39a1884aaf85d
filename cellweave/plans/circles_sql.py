"""DuckDB SQL equivalents of the watchlist ego network jobs."""

from cellweave.plans.call_graph_sql import build_pagerank_ctes
from cellweave.plans.encounters_sql import CO_TRAVEL_SQL
from cellweave.plans.records_sql import CALL_GRAPH, CALLS

EGO_GRAPH_RANKS_SQL = f"""
WITH {CALL_GRAPH}, members AS MATERIALIZED (
    SELECT imsi AS part, imsi AS id FROM watchlist
    UNION SELECT src, dst FROM mutual JOIN watchlist ON imsi = src
), inside AS MATERIALIZED (
    SELECT a.part, src, dst
    FROM mutual JOIN members a ON a.id = src JOIN members b ON b.id = dst AND b.part = a.part
), corners AS (
    SELECT x.part, x.src FROM inside x JOIN inside y ON y.part = x.part AND y.src = x.src
    JOIN mutual z ON z.src = x.dst AND z.dst = y.dst WHERE x.dst < y.dst
), {build_pagerank_ctes("FROM inside", "SELECT part, id, (id = part)::INT AS start FROM members")}
SELECT part AS ego, id,
       (SELECT count(*) FROM inside e WHERE e.part = ranks.part AND src = id) AS degree,
       (SELECT count(*) FROM corners c WHERE c.part = ranks.part AND src = id) AS triangles,
       if(count(*) OVER (PARTITION BY part) = 1, 1, r) AS score
FROM ranks
"""

EGO_CONTACT_CIRCLES_SQL = f"""
WITH {CALLS}, pairs AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, 'call' AS kind
    FROM calls GROUP BY a, b HAVING count(DISTINCT src) = 2 AND sum(seconds) >= 60
    UNION ALL SELECT a, b, 'place' FROM ({CO_TRAVEL_SQL})
), tied AS MATERIALIZED (SELECT unnest([a, b]) AS src, unnest([b, a]) AS dst, kind FROM pairs),
walks AS (
    SELECT src AS ego, dst AS id, 1 AS n, kind, NULL AS via FROM tied
    UNION ALL
    SELECT x.src, y.dst, 2, if(x.kind = y.kind, x.kind, 'mixed'), x.dst
    FROM tied x JOIN tied y ON x.dst = y.src AND y.dst <> x.src
)
SELECT ego, id, min(n) AS hops, min(n) FILTER (kind = 'call') AS call_hops,
       min(n) FILTER (kind = 'place') AS place_hops, count(DISTINCT via) AS n_common
FROM walks WHERE ego IN (SELECT imsi FROM watchlist) GROUP BY ALL
"""
