"""DuckDB SQL equivalents of the call graph jobs."""

from cellweave.plans.records_sql import (
    AT_NIGHT,
    CALL_GRAPH,
    CALLS,
    CELL,
    FIXES,
    NIGHT_CELLS,
    SESSIONS,
    TRIANGLES,
    build_min_label_cte,
)


def build_pagerank_ctes(edges_sql: str, vertices_sql: str) -> str:
    """Build CTEs for ten PageRank iterations, ending in ``ranks(part, id, r)``.

    ``edges_sql`` selects ``(part, src, dst)`` and ``vertices_sql`` selects ``(part, id, start)``.
    ``start`` is the initial rank, and each iteration adds ``0.15 * start`` as the reset term.
    """
    ctes = [
        f"shares AS (SELECT *, count(*) OVER (PARTITION BY part, src) AS degree FROM ({edges_sql}))",
        f"ranks_0 AS MATERIALIZED (SELECT part, id, start::DOUBLE AS r FROM ({vertices_sql}))",
    ]
    ctes += [f"""ranks_{iteration + 1} AS MATERIALIZED (
            SELECT part, id, sum(r) AS r FROM (
                SELECT part, id, 0.15 * r AS r FROM ranks_0
                UNION ALL
                SELECT e.part, dst, 0.85 * r / degree
                FROM shares e JOIN ranks_{iteration} v ON v.part = e.part AND v.id = e.src
            ) GROUP BY ALL
        )""" for iteration in range(10)]
    return ", ".join([*ctes, "ranks AS (SELECT * FROM ranks_10)"])


def build_label_propagation_ctes(edge_table: str) -> str:
    """Build five label propagation steps over ``edge_table(src, dst)``, ending in ``labels_5``."""
    ctes = [f"""labels_{iteration + 1} AS MATERIALIZED (
            SELECT id, coalesce(won.label, own.label) AS label FROM labels_{iteration} own LEFT JOIN (
                SELECT dst AS id, label FROM {edge_table} JOIN labels_{iteration} ON id = src
                GROUP BY dst, label
                QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, label) = 1
            ) won USING (id)
        )""" for iteration in range(5)]
    return ", ".join(["labels_0 AS (SELECT id, id AS label FROM vertices)", *ctes])


def _build_kcore_ctes(edge_table: str) -> str:
    """Build k-core decomposition CTEs, ending in ``cores(id, kcore)``.

    Repeatedly removes vertices of degree at most k, increasing k when there are none to remove.
    ``edge_table`` must be symmetric.
    """
    return f"""
        peeling(src, dst, k) AS (
            SELECT src, dst, 0::BIGINT FROM {edge_table}
            UNION ALL
            SELECT src, dst, greatest(k, weakest) FROM (
                SELECT *, min(degree) OVER () AS weakest FROM (
                    SELECT *, least(count(*) OVER (PARTITION BY src),
                                    count(*) OVER (PARTITION BY dst)) AS degree
                    FROM peeling
                )
            ) WHERE degree > k
        ),
        cores AS (SELECT src AS id, max(k)::INT AS kcore FROM peeling GROUP BY ALL)
    """


_DEGREES = """
degrees AS (
    SELECT id, (SELECT count(*) FROM edges WHERE src = id) AS out_degree,
           (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
           (SELECT count(*) FROM mutual WHERE src = id) AS n_mutual
    FROM vertices
)"""

_ANCHORS = """
anchors AS (SELECT DISTINCT id, anchor_kind FROM vertices JOIN graph_anchors ON id = imsi),
sources AS (SELECT id FROM anchors WHERE anchor_kind = 'source'),
landmarks AS (SELECT id FROM anchors WHERE anchor_kind = 'landmark')"""

_WALKS = """
walks(src, dst, path) AS (
    SELECT id, id, [id] FROM sources
    UNION ALL
    SELECT w.src, e.dst, list_append(path, e.dst) FROM walks w JOIN edges e ON e.src = w.dst
    WHERE len(path) <= 5 AND NOT list_contains(path, e.dst)
)"""

_CYCLES = """
rising(id, tip, path) AS (
    SELECT id, id, [id] FROM vertices
    UNION ALL
    SELECT id, dst, list_append(path, dst) FROM rising JOIN edges ON src = tip
    WHERE len(path) < 6 AND dst > id AND NOT list_contains(path, dst)
),
rings AS (SELECT id, path FROM rising JOIN edges ON src = tip AND dst = id)"""

CALL_PATHS_REPORT_SQL = f"""
WITH RECURSIVE {CALL_GRAPH}, {_DEGREES}, {_ANCHORS},
reach(id, landmark, hops) USING KEY (id, landmark) AS (
    SELECT id, id, 0 FROM landmarks
    UNION ALL
    SELECT DISTINCT e.src, r.landmark, r.hops + 1 FROM reach r JOIN edges e ON e.dst = r.id
    ANTI JOIN recurring.reach seen ON seen.id = e.src AND seen.landmark = r.landmark
), listed AS (
    SELECT id, list({{'landmark': landmark, 'hops': hops}} ORDER BY landmark) AS distances
    FROM reach GROUP BY id
)
SELECT id, in_degree + out_degree AS degree, in_degree, out_degree, n_mutual,
       coalesce(distances, []) AS distances
FROM degrees LEFT JOIN listed USING (id)
"""

CALL_COMMUNITIES_REPORT_SQL = f"""
WITH RECURSIVE {CALL_GRAPH}, {TRIANGLES},
{build_pagerank_ctes("SELECT 0 AS part, * FROM edges", "SELECT 0 AS part, id, 1 AS start FROM vertices")},
{build_min_label_cte("weak", "vertices", "links")},
onward AS MATERIALIZED (FROM edges WHERE dst IN (SELECT src FROM edges)),
reach(src, dst) AS (
    SELECT id, id FROM vertices
    UNION SELECT r.src, e.dst FROM reach r JOIN onward e ON e.src = r.dst
), strong AS MATERIALIZED (
    SELECT src AS id, min(dst) AS strong_component
    FROM (SELECT src, dst FROM reach INTERSECT SELECT dst, src FROM reach) GROUP BY ALL
), inside AS (
    SELECT src, dst FROM edges JOIN strong a ON a.id = src JOIN strong b ON b.id = dst
    WHERE a.strong_component = b.strong_component
), votes AS MATERIALIZED (SELECT * FROM (FROM inside UNION ALL SELECT dst, src FROM inside)),
{build_label_propagation_ctes("votes")}
SELECT id, r / avg(r) OVER () AS pagerank, weak.label AS component, strong_component,
       labels_5.label AS community, coalesce(triangles.triangles, 0) AS triangles
FROM ranks JOIN weak USING (id) JOIN strong USING (id) JOIN labels_5 USING (id)
LEFT JOIN triangles USING (id)
"""

CALL_STRUCTURE_REPORT_SQL = f"""
WITH RECURSIVE {CALL_GRAPH}, {_CYCLES}, {_build_kcore_ctes("links")}, through AS (
    SELECT id, count(*) AS n_cycles, min(n)::INT AS shortest_cycle
    FROM (SELECT unnest(path) AS id, len(path) AS n FROM rings) GROUP BY id
)
SELECT id, coalesce(kcore, 0) AS kcore, coalesce(n_cycles, 0) AS n_cycles, shortest_cycle
FROM vertices LEFT JOIN cores USING (id) LEFT JOIN through USING (id)
"""

# Covers 21 to 24 September, inclusive.
STORED_GRAPH_REPORT_SQL = f"""
WITH RECURSIVE in_window AS (
    FROM connections WHERE ts::DATE BETWEEN DATE '2026-09-21' AND DATE '2026-09-24'
), {CALL_GRAPH.replace("FROM connections", "FROM in_window")}, {TRIANGLES}, {_DEGREES},
ends AS MATERIALIZED (
    SELECT id, count(*) AS n_calls FROM (SELECT unnest([src, dst]) AS id FROM calls) GROUP BY id
),
{build_pagerank_ctes("SELECT 0 AS part, * FROM edges", "SELECT 0 AS part, id, 1 AS start FROM ends")},
{build_min_label_cte("weak", "ends", "links")}
SELECT id, out_degree, in_degree, n_calls, r / avg(r) OVER () AS pagerank, label AS component,
       coalesce(triangles.triangles, 0) AS triangles
FROM ends JOIN degrees USING (id) JOIN ranks USING (id) JOIN weak USING (id)
LEFT JOIN triangles USING (id)
"""

CALL_EDGES_SQL = f"""
WITH {CALLS}
SELECT src, dst, count(*) AS n_calls, count(*) FILTER (service = 'sms') AS n_sms,
       sum(seconds)::BIGINT AS total_s
FROM calls GROUP BY ALL
"""

MUTUAL_PAIRS_SQL = f"""
WITH counted AS ({CALL_EDGES_SQL})
SELECT x.src AS a, x.dst AS b, x.n_calls AS calls_ab, y.n_calls AS calls_ba
FROM counted x JOIN counted y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
"""

CALL_RECIPROCITY_SQL = f"""
WITH {CALL_GRAPH}, {_DEGREES}
SELECT *, n_mutual / nullif(out_degree, 0) AS reciprocity
FROM degrees WHERE in_degree + out_degree > 0
"""

CALL_DEGREE_DISTRIBUTION_SQL = f"""
WITH {CALL_GRAPH}, {_DEGREES}, stacked AS (
    SELECT unnest(['in', 'out', 'both']) AS direction,
           unnest([in_degree, out_degree, in_degree + out_degree]) AS degree
    FROM degrees
)
SELECT direction, degree, count(*) AS n_vertices FROM stacked WHERE degree > 0 GROUP BY ALL
"""

SHORTEST_CALL_CHAINS_SQL = f"""
WITH RECURSIVE {CALL_GRAPH}, {_ANCHORS}, {_WALKS}
SELECT src, dst, (len(path) - 1)::INT AS hops, array_to_string(path, '>') AS chain
FROM walks JOIN landmarks ON id = dst QUALIFY hops = min(hops) OVER (PARTITION BY src, dst)
"""

FIRST_CALL_CHAINS_SQL = f"""
WITH RECURSIVE {CALL_GRAPH}, {_ANCHORS}, {_WALKS}
SELECT src, dst, (len(path) - 1)::INT AS hops, array_to_string(path, '>') AS chain FROM walks
WHERE dst IN (FROM landmarks EXCEPT FROM sources) QUALIFY hops = min(hops) OVER ()
"""

WATCHLIST_FRAUD_CHAINS_SQL = f"""
WITH RECURSIVE {CALL_GRAPH}, sources AS (SELECT DISTINCT imsi AS id FROM watchlist), {_WALKS}
SELECT src, dst, (len(path) - 1)::INT AS hops, array_to_string(path, '>') AS chain FROM walks
WHERE dst IN (SELECT imsi FROM fraud_verdicts WHERE is_fraud EXCEPT SELECT id FROM sources)
QUALIFY hops = min(hops) OVER (PARTITION BY src)
"""

CALL_CYCLES_SQL = f"""
WITH RECURSIVE {CALL_GRAPH}, {_CYCLES}
SELECT id, array_to_string(path, '>') AS chain, len(path)::INT AS n_edges FROM rings
"""

COMMUNITY_MEMBERS_SQL = f"""
WITH {CALL_GRAPH}, {build_label_propagation_ctes("mutual")}
SELECT label AS community, count(*) AS n_members, list(id ORDER BY id) AS members
FROM labels_5 GROUP BY label
"""

_SEEDED_EDGES = "SELECT id AS part, src, dst FROM sources, edges"

PERSONALIZED_PAGERANK_SQL = f"""
WITH {CALL_GRAPH}, {_ANCHORS},
{build_pagerank_ctes(_SEEDED_EDGES, "SELECT id AS part, id, 1 AS start FROM sources")}
SELECT part AS src, id, r / sum(r) OVER (PARTITION BY part) AS score FROM ranks
"""

DAILY_CALL_PAGERANK_SQL = f"""
WITH {CALLS}, talk AS (
    SELECT part, id, 1 AS start, sum(seconds)::BIGINT AS total_s
    FROM (SELECT ts::DATE AS part, unnest([src, dst]) AS id, seconds FROM calls) GROUP BY ALL
), {build_pagerank_ctes("SELECT DISTINCT ts::DATE AS part, src, dst FROM calls", "FROM talk")}
SELECT part AS utc_day, id, r / avg(r) OVER (PARTITION BY part) AS pagerank, total_s
FROM ranks JOIN talk USING (part, id)
"""

EGO_EDGES_SQL = f"""
WITH RECURSIVE {CALLS}, tied AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, sum(seconds)::BIGINT AS total_s
    FROM calls GROUP BY ALL HAVING count(DISTINCT src) = 2 AND total_s >= 60
), walks(ego, id, hops) AS (
    SELECT imsi, imsi, 0 FROM watchlist
    UNION
    SELECT ego, if(id = a, b, a), hops + 1 FROM walks JOIN tied ON id IN (a, b) WHERE hops < 2
), circles AS (SELECT ego, id, min(hops) AS hops FROM walks GROUP BY ALL)
SELECT x.ego, a, b, x.hops AS hops_a, y.hops AS hops_b, total_s
FROM tied JOIN circles x ON x.id = a JOIN circles y ON y.id = b AND y.ego = x.ego
"""

EGO_MOTIFS_SQL = f"""
WITH {CALL_GRAPH}, leaves AS (
    SELECT src, dst FROM edges EXCEPT SELECT src, dst FROM mutual
    EXCEPT SELECT x.src, y.dst FROM links x JOIN links y ON x.dst = y.src
), rings AS (
    SELECT x.src FROM edges x JOIN edges y ON x.dst = y.src
    JOIN edges z ON y.dst = z.src AND z.dst = x.src
)
SELECT ego, (SELECT count(*) FROM links WHERE src = ego) AS n_neighbours,
       (SELECT count(*) FROM mutual WHERE src = ego) AS n_callbacks,
       (SELECT count(*) FROM leaves WHERE src = ego) AS n_star_leaves,
       (SELECT count(*) FROM rings WHERE src = ego) AS n_rings
FROM (SELECT DISTINCT imsi AS ego FROM watchlist)
"""

COMPONENT_TAIL_SQL = f"""
WITH RECURSIVE {CALL_GRAPH}, ends AS (SELECT DISTINCT src AS id FROM links),
{build_min_label_cte("weak", "ends", "links")}, sizes AS (
    SELECT label, count(DISTINCT id) AS n_members, count(dst) AS n_edges
    FROM weak LEFT JOIN edges ON src = id GROUP BY label
    QUALIFY row_number() OVER (ORDER BY n_members DESC, label) > 1
)
SELECT id, label AS component, n_members, n_edges FROM weak JOIN sizes USING (label)
"""

STAR_OR_CLIQUE_SQL = f"""
WITH {CALL_GRAPH}, {TRIANGLES}, counted AS (
    SELECT id, degree, coalesce(triangles.triangles, 0) AS triangles
    FROM (SELECT src AS id, count(*) AS degree FROM links GROUP BY ALL)
    LEFT JOIN triangles USING (id)
)
SELECT *, triangles / nullif(degree * (degree - 1) / 2, 0) AS clustering,
       CASE WHEN degree >= 10 AND triangles = 0 THEN 'star'
            WHEN clustering = 1 THEN 'clique' ELSE 'mixed' END AS shape
FROM counted
"""

STABLE_CORE_SQL = f"""
WITH RECURSIVE {CALLS}, lasting AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b FROM calls GROUP BY a, b
    HAVING count(DISTINCT src) = 2 AND count(DISTINCT yearweek(ts)) >= 2
), tied AS (SELECT unnest([a, b]) AS src, unnest([b, a]) AS dst FROM lasting), {_build_kcore_ctes("tied")}
SELECT id, count(*) AS n_ties, kcore FROM cores JOIN tied ON src = id GROUP BY ALL
"""

SHARED_CONTACTS_SQL = f"""
WITH {CALL_GRAPH}, {SESSIONS}, items AS (
    SELECT src AS imsi, 'peer' AS item_kind, dst::VARCHAR AS item FROM edges
    UNION SELECT imsi, 'apn', apn FROM sessions
)
SELECT src AS a, dst AS b, item_kind, item FROM links JOIN items ON imsi = src WHERE src < dst
INTERSECT
SELECT src, dst, item_kind, item FROM links JOIN items ON imsi = dst
"""

HOUSEHOLDS_SQL = f"""
WITH RECURSIVE {CALL_GRAPH}, {FIXES}, {NIGHT_CELLS}, tied AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM night_cells x JOIN night_cells y USING ({CELL})
    JOIN mutual ON src = x.imsi AND dst = y.imsi
), {build_min_label_cte("grouped", "vertices", "tied")}
SELECT id AS imsi, label AS household, count(*) OVER (PARTITION BY label) AS n_members
FROM grouped QUALIFY n_members >= 3
"""

MASS_DIALERS_SQL = f"""
WITH {CALL_GRAPH}
SELECT c.src AS imsi, count(*) AS n_night_calls, count(DISTINCT c.dst) AS n_night_peers,
       count(DISTINCT back.src) AS n_called_back, n_called_back / n_night_peers AS reciprocity
FROM calls c LEFT JOIN edges back ON back.src = c.dst AND back.dst = c.src
WHERE {AT_NIGHT} GROUP BY c.src
HAVING n_night_peers >= 100 AND 20 * n_called_back <= n_night_peers
"""
