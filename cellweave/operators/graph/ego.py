"""Ego networks: the neighbourhoods of selected vertices (egos), computed in the same Spark jobs.

A hub adds all its links to every nearby ego network, so walks can far outnumber edges. Join output
sizes are therefore estimated up front and used to choose the number of partitions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.rows import explode_pairs
from cellweave.operators.graph.model import (
    Graph,
    to_bidirectional_edges,
    order_endpoints,
)
from cellweave.operators.graph.pagerank import rooted_pagerank
from cellweave.operators.graph.triangles import count_triangles
from cellweave.operators.skew import (
    repartition_by_row_count,
    join_dimension,
    estimate_join_size,
    merge_join,
    salted_join,
    get_rows_per_task,
    estimate_num_partitions,
)
from cellweave.parallel import run_concurrently
from cellweave.sources.scratch import materialize

# Salting threshold: the link count at which a vertex's links are split across tasks.
LINKS_PER_SHARD = 2_000
# An ego network's links into a single hub are sharded so that this many shards fill one task.
HUB_SHARDS_PER_TASK = 20


def find_ego_links(
    graph: Graph, egos: DataFrame, hops: int = 1, details: DataFrame | None = None
) -> DataFrame:
    """Return ``ego, a, b, hops_a, hops_b`` for links ``a < b`` with both endpoints within ``hops``.

    ``egos`` holds the ego vertices in ``id``. Direction is ignored, so prune the edges first.
    ``details`` holds extra link columns, keyed by ``a < b``. It is joined once per link, before
    the link is replicated for every ego network that contains it.
    """
    ego_members = egos.selectExpr("id AS ego", "id", "0 AS hops").distinct()
    n_walks = 0
    for hop in range(1, hops + 1):
        frontier = ego_members.filter(F.col("hops") == hop - 1).selectExpr(
            "ego", "id AS src"
        )
        expanded, n_expanded = _expand_frontier(
            frontier, to_bidirectional_edges(graph.edges)
        )
        n_walks += n_expanded
        walks = repartition_by_row_count(
            ego_members.union(expanded.select("ego", "dst", F.lit(hop))),
            ["ego", "id"],
            n_walks,
        )
        ego_members = materialize(
            walks.groupBy("ego", "id").agg(F.min("hops").alias("hops"))
        )
    induced_links = _find_induced_links(graph, ego_members, "hops", details=details)
    is_ascending = F.col("src") < F.col("dst")
    src_hops = F.col("src_hops")
    dst_hops = F.col("dst_hops")
    return induced_links.select(
        "ego",
        *order_endpoints(),
        F.when(is_ascending, src_hops).otherwise(dst_hops).alias("hops_a"),
        F.when(is_ascending, dst_hops).otherwise(src_hops).alias("hops_b"),
        *([] if details is None else details.drop("a", "b").columns),
    )


def count_ego_motifs(graph: Graph, egos: DataFrame) -> DataFrame:
    """Count the neighbours, call-backs, star leaves and rings around each distinct ego.

    A call-back is a neighbour with reciprocal edges. A star leaf has only an edge from the ego,
    and none with another neighbour. A ring is a directed triangle through the ego.
    """
    egos = egos.select(F.col("id").alias("ego")).distinct()
    directions = (F.lit(True), F.lit(False))
    endpoint_pairs = explode_pairs(
        ego=("src", "dst"), neighbour=("dst", "src"), out=directions
    )
    adjacency = graph.edges.filter(F.col("src") != F.col("dst")).select(endpoint_pairs)
    neighbours = materialize(
        join_dimension(adjacency, egos, ["ego"], "left_semi")
        .groupBy("ego", "neighbour")
        .agg(F.bool_or("out").alias("out"), F.bool_or(~F.col("out")).alias("back"))
    )
    neighbour_links = _find_induced_links(
        graph, neighbours.withColumnRenamed("neighbour", "id"), "out", "back"
    )
    # Attribute each directed triangle to the neighbour that is its first hop from the ego.
    endpoints = neighbour_links.selectExpr(
        "ego",
        "stack(2, src, src_out AND out AND dst_back, dst, dst_out AND back AND src_back)"
        " AS (neighbour, opens_ring)",
    )
    ring_counts = endpoints.groupBy("ego", "neighbour").agg(
        F.count_if("opens_ring").alias("rings")
    )
    has_outgoing = F.col("out")
    has_incoming = F.col("back")
    counts = (
        neighbours.join(ring_counts, ["ego", "neighbour"], "left")
        .groupBy("ego")
        .agg(
            F.count("*").alias("n_neighbours"),
            F.count_if(has_outgoing & has_incoming).alias("n_callbacks"),
            F.count_if(has_outgoing & ~has_incoming & F.isnull("rings")).alias(
                "n_star_leaves"
            ),
            F.sum("rings").alias("n_rings"),
        )
    )
    return egos.join(counts, "ego", "left").fillna(0, counts.columns[1:])


def compute_ego_member_metrics(links: DataFrame, egos: DataFrame) -> DataFrame:
    """Return ``ego, id, degree, triangles, score`` per member of the :func:`find_ego_links` graphs.

    Metrics are computed separately for each ego network, and ``score`` is the personalized
    PageRank that restarts at the ego. An ego without links is the only member of its network.
    """
    edges = to_bidirectional_edges(links, "a", "b", by=["ego"])
    vertices = edges.select("ego", F.col("src").alias("id")).union(
        egos.select("id", "id")
    )
    members = materialize(vertices.distinct())
    disjoint_union = Graph(
        members.select(_ego_vertex_key("id").alias("id")),
        links.select(
            _ego_vertex_key("a").alias("src"), _ego_vertex_key("b").alias("dst")
        ),
    )
    counts, scores = run_concurrently(
        links.sparkSession,
        lambda: materialize(
            count_triangles(disjoint_union).select("id.*", "degree", "triangles")
        ),
        lambda: rooted_pagerank(Graph(members, edges), "ego"),
    )
    return counts.join(scores, ["ego", "id"])


def find_multiplex_neighbourhoods(
    links: DataFrame, egos: DataFrame, kinds: list[str]
) -> DataFrame:
    """Return every ``id`` within two hops of each ego, given ``links`` as rows of ``a, b, kind``.

    ``hops`` is the distance over links of any kind. ``<kind>_hops`` uses only that kind and is null
    beyond two hops. ``n_common`` counts the common neighbours of the ego and the vertex.
    """
    kind_flags = (F.bool_or(F.col("kind") == kind).alias(kind) for kind in kinds)
    pairs = (
        repartition_by_row_count(links, ["a", "b"], links.count())
        .groupBy("a", "b")
        .agg(*kind_flags)
    )
    edges = to_bidirectional_edges(materialize(pairs), "a", "b", by=kinds)
    first_hop, n_first_hop = _expand_frontier(
        egos.selectExpr("id AS src").distinct(), edges
    )
    neighbours = materialize(first_hop)
    frontier = neighbours.selectExpr(
        "src AS ego", "dst AS src", *(f"{k} AS first_{k}" for k in kinds)
    )
    one_hop_walks = neighbours.selectExpr(
        "src", "dst", "1", *(f"if({k}, 1, NULL)" for k in kinds)
    )
    second_hop, n_second_hop = _expand_frontier(frontier, edges)
    two_hop_walks = second_hop.selectExpr(
        "ego",
        "dst AS id",
        "2 AS hops",
        *(f"if(first_{k} AND {k}, 2, NULL) AS {k}" for k in kinds),
    )
    return (
        repartition_by_row_count(
            two_hop_walks.filter("id != ego").union(one_hop_walks),
            ["ego", "id"],
            n_first_hop + n_second_hop,
        )
        .groupBy("ego", "id")
        .agg(
            F.min("hops").alias("hops"),
            *(F.min(kind).alias(f"{kind}_hops") for kind in kinds),
            F.count_if(F.col("hops") == 2).alias("n_common"),
        )
    )


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`_join_outgoing_edges` on the distinct outgoing edges of ``frontier``.

    No other edges are shuffled.
    """
    outgoing = join_dimension(
        edges, frontier.select("src").distinct(), ["src"], "left_semi"
    )
    return _join_outgoing_edges(frontier, materialize(outgoing.distinct()))


def _join_outgoing_edges(
    frontier: DataFrame, edges: DataFrame
) -> tuple[DataFrame, int]:
    """Return ``frontier`` joined to ``edges`` on ``src``, and its :func:`estimate_join_size`."""
    n_rows = estimate_join_size(frontier, edges, ["src"])
    n_partitions = estimate_num_partitions(frontier.sparkSession, n_rows)
    return (
        salted_join(
            frontier.hint("merge"), edges, ["src"], LINKS_PER_SHARD, n_partitions
        ),
        n_rows,
    )


def _find_induced_links(
    graph: Graph,
    ego_members: DataFrame,
    *columns: str,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return the links between members of each ``ego`` network, with both endpoints' ``columns``.

    The graph is filtered to the ego networks' members before its links are counted and oriented.
    """
    vertices = materialize(ego_members.select("id").distinct())
    edges = graph.edges.select("src", "dst")
    for endpoint in ("src", "dst"):
        edges = join_dimension(edges, vertices.toDF(endpoint), [endpoint], "left_semi")
    links = Graph(vertices, edges).upward_links()
    if details is not None:
        keyed_links = links.select("*", *order_endpoints())
        links = merge_join(keyed_links, details, ["a", "b"], details.count()).drop(
            "a", "b"
        )
    src_members, dst_members = (
        ego_members.selectExpr(
            "ego", f"id AS {endpoint}", *(f"{c} AS {endpoint}_{c}" for c in columns)
        )
        for endpoint in ("src", "dst")
    )
    spark = ego_members.sparkSession
    links = materialize(links)
    candidates, n_candidates = _join_outgoing_edges(src_members, links)
    return salted_join(
        dst_members.hint("merge"),
        candidates,
        ["ego", "dst"],
        math.ceil(get_rows_per_task(spark) / HUB_SHARDS_PER_TASK),
        estimate_num_partitions(spark, n_candidates),
        sized_by=links.select("dst"),
    )


def _ego_vertex_key(vertex_col: str) -> Column:
    return F.struct("ego", F.col(vertex_col).alias("id"))
