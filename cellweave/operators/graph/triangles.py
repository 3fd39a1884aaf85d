"""Triangle counting, ignoring edge direction.

Each triangle is enumerated once, from its lowest-degree vertex. Adjacency lists are built only
from the degree-oriented edges of :meth:`Graph.upward_links`, so they stay small even for hubs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.operators.graph.model import Graph, explode_endpoints, order_endpoints
from cellweave.operators.skew import lookup_join
from cellweave.sources.scratch import materialize


def count_triangles(graph: Graph) -> DataFrame:
    """Return each vertex's ``degree`` (distinct neighbours) and exact count of ``triangles``."""
    edges = materialize(graph.upward_links().select("src", "dst"))
    adjacency = edges.groupBy("src").agg(F.collect_list("dst").alias("above"))
    adjacency_pairs = lookup_join(
        adjacency.withColumn("dst", F.explode("above")),
        adjacency.toDF("dst", "further"),
        ["dst"],
    )
    triangles = adjacency_pairs.select(
        "src", "dst", F.explode(F.array_intersect("above", "further")).alias("top")
    )
    triangle_vertices = triangles.select(
        F.explode(F.array("src", "dst", "top")).alias("id"), F.lit(1).alias("triangles")
    )
    return _aggregate_vertex_counts(graph, edges, triangle_vertices)


def estimate_triangles(graph: Graph, samples_per_edge: int = 16) -> DataFrame:
    """Return ``degree`` and ``approx_triangles`` for each vertex with at least two neighbours.

    Uses wedge sampling: each degree-oriented adjacency list is sorted by hash, and each neighbour
    is paired with the next ``samples_per_edge`` entries, wrapping around. Closed wedges are
    weighted by the inverse sampling rate, so the estimate is unbiased and deterministic, and the
    cost is linear in the edge count. Lists of up to ``2 * samples_per_edge + 1`` neighbours are
    checked exhaustively.
    """
    edges = materialize(graph.upward_links().select("src", "dst"))
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct(F.xxhash64("src", "dst"), "dst"))
    )["dst"]
    n_neighbours = F.size("circle")
    index = F.col("seat")
    is_sampled = n_neighbours > 2 * samples_per_edge + 1
    max_offset = F.when(is_sampled, samples_per_edge).otherwise(
        n_neighbours - 1 - index
    )
    weight = F.when(is_sampled, (n_neighbours - 1) / (2 * samples_per_edge)).otherwise(
        1.0
    )
    wedges = (
        edges.groupBy("src")
        .agg(sorted_neighbours.alias("circle"))
        .select("*", F.posexplode("circle").alias("seat", "one"))
        .filter(max_offset > 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(1), max_offset)))
        .withColumn("other", F.get("circle", (index + F.col("offset")) % n_neighbours))
        .select("src", *order_endpoints("one", "other"), weight.alias("triangles"))
    )
    closed_wedges = wedges.join(
        edges.select(*order_endpoints()), ["a", "b"], "left_semi"
    )
    triangle_vertices = closed_wedges.select(
        F.explode(F.array("src", "a", "b")).alias("id"), "triangles"
    )
    degree = F.col("degree")
    estimate = F.least("triangles", degree * (degree - 1) / 2).alias("approx_triangles")
    return (
        _aggregate_vertex_counts(graph, edges, triangle_vertices)
        .filter(degree >= 2)
        .select("id", degree, estimate)
    )


def classify_neighbourhoods(graph: Graph, min_star_degree: int = 10) -> DataFrame:
    """Return ``degree``, ``triangles``, ``clustering`` and ``shape`` for vertices with neighbours.

    A 'star' has at least ``min_star_degree`` neighbours with no edges between them, as is typical
    of an autodialer. A 'clique' has at least two neighbours, all adjacent to each other. Anything
    else is 'mixed'.
    """
    degree = F.col("degree")
    triangles = F.col("triangles")
    max_triangles = degree * (degree - 1) / 2
    shape = (
        F.when((degree >= min_star_degree) & (triangles == 0), "star")
        .when((degree >= 2) & (triangles == max_triangles), "clique")
        .otherwise("mixed")
    )
    vertex_counts = count_triangles(graph).filter(degree > 0)
    return vertex_counts.withColumns(
        {"clustering": F.try_divide(triangles, max_triangles), "shape": shape}
    )


def _aggregate_vertex_counts(
    graph: Graph, edges: DataFrame, triangle_vertices: DataFrame
) -> DataFrame:
    return (
        graph.vertices.select(
            "id", F.lit(0).alias("degree"), F.lit(0).alias("triangles")
        )
        .unionByName(
            explode_endpoints(edges).withColumn("degree", F.lit(1)),
            allowMissingColumns=True,
        )
        .unionByName(triangle_vertices, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))
    )
