"""Shortest paths in directed graphs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.operators.graph.iterate import PropagationRule, propagate, run_iterations
from cellweave.operators.graph.model import Graph
from cellweave.operators.skew import lookup_join
from cellweave.sources.scratch import materialize, snapshot


def hops_to_landmarks(
    graph: Graph, landmarks: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return ``id, landmark, hops`` for each vertex and each landmark reachable from it.

    Landmarks are read from the ``id`` column of ``landmarks``; IDs not in the graph are ignored.
    """
    landmark_vertices = graph.vertices.join(landmarks, "id", "left_semi")
    return _search_backwards(
        graph, landmark_vertices.select("id", F.col("id").alias("landmark")), max_hops
    )


def build_distance_maps(graph: Graph, hops: DataFrame) -> DataFrame:
    """Return every vertex with ``distances``, a map of its landmarks in ``hops`` to hop counts."""
    entry = F.when(F.isnotnull("hops"), F.struct("landmark", "hops"))
    return (
        hops.unionByName(graph.vertices.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("distances"))
    )


def shortest_paths(
    graph: Graph, sources: DataFrame, hops: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``src, dst, hops, path`` for all shortest paths from each source to each landmark.

    ``hops`` comes from :func:`hops_to_landmarks`. Pairs more than ``max_hops`` apart are omitted.
    """
    hops_within_limit = hops.filter(F.col("hops") <= max_hops)
    return _reconstruct_paths(
        graph,
        hops_within_limit.join(sources.select("id"), "id", "left_semi"),
        hops_within_limit,
        max_hops,
    )


def bfs(
    graph: Graph,
    source_filter: Column | str,
    goal_filter: Column | str,
    max_hops: int = 5,
) -> DataFrame:
    """Find the shortest paths from any ``source_filter`` match to any ``goal_filter`` match.

    Returns ``src, dst, hops, path`` for every path of the overall minimum length, if that is at
    most ``max_hops``. A vertex matching both filters yields a zero-hop path. The breadth-first
    search stops at the first depth with a match.
    """
    return _find_paths_to_goals(
        graph, source_filter, goal_filter, max_hops, first_hit_only=True
    )


def bfs_per_source(
    graph: Graph,
    source_filter: Column | str,
    goal_filter: Column | str,
    max_hops: int = 5,
) -> DataFrame:
    """Like :func:`bfs`, but return the shortest paths for each source vertex independently."""
    return _find_paths_to_goals(
        graph, source_filter, goal_filter, max_hops, first_hit_only=False
    )


def _find_paths_to_goals(
    graph: Graph,
    source_filter: Column | str,
    goal_filter: Column | str,
    max_hops: int,
    first_hit_only: bool,
) -> DataFrame:
    sources = materialize(graph.vertices.filter(source_filter).select("id"))

    def contains_source(frontier: DataFrame) -> bool:
        return not frontier.join(sources, "id", "left_semi").isEmpty()

    goals = graph.vertices.filter(goal_filter).select("id", F.lit(0).alias("landmark"))
    if first_hit_only and contains_source(goals):
        max_hops = 0
    hops = _search_backwards(
        graph, goals, max_hops, contains_source if first_hit_only else None
    )
    reached_sources = snapshot(hops.join(sources, "id", "left_semi"), F.max("hops"))
    return _reconstruct_paths(
        graph, reached_sources.rows, hops, reached_sources.measure or 0
    )


def _search_backwards(
    graph: Graph,
    goals: DataFrame,
    max_hops: int | None,
    stop_condition: Callable[[DataFrame], bool] | None = None,
) -> DataFrame:
    min_hops = F.min(F.col("hops") + F.when(F.col("own"), 0).otherwise(1)).alias("hops")
    is_newly_visited = (~F.bool_or("own")).alias("active")
    return propagate(
        goals.withColumns({"hops": F.lit(0), "active": F.lit(True)}),
        graph.simple_edges().toDF("dst", "src"),
        PropagationRule(["id", "landmark"], [min_hops, is_newly_visited]),
        max_hops,
        stop_condition,
    ).select("id", "landmark", "hops")


def _reconstruct_paths(
    graph: Graph, sources: DataFrame, hops: DataFrame, max_hops: int
) -> DataFrame:
    """Build paths using only edges that lead one hop closer to the landmark, avoiding dead ends."""
    landmark = F.col("landmark")
    distance = F.col("hops")
    hops_via_dst = hops.select(
        F.col("id").alias("dst"), landmark, (distance + 1).alias("hops")
    )
    candidate_edges = (
        graph.simple_edges().join(hops_via_dst, "dst").withColumnRenamed("src", "id")
    )
    shortest_path_edges = lookup_join(
        candidate_edges, hops, ["id", "landmark", "hops"], "left_semi"
    )
    goal_self_loops = hops.filter(distance == 0).withColumn("dst", F.col("id"))
    next_hops = materialize(
        shortest_path_edges.unionByName(goal_self_loops).drop("hops")
    )
    extended_path = F.when(F.col("dst") == F.col("id"), F.col("path")).otherwise(
        F.array_append("path", F.col("dst"))
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        return paths.join(next_hops, ["id", "landmark"]).select(
            F.col("dst").alias("id"), landmark, extended_path.alias("path")
        )

    paths = run_iterations(
        sources.select("id", landmark, F.array("id").alias("path")),
        extend_paths,
        max_hops,
    )
    return paths.select(
        F.get("path", 0).alias("src"),
        F.col("id").alias("dst"),
        (F.size("path") - 1).alias("hops"),
        "path",
    )


def format_path(path_col: str = "path") -> Column:
    """Format a path's vertex IDs as a ``>``-delimited string column named ``chain``."""
    return F.array_join(F.col(path_col).cast("array<string>"), ">").alias("chain")
