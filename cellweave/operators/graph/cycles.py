"""Directed simple cycles of bounded length.

Each cycle is rooted at its highest-ranked vertex and found by bidirectional search: a forward path
from the root and a backward path into it, each half the cycle's length. Both visit only vertices
ranked below the root, so the top hub's in- and out-neighbours are never joined through it.

The number of paths could still explode at a second hub. The search therefore first computes only
which *vertices* each root reaches at each depth, at the cost of one row per edge. It then
enumerates just the paths that end where the forward and backward searches meet.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.rows import explode_pairs
from cellweave.operators.graph.components import rank_transit_vertices
from cellweave.operators.graph.model import Graph, with_endpoint_values
from cellweave.operators.skew import salted_join
from cellweave.sources.scratch import materialize

# Salting threshold: the row count at which a vertex's edges or paths are split across tasks.
ROWS_PER_SHARD = 2_000

_WALK_KEY = ["forwards", "root", "end"]


def find_cycles(graph: Graph, max_length: int = 6) -> DataFrame:
    """Return each cycle of 2 to ``max_length`` edges once, as a ``path`` from its lowest ``id``."""
    if max_length < 2:
        raise ValueError("a cycle has at least two edges")
    layers = _expand_walks_from_roots(graph.simple_edges(), max_length)
    half_paths = materialize(
        _reconstruct_paths(materialize(_find_meeting_points(layers)), layers)
    )
    forward = half_paths.filter("forwards").select(
        "root", "end", F.col("via").alias("out")
    )
    backward = half_paths.filter("NOT forwards").select(
        "root", "end", F.col("via").alias("back")
    )

    is_valid_pair = (F.size("out") - F.size("back")).between(0, 1) & ~F.arrays_overlap(
        "out", "back"
    )
    cycle = F.concat(F.array("root"), "out", F.array("end"), F.reverse("back"))
    min_id_pos = F.array_position("ring", F.col("id")).cast("int")
    return (
        salted_join(forward, backward, ["root", "end"], ROWS_PER_SHARD)
        .filter(is_valid_pair)
        .select(cycle.alias("ring"))
        .withColumn("id", F.array_min("ring"))
        .select(
            "id",
            F.slice(F.concat("ring", "ring"), min_id_pos, F.size("ring")).alias("path"),
        )
    )


def summarize_cycle_membership(cycles: DataFrame) -> DataFrame:
    """Return ``n_cycles`` and the ``shortest_cycle`` length for each vertex on a cycle."""
    return (
        cycles.select(F.size("path").alias("length"), F.explode("path").alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("n_cycles"), F.min("length").alias("shortest_cycle"))
    )


def _expand_walks_from_roots(edges: DataFrame, max_length: int) -> list[DataFrame]:
    """Return one layer per depth with the ``last`` to ``end`` edges traversed from each root.

    Walks follow edges ``forwards`` or in reverse. ``forced`` has one entry per earlier depth: the
    vertex shared at that depth by all walks over this edge, or null if they differ.
    """
    both_directions = explode_pairs(
        forwards=(F.lit(True), F.lit(False)),
        last=("src", "dst"),
        end=("dst", "src"),
        last_rank=("src_rank", "dst_rank"),
        rank=("dst_rank", "src_rank"),
    )
    ranked_edges = materialize(
        with_endpoint_values(edges, rank_transit_vertices(edges), "rank")
    ).select(both_directions)
    root_exprs = {
        "root": "last",
        "root_rank": "last_rank",
        "forced": "slice(array(last), 1, 0)",
    }
    traversed = ranked_edges.withColumns(
        {name: F.expr(sql) for name, sql in root_exprs.items()}
    )
    columns = [*_WALK_KEY, "root_rank", "last", "forced"]
    layers = [traversed.filter("rank < root_rank").select(*columns)]
    for depth in range(2, (max_length + 1) // 2 + 1):
        can_extend = F.col("forwards") | F.lit(2 * depth <= max_length)
        frontier = _build_frontier(layers[-1], depth - 1).filter(can_extend)
        traversed = salted_join(
            frontier.withColumnRenamed("end", "last"),
            ranked_edges,
            ["forwards", "last"],
            ROWS_PER_SHARD,
        ).filter("rank < root_rank AND NOT array_contains(forced, end) <=> true")
        extended = traversed.withColumn(
            "forced", F.array_append("forced", F.col("last"))
        )
        layers.append(materialize(extended.select(*columns)))
    return layers


def _build_frontier(layer: DataFrame, depth: int) -> DataFrame:
    """Deduplicate the endpoints of ``layer``, keeping ``forced`` vertices common to all walks."""
    common = [
        F.when(
            (F.count(vertex) == F.count("*")) & (F.min(vertex) == F.max(vertex)),
            F.min(vertex),
        )
        for vertex in (F.get("forced", index) for index in range(depth - 1))
    ]
    forced = F.array(*common).cast(layer.schema["forced"].dataType).alias("forced")
    return (
        layer.groupBy(*_WALK_KEY, "root_rank").agg(forced)
        if common
        else layer.drop("last")
    )


def _find_meeting_points(layers: list[DataFrame]) -> DataFrame:
    """Find the endpoints and depths where opposite walks meet with no shared ``forced`` vertex."""
    frontiers = (
        _build_frontier(layer, depth).withColumn("depth", F.lit(depth))
        for depth, layer in enumerate(layers, 1)
    )
    walk = F.struct("forwards", "depth", "forced")
    matching_walks_sql = """filter(ways, own -> exists(ways, other ->
        own.forwards != other.forwards AND NOT arrays_overlap(own.forced, other.forced) <=> true
        AND if(own.forwards, own.depth - other.depth, other.depth - own.depth) BETWEEN 0 AND 1
    ))"""
    return (
        reduce(DataFrame.unionByName, frontiers)
        .groupBy("root", "end")
        .agg(F.collect_list(walk).alias("ways"))
        .filter(F.size("ways") > 1)
        .select("root", "end", F.inline(F.expr(matching_walks_sql)))
        .drop("forced")
    )


def _reconstruct_paths(meeting_points: DataFrame, layers: list[DataFrame]) -> DataFrame:
    """Return simple paths from each root to its meeting points, with inner vertices as ``via``."""
    seeds = meeting_points.selectExpr(
        *_WALK_KEY, "depth", "end AS tip", "slice(array(end), 1, 0) AS via"
    )
    paths = seeds.filter(F.col("depth") == len(layers))
    for depth in range(len(layers), 1, -1):
        predecessors = layers[depth - 1].selectExpr(
            "forwards", "root", "end AS tip", "last"
        )
        paths = (
            salted_join(
                paths, predecessors, ["forwards", "root", "tip"], ROWS_PER_SHARD
            )
            .filter("last != end AND NOT array_contains(via, last)")
            .selectExpr(
                *_WALK_KEY, "depth", "last AS tip", "concat(array(last), via) AS via"
            )
            .unionByName(seeds.filter(F.col("depth") == depth - 1))
        )
    return paths.select(*_WALK_KEY, "via")
