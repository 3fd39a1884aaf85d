"""PageRank with a fixed number of iterations.

The rank of dangling vertices is not redistributed; ranks are normalized once at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.operators.graph.iterate import make_edge_join, run_iterations
from cellweave.operators.graph.model import Graph
from cellweave.operators.skew import lookup_join
from cellweave.sources.scratch import materialize, snapshot


def pagerank(
    graph: Graph,
    reset_prob: float = 0.15,
    iterations: int = 10,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute each vertex's ``pagerank``, initialized to 1 and scaled to sum to the vertex count.

    The ``by`` columns must exist in both vertices and edges. Each group is an independent graph,
    and all groups are ranked in the same jobs. ``weight`` names an optional edge weight column.
    """
    ranks = _run_power_iteration(graph, F.lit(1.0), reset_prob, iterations, by, weight)
    return _normalize_ranks(ranks, F.avg("rank"), by).withColumnRenamed(
        "rank", "pagerank"
    )


def rooted_pagerank(
    graph: Graph, root_col: str, reset_prob: float = 0.15, iterations: int = 10
) -> DataFrame:
    """Compute a PageRank ``score`` within each ``root_col`` group, restarting at that vertex ID."""
    ranks = _run_power_iteration(
        graph,
        (F.col("id") == F.col(root_col)).cast("double"),
        reset_prob,
        iterations,
        [root_col],
    )
    return _normalize_ranks(ranks, F.sum("rank"), [root_col]).withColumnRenamed(
        "rank", "score"
    )


def personalized_pagerank(
    graph: Graph, seeds: DataFrame, reset_prob: float = 0.15, iterations: int = 10
) -> DataFrame:
    """Compute personalized PageRank separately for each seed, returning ``seed, id, score``.

    Seeds are read from the ``id`` column of ``seeds``; IDs not in the graph are ignored. Each
    seed's scores sum to 1, and only vertices reached from that seed are included.
    """
    seed_vertices = graph.vertices.join(seeds, "id", "left_semi")
    sources = materialize(seed_vertices.select(F.col("id").alias("seed"), "id"))
    transitions = snapshot(_normalize_edge_weights(graph.edges))
    join_edges = make_edge_join(transitions)
    restart_ranks = sources.withColumn("rank", F.lit(reset_prob))
    contribution = ((1 - reset_prob) * F.col("rank") * F.col("share")).alias("rank")

    def update_ranks(ranks: DataFrame) -> DataFrame:
        messages = join_edges(ranks).select(
            "seed", F.col("dst").alias("id"), contribution
        )
        return (
            messages.unionByName(restart_ranks)
            .groupBy("seed", "id")
            .agg(F.sum("rank").alias("rank"))
        )

    ranks = run_iterations(
        sources.withColumn("rank", F.lit(1.0)), update_ranks, iterations
    )
    transitions.discard()
    return _normalize_ranks(ranks, F.sum("rank"), ["seed"]).withColumnRenamed(
        "rank", "score"
    )


def _run_power_iteration(
    graph: Graph,
    initial_rank: Column,
    reset_prob: float,
    iterations: int,
    by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    # Zero-weight self-loops keep vertices with no incoming edges in the state.
    self_loops = graph.vertices.selectExpr(*by, "id AS src", "id AS dst", "0D AS share")
    transitions = snapshot(
        _normalize_edge_weights(graph.edges, by, weight).unionByName(self_loops)
    )
    join_edges = make_edge_join(transitions, by)
    incoming_rank = F.sum(F.col("rank") * F.col("share")).alias("rank")

    def update_ranks(ranks: DataFrame) -> DataFrame:
        rank_sums = (
            join_edges(ranks).groupBy(*by, F.col("dst").alias("id")).agg(incoming_rank)
        )
        return rank_sums.withColumn(
            "rank", reset_prob * initial_rank + (1 - reset_prob) * F.col("rank")
        )

    ranks = run_iterations(
        graph.vertices.select(*by, "id", initial_rank.alias("rank")),
        update_ranks,
        iterations,
    )
    transitions.discard()
    return ranks


def _normalize_edge_weights(
    edges: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each edge with ``share``, its fraction of the source's total outgoing weight."""
    source_keys = [*by, "src"]
    edge_weight = F.col(weight) if weight else F.lit(1)
    totals = edges.groupBy(*source_keys).agg(F.sum(edge_weight).alias("total"))
    weighted_edges = lookup_join(
        edges.select(*source_keys, "dst", edge_weight.alias("amount")),
        totals,
        source_keys,
    )
    return weighted_edges.select(
        *source_keys, "dst", (F.col("amount") / F.col("total")).alias("share")
    )


def _normalize_ranks(ranks: DataFrame, scale: Column, by: Sequence[str]) -> DataFrame:
    if not by:
        return ranks.withColumn("rank", F.col("rank") / ranks.agg(scale).scalar())
    ranks_with_scale = lookup_join(
        ranks, ranks.groupBy(*by).agg(scale.alias("scale")), by
    )
    return ranks_with_scale.select(
        *by, "id", (F.col("rank") / F.col("scale")).alias("rank")
    )
