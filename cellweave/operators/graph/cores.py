"""K-core decomposition, ignoring edge direction."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.operators.graph.iterate import (
    STEPS_PER_SNAPSHOT,
    PropagationRule,
    propagate,
    broadcast_if_small,
    replace_snapshot,
)
from cellweave.operators.graph.model import (
    Graph,
    to_bidirectional_edges,
    with_endpoint_values,
)
from cellweave.operators.skew import get_broadcast_limit
from cellweave.sources.scratch import Snapshot, snapshot

# Number of consecutive k values peeled together as a band. Each needs one counter per vertex.
BAND_WIDTH = 8


def core_numbers(graph: Graph, band_width: int = BAND_WIDTH) -> DataFrame:
    """Compute each vertex's ``kcore``, the largest k for which it belongs to the k-core.

    The k-core is the subgraph left after repeatedly removing (peeling) vertices with fewer than k
    neighbours. Reciprocal and parallel edges count as one neighbour, and isolated vertices get 0.
    Cores are peeled in bands, each on the much smaller subgraph left by the previous band.
    """
    bands = [graph.vertices.select("id", F.lit(0).alias("kcore"))]
    edges = snapshot(to_bidirectional_edges(graph.links(), "a", "b"))
    while edges.measure > 0:
        degrees = snapshot(
            Graph.from_edges(edges.rows).out_degrees(), F.min("out_degree")
        )
        min_degree = degrees.measure
        max_core = degrees.measure + band_width
        bands.append(degrees.rows.select("id", F.lit(min_degree).alias("kcore")))
        bands.append(
            _peel(edges, degrees.rows, list(range(min_degree + 1, max_core + 1)))
        )
        remaining_vertices = bands[-1].filter(F.col("kcore") == max_core)
        edges = replace_snapshot(
            edges, snapshot(_filter_induced_edges(edges.rows, remaining_vertices))
        )
    edges.discard()
    return (
        reduce(DataFrame.unionByName, bands)
        .groupBy("id")
        .agg(F.max("kcore").alias("kcore"))
    )


def _peel(edges: Snapshot, degrees: DataFrame, cores: list[int]) -> DataFrame:
    """Return ``id, kcore`` core memberships, including each vertex's highest among ``cores``.

    Each vertex tracks its support, the number of neighbours still in a core. When that falls below
    k, it leaves the core and messages its neighbours to decrement theirs. The counts are plain
    sums, so messages to a hub are partially aggregated before the shuffle. Most cores converge
    early while one takes many iterations, so converged cores are pruned at increasing intervals.
    """
    supports = {_support_column_name(k): F.col("out_degree") for k in cores}
    state = degrees.withColumns({**supports, "was": F.lit(cores[-1])})
    max_steps = STEPS_PER_SNAPSHOT
    results = []
    pruned_edges = None
    while edges.measure > get_broadcast_limit(state.sparkSession):
        state = _peel_with_shuffle(edges.rows, state, cores, max_steps)
        converged_k = state.filter(_has_core_decreased()).agg(F.min("kcore")).first()[0]
        if converged_k is None:
            results.append(state.select("id", "kcore"))
            break
        results.append(
            state.select("id", F.least("kcore", F.lit(converged_k)).alias("kcore"))
        )
        state, cores = state.filter(F.col("was") > converged_k), [
            k for k in cores if k > converged_k
        ]
        edges = pruned_edges = replace_snapshot(
            pruned_edges, snapshot(_filter_induced_edges(edges.rows, state))
        )
        max_steps += STEPS_PER_SNAPSHOT
    else:
        results.append(_peel_with_broadcast(edges.rows, state, cores))
    if pruned_edges is not None:
        pruned_edges.discard()
    return reduce(DataFrame.unionByName, results)


def _peel_with_shuffle(
    edges: DataFrame, state: DataFrame, cores: list[int], max_steps: int
) -> DataFrame:
    """Peel for up to ``max_steps``, with one row per vertex and one support column per core.

    ``kcore`` is the highest core a vertex is still in, and ``was`` the value last sent to its
    neighbours, so one message removes it from all cores in between. Once there are few enough
    messages they are broadcast, and a step shuffles neither the edges nor the state.
    """
    kcore, prev_kcore = F.col("kcore"), F.col("was")
    max_core = F.greatest(
        F.lit(cores[0] - 1),
        *(F.when(F.col(_support_column_name(k)) >= k, k) for k in cores),
    )
    decrement_aggs = [
        F.count_if((kcore < k) & (prev_kcore >= k)).alias(f"lost_{k}") for k in cores
    ]
    support_exprs = [
        f"{_support_column_name(k)} - coalesce(lost_{k}, 0) AS {_support_column_name(k)}"
        for k in cores
    ]
    max_messages = F.sum(F.when(_has_core_decreased(), F.col("out_degree")))
    current = snapshot(state.withColumn("kcore", max_core), max_messages)
    for _ in range(max_steps):
        if not current.measure:
            break
        changed = current.rows.filter(_has_core_decreased()).selectExpr(
            "id AS src", "kcore", "was"
        )
        messages = edges.join(broadcast_if_small(changed, current.measure), "src")
        decrements = messages.groupBy(F.col("dst").alias("id")).agg(*decrement_aggs)
        joined = current.rows.join(
            broadcast_if_small(decrements, current.measure * len(cores)), "id", "left"
        )
        state = joined.selectExpr("id", "out_degree", *support_exprs, "kcore AS was")
        current = replace_snapshot(
            current, snapshot(state.withColumn("kcore", max_core), max_messages)
        )
    return current.rows


def _peel_with_broadcast(
    edges: DataFrame, state: DataFrame, cores: list[int]
) -> DataFrame:
    """Peel ``cores`` to convergence using broadcast edges, with one row per core membership."""
    is_own_row, kcore = F.col("own"), F.col("kcore")
    is_below_k = (F.col("support") < kcore).alias("active")
    support = F.max(
        F.when(is_own_row & ~F.col("active"), F.col("support"))
    ) - F.count_if(~is_own_row)
    aggregates = support.alias("support"), (support < kcore).alias("active")
    rule = PropagationRule(["id", "kcore"], aggregates, alive="support IS NOT NULL")
    stack_args = ", ".join(f"{_support_column_name(k)}, {k}" for k in cores)
    state = state.selectExpr(
        "id", "was", f"stack({len(cores)}, {stack_args}) AS (support, kcore)"
    )
    state = state.filter("kcore <= was").drop("was")
    state = state.select("*", is_below_k)
    max_steps = STEPS_PER_SNAPSHOT
    results = []
    while cores:
        state = propagate(state, edges, rule, max_steps=max_steps)
        cores = state.filter("active").agg(F.collect_set(kcore)).first()[0]
        results.append(state.filter(~kcore.isin(cores)).select("id", "kcore"))
        state = state.filter(kcore.isin(cores))
        max_steps = max_steps * 3
        edges = _filter_induced_edges(
            edges, state.filter(kcore == min(cores, default=0))
        )
    return reduce(DataFrame.unionByName, results)


def _support_column_name(core: int) -> str:
    return f"support_{core}"


def _has_core_decreased() -> Column:
    return F.col("kcore") < F.col("was")


def _filter_induced_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    return with_endpoint_values(edges, vertices, "kcore").select("src", "dst")
