"""Weakly and strongly connected components, identified by minimum vertex id, and communities."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.errors import NotConvergedError
from cellweave.functions.rows import explode_pairs
from cellweave.operators.graph.iterate import (
    PropagationRule,
    make_edge_join,
    propagate,
    run_iterations,
    replace_snapshot,
)
from cellweave.operators.graph.model import (
    Graph,
    to_bidirectional_edges,
    with_endpoint_values,
)
from cellweave.operators.skew import lookup_join
from cellweave.sources.scratch import Snapshot, materialize, snapshot

# Search radius, in hops, for choosing a vertex's representative before each contraction.
CONTRACTION_HOPS = 4


def connected_components(graph: Graph) -> DataFrame:
    """Return the connected ``component`` of every vertex, ignoring edge direction."""
    return _fill_missing_labels(graph, edge_components(graph.edges), "component")


def edge_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``id, component, n_members`` for the endpoints of ``edges``, ignoring direction.

    If ``group_cols`` is given, each group of edges is treated as a separate graph.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020): each vertex is merged into the
    nearby vertex with the smallest hash, repeating on the contracted graph until no edges remain.
    The graph shrinks geometrically, so even a long chain takes few passes.
    """
    levels: list[DataFrame] = []
    remaining = snapshot(to_bidirectional_edges(edges, by=group_cols))
    while not levels or remaining.measure > 0:
        levels.append(_select_representatives(remaining, group_cols, salt=len(levels)))
        contracted = (
            with_endpoint_values(remaining.rows, levels[-1], "label", group_cols)
            .select(
                *group_cols,
                F.col("src_label").alias("src"),
                F.col("dst_label").alias("dst"),
            )
            .filter(F.col("src") != F.col("dst"))
        )
        remaining = replace_snapshot(remaining, snapshot(contracted.distinct()))
    remaining.discard()

    labels = levels.pop()
    for level in reversed(levels):
        merged = lookup_join(
            level,
            labels.toDF(*group_cols, "label", "merged"),
            [*group_cols, "label"],
            "left",
        )
        labels = merged.select(
            *group_cols, "id", F.coalesce("merged", "label").alias("label")
        )
    return _relabel_by_min_id(labels, group_cols)


def find_minor_components(edges: DataFrame) -> DataFrame:
    """Return vertices outside the largest component, with their ``n_members`` and ``n_edges``."""
    labelled = materialize(edge_components(edges))
    largest = labelled.agg(
        F.min(F.struct(-F.col("n_members"), "component"))["component"]
    )
    minor = labelled.filter(F.col("component") != largest.scalar())
    edge_counts = (
        edges.join(minor, F.col("src") == F.col("id"))
        .groupBy("component")
        .agg(F.count("*").alias("n_edges"))
    )
    return lookup_join(minor, edge_counts, ["component"]).select(
        *minor.columns, "n_edges"
    )


def strongly_connected_components(graph: Graph, max_passes: int = 100) -> DataFrame:
    """Return the strongly connected ``component`` of every vertex.

    Each pass finds the highest-ranked vertex upstream and downstream of every vertex. If the two
    match, they identify its component. Otherwise the vertex is retried, keeping only its edges to
    vertices with the same pair. Hubs rank highest, so a giant component is resolved in the first
    pass. Raises ``NotConvergedError`` if vertices remain unresolved after ``max_passes``.
    """
    resolved: list[DataFrame] = []
    edges = snapshot(graph.simple_edges())
    while not resolved or edges.measure > 0:
        if len(resolved) == max_passes:
            raise NotConvergedError(
                f"strong components are unfinished after {max_passes} passes"
            )
        max_ranks = _propagate_max_ranks(edges.rows)
        is_resolved = F.col("tops.upstream") == F.col("tops.downstream")
        # Ranks are reassigned in each pass, so the label needs the pass number to be unique.
        label = F.struct(F.lit(len(resolved)).alias("pass_no"), "tops.upstream").alias(
            "label"
        )
        resolved.append(max_ranks.filter(is_resolved).select("id", label))
        unresolved = with_endpoint_values(
            edges.rows, max_ranks.filter(~is_resolved), "tops"
        )
        next_edges = unresolved.filter(F.col("src_tops") == F.col("dst_tops")).select(
            "src", "dst"
        )
        edges = replace_snapshot(edges, snapshot(next_edges))
    edges.discard()
    components = _relabel_by_min_id(reduce(DataFrame.unionByName, resolved))
    return _fill_missing_labels(graph, components, "component")


def rank_transit_vertices(edges: DataFrame) -> DataFrame:
    """Assign a unique ``rank`` to each vertex with both incoming and outgoing edges.

    Only these vertices can lie on a cycle. Ranks grow with the magnitude of in-degree times
    out-degree. The result is materialized to keep the ranks stable.
    """
    endpoints = edges.select(
        explode_pairs(id=("src", "dst"), is_out=(F.lit(True), F.lit(False)))
    )
    degree_product = (F.count_if("is_out") * F.count_if(~F.col("is_out"))).alias(
        "through"
    )
    # The top byte orders vertices by log2 of the degree product; the rest makes each rank unique.
    magnitude = F.shiftleft(F.floor(F.log2("through")), 56)
    return materialize(
        endpoints.groupBy("id")
        .agg(degree_product)
        .filter(F.col("through") > 0)
        .select("id", (magnitude + F.monotonically_increasing_id()).alias("rank"))
    )


def label_propagation(
    graph: Graph, iterations: int = 5, weight: str | None = None
) -> DataFrame:
    """Return each vertex's community ``label`` after a fixed number of synchronous iterations.

    Labels start as the vertex ids. Each edge votes at both endpoints, and a vertex takes the label
    with the most votes, breaking ties by smallest label. Isolated vertices keep their own label.
    If ``weight`` is given, votes are weighted by that column.
    """
    edges = snapshot(to_bidirectional_edges(graph.edges, by=[weight] if weight else []))
    vote_count = (F.sum(weight) if weight else F.count("*")).alias("count")
    join_edges = make_edge_join(edges)
    top_label = F.min(F.struct(-F.col("count"), "label"))["label"].alias("label")

    def update_labels(labels: DataFrame) -> DataFrame:
        label_counts = join_edges(labels).groupBy("dst", "label").agg(vote_count)
        return label_counts.groupBy(F.col("dst").alias("id")).agg(top_label)

    labels = run_iterations(
        graph.vertices.selectExpr("id", "id AS label"), update_labels, iterations
    )
    edges.discard()
    return _fill_missing_labels(graph, labels, "label")


def collect_members(labelled: DataFrame, group_col: str) -> DataFrame:
    """Return one row per ``group_col`` value with ``n_members`` and a sorted ``members`` array.

    Each row holds an entire group, which suits communities. For components, which usually include
    a giant component, use :func:`sort_members_by_group`.
    """
    return labelled.groupBy(group_col).agg(
        F.count("*").alias("n_members"),
        F.sort_array(F.collect_list("id")).alias("members"),
    )


def sort_members_by_group(labelled: DataFrame, group_col: str) -> DataFrame:
    """Select and sort by ``group_col`` and ``id``, splitting large groups across partitions."""
    return labelled.select(group_col, "id").orderBy(group_col, "id")


def _fill_missing_labels(graph: Graph, labels: DataFrame, label_col: str) -> DataFrame:
    """Return every vertex with its ``label_col`` from ``labels``, defaulting to its own id."""
    labelled = graph.vertices.select("id").join(labels, "id", "left")
    return labelled.select("id", F.coalesce(label_col, "id").alias(label_col))


def _select_representatives(
    edges: Snapshot, group_cols: Sequence[str], salt: int
) -> DataFrame:
    """Label each vertex with the id that has the lowest salted hash within ``CONTRACTION_HOPS``."""
    join_edges = make_edge_join(edges, group_cols)
    min_hash_label = F.min_by("label", F.xxhash64(F.lit(salt), "label")).alias("label")
    endpoints = F.explode(F.array("id", "dst")).alias("id")

    def select_labels(messages: DataFrame) -> DataFrame:
        return (
            messages.select(*group_cols, endpoints, "label")
            .groupBy(*group_cols, "id")
            .agg(min_hash_label)
        )

    initial = select_labels(
        edges.rows.selectExpr(*group_cols, "src AS id", "src AS label", "dst")
    )
    return run_iterations(
        initial, lambda labels: select_labels(join_edges(labels)), CONTRACTION_HOPS - 1
    )


def _relabel_by_min_id(labels: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    components = labels.groupBy(*group_cols, "label").agg(
        F.min("id").alias("component"), F.count("*").alias("n_members")
    )
    return lookup_join(labels, components, [*group_cols, "label"]).drop("label")


def _propagate_max_ranks(edges: DataFrame) -> DataFrame:
    """Return each vertex's maximum ``upstream`` and ``downstream`` rank as the ``tops`` struct.

    Ranks come from :func:`rank_transit_vertices`.
    """
    ranks = rank_transit_vertices(edges)
    directions = (F.lit(True), F.lit(False))
    bidirectional_edges = with_endpoint_values(edges, ranks, "rank").select(
        explode_pairs(forwards=directions, src=("src", "dst"), dst=("dst", "src"))
    )
    state = ranks.withColumn("forwards", F.explode(F.array(*directions)))
    max_rank = F.max("rank")
    has_increased = max_rank > F.max(F.when(F.col("own"), F.col("rank")))
    rule = PropagationRule(
        ["forwards", "id"],
        [max_rank.alias("rank"), has_increased.alias("active")],
        ["forwards"],
    )
    propagated = propagate(
        state.withColumn("active", F.lit(True)), bidirectional_edges, rule
    )
    max_ranks = F.struct(
        F.max(F.when(F.col("forwards"), F.col("rank"))).alias("upstream"),
        F.max(F.when(~F.col("forwards"), F.col("rank"))).alias("downstream"),
    )
    return propagated.groupBy("id").agg(max_ranks.alias("tops"))
