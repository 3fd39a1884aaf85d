"""Call graph analysis jobs.

If the input has no raw connections, jobs that only need the edges fall back to the daily aggregates
stored by ``merge_call_records``. In that case the period must cover whole days.
"""

from dataclasses import replace
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators import calls, sets
from cellweave.operators.graph import (
    components,
    cores,
    cycles,
    ego,
    pagerank,
    paths,
    triangles,
)
from cellweave.operators.graph.model import Graph, with_endpoint_values
from cellweave.parallel import run_concurrently
from cellweave.plans.deliveries import StoredCallGraph
from cellweave.plans.periods import Period, read_period
from cellweave.sources.files import write_parquet, write_tables
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import materialize, new_scratch_path
from cellweave.sources.stored import StoredTable
from cellweave.sources.tables import has_table, read_table, read_tables


def call_paths_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_hops: int = 5,
    **period: Unpack[Period],
) -> DataFrame:
    """Report each vertex's degrees, mutual contact count and hop distance to each landmark.

    Writes ``paths_report``, ``mutual_pairs``, and the ``shortest_paths`` of at most ``max_hops``
    from each source to each landmark.
    """
    graph = _load_call_graph(spark, data_dir, period)
    sources = _read_anchors(spark, data_dir, "source")
    hops = paths.hops_to_landmarks(graph, _read_anchors(spark, data_dir, "landmark"))
    count_cols = ["in_degree", "out_degree", "n_mutual"]
    report = (
        paths.build_distance_maps(graph, hops)
        .join(graph.reciprocity(), "id", "left")
        .fillna(0, count_cols)
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))
        .select(
            "id", "degree", *count_cols, F.map_entries("distances").alias("distances")
        )
        .withColumn(
            "distances",
            F.col("distances").cast("array<struct<landmark:bigint,hops:int>>"),
        )
    )
    return write_tables(
        spark,
        output_dir or new_scratch_path(spark),
        paths_report=lambda: report,
        shortest_paths=lambda: paths.shortest_paths(graph, sources, hops, max_hops),
        mutual_pairs=graph.mutual_pairs,
    )["paths_report"]


def call_communities_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **period: Unpack[Period],
) -> DataFrame:
    """Report each vertex's PageRank, weak and strong component, community and triangle count.

    Label propagation only uses edges within a strongly connected component, so a one-way bridge
    cannot merge two communities. Writes ``communities_report`` and the members of each component
    and community, sorted by id.
    """
    output_dir = output_dir or new_scratch_path(spark)
    graph = _load_call_graph(spark, data_dir, period)
    graph = replace(graph, vertices=materialize(graph.vertices))

    def detect_communities() -> DataFrame:
        scc = materialize(components.strongly_connected_components(graph))
        labelled_graph = Graph(scc, with_endpoint_values(graph.edges, scc, "component"))
        intra_scc_graph = labelled_graph.filter_edges("src_component = dst_component")
        labels = components.label_propagation(intra_scc_graph)
        return scc.join(labels, "id").toDF("id", "strong_component", "community")

    report, *metric_dfs = run_concurrently(
        spark,
        lambda: materialize(pagerank.pagerank(graph)),
        lambda: materialize(components.connected_components(graph)),
        detect_communities,
        lambda: materialize(triangles.count_triangles(graph).select("id", "triangles")),
    )
    for metric_df in metric_dfs:
        report = report.join(metric_df, "id")
    report = write_parquet(report, join_path(output_dir, "communities_report"))
    write_tables(
        spark,
        output_dir,
        component_members=lambda: components.sort_members_by_group(report, "component"),
        strong_component_members=lambda: components.sort_members_by_group(
            report, "strong_component"
        ),
        community_members=lambda: components.sort_members_by_group(report, "community"),
    )
    return report


def call_structure_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_length: int = 6,
    **period: Unpack[Period],
) -> DataFrame:
    """Report each vertex's k-core number and cycle membership.

    Writes ``core_numbers`` and ``cycles``.
    """
    graph = _load_call_graph(spark, data_dir, period)
    outputs = write_tables(
        spark,
        output_dir or new_scratch_path(spark),
        core_numbers=lambda: cores.core_numbers(graph),
        cycles=lambda: cycles.find_cycles(graph, max_length),
    )
    membership = cycles.summarize_cycle_membership(outputs["cycles"])
    return (
        outputs["core_numbers"].join(membership, "id", "left").fillna(0, ["n_cycles"])
    )


def stored_graph_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **period: Unpack[Period],
) -> DataFrame:
    """Report degrees, call counts, PageRank, component and triangles from stored daily aggregates.

    ``data_dir`` is the output of ``merge_call_records``. Reads only the aggregates within the
    period, never the raw records. Writes ``graph_report``.
    """

    def build_report() -> DataFrame:
        edges = StoredCallGraph.at(spark, data_dir).read(**period)
        return calls.vertex_report(materialize(edges.select("src", "dst", "n_calls")))

    return write_tables(
        spark, output_dir or new_scratch_path(spark), graph_report=build_report
    )["graph_report"]


def call_edges(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Aggregate calls and text messages into directed, weighted call graph edges."""
    return calls.call_edges(_read_connections(spark, data_dir, period)).drop(
        "first_ts", "last_ts"
    )


def mutual_pairs(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Return one row per pair of subscribers who called each other."""
    return calls.mutual_calls(_read_connections(spark, data_dir, period)).drop(
        "total_s"
    )


def call_reciprocity(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Compute the fraction of each subscriber's contacts that call back (low for platforms)."""
    return _load_contact_graph(spark, data_dir, period).reciprocity()


def call_degree_distribution(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Count vertices by degree, to assess skew from hubs before running more expensive jobs."""
    return _load_call_graph(spark, data_dir, period).degree_distribution()


def shortest_call_chains(
    spark: SparkSession, data_dir: str, *, max_hops: int = 5, **period: Unpack[Period]
) -> DataFrame:
    """Find all shortest call paths from each source to each landmark."""
    graph = _load_call_graph(spark, data_dir, period)
    hops = paths.hops_to_landmarks(
        graph, _read_anchors(spark, data_dir, "landmark"), max_hops
    )
    paths_df = paths.shortest_paths(
        graph, _read_anchors(spark, data_dir, "source"), hops, max_hops
    )
    return paths_df.select("src", "dst", "hops", paths.format_path())


def first_call_chains(
    spark: SparkSession, data_dir: str, *, max_hops: int = 5, **period: Unpack[Period]
) -> DataFrame:
    """Find paths by multi-source BFS, stopping at the first depth with a non-source landmark."""
    sources, landmarks = (
        _read_anchors(spark, data_dir, kind) for kind in ("source", "landmark")
    )
    search_graph = _with_starts_and_goals(
        _load_call_graph(spark, data_dir, period), sources, landmarks
    )
    paths_df = paths.bfs(search_graph, "is_start", "NOT is_start", max_hops)
    return paths_df.select("src", "dst", "hops", paths.format_path())


def watchlist_fraud_chains(
    spark: SparkSession, data_dir: str, *, max_hops: int = 5, **period: Unpack[Period]
) -> DataFrame:
    """Find each watchlist IMSI's shortest paths to any fraud-flagged IMSI not on the watchlist."""
    graph = _load_call_graph(spark, data_dir, period)
    watchlist, verdicts = read_tables(spark, data_dir, "watchlist", "fraud_verdicts")
    fraud_imsis = verdicts.filter("is_fraud").select("imsi")
    search_graph = _with_starts_and_goals(graph, watchlist.select("imsi"), fraud_imsis)
    paths_df = paths.bfs_per_source(search_graph, "is_start", "NOT is_start", max_hops)
    return paths_df.select("src", "dst", "hops", paths.format_path())


def call_cycles(
    spark: SparkSession, data_dir: str, *, max_length: int = 6, **period: Unpack[Period]
) -> DataFrame:
    """Find call cycles, such as forwarding loops, each starting at its smallest vertex id."""
    cycles_df = cycles.find_cycles(
        _load_call_graph(spark, data_dir, period), max_length
    )
    return cycles_df.select("id", paths.format_path(), F.size("path").alias("n_edges"))


def community_members(
    spark: SparkSession, data_dir: str, *, iterations: int = 5, **period: Unpack[Period]
) -> DataFrame:
    """Find approximate communities and their members by label propagation over mutual edges."""
    graph = _load_call_graph(spark, data_dir, period)
    mutual_graph = Graph(graph.vertices, graph.mutual_pairs().toDF("src", "dst"))
    labels = components.label_propagation(mutual_graph, iterations)
    return components.collect_members(
        labels.withColumnRenamed("label", "community"), "community"
    )


def personalized_pagerank(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Rank each source's community of interest by personalized PageRank."""
    sources = _read_anchors(spark, data_dir, "source")
    scores = pagerank.personalized_pagerank(
        _load_call_graph(spark, data_dir, period), sources
    )
    return scores.withColumnRenamed("seed", "src")


def daily_call_pagerank(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Compute each subscriber's daily PageRank and total call duration, to identify hubs."""
    return calls.daily_pagerank(_read_connections(spark, data_dir, period))


def ego_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    hops: int = 2,
    min_seconds: int = 60,
    **period: Unpack[Period],
) -> DataFrame:
    """Extract watchlist ego networks over mutual edges totalling at least ``min_seconds``."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return calls.ego_ties(
        _read_connections(spark, data_dir, period), watchlist, hops, min_seconds
    )


def ego_motifs(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Count mutual edges, star leaves and directed 3-cycles around each watchlist subscriber."""
    egos = read_table(spark, data_dir, "watchlist").select(F.col("imsi").alias("id"))
    return ego.count_ego_motifs(_load_contact_graph(spark, data_dir, period), egos)


def component_tail(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Find all connected components of the call graph except the largest."""
    return components.find_minor_components(
        _load_call_graph(spark, data_dir, period).edges
    )


def star_or_clique(
    spark: SparkSession,
    data_dir: str,
    *,
    min_degree: int = 10,
    **period: Unpack[Period],
) -> DataFrame:
    """Distinguish social groups from dialers and SIM boxes by degree, triangles and clustering."""
    return triangles.classify_neighbourhoods(
        _load_contact_graph(spark, data_dir, period), min_degree
    )


def approx_triangle_counts(
    spark: SparkSession, data_dir: str, *, partners: int = 16, **period: Unpack[Period]
) -> DataFrame:
    """Estimate each vertex's triangle count at a cost linear in the number of edges."""
    return triangles.estimate_triangles(
        _load_contact_graph(spark, data_dir, period), partners
    )


def stable_core(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """Compute k-core numbers over mutual edges that are active in multiple weeks."""
    graph = calls.build_tie_graph(
        materialize(calls.persistent_ties(_read_connections(spark, data_dir, period)))
    )
    degrees = graph.degrees().withColumnRenamed("degree", "n_ties")
    return degrees.join(cores.core_numbers(graph), "id")


def shared_contacts(
    spark: SparkSession, data_dir: str, **period: Unpack[Period]
) -> DataFrame:
    """List the peers and APNs shared by each pair of directly connected subscribers."""
    connections = _read_connections(spark, data_dir, period)
    items = materialize(sets.get_contact_events(connections).drop("ts").distinct())
    return sets.find_shared_items(calls.build_contact_graph(connections).links(), items)


def households(
    spark: SparkSession,
    data_dir: str,
    *,
    min_size: int = 3,
    zone: str = "UTC",
    **period: Unpack[Period],
) -> DataFrame:
    """Infer households from mutual calls and shared night-time cells."""
    positions = read_period(spark, data_dir, "positions", period)
    return calls.infer_households(
        _read_connections(spark, data_dir, period), positions, min_size, zone
    )


def mass_dialers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_peers: int = 100,
    max_reciprocity: float = 0.05,
    zone: str = "UTC",
    **period: Unpack[Period],
) -> DataFrame:
    """Find subscribers who call many distinct peers at night and are rarely called back."""
    connections = _read_connections(spark, data_dir, period)
    return calls.find_mass_dialers(connections, min_peers, max_reciprocity, zone)


def _read_connections(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return read_period(spark, data_dir, "connections", period)


def _load_call_graph(spark: SparkSession, data_dir: str, period: Period) -> Graph:
    stored_graph = _load_stored_graph(spark, data_dir, period)
    return stored_graph or calls.build_call_graph(
        _read_connections(spark, data_dir, period)
    )


def _load_contact_graph(spark: SparkSession, data_dir: str, period: Period) -> Graph:
    stored_graph = _load_stored_graph(spark, data_dir, period)
    return stored_graph or calls.build_contact_graph(
        _read_connections(spark, data_dir, period)
    )


def _load_stored_graph(
    spark: SparkSession, data_dir: str, period: Period
) -> Graph | None:
    stored_graph = StoredCallGraph.at(spark, data_dir)
    has_raw_records = has_table(spark, data_dir, "connections")
    if has_raw_records or not StoredTable.exists(spark, stored_graph.edges.folder):
        return None
    return Graph.from_edges(
        materialize(stored_graph.read(**period).select("src", "dst")), is_simple=True
    )


def _with_starts_and_goals(
    graph: Graph, start_ids: DataFrame, goal_ids: DataFrame
) -> Graph:
    """Add ``is_start`` to the vertices: true for starts, false for non-start goals, else null."""
    roles = (
        start_ids.select("*", F.lit(True))
        .union(goal_ids.select("*", F.lit(False)))
        .toDF("id", "is_start")
        .groupBy("id")
        .agg(F.bool_or("is_start").alias("is_start"))
    )
    return replace(
        graph, vertices=materialize(graph.vertices.join(roles, "id", "left"))
    )


def _read_anchors(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    anchors = read_table(spark, data_dir, "graph_anchors")
    return anchors.filter(F.col("anchor_kind") == kind).select(
        F.col("imsi").alias("id")
    )
