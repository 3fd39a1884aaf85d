"""Build graphs from call records. Graph algorithms receive only ids and counts, not raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.clock import is_night, utc_day, utc_week_start
from cellweave.functions.rows import explode_pairs
from cellweave.operators.graph.components import edge_components
from cellweave.operators.graph.ego import find_ego_links
from cellweave.operators.graph.model import Graph, explode_endpoints, order_endpoints
from cellweave.operators.graph.pagerank import pagerank
from cellweave.operators.graph.triangles import count_triangles
from cellweave.operators.records import (
    is_call,
    get_night_cells,
    deduplicate_connections,
    sum_non_negative,
)
from cellweave.operators.sets import find_shared_items
from cellweave.operators.skew import aggregate_by_key
from cellweave.parallel import run_concurrently
from cellweave.sources.scratch import materialize


def filter_calls(connections: DataFrame) -> DataFrame:
    """Return call records with endpoints renamed to ``src`` and ``dst``, keeping duplicates."""
    return connections.filter(is_call()).withColumnsRenamed(
        {"imsi": "src", "peer": "dst"}
    )


def build_contact_graph(connections: DataFrame) -> Graph:
    """Build an unmaterialized call graph with parallel edges, for single-pass metrics."""
    return Graph.from_edges(filter_calls(connections).select("src", "dst"))


def build_call_graph(connections: DataFrame) -> Graph:
    """Build a materialized call graph for algorithms that read it repeatedly.

    Every subscriber with a connection is a vertex, including data-only subscribers.
    """
    pairs = connections.filter(F.isnotnull("imsi")).select(
        F.col("imsi").alias("src"), F.when(is_call(), F.col("peer")).alias("dst")
    )
    distinct_pairs = materialize(pairs.distinct())
    vertices = explode_endpoints(distinct_pairs).filter(F.isnotnull("id")).distinct()
    return Graph(vertices, distinct_pairs.filter(F.isnotnull("dst")), is_simple=True)


def call_edges(connections: DataFrame, *periods: Column) -> DataFrame:
    """Aggregate call and SMS counts, duration and first/last timestamps by ``src`` and ``dst``."""
    return (
        deduplicate_connections(
            filter_calls(connections), "src", "dst", "ts", "service", "duration_s"
        )
        .groupBy(*periods, "src", "dst")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(F.col("service") == "sms").alias("n_sms"),
            sum_non_negative("duration_s").alias("total_s"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def call_pairs(connections: DataFrame) -> DataFrame:
    """Aggregate ``calls_ab``, ``calls_ba`` and total duration per calling pair ``a < b``."""
    is_a_to_b = (F.col("src") < F.col("dst")).alias("ascends")
    calls = filter_calls(connections).select(
        "conn_id", *order_endpoints(), is_a_to_b, "duration_s"
    )

    def aggregate_pairs(records: DataFrame) -> DataFrame:
        return (
            deduplicate_connections(records, "a", "b", "ascends", "duration_s")
            .groupBy("a", "b")
            .agg(
                F.count_if("ascends").alias("calls_ab"),
                F.count_if(~F.col("ascends")).alias("calls_ba"),
                sum_non_negative("duration_s").alias("total_s"),
            )
        )

    return aggregate_by_key(calls, ["a", "b"], aggregate_pairs)


def mutual_calls(connections: DataFrame) -> DataFrame:
    """Return the :func:`call_pairs` with calls in both directions."""
    return call_pairs(connections).filter(
        (F.col("calls_ab") > 0) & (F.col("calls_ba") > 0)
    )


def persistent_ties(connections: DataFrame) -> DataFrame:
    """Return pairs ``a < b`` with calls in both directions and in at least two UTC weeks."""
    is_a_to_b = F.col("src") < F.col("dst")
    is_persistent = (F.min(is_a_to_b) != F.max(is_a_to_b)) & (
        utc_week_start(F.min("ts")) != utc_week_start(F.max("ts"))
    )
    pairs = (
        filter_calls(connections)
        .groupBy(*order_endpoints())
        .agg(is_persistent.alias("is_lasting"))
    )
    return pairs.filter("is_lasting").select("a", "b")


def build_tie_graph(ties: DataFrame) -> Graph:
    """Build a graph with one edge per pair ``a < b``. The input pairs must be distinct."""
    return Graph.from_edges(ties.select("a", "b").toDF("src", "dst"), is_simple=True)


def ego_ties(
    connections: DataFrame, subscribers: DataFrame, hops: int = 2, min_seconds: int = 60
) -> DataFrame:
    """Return mutual ties totalling at least ``min_seconds`` within ``hops`` of each subscriber."""
    ties = mutual_calls(connections).filter(F.col("total_s") >= min_seconds)
    ties = materialize(ties.select("a", "b", "total_s"))
    egos = subscribers.select(F.col("imsi").alias("id"))
    return find_ego_links(build_tie_graph(ties), egos, hops, details=ties)


def daily_pagerank(connections: DataFrame) -> DataFrame:
    """Compute each number's ``pagerank`` and total call duration separately for each UTC day."""
    daily_edges = call_edges(connections, utc_day()).select(
        "utc_day", "src", "dst", "total_s"
    )
    edges = materialize(daily_edges)
    vertex_key = ["utc_day", "id"]
    durations = (
        explode_endpoints(edges, "utc_day", "total_s")
        .groupBy(*vertex_key)
        .sum("total_s")
    )
    durations = durations.toDF(*vertex_key, "total_s")
    return pagerank(Graph(durations, edges), by=["utc_day"]).join(durations, vertex_key)


def vertex_report(edges: DataFrame) -> DataFrame:
    """Compute degrees, call count, PageRank, component and triangle count for each vertex.

    ``edges`` should be materialized and have the columns ``src, dst, n_calls``.
    """
    endpoint_cols = explode_pairs(id=("src", "dst"), is_out=(F.lit(True), F.lit(False)))
    endpoints = edges.select(endpoint_cols, "n_calls")
    counts = endpoints.groupBy("id").agg(
        F.count_if("is_out").alias("out_degree"),
        F.count_if(~F.col("is_out")).alias("in_degree"),
        F.sum("n_calls").alias("n_calls"),
    )
    graph = Graph(materialize(counts), edges, is_simple=True)
    ranks, components, triangles = run_concurrently(
        edges.sparkSession,
        lambda: pagerank(graph),
        lambda: edge_components(edges).drop("n_members"),
        lambda: count_triangles(graph).drop("degree"),
    )
    return graph.vertices.join(ranks, "id").join(components, "id").join(triangles, "id")


def find_mass_dialers(
    connections: DataFrame,
    min_peers: int = 100,
    max_reciprocity: float = 0.05,
    zone: str = "UTC",
) -> DataFrame:
    """Find numbers that call at least ``min_peers`` peers at night and have low reciprocity."""
    calls = deduplicate_connections(
        filter_calls(connections), "src", "dst", is_night("ts", zone).alias("at_night")
    )
    endpoint_cols = explode_pairs(
        imsi=("src", "dst"),
        peer=("dst", "src"),
        is_night_call=("at_night", F.lit(False)),
        is_incoming=(F.lit(False), F.lit(True)),
    )
    return (
        calls.select(endpoint_cols)
        .groupBy("imsi", "peer")
        .agg(
            F.count_if("is_night_call").alias("n"),
            F.bool_or("is_incoming").alias("called_back"),
        )
        .filter(F.col("n") > 0)
        .groupBy("imsi")
        .agg(
            F.sum("n").alias("n_night_calls"),
            F.count("*").alias("n_night_peers"),
            F.count_if("called_back").alias("n_called_back"),
        )
        .withColumn("reciprocity", F.col("n_called_back") / F.col("n_night_peers"))
        .filter(
            (F.col("n_night_peers") >= min_peers)
            & (F.col("reciprocity") <= max_reciprocity)
        )
    )


def infer_households(
    connections: DataFrame, positions: DataFrame, min_size: int = 3, zone: str = "UTC"
) -> DataFrame:
    """Label households: connected components of pairs with mutual calls and a shared night cell."""
    night_cells = materialize(get_night_cells(positions, zone))
    linked_pairs = find_shared_items(
        build_contact_graph(connections).mutual_pairs(), night_cells
    )
    return (
        edge_components(build_tie_graph(linked_pairs.select("a", "b").distinct()).edges)
        .filter(F.col("n_members") >= min_size)
        .toDF("imsi", "household", "n_members")
    )
