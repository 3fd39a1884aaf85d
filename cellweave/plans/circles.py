"""Ego network analysis jobs for watchlist subscribers."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.operators import calls, colocation, density, traces
from cellweave.operators.graph import ego
from cellweave.operators.graph.model import Graph
from cellweave.operators.records import filter_by_seeds, get_distinct_points
from cellweave.plans.periods import Period, read_period
from cellweave.sources.files import write_parquet, write_tables
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import materialize, new_scratch_path
from cellweave.sources.tables import read_table


def ego_graph_ranks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    plane: Plane = DEFAULT_PROJECTION,
    **period: Unpack[Period],
) -> DataFrame:
    """Rank each watchlist subscriber's mutual contacts and find the subscriber's top locations.

    Writes ``top_cells``, ``place_clusters``, ``ego_ties`` and ``ranked_members``. Returns
    ``ranked_members``: each member's degree, triangle count and personalized PageRank within
    that ego network.
    """
    output_dir = output_dir or new_scratch_path(spark)
    watchlist = read_table(spark, data_dir, "watchlist")
    ego_positions = materialize(
        filter_by_seeds(read_period(spark, data_dir, "positions", period), watchlist)
    )

    def rank_members() -> DataFrame:
        connections = read_period(spark, data_dir, "connections", period)
        edges = calls.ego_ties(connections, watchlist, hops=1, min_seconds=0)
        saved_edges = write_parquet(edges, join_path(output_dir, "ego_ties"))
        return ego.compute_ego_member_metrics(saved_edges, _get_ego_ids(watchlist))

    return write_tables(
        spark,
        output_dir,
        ranked_members=rank_members,
        place_clusters=lambda: density.dbscan(
            get_distinct_points(ego_positions), ["imsi"], plane=plane
        ),
        top_cells=lambda: traces.get_most_visited_cells(ego_positions),
    )["ranked_members"]


def ego_contact_circles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_seconds: int = 60,
    **period: Unpack[Period],
) -> DataFrame:
    """Find each watchlist subscriber's two-hop neighbourhood over call and co-location edges.

    Writes the result as ``circle_members``, and the edges within each ego network as
    ``circle_ties``, with a ``kind`` of 'call' or 'place'.
    """
    input_dfs = (
        read_period(spark, data_dir, name, period)
        for name in ("connections", "positions")
    )
    edges = materialize(colocation.build_contact_links(*input_dfs, min_seconds))
    egos = _get_ego_ids(read_table(spark, data_dir, "watchlist"))

    def build_ego_edges() -> DataFrame:
        graph = Graph.from_edges(edges.toDF("src", "dst", "kind"))
        return ego.find_ego_links(graph, egos, hops=2, details=edges)

    return write_tables(
        spark,
        output_dir or new_scratch_path(spark),
        circle_ties=build_ego_edges,
        circle_members=lambda: ego.find_multiplex_neighbourhoods(
            edges, egos, ["call", "place"]
        ),
    )["circle_members"]


def _get_ego_ids(watchlist: DataFrame) -> DataFrame:
    return watchlist.select(F.col("imsi").alias("id"))
