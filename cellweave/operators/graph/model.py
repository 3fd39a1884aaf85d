"""Directed graph model and metrics computed in a single pass over the edges."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.rows import explode_pairs
from cellweave.operators.skew import lookup_join


@dataclass(frozen=True)
class Graph:
    """A directed graph of ``vertices`` with a unique ``id`` and ``edges`` from ``src`` to ``dst``.

    IDs may be of any orderable type, and both tables may have additional columns. Set
    ``is_simple`` if there are no self-loops or parallel edges, to skip removing them.
    """

    vertices: DataFrame
    edges: DataFrame
    is_simple: bool = False

    @classmethod
    def from_edges(
        cls, edges: DataFrame, is_simple: bool = False, by: Sequence[str] = ()
    ) -> Self:
        """Build a graph whose vertices are the endpoints of ``edges`` within each ``by`` group."""
        return cls(explode_endpoints(edges, *by).distinct(), edges, is_simple)

    def filter_edges(self, condition: Column | str) -> Self:
        """Filter edges by ``condition``, keeping all vertices."""
        return replace(self, edges=self.edges.filter(condition))

    def drop_isolated(self) -> Self:
        """Remove vertices that have no edges."""
        return replace(
            self, vertices=self.vertices.join(self.degrees(), "id", "left_semi")
        )

    def simple_edges(self) -> DataFrame:
        """Return distinct ``src, dst`` pairs, excluding self-loops."""
        edges = self.edges.select("src", "dst")
        return (
            edges
            if self.is_simple
            else edges.filter(F.col("src") != F.col("dst")).distinct()
        )

    def links(self) -> DataFrame:
        """Return one row per adjacent pair ``a < b``, with direction flags ``ab`` and ``ba``."""
        return (
            self.edges.filter(F.col("src") != F.col("dst"))
            .groupBy(*order_endpoints())
            .agg(
                F.bool_or(F.col("src") < F.col("dst")).alias("ab"),
                F.bool_or(F.col("src") > F.col("dst")).alias("ba"),
            )
        )

    def neighbours(self) -> DataFrame:
        """Return ``id, neighbour`` with flags for outgoing (``out``) and incoming (``back``) edges."""
        both_directions = explode_pairs(
            id=("a", "b"), neighbour=("b", "a"), out=("ab", "ba"), back=("ba", "ab")
        )
        return self.links().select(both_directions)

    def mutual_pairs(self) -> DataFrame:
        """Return pairs ``a < b`` that have edges in both directions."""
        return self.links().filter(F.col("ab") & F.col("ba")).select("a", "b")

    def degrees(self) -> DataFrame:
        """Return the ``degree`` of each non-isolated vertex, counting parallel edges."""
        return (
            explode_endpoints(self.edges)
            .groupBy("id")
            .agg(F.count("*").alias("degree"))
        )

    def in_degrees(self) -> DataFrame:
        """Return the ``in_degree`` of each vertex that has an incoming edge."""
        return self.edges.groupBy(F.col("dst").alias("id")).agg(
            F.count("*").alias("in_degree")
        )

    def out_degrees(self) -> DataFrame:
        """Return the ``out_degree`` of each vertex that has an outgoing edge."""
        return self.edges.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("out_degree")
        )

    def degree_distribution(self) -> DataFrame:
        """Count vertices by positive ``degree`` and ``direction`` ('in', 'out' or 'both')."""
        degrees_by_direction = {
            "in": self.in_degrees(),
            "out": self.out_degrees(),
            "both": self.degrees(),
        }
        degree_dfs = [
            degrees.toDF("id", "degree").withColumn("direction", F.lit(direction))
            for direction, degrees in degrees_by_direction.items()
        ]
        grouped = reduce(DataFrame.unionByName, degree_dfs).groupBy(
            "direction", "degree"
        )
        return grouped.agg(F.count("*").alias("n_vertices"))

    def reciprocity(self) -> DataFrame:
        """Return each vertex's distinct neighbour counts by direction and its ``reciprocity``.

        Reciprocity is the fraction of out-neighbours that have a reverse edge. Vertices without
        neighbours are omitted.
        """
        counts = (
            self.neighbours()
            .groupBy("id")
            .agg(
                F.count_if("out").alias("out_degree"),
                F.count_if("back").alias("in_degree"),
                F.count_if(F.col("out") & F.col("back")).alias("n_mutual"),
            )
        )
        return counts.withColumn("reciprocity", F.try_divide("n_mutual", "out_degree"))

    def upward_links(self) -> DataFrame:
        """Orient each undirected edge from the lower-degree ``src`` to the higher-degree ``dst``.

        ``out`` and ``back`` flag the original directions relative to ``src``. With E undirected
        edges, the resulting out-degree is at most sqrt(2E), which bounds fan-out at hubs.
        """
        neighbours = self.neighbours().withColumnsRenamed(
            {"id": "src", "neighbour": "dst"}
        )
        degrees = neighbours.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("degree")
        )
        edges = with_endpoint_values(
            neighbours.filter(F.col("src") < F.col("dst")), degrees, "degree"
        )
        is_degree_ordered = F.col("src_degree") <= F.col("dst_degree")
        column_swaps = {"src": "dst", "dst": "src", "out": "back", "back": "out"}
        return edges.select(
            *(
                F.when(is_degree_ordered, F.col(name))
                .otherwise(F.col(swapped))
                .alias(name)
                for name, swapped in column_swaps.items()
            )
        )


def order_endpoints(src_col: str = "src", dst_col: str = "dst") -> list[Column]:
    """Return the endpoints in canonical order: the lesser as ``a`` and the greater as ``b``."""
    return [
        F.least(src_col, dst_col).alias("a"),
        F.greatest(src_col, dst_col).alias("b"),
    ]


def to_bidirectional_edges(
    pairs: DataFrame, src_col: str = "src", dst_col: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """Expand each row of ``pairs`` into two ``src, dst`` edges, one in each direction."""
    return pairs.select(
        *by, explode_pairs(src=(src_col, dst_col), dst=(dst_col, src_col))
    )


def explode_endpoints(edges: DataFrame, *columns: str) -> DataFrame:
    """Explode each edge into one row per endpoint ``id``, keeping ``columns``."""
    return edges.select(*columns, F.explode(F.array("src", "dst")).alias("id"))


def with_endpoint_values(
    edges: DataFrame, vertex_values: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Join the vertex attribute ``column`` to each edge as ``src_<column>`` and ``dst_<column>``.

    Edges with an endpoint missing from ``vertex_values`` are dropped.
    """
    for endpoint in ("src", "dst"):
        endpoint_values = vertex_values.select(*by, "id", column).toDF(
            *by, endpoint, f"{endpoint}_{column}"
        )
        edges = lookup_join(edges, endpoint_values, [*by, endpoint])
    return edges
