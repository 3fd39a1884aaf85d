"""Tests for graph algorithms against hand-computed examples and brute force on random graphs."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellweave.errors import NotConvergedError
from cellweave.operators.graph import (
    components,
    cores,
    cycles,
    ego,
    iterate,
    pagerank,
    paths,
    triangles,
)
from cellweave.operators.graph.model import Graph
from cellweave.operators.skew import BROADCAST_ROWS_SETTING
from cellweave.sources import scratch
from tests.support import assert_rows, make_df, collect_sorted_rows, settings

# Each letter is a vertex ID and each two-letter token is a (src, dst) edge.
BRIDGED_CYCLE_EDGES = "ab bc ca de ef fd cd"
CALL_PATHS = "ab ba bc ac cd de fe"


def make_string_id_graph(spark, edges: str, vertices: str = "abcdef") -> Graph:
    return Graph(
        make_df(spark, "id string", zip(vertices)),
        make_df(spark, "src string, dst string", map(tuple, edges.split())),
    )


def make_numeric_id_graph(spark, n_vertices: int, edges) -> Graph:
    return Graph(
        spark.range(n_vertices), make_df(spark, "src bigint, dst bigint", edges)
    )


def ids(spark, *values):
    return make_df(
        spark, f"id {'string' if isinstance(values[0], str) else 'bigint'}", zip(values)
    )


class SampleGraph:
    """A random graph with a hub, a clique, self-loops, parallel edges and isolated vertices."""

    def __init__(self, seed: int, n: int = 70):
        rng = random.Random(seed)
        self.n = n
        self.edges = [(rng.randrange(n - 4), rng.randrange(n - 4)) for _ in range(n)]
        self.edges += [(7, rng.randrange(n - 4)) for _ in range(12)]
        self.edges += list(itertools.permutations(rng.sample(range(n - 4), 4), 2))
        self.edges += [
            (3, 3),
            (n - 4, n - 3),
            *self.edges[:5],
            *(e[::-1] for e in self.edges[:9]),
        ]
        self.out = defaultdict(set)
        self.near = defaultdict(set)
        for src, dst in self.edges:
            if src != dst:
                self.out[src].add(dst)
                self.near[src].add(dst)
                self.near[dst].add(src)

    @staticmethod
    def distances(source, adjacency) -> dict:
        hops, queue = {source: 0}, [source]
        for vertex in queue:
            for neighbor in adjacency[vertex] - hops.keys():
                hops[neighbor] = hops[vertex] + 1
                queue.append(neighbor)
        return hops

    def simple_paths(self, source, max_edges):
        all_paths = [(source,)]
        for path in all_paths:
            if len(path) <= max_edges:
                all_paths += [
                    (*path, dst) for dst in self.out[path[-1]] if dst not in path
                ]
        return all_paths

    def triangles(self, vertex) -> int:
        return sum(
            b in self.near[a] for a, b in itertools.combinations(self.near[vertex], 2)
        )


@pytest.fixture(scope="module")
def sample():
    return SampleGraph(seed=5)


@pytest.fixture(scope="module")
def graph(spark, sample):
    return make_numeric_id_graph(spark, sample.n, sample.edges)


@pytest.fixture(params=[1_000_000, 8], ids=["few_edges", "many_edges"])
def either_size(spark, request):
    with settings(spark, {BROADCAST_ROWS_SETTING: request.param}):
        yield


def test_degrees_count_parallel_edges_and_omit_zero_degree_vertices(spark):
    graph = make_string_id_graph(spark, "ab ab bc cc")
    assert_rows(graph.degrees(), [("a", 2), ("b", 3), ("c", 3)])
    assert_rows(graph.in_degrees(), [("b", 2), ("c", 2)])
    assert_rows(graph.out_degrees(), [("a", 2), ("b", 1), ("c", 1)])
    assert_rows(graph.drop_isolated().vertices, zip("abc"))
    assert_rows(graph.filter_edges("src = 'a'").drop_isolated().vertices, zip("ab"))
    assert_rows(graph.filter_edges("src = 'a'").vertices, zip("abcdef"))


def test_mutual_pairs_are_deduplicated(spark):
    assert_rows(
        make_string_id_graph(spark, f"{CALL_PATHS} ba cc").mutual_pairs(), [("a", "b")]
    )


@pytest.mark.parametrize(
    ("edges", "ranks"),
    [
        (
            BRIDGED_CYCLE_EDGES,
            [0.392122, 0.493762, 0.569698, 1.607878, 1.506238, 1.430302],
        ),
        (CALL_PATHS, [0.716635, 0.716635, 1.021429, 1.280952, 1.852509, 0.411841]),
    ],
)
def test_pagerank(spark, edges, ranks):
    result = collect_sorted_rows(pagerank.pagerank(make_string_id_graph(spark, edges)))
    assert [rank for _, rank in result] == pytest.approx(ranks, abs=1e-6)


def test_personalized_pagerank_ignores_unknown_and_duplicate_seeds(spark):
    graph = make_string_id_graph(spark, BRIDGED_CYCLE_EDGES)
    result = collect_sorted_rows(
        pagerank.personalized_pagerank(graph, ids(spark, "a", "a", "z"))
    )
    expected = [0.214545, 0.203281, 0.151871, 0.118888, 0.247480, 0.063933]
    assert [score for _, _, score in result] == pytest.approx(expected, abs=1e-6)


def test_one_way_bridge_merges_weak_but_not_strong_components(spark):
    graph = make_string_id_graph(spark, BRIDGED_CYCLE_EDGES)
    weak = components.connected_components(graph)
    strong = components.strongly_connected_components(graph)
    assert_rows(
        components.collect_members(weak, "component"), [("a", 6, list("abcdef"))]
    )
    assert_rows(strong, zip("abcdef", "aaaddd"))


def test_labels_do_not_propagate_between_disconnected_cycles(spark):
    graph = make_string_id_graph(spark, BRIDGED_CYCLE_EDGES, "abcdefg").filter_edges(
        "src || dst != 'cd'"
    )
    assert_rows(components.label_propagation(graph), zip("abcdefg", "aaadddg"))


def test_strong_components_raise_when_not_converged(spark):
    triangle_linked_to_pair = make_string_id_graph(spark, "ab ba bc cb ac ca cd de ed")
    with pytest.raises(NotConvergedError):
        components.strongly_connected_components(triangle_linked_to_pair, max_passes=1)


@pytest.mark.parametrize(
    ("start", "goal", "max_hops", "expected"),
    [
        ("id = 'a'", "id = 'd'", 5, ["acd"]),
        ("id IN ('a', 'b')", "id IN ('d', 'e')", 2, ["acd", "bcd"]),
        ("id = 'a'", "id = 'e'", 2, []),
        ("id <= 'b'", "id >= 'b'", 1, ["b"]),
    ],
)
def test_bfs_returns_only_the_shortest_paths(spark, start, goal, max_hops, expected):
    result = paths.bfs(make_string_id_graph(spark, CALL_PATHS), start, goal, max_hops)
    assert_rows(
        result, [(path[0], path[-1], len(path) - 1, list(path)) for path in expected]
    )


def test_distance_maps_omit_unreachable_landmarks(spark):
    graph = make_string_id_graph(spark, CALL_PATHS, "abcdefg")
    hops = paths.hops_to_landmarks(graph, ids(spark, "a", "e", "e", "z"))
    assert dict(paths.build_distance_maps(graph, hops).collect()) == {
        "a": {"a": 0, "e": 3},
        "b": {"a": 1, "e": 3},
        "c": {"e": 2},
        "d": {"e": 1},
        "e": {"e": 0},
        "f": {"e": 1},
        "g": {},
    }


def test_core_numbers_for_triangle_leaf_and_isolated_vertex(spark):
    graph = make_string_id_graph(spark, "ab bc ca cd dc", "abcde")
    assert_rows(cores.core_numbers(graph), zip("abcde", [2, 2, 2, 1, 0]))


def test_weak_components(graph, sample, either_size):
    expected = [(v, min(sample.distances(v, sample.near))) for v in range(sample.n)]
    assert_rows(components.connected_components(graph), expected)


def test_long_chain_is_a_single_component(spark):
    chain = spark.range(3000).selectExpr("id AS src", "id + 1 AS dst")
    assert_rows(components.edge_components(chain).drop("id").distinct(), [(0, 3001)])


def test_giant_component_tie_is_broken_by_smallest_id(spark):
    edges = make_string_id_graph(spark, "ab cd dc").edges
    assert_rows(
        components.find_minor_components(edges), [("c", "c", 2, 2), ("d", "c", 2, 2)]
    )


def test_strong_components(graph, sample, either_size):
    reachable = [sample.distances(v, sample.out) for v in range(sample.n)]
    expected = [
        (v, min(u for u in reachable[v] if v in reachable[u])) for v in range(sample.n)
    ]
    assert_rows(components.strongly_connected_components(graph), expected)


def test_strong_components_resolved_in_different_passes_are_not_merged(spark):
    n = 24
    chained_pairs = [(v, v + 1) for v in range(n - 1)] + [
        (v + 1, v) for v in range(0, n, 2)
    ]
    strong = components.strongly_connected_components(
        make_numeric_id_graph(spark, n, chained_pairs)
    )
    assert_rows(strong, [(v, v - v % 2) for v in range(n)])


def test_hops_and_all_shortest_paths(spark, graph, sample, either_size):
    landmarks = range(0, sample.n, 3)
    sources = [7, 9, 12]
    distances = [sample.distances(v, sample.out) for v in range(sample.n)]
    hops = paths.hops_to_landmarks(graph, ids(spark, *landmarks))
    assert_rows(
        hops,
        [
            (v, u, d)
            for v in range(sample.n)
            for u, d in distances[v].items()
            if u in landmarks
        ],
    )
    assert_rows(
        paths.shortest_paths(graph, ids(spark, *sources), hops, 4),
        [
            (source, path[-1], len(path) - 1, path)
            for source in sources
            for path in sample.simple_paths(source, 4)
            if path[-1] in landmarks and len(path) - 1 == distances[source][path[-1]]
        ],
    )


def test_core_numbers_across_multiple_bands(graph, sample, either_size):
    expected, remaining = dict.fromkeys(range(sample.n), 0), set(range(sample.n))
    for k in itertools.count(1):
        while low_degree := {
            v for v in remaining if len(sample.near[v] & remaining) < k
        }:
            remaining -= low_degree
        if not remaining:
            break
        expected.update(dict.fromkeys(remaining, k))
    assert max(expected.values()) >= 3
    assert_rows(cores.core_numbers(graph, band_width=2), expected.items())


def test_label_propagation_counts_every_edge_in_both_directions(graph, sample):
    labels = {v: v for v in range(sample.n)}
    for _ in range(3):
        votes = defaultdict(Counter)
        for src, dst in sample.edges:
            votes[src][labels[dst]] += 1
            votes[dst][labels[src]] += 1
        labels |= {
            v: min((-n, label) for label, n in counts.items())[1]
            for v, counts in votes.items()
        }
    assert_rows(components.label_propagation(graph, 3), labels.items())


@pytest.mark.parametrize("max_length", [2, 5, 8])
def test_cycles(graph, sample, max_length):
    expected = [
        (v, path)
        for v in range(sample.n)
        for path in sample.simple_paths(v, max_length - 1)
        if v == min(path) and v in sample.out[path[-1]]
    ]
    assert_rows(cycles.find_cycles(graph, max_length), expected)


def test_hub_vertex_does_not_cause_quadratic_join(spark):
    n = 100_000
    spokes = spark.range(1, n).selectExpr(
        "stack(2, id, 1000000L, 1000000L, id) AS (src, dst)"
    )
    star = Graph.from_edges(spokes, is_simple=True)
    assert cycles.find_cycles(star).count() == n - 1
    assert triangles.count_triangles(star).agg(F.sum("triangles")).first()[0] == 0


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of every intermediate result, in write order."""
    row_counts = []
    original_write = scratch._write_and_read

    def write_and_count(df, path):
        stored = original_write(df, path)
        row_counts.append(
            pq.read_table(path.removeprefix("file:"), columns=[]).num_rows
        )
        return stored

    monkeypatch.setattr(scratch, "_write_and_read", write_and_count)
    return row_counts


@pytest.mark.parametrize(
    ("spokes_call", "way_back", "cycles_per_spoke"),
    [
        (-3, [(-4, -1)], 0),
        (-3, [(-3, -4), (-4, -5), (-5, -1)], 0),
        (-2, [(-2, -3), (-3, -1)], 2),
    ],
    ids=["acyclic", "long_way_back", "figure_of_eight"],
)
def test_two_hubs_do_not_cause_path_explosion(
    spark, rows_written, spokes_call, way_back, cycles_per_spoke
):
    n = 100_000
    # Extra in-edges give the first hub the higher degree, so its paths may pass through the second.
    layers = f"-1L, id, id, -2L, -2L, id + {n}, id + {n}, {spokes_call}L"
    edges = spark.range(n).selectExpr(f"stack(4, {layers}) AS (src, dst)")
    edges = edges.union(spark.range(2 * n, 7 * n).selectExpr("id", "-1L"))
    graph = Graph.from_edges(
        edges.union(make_df(spark, "src bigint, dst bigint", way_back)), True
    )
    assert cycles.find_cycles(graph).count() == cycles_per_spoke * n
    assert max(rows_written) < 7 * n


def test_iterations_write_deltas_instead_of_full_state(spark, rows_written):
    landmarks = spark.range(100, 5_100)
    chain = [(v, v + 1) for v in range(90, 100)]
    with settings(spark, {BROADCAST_ROWS_SETTING: 5}):
        hops = paths.hops_to_landmarks(
            make_numeric_id_graph(spark, 5_100, chain), landmarks
        )
    assert_rows(hops.filter("hops > 0"), [(v, 100, 100 - v) for v in range(90, 100)])
    # Only the initial state and the first iteration, where every landmark is active, are large.
    assert [size for size in rows_written if size > len(chain) + 1] == [5_000, 5_001]


@pytest.mark.parametrize(
    "broadcast_rows", [20, 500], ids=["stays_large", "becomes_small"]
)
def test_k_core_peeling_writes_at_most_one_row_per_vertex(
    spark, rows_written, broadcast_rows
):
    n = 2_000
    clique = list(itertools.combinations(range(5), 2))
    # At k = 3 the strip is peeled one vertex at a time, long after the leaves have been removed.
    strip = [(v, v - offset) for v in range(5, 14) for offset in (1, 2)]
    leaves = [(0, v) for v in range(14, n)]
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        result = cores.core_numbers(
            make_numeric_id_graph(spark, n, clique + strip + leaves)
        )
    assert_rows(result, enumerate([4] * 5 + [2] * 9 + [1] * len(leaves)))
    # Skip the first write, which is the edge list.
    assert max(rows_written[1:]) <= n


def test_bfs_stops_at_first_match(spark, caplog, either_size):
    chain = make_numeric_id_graph(spark, 12, [(v, v + 1) for v in range(11)])
    with caplog.at_level("INFO", iterate.log.name):
        assert_rows(
            paths.bfs(chain, "id IN (7, 9)", "id = 11"), [(9, 11, 2, [9, 10, 11])]
        )
    assert len(caplog.records) == 2


def test_bfs_per_source_finds_nearest_targets_for_each_source(spark):
    graph = make_string_id_graph(spark, "az bc bd cz dz eb be", "abcdez")
    result = paths.bfs_per_source(
        graph, "id IN ('a', 'b', 'e')", "id = 'z'", max_hops=2
    )
    assert_rows(result.select(paths.format_path()), zip(["a>z", "b>c>z", "b>d>z"]))


def test_ego_subgraphs_are_extracted_before_materialization(spark, rows_written):
    unrelated = spark.range(10, 2_000).selectExpr("id AS src", "id + 1 AS dst")
    graph = Graph.from_edges(
        make_numeric_id_graph(spark, 3, [(0, 1), (1, 2), (2, 0)]).edges.union(unrelated)
    )
    assert ego.find_ego_links(graph, ids(spark, 0)).count() == 3
    assert_rows(ego.count_ego_motifs(graph, ids(spark, 0)), [(0, 2, 0, 0, 1)])
    assert max(rows_written) <= 3


def test_triangles(graph, sample):
    exact = [(v, len(sample.near[v]), sample.triangles(v)) for v in range(sample.n)]
    assert_rows(triangles.count_triangles(graph), exact)
    assert_rows(
        triangles.estimate_triangles(graph), [row for row in exact if row[1] >= 2]
    )


def test_sampled_triangle_estimates_are_accurate_and_deterministic(spark):
    rng = random.Random(2)
    edges = [
        pair for pair in itertools.combinations(range(200), 2) if rng.random() < 0.5
    ]
    dense = make_numeric_id_graph(spark, 200, edges)
    exact = collect_sorted_rows(triangles.count_triangles(dense))
    estimates = triangles.estimate_triangles(dense)
    errors = [
        actual[2] / expected[2] - 1
        for actual, expected in zip(collect_sorted_rows(estimates), exact, strict=True)
    ]
    assert any(errors)
    assert sum(abs(error) <= 0.1 for error in errors) >= 0.95 * len(errors)
    assert abs(sum(errors) / len(errors)) < 0.02
    reordered = make_numeric_id_graph(spark, 200, edges[::-1] + edges[:50])
    assert_rows(triangles.estimate_triangles(reordered), collect_sorted_rows(estimates))


def test_ego_links(spark, graph, sample):
    egos = [7, 20, sample.n - 1]
    expected = [
        (ego_id, a, b, distances[a], distances[b])
        for ego_id in egos
        for distances in [sample.distances(ego_id, sample.near)]
        for a in distances
        for b in sample.near[a]
        if a < b and max(distances[a], distances[b]) <= 2
    ]
    assert_rows(ego.find_ego_links(graph, ids(spark, *egos, 7, 999), hops=2), expected)


def test_ego_motifs(spark, graph, sample):
    successors, neighbors = sample.out, sample.near
    expected = [
        (
            v,
            len(neighbors[v]),
            sum(v in successors[x] for x in successors[v]),
            sum(
                v not in successors[x] and not neighbors[x] & neighbors[v]
                for x in successors[v]
            ),
            sum(v in successors[y] for x in successors[v] for y in successors[x]),
        )
        for v in range(sample.n + 1)
    ]
    assert_rows(
        ego.count_ego_motifs(graph, ids(spark, *range(sample.n + 1), 7)), expected
    )
