"""Tests for grid joins, hot spots and density clustering against brute-force references."""

import math
import random
import statistics

import pytest

from cellweave.functions.geo import Plane
from cellweave.operators import density, spatial
from cellweave.plans import maps_sql
from cellweave.sources import scratch
from cellweave.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, assert_rows, make_df, get_physical_plan

SITES_SCHEMA = "id bigint, lat double, lon double"
UNIT_PLANE = Plane(1.0, 1.0)


def pair_distance_km(a, b) -> float:
    return math.hypot(111.32 * (a[-2] - b[-2]), 62.65 * (a[-1] - b[-1]))


def generate_random_sites(seed: int, n: int, degrees: float) -> list[tuple]:
    """Generate random sites around latitude 0, longitude 0, where grid indexes change sign."""
    rng = random.Random(seed)
    return [
        (i, rng.uniform(-degrees, degrees), rng.uniform(-degrees, degrees))
        for i in range(n)
    ]


def reference_components(sites, radius_km: float) -> dict:
    labels = {}
    for root in sorted(sites):
        queue = [] if root[0] in labels else [root]
        labels.setdefault(root[0], root[0])
        for site in queue:
            neighbours = [
                s
                for s in sites
                if s[0] not in labels and pair_distance_km(site, s) <= radius_km
            ]
            labels.update((s[0], root[0]) for s in neighbours)
            queue += neighbours
    return labels


@pytest.mark.parametrize("points_per_shard", [5, 500])
def test_neighbour_pairs(spark, monkeypatch, points_per_shard):
    monkeypatch.setattr(spatial, "POINTS_PER_SHARD", points_per_shard)
    sites = generate_random_sites(1, 120, 0.03) + [
        (200 + i, 0.001, 0.001) for i in range(40)
    ]
    expected = [
        (a[0], b[0], pair_distance_km(a, b))
        for a in sites
        for b in sites
        if pair_distance_km(a, b) <= 1
    ]
    assert_rows(
        spatial.find_neighbour_pairs(make_df(spark, SITES_SCHEMA, sites), 1.0), expected
    )


def test_radius_is_inclusive_for_neighbours_and_exclusive_for_circles(spark):
    sites_df = make_df(spark, SITES_SCHEMA, [(1, 0.0, 0.0), (2, 3.0, -4.0)])
    zones_df = make_df(spark, "zones", [(1, "rim", 1, 0.0, 0.0, 5.0)])
    assert spatial.find_neighbour_pairs(sites_df, 5.0, UNIT_PLANE).count() == 4
    assert_rows(
        spatial.join_within_circles(sites_df, zones_df, UNIT_PLANE).select("id"), [(1,)]
    )
    assert_rows(
        spatial.filter_within_radius(sites_df, 0.0, 0.0, 5.0, UNIT_PLANE).select("id"),
        [(1,)],
    )


def test_circle_join_handles_widely_varying_radii(spark):
    sites = generate_random_sites(2, 150, 0.05)
    radii = [-1.0, 0.0, 1e-4, 0.5, 3.0, 900.0, math.inf]
    zones = [(i, "zone", 1, *sites[i][1:], radius) for i, radius in enumerate(radii)]
    joined_df = spatial.join_within_circles(
        make_df(spark, SITES_SCHEMA, sites), make_df(spark, "zones", zones)
    )
    assert_rows(
        joined_df.select("id", "zone.zone_id"),
        [
            (site[0], zone[0])
            for site in sites
            for zone in zones
            if pair_distance_km(site, zone[3:5]) < zone[5]
        ],
    )


def test_radius_filter_is_pushed_down_to_scan(spark, tiny_dir):
    filtered_df = spatial.filter_within_radius(
        read_table(spark, tiny_dir, "positions"), -55.75, 0.0, 1.0
    )
    assert "GreaterThanOrEqual(lat" in get_physical_plan(filtered_df)


def test_polygons_follow_the_even_odd_rule(spark):
    square = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0)]
    rings = {
        "square": square,
        "closed backwards": [square[0], *square[::-1]],
        "notched": [*square[:3], (1.5, 2.0), square[3]],
        "bow tie": [square[0], square[2], square[1], square[3]],
        "wound twice": square * 2,
        "continent": [(-80.0, -170.0), (-80.0, 170.0), (85.0, 0.0)],
        "line": square[:2],
        "missing coordinate": [*square, (None, 1.0)],
        "missing corner": [*square, None],
        "missing": None,
    }
    low, high, left, outside = range(4)
    sites_df = make_df(
        spark,
        SITES_SCHEMA,
        [(low, 1.0, 2.0), (high, 3.0, 2.0), (left, 1.5, 0.5), (outside, 5.0, 2.0)],
    )
    geofences_df = make_df(
        spark,
        "geofences",
        [(i, *named_ring) for i, named_ring in enumerate(rings.items())],
    )
    expected_sites = {
        "square": [low, high, left],
        "closed backwards": [low, high, left],
        "notched": [low, left],
        "bow tie": [left],
        "continent": [low, high, left, outside],
    }
    assert_rows(
        spatial.join_within_polygons(sites_df, geofences_df).select("fence_id", "id"),
        [
            (list(rings).index(name), site)
            for name in expected_sites
            for site in expected_sites[name]
        ],
    )


def test_landmark_distances_match_sql_above_inline_limit(spark, tiny_dir):
    stations_df, zones_df = read_tables(spark, tiny_dir, "base_stations", "zones")
    result_df = spatial.compute_landmark_distances(stations_df, zones_df, max_inline=0)
    assert_matches_sql(result_df, maps_sql.LANDMARK_DISTANCES_SQL, tiny_dir)


def test_gi_star_scores_high_load_cluster_above_isolated_peak(spark):
    sites = generate_random_sites(3, 150, 0.03)
    load = {
        site: 60 if pair_distance_km(site, (0.02, 0.02)) < 1.2 else 10 for site in sites
    }
    peak_site = min(sites, key=lambda site: pair_distance_km(site, (-0.02, -0.02)))
    load[peak_site] = 150
    n = len(load)
    mean = statistics.mean(load.values())
    sd = statistics.pstdev(load.values())
    scores = {}
    for site in sites:
        neighbour_loads = [
            x for other, x in load.items() if pair_distance_km(site, other) <= 1
        ]
        w = len(neighbour_loads)
        scores[site] = w, (sum(neighbour_loads) - mean * w) / (
            sd * math.sqrt((n * w - w * w) / (n - 1))
        )
    df = make_df(
        spark, f"{SITES_SCHEMA}, x int", [(*site, x) for site, x in load.items()]
    )
    assert_rows(spatial.gi_star(df, "x"), [(*s, load[s], *scores[s]) for s in sites])
    assert load[max(sites, key=lambda site: scores[site][1])] == 60


def test_gi_star_is_null_when_denominator_is_zero(spark):
    equal_loads = [(1, 0.0, 0.0, 5), (1, 1.0, 1.0, 5)]
    single_neighbourhood = [(2, 0.0, 0.0, 1), (2, 0.0, 0.0, 9)]
    df = make_df(
        spark,
        f"{SITES_SCHEMA}, x int",
        [*equal_loads, *single_neighbourhood, (3, 0.0, 0.0, 4)],
    )
    assert_rows(spatial.gi_star(df, "x", by=["id"]).select("gi_star"), [(None,)] * 5)


@pytest.mark.parametrize("max_listed", [0, 100], ids=["by_boxes", "by_points"])
def test_proximity_groups(spark, max_listed):
    rng = random.Random(4)
    centres = generate_random_sites(5, 40, 0.012)
    sites = [
        (i, lat + rng.gauss(0, 2e-4), lon + rng.gauss(0, 4e-4))
        for i, (_, lat, lon) in enumerate(rng.choices(centres, k=400))
    ]
    expected = reference_components(sites, 0.2)
    assert 3 < len(set(expected.values())) < 35
    groups_df = density.assign_proximity_groups(
        make_df(spark, SITES_SCHEMA, sites), 0.2, max_listed=max_listed
    )
    assert_rows(groups_df.select("id", "group"), expected.items())


def test_dbscan_matches_brute_force(spark):
    rng, points, expected = random.Random(6), [], []
    for imsi in (1, 2):
        coords = sorted(site[1:] for site in generate_random_sites(imsi, 90, 0.015))
        weights = {
            (i, *coord): rng.choice([1, 1, 1, 2, 6])
            for i, coord in enumerate(coords, 1)
        }
        points += [(imsi, *loc[1:]) for loc, n in weights.items() for _ in range(n)]
        neighbours = {
            loc: [other for other in weights if pair_distance_km(loc, other) <= 0.3]
            for loc in weights
        }
        core_labels = reference_components(
            [s for s in weights if sum(weights[o] for o in neighbours[s]) >= 9], 0.3
        )
        for loc in weights:
            cluster_no = min(
                (core_labels[o[0]] for o in neighbours[loc] if o[0] in core_labels),
                default=None,
            )
            kind = (
                "core" if loc[0] in core_labels else "border" if cluster_no else "noise"
            )
            expected.append((imsi, *loc, weights[loc], kind, cluster_no))
    assert {row[5] for row in expected} == {"core", "border", "noise"}
    df = make_df(spark, "imsi bigint, lat double, lon double", points)
    assert_rows(density.dbscan(df, ["imsi"], 0.3, 9), expected)


def make_points_and_expected_clusters(sizes, min_points):
    """Return points and expected clusters for one subscriber per location count in ``sizes``."""
    rng, points, expected = random.Random(7), [], []
    for imsi, size in enumerate(sizes):
        # The last location is isolated and forms its own cluster.
        coords = sorted(
            site[1:] for site in generate_random_sites(imsi, size - 1, 0.012)
        )
        weights = {
            (i, *coord): rng.choice([1, 1, 1, 2, 4])
            for i, coord in enumerate(coords, 1)
        }
        weights[size, 89.0, 0.0] = min_points
        points += [(imsi, *loc[1:]) for loc, n in weights.items() for _ in range(n)]
        neighbours = {
            loc: [other for other in weights if pair_distance_km(loc, other) <= 0.3]
            for loc in weights
        }
        core_labels = reference_components(
            [s for s in weights if sum(map(weights.get, neighbours[s])) >= min_points],
            0.3,
        )
        for loc in weights:
            cluster_no = min(
                (core_labels[o[0]] for o in neighbours[loc] if o[0] in core_labels),
                default=None,
            )
            kind = (
                "core" if loc[0] in core_labels else "border" if cluster_no else "noise"
            )
            expected.append((imsi, *loc, weights[loc], kind, cluster_no))
    assert {row[5] for row in expected} == {"core", "border", "noise"}
    return points, expected


def test_dbscan_clusters_small_groups_without_a_join(spark, monkeypatch):
    plans = []
    original_write = scratch._write_and_read

    def write_and_record_plan(df, folder):
        plans.append(get_physical_plan(df))
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_write_and_read", write_and_record_plan)
    points, expected = make_points_and_expected_clusters([1, 2, 20, 33, 63, 64], 6)
    points_df = make_df(spark, "imsi bigint, lat double, lon double", points)
    clusters_df = density.dbscan(points_df, ["imsi"], 0.3, 6)
    assert_rows(clusters_df, expected)
    assert not any("Join" in plan for plan in [*plans, get_physical_plan(clusters_df)])


def test_dbscan_preserves_all_locations_in_small_and_large_groups(spark):
    points, expected = make_points_and_expected_clusters([5, 64, 65, 80], 6)
    df = make_df(spark, "imsi bigint, lat double, lon double", points)
    assert_rows(density.dbscan(df, ["imsi"], 0.3, 6), expected)


def test_dbscan_avoids_pairwise_comparison_in_dense_clusters(spark):
    points_df = spark.range(100_000).selectExpr(
        "1 AS imsi",
        "(id % 2) / 10 + id / 2e7 AS lat",
        "(id * 7919 % 100003) / 2e7 AS lon",
    )
    clusters_df = (
        density.dbscan(points_df, ["imsi"]).groupBy("spot_kind", "cluster_no").count()
    )
    assert_rows(clusters_df, [("core", 1, 50_000), ("core", 50_001, 50_000)])
