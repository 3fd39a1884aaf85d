"""Job tests on small synthetic inputs with hand-computed results, including ties and edge cases."""

import pyarrow.parquet as pq
import pytest

from cellweave.operators import anomaly
from cellweave.plans import (
    call_graph,
    circles,
    data_use,
    encounters,
    maps,
    mobility,
    origins,
)
from tests.records import make_connections, seen
from tests.support import assert_rows, at, make_df, write_inputs

NO_CELL = (None, None, None)


@pytest.fixture
def given(tmp_path):
    """Return a function that writes the input tables, duplicating every connection and position."""

    def write_tables(connections=(), fixes=(), watched=(), **tables):
        return write_inputs(
            tmp_path / "in",
            connections=make_connections(*connections) * 2,
            positions=[seen(*fix) for fix in fixes] * 2,
            watchlist=[(n, imsi, at(), None) for n, imsi in enumerate(watched)],
            **tables,
        )

    return write_tables


def make_station(cell: int, km_north: float) -> tuple:
    return cell, km_north / 111.32, 0.0, 1, 1, cell


def make_bidirectional_calls(*pairs):
    return [(a, at(), b) for pair in pairs for a, b in (pair, pair[::-1])]


def test_activity_profile_aggregates_across_weeks_and_breaks_ties_by_lowest_cell(
    spark, given
):
    fixes = [(1, at(minutes=cell), cell) for cell in (4, 3, 2, 9)]
    input_dir = given(fixes=[*fixes, (1, at(weeks=-1), 9), (1, at(seconds=-1), 5)])
    monday_rows = [
        (1, 1, 0, 1, 1, 1, 9, 2),
        (1, 1, 0, 2, 1, 1, 2, 1),
        (1, 1, 0, 3, 1, 1, 3, 1),
    ]
    assert_rows(
        mobility.activity_profile(spark, input_dir),
        [*monday_rows, (1, 7, 23, 1, 1, 1, 5, 1)],
    )


def test_home_work_cells_at_night_and_office_hour_boundaries(spark, given):
    night_fixes = [(at(hours=22), 3), (at(hours=6, seconds=-1), 2), (at(hours=6), 3)]
    office_fixes = [(at(hours=9), 7), (at(hours=18), 6), (at(days=5, hours=12), 6)]
    input_dir = given(
        fixes=[*((1, *fix) for fix in night_fixes + office_fixes), (2, at(hours=7), 1)]
    )
    expected = [(1, 1, 1, 2, 1, 1, 1, 7, 1), (2, *NO_CELL, 0, *NO_CELL, 0)]
    assert_rows(mobility.home_work_cells(spark, input_dir), expected)


def test_steps_and_transitions_break_timestamp_ties_by_cell(spark, given):
    late_ts = at(hours=4, seconds=1)
    fixes = [(1, at(), 2), (1, at(), 1), (1, at(hours=2), 9), (1, late_ts, 1)]
    input_dir = given(
        fixes=fixes, base_stations=[make_station(1, 0), make_station(2, 3)]
    )
    steps_df = mobility.trajectory_steps(spark, input_dir)
    assert_rows(
        steps_df.select("step_no", "prev_cellid", "gap_s", "km"),
        [
            (1, None, None, None),
            (2, 1, 0.0, 3.0),
            (3, 2, 7200.0, None),
            (4, 9, 7201.0, None),
        ],
    )
    transitions_df = mobility.cell_transitions(spark, input_dir).select(
        "cellid", "n_moves", "n_quick_moves"
    )
    assert_rows(transitions_df, [(2, 1, 1), (9, 1, 1), (1, 1, 0)])


def test_regions_group_connected_cells_and_isolated_cell_keeps_its_label(spark, given):
    cycle_fixes = [(1, at(days=day), cell) for day, cell in enumerate([10, 9, 11, 10])]
    regions_df = mobility.mobility_regions(
        spark, given(fixes=[*cycle_fixes, (2, at(), 5)])
    )
    cycle_rows = [(1, 1, cell, 4 / 3.15, "1:1:9", 3) for cell in (9, 10, 11)]
    assert_rows(regions_df, [*cycle_rows, (1, 1, 5, 0.6 / 3.15, "1:1:5", 1)])


def test_impossible_travel_is_flagged_only_above_speed_threshold(spark, given):
    end_cells = {1: 2, 2: 3, 3: 9}
    input_dir = given(
        connections=[(imsi, at(minutes=30), "web") for imsi in end_cells],
        fixes=[
            fix
            for imsi in end_cells
            for fix in [(imsi, at(), 1), (imsi, at(hours=1), end_cells[imsi])]
        ],
        base_stations=[
            make_station(1, 0),
            make_station(2, 199.9),
            make_station(3, 200.1),
        ],
    )
    labelled_df = origins.session_teleports(spark, input_dir).select("km", "status")
    assert_rows(labelled_df, [(199.9, "ok"), (200.1, "teleport"), (None, "gap")])


def test_erlangs_edges_and_profile_count_only_located_connections(spark, given):
    last_second = at(hours=1, seconds=-1)
    after_ttl = at(hours=2, seconds=1)
    connections = [
        (1, at(), 8),
        (1, last_second, 8),
        (1, at(hours=2), "web"),
        (1, after_ttl, 8),
    ]
    fixes = [(1, at(), 4), (1, at(), 5), (1, at(days=1), 5), (2, at(), 4), (3, at(), 6)]
    input_dir = given([*connections, (2, at(hours=1), 8)], fixes)
    expected_erlangs = [
        (1, 1, 4, at(), 2, 1, 0.05),
        (1, 1, 4, at(hours=1), 1, 1, 0.025),
    ]
    assert_rows(origins.cell_erlangs(spark, input_dir), expected_erlangs)
    assert_rows(
        origins.cell_edges(spark, input_dir).select(
            "imsi", "conn_type", "n_connections", "last_ts"
        ),
        [
            (1, "GSM", 2, last_second),
            (1, "GPRS", 1, at(hours=2)),
            (2, "GSM", 1, at(hours=1)),
        ],
    )
    assert_rows(
        origins.origin_profile(spark, input_dir).drop(
            "code", "lac", "n_fixes", "n_connections"
        ),
        [(1, 4, 1 / 3, 1.0), (1, 5, 2 / 3, 0.0), (2, 4, 1.0, 1.0), (3, 6, 1.0, None)],
    )


def test_co_travel_requires_proximity_and_both_subscribers_moving(spark, given):
    km_by_cell = {1: 0, 2: 0.19, 3: 50, 4: 50.19, 5: 49.79, 6: 90, 7: 90.1}
    routes = {1: (1, 3), 2: (2, 4), 3: (1, 5), 4: (6, 6), 5: (6, 7)}
    input_dir = given(
        fixes=[
            (imsi, at(days=day), routes[imsi][day]) for imsi in routes for day in (0, 1)
        ],
        base_stations=[make_station(*location) for location in km_by_cell.items()],
    )
    assert_rows(encounters.co_travel_nearby(spark, input_dir), [(1, 2, 2, 2)])


def test_convenings_and_contact_graph_use_half_open_hourly_bins(spark, given):
    fixes = [
        (1, at(), 1),
        (2, at(minutes=30), 1),
        (3, at(minutes=59), 1),
        (4, at(hours=1), 1),
    ]
    input_dir = given(
        [*make_bidirectional_calls((1, 2)), (3, at(), 4), (3, at(), 3)],
        fixes,
        watched=[1, 1, 4],
    )
    assert_rows(encounters.convenings(spark, input_dir), [(1, 1, 1, at(), 3, 1, 1)])
    colocation_edges = [(*pair, "colocation", 1) for pair in [(1, 2), (1, 3), (2, 3)]]
    call_edges = [(1, 2, "call", 2), (3, 4, "call", 1)]
    assert_rows(
        encounters.contact_graph(spark, input_dir), colocation_edges + call_edges
    )


def test_shared_apns_and_contacts_are_case_sensitive(spark, given):
    matching = [(imsi, at(hours=hour), "web") for imsi in (1, 2) for hour in (0, 1)]
    non_matching = [(3, at(), "Web"), (4, at(hours=2), "web")]
    input_dir = given(
        [*matching, *non_matching, (1, at(), 2), (1, at(), 3), (2, at(), 3)]
    )
    assert_rows(data_use.shared_apn_pairs(spark, input_dir), [(1, 2, 2, 1)])
    expected_contacts = [(1, 2, "apn", "web"), (1, 2, "peer", "3")]
    assert_rows(call_graph.shared_contacts(spark, input_dir), expected_contacts)


def test_numeric_apn_name_does_not_collide_with_subscriber_vertex(spark, given):
    apn_rank = user_rank = 1.0
    for _ in range(10):
        apn_rank, user_rank = 0.15 + 0.85 * 2 * user_rank, 0.15 + 0.85 * apn_rank / 2
    input_dir = given(
        [(1, at(), "2"), (2, at(), "web"), (2, at(hours=1), "web"), (3, at(), "web")]
    )
    assert_rows(
        data_use.apn_pagerank(spark, input_dir), [("2", 1, 1.0), ("web", 2, apn_rank)]
    )


def test_reciprocity_and_degrees_ignore_repeats_and_self_calls(spark, given):
    input_dir = given(
        [
            *make_bidirectional_calls((1, 2)),
            (1, at(), 3),
            (1, at(hours=1), 3),
            (4, at(), 4),
        ]
    )
    expected_reciprocity = [(1, 2, 1, 1, 0.5), (2, 1, 1, 1, 1.0), (3, 0, 1, 0, None)]
    assert_rows(call_graph.call_reciprocity(spark, input_dir), expected_reciprocity)
    expected_degrees = [
        ("in", 1, 3),
        ("out", 1, 1),
        ("out", 2, 1),
        *(("both", n, 1) for n in (1, 2, 3)),
    ]
    assert_rows(call_graph.call_degree_distribution(spark, input_dir), expected_degrees)


def test_connection_rhythm_groups_by_connection_type(spark, given):
    input_dir = given(
        [*((1, at(hours=hour), 2) for hour in (6, 9, 18, 22)), (1, at(), "web")]
    )
    expected = [(1, "GSM", 4, 0.25, 0.25), (1, "GPRS", 1, 1.0, 0.0)]
    assert_rows(data_use.connection_rhythm(spark, input_dir), expected)


def test_direct_fraud_call_does_not_suppress_chains_from_other_seeds(spark, given):
    edges = [(1, 9), (2, 5), (5, 9), (3, 2), (4, 8)]
    verdicts = [(9, True, at()), (8, False, at())]
    input_dir = given(
        [(a, at(), b) for a, b in edges], watched=[1, 2, 3, 4], fraud_verdicts=verdicts
    )
    chains_df = call_graph.watchlist_fraud_chains(spark, input_dir, max_hops=2)
    assert_rows(chains_df, [(1, 9, 1, "1>9"), (2, 9, 2, "2>5>9")])


def test_station_zone_is_selected_by_priority_then_id(spark, given):
    zones = [
        (7, "wide", 2, 0.0, 0.0, 5.0),
        (9, "b", 1, 0.0, 0.0, 1.0),
        (8, "a", 1, 0.0, 0.0, 1.0),
    ]
    stations = [make_station(1, 0.99), make_station(2, 1.01), make_station(3, 5.01)]
    result_df = maps.station_zones(spark, given(zones=zones, base_stations=stations))
    assert_rows(
        result_df,
        [(1, 8, "a", 0.99), (2, 7, "wide", 1.01), (3, None, "elsewhere", None)],
    )


def test_score_at_calibrated_threshold_is_normal(spark):
    calibration_df = spark.range(101).selectExpr("double(id) AS mad_score")
    expected_flags = {0.49: "drop", 0.5: "normal", 99.5: "normal", 99.51: "surge"}
    flagged_df = anomaly.flag_anomalies(
        make_df(spark, "mad_score double", zip(expected_flags)), calibration_df
    )
    assert_rows(
        flagged_df, [(score, 0.5, 99.5, flag) for score, flag in expected_flags.items()]
    )


def test_incidents_group_adjacent_stations_by_hour_and_direction(spark):
    stations_df = make_df(
        spark, "base_stations", [make_station(n, 0.9 * n) for n in range(1, 7)]
    )
    scores = [
        (n, at(), z, 10 * z) for n, z in enumerate([5.0, 6.0, 7.0, 4.9, 8.0, -5.0], 1)
    ]
    schema = "station_id bigint, hour_start timestamp, mad_score double, delta double"
    incidents_df = anomaly.group_incidents(
        make_df(spark, schema, [*scores, (4, at(hours=1), 9.0, 1.0)]), stations_df
    )
    first_hour = [("surge", 1, 3, 180.0), ("surge", 5, 1, 80.0), ("drop", 6, 1, -50.0)]
    assert_rows(
        incidents_df,
        [*((at(), *row) for row in first_hour), (at(hours=1), "surge", 4, 1, 1.0)],
    )


def test_ego_graph_ranks_use_only_internal_edges(spark, given):
    ego_rank, alter_rank = 1.0, 0.0
    for _ in range(10):
        ego_rank, alter_rank = (
            0.15 + 0.85 * alter_rank,
            0.85 * (ego_rank + alter_rank) / 2,
        )
    input_dir = given(
        [*make_bidirectional_calls((1, 2), (1, 3), (2, 3), (3, 4)), (1, at(), 5)],
        watched=[1, 5],
    )
    members = [
        (1, 1, 2, 1, ego_rank),
        (1, 2, 2, 1, alter_rank),
        (1, 3, 2, 1, alter_rank),
    ]
    assert_rows(
        circles.ego_graph_ranks(spark, input_dir), [*members, (5, 5, 0, 0, 1.0)]
    )


def test_contact_circle_includes_members_reachable_only_via_mixed_edge_types(
    spark, given, tmp_path
):
    fixes = [(imsi, at(days=day), day) for imsi in (2, 3) for day in (1, 2)]
    input_dir = given(
        make_bidirectional_calls((1, 2), (2, 4), (4, 5)), fixes, watched=[1]
    )
    members_df = circles.ego_contact_circles(spark, input_dir, str(tmp_path))
    expected = [(1, 2, 1, 1, None, 0), (1, 3, 2, None, None, 1), (1, 4, 2, 2, None, 1)]
    assert_rows(members_df, expected)
    edges = pq.read_table(tmp_path / "circle_ties", columns=["a", "b", "kind"])
    assert_rows(edges, [(1, 2, "call"), (2, 3, "place"), (2, 4, "call")])
