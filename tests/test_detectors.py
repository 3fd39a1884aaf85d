"""Boundary tests: each detector flags cases at its thresholds and rejects near misses."""

import math

import pytest

from cellweave.operators import calls, gateways, origins, sets, traces
from tests.records import make_connections, seen
from tests.support import MONDAY, assert_rows, at, make_df

DAY = MONDAY.date()
NIGHT, NOON = at(hours=1), at(hours=12)


@pytest.fixture
def made(spark):
    """Return a factory that builds a connections DataFrame with every record duplicated."""
    return lambda *records: make_df(
        spark, "connections", make_connections(*records) * 2
    )


@pytest.fixture
def sighted(spark):
    """Return a factory that builds a positions DataFrame with every row duplicated."""
    return lambda *records: make_df(
        spark, "positions", [seen(*record) for record in records] * 2
    )


def make_bidirectional_calls(*pairs):
    return [(src, NOON, dst) for pair in pairs for src, dst in (pair, pair[::-1])]


def test_finds_mass_dialers(made):
    dialer, called_back, past_cutoff = 1, 2, 3
    connections = made(
        *(
            (caller, NIGHT, peer)
            for caller in (dialer, called_back)
            for peer in range(100, 200)
        ),
        *((peer, NOON, dialer) for peer in range(95, 105)),
        *((peer, NOON, called_back) for peer in range(100, 106)),
        *(
            (past_cutoff, at(hours=6, seconds=peer - 199), peer)
            for peer in range(100, 200)
        ),
    )
    assert_rows(calls.find_mass_dialers(connections), [(dialer, 100, 100, 5, 0.05)])


def test_households_require_mutual_calls_and_a_shared_night_cell(made, sighted):
    one_way, day_guest = 4, 5
    connections = made(
        *make_bidirectional_calls((1, 2), (2, 3), (3, day_guest), (6, 7)),
        (one_way, NOON, 1),
    )
    night_cells = [(1, 1), (2, 1), (2, 2), (3, 2), (one_way, 1), (6, 3), (7, 3)]
    positions = sighted(
        *((imsi, NIGHT, cell) for imsi, cell in night_cells), (day_guest, NOON, 2)
    )
    assert_rows(
        calls.infer_households(connections, positions),
        [(imsi, 1, 3) for imsi in (1, 2, 3)],
    )


def test_persistent_ties_require_mutual_calls_across_a_week_boundary(made):
    sunday_night = at(seconds=-1)
    next_sunday = at(days=7, seconds=-1)
    connections = made(
        *[(1, sunday_night, 2), (2, at(), 1)],
        *[(3, at(), 4), (4, next_sunday, 3)],
        *[(5, sunday_night, 6), (5, at(), 6)],
    )
    assert_rows(calls.persistent_ties(connections), [(1, 2)])


def test_detects_impossible_travel(spark, sighted):
    stations = [(1, 0.0, 0.0, 1, 1, 1), (2, 0.0, 0.0, 1, 1, 2), (3, 1.0, 0.0, 1, 1, 3)]
    same_site = 1
    same_instant = 2
    too_fast = 3
    within_limit = 4
    unknown_cell = 9
    positions = sighted(
        *(
            (imsi, at(), 1)
            for imsi in (same_site, same_instant, too_fast, within_limit)
        ),
        (same_site, at(), 2),
        (same_instant, at(), 3),
        (too_fast, at(minutes=1), unknown_cell),
        (too_fast, at(minutes=33), 3),
        (within_limit, at(minutes=34), 3),
    )
    result = traces.detect_impossible_travel(
        positions, make_df(spark, "base_stations", stations)
    )
    assert_rows(
        result.select("imsi", "speed_kmh"), [(same_instant, None), (too_fast, 202.4)]
    )


def test_detects_new_origin_bursts(made, sighted):
    proxy, known_area, known_apn, too_few, no_history = subscribers = range(5)
    last_week = at(days=-3)
    connections = made(
        *(
            (imsi, NOON, "new")
            for imsi in subscribers
            for _ in range(4 if imsi == too_few else 5)
        ),
        (known_apn, last_week, "new"),
        (proxy, last_week, "NEW"),
    )
    positions = sighted(
        *((imsi, last_week, 1) for imsi in subscribers if imsi != no_history),
        *((imsi, NOON, 2, 1 if imsi == known_area else 9) for imsi in subscribers),
    )
    assert_rows(
        origins.detect_new_origin_bursts(connections, positions, DAY),
        [(proxy, DAY, 5, 1, 1)],
    )


def test_away_sessions_exclude_unknown_origins(made, sighted):
    connections = made(
        (1, NIGHT, "home"), (1, at(hours=8), "unknown"), (1, NOON, "away")
    )
    result = origins.find_away_sessions(
        connections, sighted((1, NIGHT, 1), (1, NOON, 2))
    )
    assert_rows(result.select("apn", "cellid"), [("away", 2)])


def test_detects_single_site_callers_and_simbox_sites(made, sighted):
    simbox = 1
    multi_site = 2
    quiet_caller = 3
    clustered = 4
    busy_cell, quiet_cell = 1, 2
    connections = made(
        *(
            (imsi, NOON, 100 * imsi + i)
            for imsi in (simbox, quiet_caller, clustered)
            for i in range(10)
        ),
        *((multi_site, at(hours=hour), 99) for hour in (12, 12, 12, 12, 12, 15)),
        (400, NOON, 401),
        (simbox, at(hours=20), 100),
    )
    positions = sighted(
        *(
            (imsi, NOON, busy_cell)
            for imsi in (simbox, multi_site, clustered, *range(50, 67))
        ),
        *((imsi, NOON, quiet_cell) for imsi in (quiet_caller, *range(50, 67))),
        (multi_site, at(hours=15), quiet_cell),
    )
    assert_rows(
        origins.find_single_site_callers(connections, positions),
        [(imsi, DAY, 1, 1, busy_cell, 10, 20) for imsi in (simbox, clustered)],
    )
    assert_rows(
        origins.detect_simbox_sites(connections, positions),
        [(1, 1, busy_cell, 1, 10, 20)],
    )


def test_joint_spikes_require_both_peaks_and_a_week_of_history(made, sighted):
    joint_spike, crowd_only, new_cell = cells = range(3)
    baseline = [
        (cell, at(days=-age), cell)
        for cell in cells
        for age in range(1, 7 if cell == new_cell else 8)
    ]
    peak = [(10 * (cell + 1) + i, at(), cell) for cell in cells for i in range(3)]
    callers = baseline + [position for position in peak if position[2] != crowd_only]
    connections = made(*((imsi, ts, "web") for imsi, ts, _ in callers))
    score = math.log(4 / 2) / 0.05
    assert_rows(
        origins.detect_joint_spikes(connections, sighted(*baseline, *peak)),
        [(1, 1, joint_spike, at(), 3, 3, score, score)],
    )


def test_detects_changed_numbers(made, sighted):
    old, new, dissimilar, previously_seen, single_cell = range(1, 6)
    night_cells = {
        new: [1, 2, 4],
        dissimilar: [1, 4, 5],
        previously_seen: [7, 8],
        single_cell: [7],
    }
    positions = sighted(
        *((old, at(days=-2), cell) for cell in (1, 2, 3)),
        *((imsi, NIGHT, cell) for imsi in night_cells for cell in night_cells[imsi]),
        (previously_seen, at(hours=-12), 9),
    )
    connections = made(
        *((imsi, NOON, dst) for imsi in (old, new) for dst in (77, old, "77"))
    )
    assert_rows(
        sets.changed_numbers(positions, connections, DAY), [(new, old, 0.5, 2, 1)]
    )


def test_apn_is_rare_only_strictly_below_share_threshold(made):
    others = [(2, NOON, "b"), *((imsi, NOON, "a") for imsi in (2, 3, 4))]
    profile = gateways.apn_profile(
        made(*((1, NOON, apn) for apn in "aabc"), *others), 1, 0.5
    )
    assert_rows(
        profile.filter("imsi = 1"),
        [(1, "a", 2, 1, 1.0, False), (1, "c", 1, 3, 0.25, True)],
    )


def test_data_usage_spikes_require_history_and_exclude_crowds_and_single_devices(
    made, sighted
):
    spike_cell = 1
    crowd_cell = 2
    single_device_cell = 3
    new_cell = 4
    # Maps each cell to (days of history, session count per subscriber on the last day).
    cases = {
        spike_cell: (7, [4, 3, 3]),
        crowd_cell: (7, [1] * 30),
        single_device_cell: (7, [50, 0, 0]),
    }
    positions, sessions = [], []
    for cell, (n_days, last_day_counts) in (cases | {new_cell: (6, [4, 3, 3])}).items():
        for age in range(n_days + 1):
            for imsi, n in enumerate([1, 1, 1] if age else last_day_counts, 100 * cell):
                before_midnight = cell == spike_cell and not age
                positions.append((imsi, at(days=-age, minutes=-before_midnight), cell))
                sessions += [(imsi, at(days=-age), "web")] * n
    result = origins.detect_data_usage_spikes(made(*sessions), sighted(*positions))
    assert_rows(
        result,
        [(DAY, 1, 1, spike_cell, 10, 3, 3, 10 / 3, 1.0, math.log(13 / 6) / 0.05)],
    )
