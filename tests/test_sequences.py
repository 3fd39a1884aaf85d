"""Tests for as-of joins and traces, using both plain windows and sliced heavy keys."""

import itertools
import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cellweave.operators import asof, traces
from cellweave.operators.sequences import SkewAwareSequences
from cellweave.operators.skew import HEAVY_KEY_SETTING
from cellweave.plans import mobility, mobility_sql, origins, origins_sql
from tests.records import seen
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    get_physical_plan,
    settings,
)

EVENTS_SCHEMA = "event int, imsi bigint, ts timestamp"
HISTORY_SCHEMA = "imsi bigint, ts timestamp, cell int"


@pytest.fixture(params=[1_000_000, 3], ids=["whole", "sliced"])
def either_way(spark, request):
    with settings(spark, {HEAVY_KEY_SETTING: request.param}):
        yield


def test_bracket_join_boundary_cases(spark, either_way):
    history = [
        (1, at(), 9),
        (1, at(), 4),
        (1, at(), 4),
        (2, at(hours=1), 5),
        (None, at(), 6),
    ]
    expected = [
        (0, 1, at(), (at(), 4), None),
        (1, 1, at(hours=2), (at(), 4), None),
        (2, 1, at(hours=2, microseconds=1), None, None),
        (3, 1, at(hours=-2), None, (at(), 4)),
        (4, 1, at(hours=-2, microseconds=-1), None, None),
        (5, 2, at(), None, (at(hours=1), 5)),
        (6, 3, at(), None, None),
        *((event, None, at(), None, None) for event in range(7, 12)),
    ]
    events_df = make_df(
        spark, EVENTS_SCHEMA, [row[:3] for row in expected + expected[:6]]
    )
    assert_rows(
        asof.bracket_join(events_df, make_df(spark, HISTORY_SCHEMA, history)), expected
    )


def test_asof_and_nearest_match_brute_force(spark, either_way):
    rng, ttl = random.Random(3), timedelta(minutes=12)

    def sample_imsi_and_ts():
        return rng.choice([1, 1, 1, 1, 2, rng.randrange(99)]), at(
            minutes=rng.randrange(600)
        )

    events = [(event, *sample_imsi_and_ts()) for event in range(300)]
    history = [(*sample_imsi_and_ts(), rng.randrange(4)) for _ in range(100)]

    def generate_expected_rows(lookahead: timedelta):
        for event, imsi, ts in events:
            imsi_history = [
                (t, cell) for history_imsi, t, cell in history if history_imsi == imsi
            ]
            matches = [
                (abs(t - ts), t, cell)
                for t, cell in imsi_history
                if -ttl <= t - ts <= lookahead
            ]
            yield event, imsi, ts, min(matches)[1:] if matches else None

    input_dfs = make_df(spark, EVENTS_SCHEMA, events), make_df(
        spark, HISTORY_SCHEMA, history
    )
    assert_rows(
        asof.asof_join(*input_dfs, ttl=ttl), generate_expected_rows(timedelta(0))
    )
    assert_rows(asof.nearest_join(*input_dfs, ttl=ttl), generate_expected_rows(ttl))


def test_stays_match_brute_force(spark, either_way):
    rng = random.Random(4)
    fixes = [
        (rng.choice([1, 1, 2]), at(minutes=rng.randrange(90)), rng.randrange(9) // 8)
        for _ in range(200)
    ]
    expected = []
    for imsi, trace in itertools.groupby(sorted(set(fixes)), key=lambda fix: fix[0]):
        for stay_no, (cell, run) in enumerate(
            itertools.groupby(trace, key=lambda fix: fix[2]), 1
        ):
            times = [ts for _, ts, _ in run]
            expected.append(
                (imsi, stay_no, 1, 1, cell, times[0], times[-1], len(times))
            )
    positions_df = make_df(
        spark, "positions", [*itertools.starmap(seen, fixes), seen(1, at(), None)]
    )
    assert_rows(traces.detect_stays(positions_df), expected)


def test_removes_duplicates_for_light_and_heavy_keys(spark, either_way):
    unique_rows = [
        (1, at(), 1),
        (1, at(), 2),
        (1, at(), None),
        (2, at(), 1),
        (None, at(), 1),
    ]
    duplicated_df = make_df(spark, HISTORY_SCHEMA, unique_rows * 2)
    assert_rows(
        SkewAwareSequences.in_time(duplicated_df, ["imsi"], []).rows(), unique_rows
    )


def test_heavy_key_adds_no_extra_shuffle_for_light_keys(spark):
    rows = [seen(imsi, at(minutes=n), 1) for n, imsi in enumerate([1, 1, 1, 1, 2])]
    positions_df = make_df(spark, "positions", rows)
    with settings(spark, {HEAVY_KEY_SETTING: 3}):
        joined_df = asof.asof_join(
            make_df(spark, EVENTS_SCHEMA, [(0, 2, at())]), positions_df
        )
        for result_df in (joined_df, traces.detect_stays(positions_df)):
            above_union, branches = get_physical_plan(result_df).split("Union", 1)
            light_branch = re.split(r"\n +\+- ", branches)[0]
            assert "Exchange" not in above_union
            assert light_branch.count("Exchange hashpartitioning") == 1


def test_transition_count_equals_stays_minus_subscribers(spark, tiny_dir):
    expected_df = mobility.cell_stays(spark, tiny_dir).agg(
        F.count("*") - F.count_distinct("imsi")
    )
    moves_df = mobility.cell_transitions(spark, tiny_dir).agg(
        F.sum("n_moves"), F.sum("n_quick_moves")
    )
    n_moves, n_quick_moves = moves_df.first()
    assert expected_df.first()[0] == n_moves > n_quick_moves > 0


def test_exceeding_max_gap_starts_new_stay(spark):
    positions_df = make_df(
        spark, "positions", [seen(1, at(hours=hour), 7) for hour in (0, 1, 3)]
    )
    stays_df = traces.detect_stays(positions_df, max_gap=timedelta(hours=1))
    assert_rows(stays_df.select("stay_no", "n_fixes"), [(1, 2), (2, 1)])


def test_heavy_key_is_split_into_small_slices(spark):
    df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS imsi", "timestamp_seconds(id) AS ts"
    )
    sequences = SkewAwareSequences.in_time(df, ["imsi"], [])
    assert (
        sequences.heavy.groupBy("imsi", "_slice").count().agg(F.max("count")).first()[0]
        == 100
    )
    assert sequences.light.filter("imsi = -1").isEmpty()
    numbered_df = sequences.with_count("n").rows().filter("imsi = -1")
    assert numbered_df.filter("n = unix_seconds(ts) / 3 + 1").count() == 50_000


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (mobility.trajectory_steps, mobility_sql.TRAJECTORY_STEPS_SQL),
        (mobility.teleports, mobility_sql.TELEPORTS_SQL),
        (mobility.frequent_routes, mobility_sql.FREQUENT_ROUTES_SQL),
        (
            mobility.subscriber_place_clusters,
            mobility_sql.SUBSCRIBER_PLACE_CLUSTERS_SQL,
        ),
        (origins.session_teleports, origins_sql.SESSION_TELEPORTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_heavy_key_slicing_preserves_results(spark, tiny_dir, job, sql):
    with settings(spark, {HEAVY_KEY_SETTING: 8}):
        assert assert_matches_sql(job(spark, tiny_dir), sql, tiny_dir) > 0
