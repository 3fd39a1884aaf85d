"""Tests that task count, not task size, grows with call volume and circle size (synthetic data)."""

import pyarrow.parquet as pq
import pytest

from cellweave.operators import calls, skew
from cellweave.plans import circles
from tests.records import make_connections, seen
from tests.support import assert_rows, at, make_df, settings, write_inputs

TASK_ROWS = 40


@pytest.mark.parametrize("n_flooded", [0, 5 * TASK_ROWS])
def test_call_pairs_partition_count_scales_with_call_volume(spark, n_flooded):
    callers = range(1, 200)
    edges = [pair for a in callers for pair in ((a, a + 1), (a, a + 1), (a + 1, a))]
    records = make_connections(
        *((src, at(), dst) for src, dst in edges + [(1, 0)] * n_flooded)
    )
    with settings(spark, {skew.TASK_ROWS_SETTING: TASK_ROWS}):
        pairs = calls.call_pairs(make_df(spark, "connections", records * 2))
    skewed_pairs = [(0, 1, 0, n_flooded, 90 * n_flooded)] if n_flooded else []
    assert_rows(pairs, [*skewed_pairs, *((a, a + 1, 2, 1, 270) for a in callers)])
    assert pairs.rdd.getNumPartitions() >= 2 * len(edges) / TASK_ROWS


def test_join_size_estimate_counts_matched_and_unmatched_rows(spark):
    left, right = (
        make_df(spark, "key string", zip(keys)) for keys in ("aaabb", "aaaac")
    )
    assert skew.estimate_join_size(left, right, ["key"]) == 3 * 4 + 2 + 1
    assert skew.estimate_join_size(left.limit(0), right.limit(0), ["key"]) == 0


def test_output_partition_size_is_bounded_when_circles_share_a_hub(spark, tmp_path):
    hub, spokes, egos = 0, range(1, 41), range(2, 22)
    inputs = write_inputs(
        tmp_path / "inputs",
        connections=make_connections(
            *(c for s in spokes for c in ((hub, at(), s), (s, at(), hub)))
        ),
        positions=[
            seen(imsi, at(days=day), day) for imsi in (hub, 1) for day in (1, 2)
        ],
        watchlist=[(imsi, imsi, at(), None) for imsi in egos],
    )
    with settings(spark, {skew.TASK_ROWS_SETTING: TASK_ROWS}):
        members = circles.ego_contact_circles(spark, inputs, str(tmp_path))
    two_hop_members = [
        (ego, s, 2, 2, None, 1) for ego in egos for s in spokes if s != ego
    ]
    assert_rows(
        members, [*two_hop_members, *((ego, hub, 1, 1, None, 0) for ego in egos)]
    )
    call_ties = [
        (ego, hub, s, 1, 0 if s == ego else 2, "call") for ego in egos for s in spokes
    ]
    place_ties = [(ego, hub, 1, 1, 2, "place") for ego in egos]
    assert_rows(pq.read_table(tmp_path / "circle_ties"), call_ties + place_ties)
    for table in ("circle_members", "circle_ties"):
        part_files = (tmp_path / table).glob("*.parquet")
        assert (
            max(pq.read_metadata(path).num_rows for path in part_files) <= 2 * TASK_ROWS
        )
