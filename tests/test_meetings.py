"""Recurring co-location results stay exact as the partition count scales with data volume."""

import itertools
import random
from collections import defaultdict

import pytest

from cellweave.operators import colocation
from cellweave.operators.skew import TASK_ROWS_SETTING
from tests.records import make_connections, seen
from tests.support import assert_rows, at, make_df, get_physical_plan, settings

TASK_ROWS = 40


@pytest.fixture(scope="module")
def visits():
    """``(imsi, hour, cellid)`` rows, including an oversized bin and a small bin with many duplicates."""
    rng = random.Random(3)
    rows = [
        (imsi, hour, rng.randrange(5)) for imsi in range(30) for hour in range(0, 72, 4)
    ]
    rows += [(imsi, 1, 7) for imsi in range(100)]
    return rows + [(1, 2, 8), (2, 2, 8)] * 100


@pytest.fixture(scope="module")
def positions(spark, visits):
    return make_df(
        spark,
        "positions",
        [seen(imsi, at(hours=hour), cell) for imsi, hour, cell in visits],
    )


@pytest.fixture(scope="module")
def travellers(visits):
    bins = defaultdict(set)
    colocations = defaultdict(list)
    for imsi, hour, cell in visits:
        bins[hour, cell].add(imsi)
    for (hour, cell), members in bins.items():
        if len(members) <= colocation.MAX_BIN_SIZE:
            for pair in itertools.combinations(sorted(members), 2):
                colocations[pair].append((cell, hour // 24))
    counts = [
        (*pair, len(colocations[pair]), *(len(set(v)) for v in zip(*colocations[pair])))
        for pair in colocations
    ]
    return [row for row in counts if min(row[3:]) >= 2]


def test_colocation_partitions_scale_with_row_count(
    spark, visits, positions, travellers
):
    with settings(spark, {TASK_ROWS_SETTING: TASK_ROWS}):
        colocations_df = colocation.find_colocations(positions)
        pairs_df = colocation.find_recurring_pairs(colocations_df)
    assert_rows(pairs_df, travellers)
    assert colocations_df.rdd.getNumPartitions() >= len(visits) / TASK_ROWS
    assert pairs_df.rdd.getNumPartitions() >= colocations_df.count() / TASK_ROWS
    assert "Expand" not in get_physical_plan(pairs_df)


def test_contact_link_partitions_scale_with_colocation_count(
    spark, positions, travellers
):
    calls_df = make_df(
        spark,
        "connections",
        make_connections((1, at(), 99), (99, at(), 1), (2, at(), 98)),
    )
    with settings(spark, {TASK_ROWS_SETTING: TASK_ROWS}):
        links_df = colocation.build_contact_links(calls_df, positions)
    assert_rows(
        links_df, [(1, 99, "call"), *((a, b, "place") for a, b, *_ in travellers)]
    )
    assert (
        links_df.rdd.getNumPartitions() >= sum(row[2] for row in travellers) / TASK_ROWS
    )
    assert "Expand" not in get_physical_plan(links_df)
