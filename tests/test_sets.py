"""Tests for set similarity, co-location bins and frequent pattern mining on small inputs."""

import itertools
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellweave.operators import colocation, patterns, sets
from cellweave.operators.skew import HEAVY_KEY_SETTING, TASK_ROWS_SETTING
from cellweave.plans import mobility, mobility_sql
from cellweave.sources import scratch
from tests.support import (
    assert_rows,
    at,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
)


def make_positions(spark, visits):
    """Build a positions DataFrame from ``(imsi, minute, cellid)`` tuples."""
    rows = [
        (imsi, at(minutes=t), 1, 1, cell, None, None, at()) for imsi, t, cell in visits
    ]
    return make_df(spark, "positions", rows)


@pytest.mark.parametrize(("min_jaccard", "min_cells"), [(0.5, 2), (0.3, 1), (0.75, 4)])
def test_exact_similarity_finds_all_pairs(spark, min_jaccard, min_cells):
    rng = random.Random(7)
    cell_sets = [
        {int(rng.expovariate(0.2)) for _ in range(rng.randint(1, 9))}
        for _ in range(150)
    ]
    cell_sets += cell_sets[:20]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(enumerate(cell_sets), 2)
        if min(len(x), len(y)) >= min_cells and len(x & y) / len(x | y) >= min_jaccard
    ]
    visits = [
        (imsi, 0, cell)
        for imsi, cells in enumerate(cell_sets)
        for cell in [*cells, None]
    ]
    pairs_df = sets.find_similar_subscribers(
        make_positions(spark, visits), min_jaccard, min_cells, bands=None
    )
    assert_rows(pairs_df, expected)


def test_lsh_similarity_has_high_recall_and_no_false_positives(spark, data_dir):
    exact_pairs = set(
        collect_sorted_rows(run_sql(mobility_sql.EXACT_SIMILAR_CELL_SETS_SQL, data_dir))
    )
    approx_pairs = collect_sorted_rows(
        mobility.approx_similar_cell_sets(spark, data_dir)
    )
    assert len(set(approx_pairs)) == len(approx_pairs) >= 0.9 * len(exact_pairs) > 0
    assert (
        {pair for pair in exact_pairs if pair[3] == 1}
        <= set(approx_pairs)
        <= exact_pairs
    )


def test_cell_shared_by_all_subscribers_produces_no_pairs(spark):
    visits_df = spark.range(60_000).selectExpr(
        "id AS imsi",
        "timestamp_seconds(0) AS ts",
        "1L AS code",
        "1L AS lac",
        "explode(array(-1L, id)) AS cellid",
    )
    assert sets.find_similar_subscribers(visits_df, min_cells=2, bands=None).isEmpty()
    assert colocation.find_colocations(visits_df).isEmpty()


def test_hot_set_pairs_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sets, "SETS_PER_SHARD", 10)
    visits = [
        (imsi, 0, cell) for imsi in range(300) for cell in (1, 2, 3, 4, max(imsi, 250))
    ]
    pairs_df = sets.find_similar_subscribers(make_positions(spark, visits), bands=None)
    partition_sizes = [
        n for _, n in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 299 / 2 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_colocation_skips_bins_above_max_size(spark):
    full_bin = [(imsi, minute, 1) for imsi in range(4) for minute in (0, 59)]
    oversized_bin = [(imsi, 60, 1) for imsi in range(5)]
    positions_df = make_positions(
        spark, [*full_bin, *oversized_bin, (None, 0, 1), (9, 0, None)]
    )
    expected = [(a, b, 1, 1, 1, at()) for a, b in itertools.combinations(range(4), 2)]
    assert_rows(colocation.find_colocations(positions_df, max_size=4), expected)


def test_recurring_pairs_require_multiple_cells_and_days(spark):
    day = 24 * 60
    meetings = {
        (1, 2): [(0, 1), (day, 1)],
        (3, 4): [(0, 2), (60, 3)],
        (5, 6): [(0, 4), (day, 5)],
    }
    visits = [
        (imsi, *meeting)
        for pair in meetings
        for imsi in pair
        for meeting in meetings[pair]
    ]
    colocations_df = colocation.find_colocations(make_positions(spark, visits))
    assert_rows(colocation.find_recurring_pairs(colocations_df), [(5, 6, 2, 2, 2)])


@pytest.fixture(scope="module")
def days():
    rng = random.Random(8)
    return [
        rng.choices([2, 9, 10, 11, imsi + 20], k=rng.randint(1, 9))
        for imsi in range(30)
    ]


@pytest.fixture(scope="module")
def daily_positions(spark, days):
    visits = [(imsi, *step) for imsi, day in enumerate(days) for step in enumerate(day)]
    return make_positions(spark, visits + visits[:9])


@pytest.mark.parametrize("max_length", [2, 4])
def test_frequent_routes(monkeypatch, days, daily_positions, max_length):
    monkeypatch.setattr(patterns, "STEPS_PER_SHARD", 3)
    support = Counter()
    for day in days:
        stay_cells = [f"1:1:{cell}" for cell, _ in itertools.groupby(day)]
        for length in range(2, max_length + 1):
            support.update(set(itertools.combinations(stay_cells, length)))
    expected = [
        (">".join(route), len(route), n) for route, n in support.items() if n >= 2
    ]
    assert_rows(patterns.mine_frequent_routes(daily_positions, 2, max_length), expected)


def test_route_mining_bounds_task_size(spark, monkeypatch):
    task_sizes = []
    original_write = scratch._write_and_read

    def write_and_record_sizes(df, folder):
        stored_df = original_write(df, folder)
        if "imsi" in df.columns:
            paths = (uri.removeprefix("file:") for uri in stored_df.inputFiles())
            task_sizes.extend(pq.read_metadata(path).num_rows for path in paths)
        return stored_df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_record_sizes)
    rng, support = random.Random(9), Counter()
    days = [rng.choices(range(6), k=k) for k in [40] + [4] * 500]
    for day in days:
        stay_cells = [f"1:1:{cell}" for cell, _ in itertools.groupby(day)]
        support.update(
            {
                *itertools.combinations(stay_cells, 2),
                *itertools.combinations(stay_cells, 3),
            }
        )
    visits = [(imsi, *step) for imsi, day in enumerate(days) for step in enumerate(day)]
    monkeypatch.setattr(patterns, "STEPS_PER_SHARD", 8)
    with settings(spark, {TASK_ROWS_SETTING: 100, HEAVY_KEY_SETTING: 5}):
        routes_df = patterns.mine_frequent_routes(make_positions(spark, visits), 2)
    assert_rows(
        routes_df, [(">".join(r), len(r), n) for r, n in support.items() if n >= 2]
    )
    assert max(task_sizes) <= 250


@pytest.mark.parametrize(
    ("min_support", "max_enumerated"), [(3, 0), (3, 2), (3, 8), (31, 0)]
)
def test_frequent_cell_sets(
    monkeypatch, days, daily_positions, min_support, max_enumerated
):
    monkeypatch.setattr(patterns, "MAX_ENUMERATED_CELLS", max_enumerated)
    support = Counter(
        subset
        for day in days
        for size in range(1, 6)
        for subset in itertools.combinations(
            [f"1:1:{cell}" for cell in sorted(set(day))], size
        )
    )
    expected = [
        (",".join(itemset), len(itemset), n)
        for itemset, n in support.items()
        if n >= min_support
    ]
    assert_rows(
        patterns.mine_frequent_cell_sets(daily_positions, min_support), expected
    )
