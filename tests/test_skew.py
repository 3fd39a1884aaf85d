"""Tests for key skew handling, top-N ranking and exact quantiles."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellweave.operators import ranking, skew
from cellweave.operators.graph.iterate import make_edge_join
from cellweave.operators.groups import SkewAwareGroups
from cellweave.operators.records import filter_by_seeds
from cellweave.sources.scratch import snapshot
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

# Lower the adaptive query execution (AQE) size thresholds so that test data is treated as large.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def skewed(spark):
    return spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")


def test_heavy_keys_are_detected_by_sampling(skewed):
    [(key, estimate)] = skew.find_heavy_keys(skewed, ["key"], 5_000).collect()
    assert key == 0
    assert estimate == pytest.approx(30_000, rel=0.2)
    assert skew.find_heavy_keys(skewed, ["id"], 5_000) is None


def test_lookup_join_uses_aqe_skew_join(spark, skewed):
    with settings(spark, LARGE_INPUT_SETTINGS):
        joined_df = skew.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_dimension_is_broadcast_only_within_row_limit(spark, skewed):
    dimension_df = spark.range(3).toDF("key")
    for limit, is_broadcast in [(3, True), (2, False)]:
        with settings(
            spark, {**LARGE_INPUT_SETTINGS, skew.BROADCAST_ROWS_SETTING: limit}
        ):
            joined_df = skew.join_dimension(skewed, dimension_df, ["key"])
            assert joined_df.toArrow().num_rows == 30_002
            assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("source", ["key", "id"], ids=["with_hub", "without_hub"])
def test_edge_join_uses_skew_join_only_with_hub_vertex(spark, skewed, source):
    with settings(spark, {**LARGE_INPUT_SETTINGS, skew.BROADCAST_ROWS_SETTING: 0}):
        edges_df = snapshot(skewed.select(source, "id").toDF("src", "dst"))
        messages_df = make_edge_join(edges_df)(
            spark.range(90_000).groupBy((F.col("id") + 0).alias("id")).count()
        )
        assert messages_df.toArrow().num_rows == 90_000
        assert ("skew=true" in get_physical_plan(messages_df)) == (source == "key")


def test_salted_join_distributes_hot_key_and_preserves_all_pairs(spark):
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    pairs_df = skew.salted_join(df.toDF("key", "a"), df.toDF("key", "b"), ["key"], 10)
    partition_sizes = [
        n for _, n in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 300 * 300 + 600
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize(
    "heavy", [1, 50, 10_000], ids=["all_heavy", "some_heavy", "none_heavy"]
)
def test_ranks_and_shares_match_for_heavy_and_light_groups(spark, heavy):
    rng, expected = random.Random(4), []
    for key, size, max_count in [
        (1, 400, 3),
        (None, 90, 3),
        (2, 70, 0),
        (3, 5, 9),
        (4, 1, 0),
    ]:
        entries = [
            (rng.randint(0, max_count), f"gate{rng.randrange(99)}") for _ in range(size)
        ]
        total = sum(n for n, _ in entries)
        for rank, (n, name) in enumerate(
            sorted(entries, key=lambda e: (-e[0], e[1])), 1
        ):
            expected.append((key, name, n, rank, n / total if total else None))
    rng.shuffle(expected)
    df = make_df(spark, "key int, name string, n int", [row[:3] for row in expected])
    with settings(spark, {skew.HEAVY_KEY_SETTING: heavy}):
        groups = (
            SkewAwareGroups.of(df, ["key"])
            .with_place([F.desc("n"), "name"])
            .with_shares(share="n")
        )
        assert_rows(groups.rows(), expected)


def test_heavy_group_is_ranked_across_partitions(skewed):
    ranked_df = SkewAwareGroups.of(skewed, ["key"]).with_place(["id"]).heavy
    assert ranked_df.filter("place = id / 3 + 1").count() == 30_000
    assert len(ranked_df.inputFiles()) == skew.get_shuffle_partitions(
        skewed.sparkSession
    )


def test_top_n_breaks_ties_and_assigns_ranks(spark):
    df = make_df(spark, "name string, n int", [("c", 5), ("a", 1), ("b", 5), ("d", 9)])
    top_df = ranking.top_n(df, [-F.col("n"), "name"], 3)
    assert_rows(top_df, [("d", 9, 1), ("b", 5, 2), ("c", 5, 3)])


@pytest.mark.parametrize("max_sorted", [3, 100_000])
@pytest.mark.parametrize("tied_share", [0.0, 0.6, 1.0])
def test_exact_quantiles_match_numpy(spark, tied_share, max_sorted):
    rng = random.Random(6)
    probabilities = [0.0, 0.005, 0.2, 0.5, 0.995, 1.0]
    values = [
        0.25 if rng.random() < tied_share else rng.gauss(0, 9) for _ in range(20_000)
    ]
    df = make_df(spark, "x double", zip([*values, None]))
    quantiles = ranking.exact_quantiles(df, "x", probabilities, max_sorted)
    assert quantiles == pytest.approx(np.quantile(values, probabilities), rel=1e-12)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_dimension_join_preserves_duplicates_with_and_without_broadcast(spark, how):
    facts_df = make_df(
        spark, "key bigint, n int", [(0, 1)] * 50 + [(None, 1)] * 50 + [(1, 2)] * 2
    )
    dimension_df = make_df(
        spark, "key bigint, name string", [(0, "hot"), (1, "cold"), (2, "unused")]
    )
    for limit, heavy_threshold in [(3, 20), (2, 20), (2, 99)]:
        with settings(
            spark,
            {
                skew.BROADCAST_ROWS_SETTING: limit,
                skew.HEAVY_KEY_SETTING: heavy_threshold,
            },
        ):
            joined_df = skew.join_dimension(facts_df, dimension_df, ["key"], how)
            assert_rows(
                joined_df, collect_sorted_rows(facts_df.join(dimension_df, "key", how))
            )


@pytest.mark.parametrize("limit", [0, 9])
def test_seed_filter_result_is_independent_of_broadcast_limit(spark, limit):
    df, seeds_df = (
        make_df(spark, "imsi bigint", zip(imsis)) for imsis in ([1, 1, 2, 3], [1, 1, 3])
    )
    with settings(spark, {skew.BROADCAST_ROWS_SETTING: limit}):
        assert_rows(filter_by_seeds(df, seeds_df), zip([1, 1, 3]))
