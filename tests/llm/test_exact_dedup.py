"""Tests for the minimal perfect hash and the exact deduplication built on it."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cellweave.errors import NotConvergedError
from cellweave.llm import exact_dedup, jobs, jobs_sql, joins
from cellweave.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from cellweave.llm.perfect_hash import PerfectHash
from cellweave.sources.scratch import snapshot
from tests.llm.corpus import NO_BROADCAST, make_documents
from tests.support import (
    assert_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.mark.parametrize("n", [0, 1, 2, 64, 50_000])
def test_perfect_hash_maps_n_keys_to_n_slots(n):
    keys = np.random.default_rng(n).integers(0, 2**64, (2 * n, 4), np.uint64)
    perfect_hash = PerfectHash.build(keys[:n])
    assert sorted(perfect_hash.slots(keys[:n])) == list(range(n))
    assert perfect_hash.slots(keys[n:]).max(initial=-1) < n
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * n + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(NotConvergedError):
        PerfectHash.build(np.ones((2, 4), np.uint64))


@pytest.mark.parametrize("plan", [{}, NO_BROADCAST])
def test_edge_cases_match_reference_sql(spark, odd_docs, plan):
    expected = duckdb.from_arrow(odd_docs.toArrow()).query(
        "documents", jobs_sql.EXACT_COPIES_SQL
    )
    with settings(spark, plan):
        result_df = find_exact_duplicates(odd_docs).withColumn(
            "digest", F.lower(F.hex("digest"))
        )
        result_df = result_df.select(
            "doc_id", "keep_id", "group_size", "kept", "digest"
        )
        assert_rows(result_df, expected.fetchall())


def test_persisted_index_finds_duplicates_and_ignores_stale_entries(
    spark, tmp_path, monkeypatch
):
    history = [
        (1, "old"),
        (2, "old"),
        (3, "edited"),
        (4, "gone"),
        (5, None),
        (None, "unnamed"),
    ]
    DigestIndex.build(make_documents(spark, history)).save(str(tmp_path / "index"))
    current_df = make_documents(spark, [*history[:2], (3, "edited since"), history[4]])
    index = DigestIndex.load(spark, str(tmp_path / "index"), current_df)
    texts = ["old", "new", "new", "edited", "edited", "gone", "", "unnamed"]
    result_df = find_exact_duplicates(
        make_documents(spark, enumerate(texts, 10)), index
    )
    keep_ids = [2, 12, 12, 14, 14, 15, 5, 17]
    expected = [
        (doc_id, keep_id, keep_id == doc_id)
        for doc_id, keep_id in enumerate(keep_ids, 10)
    ]
    assert_rows(result_df.select("doc_id", "keep_id", "kept"), expected)

    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 1)
    large_batch_df = make_documents(
        spark, [(10, "old"), *((k, str(k)) for k in range(11, 600))]
    )
    assert_rows(
        find_exact_duplicates(large_batch_df, index)
        .filter("NOT kept")
        .select("doc_id", "keep_id"),
        [(10, 2)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []


@pytest.mark.parametrize(
    ("is_hot", "salt"), [("id < 10000", "id"), ("id % 3 = 0", "key")]
)
def test_skewed_key_is_spread_across_partitions(spark, monkeypatch, is_hot, salt):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 100)
    skewed_df = spark.range(0, 30_000, 1, 40).selectExpr(
        "id", f"if({is_hot}, 0, id) AS key"
    )
    groups = snapshot(skewed_df.groupBy("key").agg(F.count("*").alias("n_rows")))
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_groups(skewed_df, groups, ["key"], salt)
        partition_sizes = [
            n
            for _, n in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7_000


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(jobs_sql.EXACT_COPIES_SQL, corpus_dir)
    assert_same_table(jobs.exact_copies(spark, corpus_dir).toArrow(), expected)
