"""Exact deduplication against a historical corpus indexed with minimal perfect hashing.

The index is a table that can be saved and reused. Each row is one shard of the history's distinct
SHA-256 digests: a perfect hash, plus the full digests and canonical document IDs (``winners``) in
slot order. A lookup finds the slot, checks its digest, and then compares the text byte for byte
with the canonical document. Texts missing from the index are deduplicated against each other.

Duplicates are pre-aggregated before every shuffle, so even a text that makes up a third of the
corpus is looked up and compared only once.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm.arrays import flatten_to_bytes
from cellweave.llm.joins import (
    join_groups,
    apply_dedup_decisions,
    broadcast_if_small,
    text_digest,
    filter_by_ids,
)
from cellweave.llm.perfect_hash import PerfectHash
from cellweave.llm.tasks import ship_library
from cellweave.operators.skew import get_shuffle_partitions
from cellweave.sources.scratch import Snapshot, materialize, snapshot

# At this size, each shard is a 10 MB row.
DIGESTS_PER_SHARD = 250_000
SHARD_SCHEMA = "shard int, bits binary, level_words array<bigint>, digests binary, winners array<bigint>"

# Texts that fail this predicate have one row that is always kept, so skip the comparison and join.
_HAS_DUPLICATES = "n_rows > 1 OR winner IS NOT NULL AND NOT largest <=> winner"


@dataclass(frozen=True)
class DigestIndex:
    """A sharded digest index and the ``history`` table containing its canonical documents."""

    shards: DataFrame
    n_shards: int
    history: DataFrame

    @classmethod
    def build(cls, history: DataFrame) -> Self:
        """Index each distinct text under its largest ``doc_id``, ignoring null IDs."""
        return _build_index(_aggregate_by_digest(_compute_digests(history)), history)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, history: DataFrame) -> Self:
        """Load an index written by :meth:`save` for this ``history``."""
        shards_df = spark.read.parquet(folder)
        return cls(
            shards_df.drop("n_shards"),
            shards_df.agg(F.max("n_shards")).first()[0] or 1,
            history,
        )

    def save(self, folder: str) -> None:
        """Write the index as Parquet to ``folder``, which must not already exist."""
        self.shards.withColumn("n_shards", F.lit(self.n_shards)).write.parquet(folder)

    def look_up(self, digest_stats: Snapshot) -> DataFrame:
        """Add the canonical ID (``winner``) to each distinct ``digest``, or null if not indexed.

        When lookups far outnumber index entries, salt them and replicate shards to limit task size.
        """
        ship_library(self.shards.sparkSession)
        n_salts = 1 + digest_stats.measure // (4 * self.n_shards * DIGESTS_PER_SHARD)
        salt = F.pmod(F.hash("digest"), F.lit(n_salts))
        probes_df = digest_stats.rows.withColumns(
            {"shard": _shard(self.n_shards), "part": salt}
        )
        shards_df = self.shards.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        schema = digest_stats.rows.withColumn(
            "winner", F.lit(None).cast("bigint")
        ).schema
        cogrouped = probes_df.groupBy("shard", "part").cogroup(
            shards_df.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_probe_shard, schema)


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return ``doc_id, digest, keep_id, group_size, kept`` for each row of ``docs``.

    Texts found in ``index`` keep their canonical ID from the history. Texts that are not indexed,
    or whose canonical document was modified or deleted, keep their largest ID. Without an index,
    the upper half of the IDs serves as the history, so every text keeps its largest ID.

    Null text is treated as empty. ``group_size`` counts the rows of ``docs`` with the same text.
    Null IDs have the lowest priority, and rows with the same ID and text get the same decision.
    """
    digests_df = materialize(_compute_digests(docs))
    digest_stats = _aggregate_by_digest(digests_df)
    if index is None:
        median_id = digest_stats.rows.agg(F.percentile_approx("largest", 0.5)).scalar()
        index = _build_index(digest_stats, docs, F.col("largest") >= median_id)
    lookup_results = snapshot(index.look_up(digest_stats))
    digest_stats.discard()
    hits = snapshot(
        lookup_results.rows.filter(_HAS_DUPLICATES)
        .select("digest", "n_rows", "winner")
        .dropna()
    )
    stale_df = _find_stale_digests(hits, digests_df, docs, index.history).withColumn(
        "stale", F.lit(True)
    )
    canonical_id = F.coalesce(
        F.when(F.col("stale").isNull(), F.col("winner")), "largest"
    )
    duplicate_groups = snapshot(
        lookup_results.rows.filter(_HAS_DUPLICATES)
        .join(stale_df, "digest", "left")
        .select("digest", "n_rows", canonical_id.alias("keeper"))
    )
    lookup_results.discard()
    keep_id = F.coalesce("keeper", "doc_id")
    return join_groups(
        digests_df, duplicate_groups, ["digest"], "doc_id", "left"
    ).select(
        "doc_id",
        "digest",
        keep_id.alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return one copy of each row kept by :func:`find_exact_duplicates`, with all its columns."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs, index))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), text_digest().alias("digest"))


def _aggregate_by_digest(rows: DataFrame) -> Snapshot:
    aggregations = (F.max("doc_id").alias("largest"), F.count("*").alias("n_rows"))
    return snapshot(rows.groupBy("digest").agg(*aggregations))


def _shard(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")


def _build_index(
    digest_stats: Snapshot, history: DataFrame, predicate: Column | str = "true"
) -> DigestIndex:
    ship_library(history.sparkSession)
    # Use several shards per task so hash partitioning balances the load.
    n_shards = max(
        4 * get_shuffle_partitions(history.sparkSession),
        -(-digest_stats.measure // DIGESTS_PER_SHARD),
    )
    entries_df = digest_stats.rows.filter("largest IS NOT NULL").filter(predicate)
    by_shard = entries_df.select(
        _shard(n_shards).alias("shard"), "digest", "largest"
    ).groupBy("shard")
    shards_df = materialize(by_shard.applyInArrow(_build_shard, SHARD_SCHEMA))
    return DigestIndex(shards_df, n_shards, history)


def _extract_keys(rows: pa.Table, column: str = "digest") -> np.ndarray:
    return flatten_to_bytes(rows[column].combine_chunks())[0].view("<u8").reshape(-1, 4)


def _build_shard(members: pa.Table) -> pa.Table:
    keys = _extract_keys(members)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": members["shard"][:1],
            "bits": [perfect_hash.bits.tobytes()],
            "level_words": [perfect_hash.level_words],
            "digests": [keys[slot_order].tobytes()],
            "winners": [members["largest"].to_numpy()[slot_order]],
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(probes.num_rows, pa.int64())
    if probes.num_rows and shard.num_rows:
        keys = _extract_keys(probes)
        bits = np.frombuffer(shard["bits"][0].as_py(), "<u8")
        slots = PerfectHash(bits, shard["level_words"][0].as_py()).slots(keys)
        is_member = (slots >= 0) & (_extract_keys(shard, "digests")[slots] == keys).all(
            axis=1
        )
        canonical_ids = shard["winners"][0].values.take(
            pa.array(slots, mask=~is_member)
        )
    return probes.drop_columns(["shard", "part"]).append_column("winner", canonical_ids)


def _find_stale_digests(
    hits: Snapshot, rows: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the ``digest`` of each hit whose canonical document is missing or differs in text."""
    incoming_df = _fetch_contents(
        docs, join_groups(rows, hits, ["digest"], "doc_id").select("doc_id")
    )
    distinct_df = incoming_df.select(
        text_digest("content").alias("digest"), "content"
    ).distinct()
    canonical_df = _fetch_contents(history, hits.rows.select("winner")).toDF(
        "winner", "content"
    )
    candidates_df = distinct_df.join(broadcast_if_small(hits), "digest")
    return (
        candidates_df.join(canonical_df, ["winner", "content"], "anti")
        .select("digest")
        .distinct()
    )


def _fetch_contents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``doc_id, content`` for the documents matching ``ids``."""
    content = F.coalesce("text", F.lit("")).alias("content")
    return filter_by_ids(docs.select(F.col("doc_id").cast("bigint"), content), ids)
