"""Helpers for joining results back to documents while shuffling as little text as possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.operators.ranking import top_n_per_group
from cellweave.operators.skew import get_broadcast_limit, get_shuffle_partitions
from cellweave.sources.scratch import Snapshot, snapshot

# Minimum target shard size, in rows, when salting a skewed key across tasks.
ROWS_PER_SHARD = 20_000
# Use several shards per task so that hash partitioning balances the load.
SHARDS_PER_TASK = 16


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 text, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def broadcast_if_small(table: Snapshot) -> DataFrame:
    """Return a narrow snapshot's rows, with a broadcast hint if their count is within the limit."""
    return F.broadcast(table.rows) if _is_broadcastable(table) else table.rows


def join_groups(
    rows: DataFrame,
    groups: Snapshot,
    keys: Sequence[str],
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups``, whose ``n_rows`` column holds the row count for each join key.

    Broadcasts ``groups`` if it is small enough. Otherwise uses a salted join: each skewed group is
    replicated across shards, and its rows are assigned by hashing ``salt`` and the partition ID,
    so that identical rows are also spread out.
    """
    spark = rows.sparkSession
    if _is_broadcastable(groups):
        return rows.join(F.broadcast(groups.rows), list(keys), how)
    total_rows = groups.rows.agg(F.sum("n_rows")).first()[0]
    # Scaling the shard size with the total bounds the number of skewed keys to broadcast.
    shard_size = max(
        ROWS_PER_SHARD, total_rows // (SHARDS_PER_TASK * get_shuffle_partitions(spark))
    )
    n_shards = F.ceil(F.col("n_rows") / shard_size)
    skewed_keys = groups.rows.filter(n_shards > 1).select(
        *keys, n_shards.alias("_shards")
    )
    shard_id = F.pmod(
        F.xxhash64(salt, F.spark_partition_id()), F.coalesce("_shards", F.lit(1))
    )
    salted = rows.join(F.broadcast(skewed_keys), list(keys), "left").withColumn(
        "_shard", shard_id
    )
    replicated = groups.rows.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard", "_shards")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, given a ``doc_id, digest, kept`` decision for each row.

    The join key is the ID plus :func:`text_digest`, so null and duplicate IDs are safe. Ties on
    that key are broken by the lowest row hash. Dropped and duplicate keys are broadcast if there
    are few enough; otherwise a salted join is used, which shuffles the corpus.
    """
    affected_keys = snapshot(
        decisions.groupBy(F.struct("doc_id", "digest").alias("identity"))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    join_key = F.struct("doc_id", text_digest().alias("digest")).alias("identity")
    rows = docs.select(F.struct("*").alias("row"), join_key)
    joined = join_groups(rows, affected_keys, ["identity"], "identity", "left")
    unique_docs = joined.filter("kept IS NULL").select("row.*")
    # Count tied keys separately: they can often be broadcast even when the dropped keys cannot.
    tied_keys = snapshot(affected_keys.rows.filter("kept"))
    if not tied_keys.measure:
        return unique_docs
    tied_rows = join_groups(rows, tied_keys, ["identity"], "identity")
    deduplicated = top_n_per_group(
        tied_rows, ["identity"], [F.xxhash64(F.to_json("row"))], 1
    )
    return unique_docs.union(deduplicated.select("row.*"))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, using a null-safe semi join."""
    distinct_ids = snapshot(ids.toDF("wanted").distinct())
    return docs.join(
        broadcast_if_small(distinct_ids),
        docs["doc_id"].eqNullSafe(distinct_ids.rows["wanted"]),
        "semi",
    )


def _is_broadcastable(table: Snapshot) -> bool:
    return table.measure <= get_broadcast_limit(table.rows.sparkSession)
