"""Skew-aware joins and aggregations."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.rows import with_pushdown_barrier
from cellweave.sources.scratch import materialize

# Maximum row count for broadcasting a narrow table. Tables are always counted first.
BROADCAST_ROWS_SETTING = "spark.cellweave.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Row count at which a key is considered heavy (skewed) and split across tasks.
HEAVY_KEY_SETTING = "spark.cellweave.heavyKeyRows"
DEFAULT_HEAVY_KEY_ROWS = 15_000

# Target number of narrow rows per sort or aggregation task when a shuffle is sized by row count.
TASK_ROWS_SETTING = "spark.cellweave.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# Caps the broadcast list of heavy keys. Any key beyond the cap has under 1/10,000 of the rows.
MAX_HEAVY_KEYS = 10_000
# Sampled rows needed to classify a key as heavy, which estimates its size to within about 10%.
_SAMPLED_ROWS = 100
# Enough shards per key for hash partitioning to distribute them evenly.
_SHARDS_PER_TASK = 4


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the configured maximum row count for a broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def get_heavy_key_threshold(spark: SparkSession) -> int:
    """Return the configured row count at which a key is considered heavy."""
    return int(spark.conf.get(HEAVY_KEY_SETTING, str(DEFAULT_HEAVY_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the configured target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return enough partitions to use every core and stay roughly within :func:`get_rows_per_task`.

    Adaptive query execution (AQE) uses compressed size, but narrow rows need many times that in a
    sort or hash table. Sizing by row count makes larger inputs add tasks instead of growing them.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / get_rows_per_task(spark)),
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from ``n_rows``."""
    return df.repartition(estimate_num_partitions(df.sparkSession, n_rows), *keys)


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame | None:
    """Return the keys with roughly ``min_rows`` rows or more, or None if there are none.

    The result has a broadcast hint, and ``_key_rows`` is each key's estimated row count. Sampling
    is sufficient because it only affects how work is distributed across tasks, never the output.
    """
    fraction = min(1.0, _SAMPLED_ROWS / min_rows)
    heavy_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_key_rows"))
        .filter(F.col("_key_rows") >= min_rows)
        .orderBy(F.desc("_key_rows"))
        .limit(MAX_HEAVY_KEYS)
        .toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(heavy_keys))
        if heavy_keys.num_rows
        else None
    )


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which groups by ``keys``, with partitions sized by row count.

    Only keys large enough to fill a task are partially aggregated before the shuffle. ``df`` is
    scanned several times and should be cheap to read.
    """
    n_rows = df.count()
    rows_per_task = get_rows_per_task(df.sparkSession)
    if (
        n_rows <= rows_per_task
        or (heavy_keys := find_heavy_keys(df, keys, rows_per_task)) is None
    ):
        return aggregate(repartition_by_row_count(df, keys, n_rows))
    key_structs = heavy_keys.select(F.struct(*keys).alias("_key"))
    is_heavy_key = F.struct(*keys) == F.col("_key")
    skewed, unskewed = (
        df.join(key_structs, is_heavy_key, how) for how in ("left_semi", "left_anti")
    )
    return aggregate(repartition_by_row_count(unskewed, keys, n_rows)).unionByName(
        aggregate(skewed)
    )


def estimate_join_size(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> int:
    """Return an upper bound on the rows in an inner join or either input, using per-key counts."""
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    n_left = F.count_if("_left")
    n_right = F.count_if(~F.col("_left"))
    sizes = tagged_keys.groupBy(*keys).agg(
        F.greatest(n_left * n_right, n_left, n_right).alias("_rows")
    )
    return sizes.agg(F.sum("_rows")).first()[0] or 0


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Run an inner sort-merge join on unskewed keys, sized by the larger side's ``n_rows``.

    Neither side is broadcast. Spark would decide based on a stored table's compressed size, and
    the broadcast hash table is many times larger.
    """
    return (
        repartition_by_row_count(left, keys, n_rows)
        .hint("merge")
        .join(repartition_by_row_count(right, keys, n_rows), list(keys))
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``lookup``, which has few rows per key.

    AQE only splits a skewed partition if both sides come directly from a shuffle, which is not the
    case for a table just grouped by the join key. Re-projecting the key forces that shuffle on the
    small side, and also gives Spark the runtime size it needs to consider a broadcast.
    """
    value_cols = [column for column in lookup.columns if column not in keys]
    reprojected = lookup.select(
        with_pushdown_barrier(**{key: key for key in keys}), *value_cols
    )
    return df.join(reprojected, list(keys), how)


def join_dimension(
    records: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join raw ``records`` to a dimension table with one row per key, such as the stations.

    The dimension is broadcast if its row count is within the limit. Otherwise only its rows for
    heavy keys are broadcast and the remaining records are shuffled: large numbers of duplicates
    compress so well that AQE would mistake them for a small partition. That result is materialized
    to avoid recomputation downstream. Either way, the output matches a regular join.
    """
    spark = records.sparkSession
    if dimension.count() <= get_broadcast_limit(spark):
        return records.join(F.broadcast(dimension), list(keys), how)
    if (
        heavy_keys := find_heavy_keys(records, keys, get_heavy_key_threshold(spark))
    ) is None:
        return materialize(lookup_join(records, dimension, keys, how))
    key_structs = heavy_keys.select(F.struct(*keys).alias("_key"))
    is_heavy_key = F.struct(*keys) == F.col("_key")
    broadcast_dimension = F.broadcast(
        dimension.join(key_structs, is_heavy_key, "left_semi")
    )
    skewed = records.join(key_structs, is_heavy_key, "left_semi").join(
        broadcast_dimension, list(keys), how
    )
    unskewed = lookup_join(
        records.join(key_structs, is_heavy_key, "left_anti"), dimension, keys, how
    )
    return materialize(unskewed.unionByName(skewed))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_shard: int,
    min_partitions: int | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting heavy keys.

    The output can be far larger than the input, and AQE only considers input size. Heavy keys in
    ``right`` are therefore split into shards, and ``left`` is replicated for each shard.
    ``right`` is scanned twice and should be cheap to read. ``min_partitions`` sets the minimum
    number of join tasks. Pass ``sized_by`` to skip the first scan: its columns must be a subset of
    the join keys, and it must have at least as many rows per key as ``right``.
    """
    sizing_df = right.select(*keys) if sized_by is None else sized_by
    heavy_keys = find_heavy_keys(sizing_df, sizing_df.columns, rows_per_shard)
    if heavy_keys is None:
        if min_partitions is not None:
            left, right = spread(left, keys, min_partitions), spread(
                right, keys, min_partitions
            )
        return left.join(right, list(keys))
    target_shards = F.coalesce(F.ceil(F.col("_key_rows") / rows_per_shard), F.lit(1))
    n_shards = F.least(
        target_shards,
        F.lit(_SHARDS_PER_TASK * get_shuffle_partitions(right.sparkSession)),
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_shards - 1))
    row_salt = F.pmod(F.xxhash64(*right.columns), n_shards)
    left, right = (
        side.join(heavy_keys, sizing_df.columns, "left").select(
            *side.columns, salt.alias("_shard")
        )
        for side, salt in ((left, all_salts), (right, row_salt))
    )
    salted_keys = [*keys, "_shard"]
    return (
        spread(left, salted_keys, min_partitions)
        .join(spread(right, salted_keys, min_partitions), salted_keys)
        .drop("_shard")
    )


def spread(
    df: DataFrame, keys: Sequence[str], min_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into at least the configured number of shuffle partitions.

    Use before a step that multiplies rows. The explicit partition count stops AQE from coalescing
    partitions that are small now but will grow.
    """
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), min_partitions or 0), *keys
    )
