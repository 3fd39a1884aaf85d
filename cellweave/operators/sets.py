"""Set comparisons between subscribers, based on the peers, APNs and cells they use.

These operators avoid generating all pairs of subscribers that share an item, which would be
quadratic for hot keys such as a rail terminal's cell or a popular APN.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL, cell_label
from cellweave.functions.clock import WEEK, timestamp_literal, is_night, is_weekday
from cellweave.operators.records import (
    filter_by_seeds,
    is_call,
    is_session,
    get_valid_positions,
    filter_time_range,
)
from cellweave.operators.skew import lookup_join, salted_join, spread
from cellweave.sources.scratch import materialize

# Salting threshold for sets that share a cell, and for subscribers that share a set.
SETS_PER_SHARD = 1_000

# A set's fingerprint is its size and this many independent 64-bit hashes.
_FINGERPRINT_HASHES = 3
# Prevents floating-point error from rounding the minimum overlap too high.
_EPSILON = 1e-9


def find_shared_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``a, b`` and the item columns for each item shared by both subscribers of a pair.

    ``items`` holds distinct rows of ``imsi`` and the item columns, and should be materialized
    because it is read three times. The smaller item set of each pair is looked up in the larger
    one, so a high-degree subscriber costs no more than the subscribers it is paired with.
    """
    item_cols = [column for column in items.columns if column != "imsi"]
    item_counts = items.groupBy("imsi").count()
    pairs_with_sizes = lookup_join(
        pairs.select("a", "b"), item_counts.toDF("a", "a_size"), ["a"]
    )
    pairs_with_sizes = lookup_join(
        pairs_with_sizes, item_counts.toDF("b", "b_size"), ["b"]
    )
    a, b = F.col("a"), F.col("b")
    smaller_side = F.when(F.col("a_size") <= F.col("b_size"), a).otherwise(b)
    return (
        pairs_with_sizes.select(a, b, smaller_side.alias("imsi"))
        .join(items, "imsi")
        .withColumn("imsi", F.when(F.col("imsi") == a, b).otherwise(a))
        .join(items, ["imsi", *item_cols], "left_semi")
        .select(a, b, *item_cols)
    )


def get_contact_events(
    connections: DataFrame, with_self_calls: bool = False
) -> DataFrame:
    """Return ``imsi, item_kind, item, ts`` for each connection to a 'peer' or an 'apn'."""
    has_peer = (F.col("conn_type") == "GSM") & F.isnotnull("imsi") & F.isnotnull("peer")
    is_peer_event = has_peer if with_self_calls else is_call()
    return connections.filter(is_peer_event | is_session()).select(
        "imsi",
        F.when(is_peer_event, "peer").otherwise("apn").alias("item_kind"),
        F.when(is_peer_event, F.col("peer").cast("string"))
        .otherwise(F.col("apn"))
        .alias("item"),
        "ts",
    )


def find_new_items(
    connections: DataFrame,
    positions: DataFrame,
    start: date,
    length: timedelta = WEEK,
    zone: str = "UTC",
) -> DataFrame:
    """Find peers, APNs and night cells used in the window from ``start`` but not the previous one.

    An item is new if and only if its first use across both windows falls in the second, so a single
    aggregation replaces a set difference.
    """
    time_range = start - length, start + length
    night_positions = get_valid_positions(
        filter_time_range(positions, *time_range)
    ).filter(is_night("ts", zone))
    events = get_contact_events(
        filter_time_range(connections, *time_range)
    ).unionByName(
        night_positions.select(
            "imsi",
            F.lit("night_cell").alias("item_kind"),
            cell_label().alias("item"),
            "ts",
        )
    )
    return (
        events.groupBy("imsi", "item_kind", "item")
        .agg(F.min("ts").alias("first_ts"))
        .filter(F.col("first_ts") >= timestamp_literal(start))
    )


def find_identical_cell_sets(
    positions: DataFrame, min_cells: int = 2, zone: str = "UTC"
) -> DataFrame:
    """Find groups of subscribers with identical 'night' or 'weekday' cell sets.

    Sets are compared by an order-independent 192-bit fingerprint, so they never need to be
    collected into a single row.
    """
    set_kinds = F.array(
        F.when(is_night("ts", zone), "night"), F.when(is_weekday("ts", zone), "weekday")
    )
    hashes = {
        f"hash_{salt}": F.bit_xor(F.xxhash64(F.lit(salt), *CELL))
        for salt in range(_FINGERPRINT_HASHES)
    }
    fingerprints = materialize(
        get_valid_positions(positions)
        .select(F.explode(set_kinds).alias("set_kind"), "imsi", *CELL)
        .filter(F.isnotnull("set_kind"))
        .distinct()
        .groupBy("set_kind", "imsi")
        .agg(
            F.count("*").alias("n_cells"),
            *(value.alias(name) for name, value in hashes.items()),
        )
        .filter(F.col("n_cells") >= min_cells)
    )
    fingerprint_cols = ["set_kind", "n_cells", *hashes]
    groups = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("imsi").alias("group_id"), F.count("*").alias("n_members")
    )
    members = lookup_join(
        fingerprints, groups.filter(F.col("n_members") >= 2), fingerprint_cols
    )
    return members.select("set_kind", "imsi", "group_id", "n_members", "n_cells")


def build_cell_sets(valid_positions: DataFrame, min_size: int) -> DataFrame:
    """Collect the distinct cells per ``imsi`` into ``items``, sorted by ascending visitor count.

    The array length is bounded by the total number of cells.
    """
    subscriber_cells = valid_positions.select("imsi", *CELL).distinct()
    cells_with_counts = lookup_join(
        subscriber_cells, subscriber_cells.groupBy(*CELL).count(), CELL
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("count", cell_label().alias("item")))
    )
    sets = cells_with_counts.groupBy("imsi").agg(rarest_first["item"].alias("items"))
    return sets.filter(F.size("items") >= min_size)


def find_similar_sets(
    left: DataFrame,
    right: DataFrame,
    min_jaccard: float,
    min_size: int,
    bands: int | None = None,
) -> DataFrame:
    """Return ``a, b, n_shared, jaccard`` for set pairs with similarity of at least ``min_jaccard``.

    ``left`` and ``right`` must come from the same materialized :func:`build_cell_sets` result, with
    at least ``min_size`` items per set. Similar sets must share one of their rarest items, so only
    those are used as join keys (prefix filtering, Xiao et al. 2008). Identical sets are
    deduplicated before the search, and each candidate pair is verified against the full sets.

    Without ``bands``, the result is exact. With it, a candidate must also match on one of that many
    LSH bands of two MinHashes each. This prunes most pairs that share a cell by chance, but misses
    a pair of similarity j with probability (1 - j^2)^bands.
    """
    sides = {"a": left, "b": right}
    distinct_sets = {
        name: sets.groupBy("items").agg(F.min("imsi").alias("id"))
        for name, sets in sides.items()
    }
    right_keys = materialize(
        _build_join_keys(distinct_sets["b"], min_jaccard, min_size, bands)
    )
    left_keys = (
        right_keys
        if left is right
        else _build_join_keys(distinct_sets["a"], min_jaccard, min_size, bands)
    )
    a = left_keys.toDF("key", "a", "a_size", "a_rest")
    b = right_keys.toDF("key", "b", "b_size", "b_rest")
    # Positional filter: both sets need at least this many items from their first shared item on.
    min_overlap = _min_overlap(F.col("a_size") + F.col("b_size"), min_jaccard)
    # Force a sort-merge join: the planner cannot estimate the exploded size and might broadcast.
    joined = salted_join(a.hint("merge"), b, ["key"], SETS_PER_SHARD)
    candidates = joined.filter(F.least("a_rest", "b_rest") >= min_overlap)
    n_shared = F.col("n_shared")
    matches = (
        candidates.select("a", "b")
        .distinct()
        .join(distinct_sets["a"].toDF("a_items", "a"), "a")
        .join(distinct_sets["b"].toDF("b_items", "b"), "b")
        .withColumn(
            "n_shared", F.size(F.array_intersect("a_items", "b_items")).cast("bigint")
        )
        .withColumn(
            "jaccard", n_shared / (F.size("a_items") + F.size("b_items") - n_shared)
        )
        .filter(F.col("jaccard") >= min_jaccard)
        .drop("a", "b")
    )
    for name, sets in sides.items():
        subscribers = sets.select("imsi", "items").toDF(name, f"{name}_items")
        matches = salted_join(matches, subscribers, [f"{name}_items"], SETS_PER_SHARD)
    return matches.select("a", "b", "n_shared", "jaccard")


def find_similar_subscribers(
    positions: DataFrame,
    min_jaccard: float = 0.5,
    min_cells: int = 5,
    bands: int | None = 16,
) -> DataFrame:
    """Find subscriber pairs ``a < b`` that visit similar sets of cells.

    See :func:`find_similar_sets` for the false negative rate.
    """
    sets = materialize(build_cell_sets(get_valid_positions(positions), min_cells))
    return find_similar_sets(sets, sets, min_jaccard, min_cells, bands).filter(
        F.col("a") < F.col("b")
    )


def changed_numbers(
    positions: DataFrame,
    connections: DataFrame,
    split_date: date,
    min_jaccard: float = 0.5,
    min_cells: int = 2,
    zone: str = "UTC",
) -> DataFrame:
    """Match numbers first seen on or after ``split_date`` to older ones with similar night cells.

    Shared peers and APNs are counted as supporting evidence.
    """
    valid_positions = get_valid_positions(positions)
    cohorts = valid_positions.groupBy("imsi").agg(
        (F.min("ts") >= timestamp_literal(split_date)).alias("is_new")
    )
    sets = materialize(
        build_cell_sets(valid_positions.filter(is_night("ts", zone)), min_cells).join(
            cohorts, "imsi"
        )
    )
    matches = materialize(
        find_similar_sets(
            sets.filter("is_new"), sets.filter("NOT is_new"), min_jaccard, min_cells
        )
    )
    matched_imsis = matches.select(F.explode(F.array("a", "b")).alias("imsi"))
    contacts = get_contact_events(connections, with_self_calls=True).drop("ts")
    shared_counts = (
        find_shared_items(
            matches, materialize(filter_by_seeds(contacts, matched_imsis).distinct())
        )
        .groupBy("a", "b")
        .agg(
            F.count_if(F.col("item_kind") == "peer").alias("shared_peers"),
            F.count_if(F.col("item_kind") == "apn").alias("shared_apns"),
        )
    )
    return (
        matches.join(shared_counts, ["a", "b"], "left")
        .fillna(0, ["shared_peers", "shared_apns"])
        .withColumnsRenamed({"a": "new_imsi", "b": "old_imsi"})
        .drop("n_shared")
    )


def _min_overlap(combined_size: Column, min_jaccard: float) -> Column:
    return F.ceil(combined_size * (min_jaccard / (1 + min_jaccard)) - _EPSILON)


def _build_join_keys(
    sets: DataFrame, min_jaccard: float, min_size: int, bands: int | None
) -> DataFrame:
    """Return ``key, id, size, rest``, with one join key per prefix item and LSH band.

    ``rest`` is the number of items from that item to the end of the set.
    """
    sets = spread(sets, ["id"])
    size = F.size("items")
    min_candidate_size = F.greatest(min_jaccard * size, F.lit(min_size))
    prefix_length = size - _min_overlap(size + min_candidate_size, min_jaccard) + 1
    prefix_items = F.posexplode(F.slice("items", 1, prefix_length.cast("int")))
    join_keys = sets.select(
        "id", size.alias("size"), prefix_items.alias("index", "key")
    )
    if bands is not None:
        join_keys = (
            join_keys.join(_compute_lsh_bands(sets, bands).hint("merge"), "id")
            .withColumn("band", F.explode("bands"))
            .withColumn("key", F.xxhash64("band", "key"))
        )
    return join_keys.selectExpr("key", "id", "size", "size - index AS rest")


def _compute_lsh_bands(sets: DataFrame, n_bands: int) -> DataFrame:
    """Return each set's ``id`` and ``bands``, an array with one hash of two MinHashes per band."""
    band_exprs = ", ".join(
        f"xxhash64(min(xxhash64({2 * band}, item)), min(xxhash64({2 * band + 1}, item)))"
        for band in range(n_bands)
    )
    items = sets.select("id", F.explode("items").alias("item"))
    return items.groupBy("id").agg(F.expr(f"array({band_exprs})").alias("bands"))
