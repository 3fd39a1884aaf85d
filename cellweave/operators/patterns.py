"""Sequential pattern and frequent itemset mining over the cells visited per subscriber-day."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL, cell_label
from cellweave.functions.clock import utc_day
from cellweave.operators.records import get_valid_positions
from cellweave.operators.sequences import SkewAwareSequences
from cellweave.operators.skew import (
    join_dimension,
    salted_join,
    spread,
    estimate_num_partitions,
)
from cellweave.operators.traces import is_cell_change, build_traces
from cellweave.sources.scratch import Snapshot, materialize, snapshot

TRACE_KEY = ("imsi", "utc_day")
# Daily traces with more visits than this are split across tasks.
STEPS_PER_SHARD = 500
# All remaining basket subsets are counted in a single pass once both the largest remaining basket
# and the overall number of subsets per cell are within these limits.
MAX_ENUMERATED_CELLS = 12
MAX_SUBSETS_PER_CELL = 8


def mine_frequent_routes(
    positions: DataFrame, min_support: int = 10, max_length: int = 3
) -> DataFrame:
    """Find sequences of 2 to ``max_length`` cells in at least ``min_support`` daily traces.

    A trace matches a route if it visits those cells in order, with gaps allowed; consecutive fixes
    in one cell count as one visit. Routes are extended one cell at a time from the earliest step
    at which a trace completes them, and infrequent prefixes are pruned (PrefixSpan, Pei et al.
    2001).

    Only a trace's first visit to a cell after that step matches, so no deduplication is needed.
    Partition counts for sorting and joining traces are estimated from row counts.
    """
    if max_length < 2:
        raise ValueError("a route has at least two cells")
    spark = positions.sparkSession
    valid_positions = get_valid_positions(positions).withColumn("utc_day", utc_day())
    num_partitions = estimate_num_partitions(spark, valid_positions.count())
    daily_traces = build_traces(valid_positions, TRACE_KEY, num_partitions)
    steps = (
        daily_traces.with_previous("previous")
        .with_count("step")
        .rows()
        .filter(is_cell_change())
    )
    visits = materialize(steps.select(*TRACE_KEY, "step", cell_label().alias("cell")))
    extended_route = F.concat_ws(">", "route", "cell").alias("route")

    def find_frequent(matches: DataFrame, key: str = "route") -> DataFrame:
        support = matches.groupBy(key).agg(F.count("*").alias("support"))
        return support.filter(F.col("support") >= min_support)

    # Prune cells with too few total visits, as they cannot appear in enough traces.
    frequent_cells = materialize(find_frequent(visits, "cell").select("cell"))
    visits = materialize(
        _with_previous_visit(
            join_dimension(visits, frequent_cells, ["cell"], "left_semi"),
            num_partitions,
        )
    )
    prefixes = visits.filter("before = 0").selectExpr(
        *TRACE_KEY, "cell AS route", "step AS reached"
    )
    routes = []
    for _ in range(2, max_length):
        candidates = salted_join(
            prefixes, visits, TRACE_KEY, STEPS_PER_SHARD, num_partitions
        )
        next_visits = candidates.filter("before <= reached AND reached < step")
        matches = snapshot(
            next_visits.select(
                *TRACE_KEY, extended_route, F.col("step").alias("reached")
            )
        )
        routes.append(materialize(find_frequent(matches.rows)))
        prefixes = matches.rows.join(routes[-1], "route", "left_semi")
        num_partitions = max(
            num_partitions, estimate_num_partitions(spark, matches.measure)
        )
    # The longest routes are not extended, so only the last visit to their final cell matters.
    last_visits = visits.filter("is_last")
    final_matches = salted_join(
        prefixes, last_visits, TRACE_KEY, STEPS_PER_SHARD, num_partitions
    ).filter("step > reached")
    return reduce(
        DataFrame.unionByName,
        routes,
        find_frequent(final_matches.select(extended_route)),
    ).select("route", F.size(F.split("route", ">")).alias("n_cells"), "support")


def mine_frequent_cell_sets(positions: DataFrame, min_support: int = 10) -> DataFrame:
    """Find cell sets of any size that occur in at least ``min_support`` subscriber-days.

    Itemsets are extended in cell order. Each row holds a frequent itemset (``cells``), the suffix
    of a basket containing it (``rest``) and the number of identical baskets (``weight``). Each pass
    prunes the cells in ``rest`` that would make the itemset infrequent, then extends it with each
    remaining cell. This is the FP-Growth search (Han et al. 2000), using rows that can spill to
    disk instead of in-memory trees.
    """
    daily_cells = (
        get_valid_positions(positions).select("imsi", utc_day(), *CELL).distinct()
    )
    sorted_cells = F.sort_array(
        F.collect_list(F.struct(*CELL, cell_label().alias("label")))
    )
    baskets = daily_cells.groupBy(*TRACE_KEY).agg(sorted_cells["label"].alias("rest"))
    projected_baskets = baskets.selectExpr(
        "string(NULL) AS cells", "rest", "1L AS weight"
    )
    frequent_itemsets = []
    while True:
        basket_snapshot = _snapshot_baskets(projected_baskets)
        if basket_snapshot.measure:
            break
        candidates = basket_snapshot.rows.select(
            "*", F.posexplode("rest").alias("index", "added")
        )
        frequent_itemsets.append(
            materialize(_find_frequent_itemsets(candidates, min_support))
        )
        projected_baskets = _project_baskets(candidates, frequent_itemsets[-1])
    remaining_itemsets = _find_frequent_itemsets(
        _enumerate_subsets(basket_snapshot.rows), min_support
    )
    return reduce(DataFrame.unionByName, frequent_itemsets, remaining_itemsets).select(
        "cells", F.size(F.split("cells", ",")).alias("n_cells"), "support"
    )


def _with_previous_visit(visits: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``before`` (the previous visit's step, or 0) and ``is_last`` per trace and cell."""
    step, keys = F.col("step"), [*TRACE_KEY, "cell"]
    cell_visits = SkewAwareSequences.of(
        visits, keys, ["step"], F.floor(step / STEPS_PER_SHARD), num_partitions
    )
    windowed = cell_visits.with_previous("previous").with_least(
        "minus_last", -step, backwards=True
    )
    return windowed.rows().select(
        *visits.columns,
        F.coalesce("previous.step", F.lit(0)).alias("before"),
        (step == -F.col("minus_last")).alias("is_last"),
    )


def _snapshot_baskets(baskets: DataFrame) -> Snapshot:
    """Merge identical baskets, assign each a ``row`` ID and snapshot the result.

    The snapshot's measure is true if there are few enough subsets to enumerate directly.
    """
    size = F.size("rest")
    can_enumerate = (F.max(size) <= MAX_ENUMERATED_CELLS) & (
        F.sum(F.pow(F.lit(2), size)) <= MAX_SUBSETS_PER_CELL * F.sum(size)
    )
    merged = (
        baskets.filter(size > 0)
        .groupBy("cells", "rest")
        .agg(F.sum("weight").alias("weight"))
    )
    numbered = merged.withColumn("row", F.monotonically_increasing_id())
    return snapshot(numbered, F.coalesce(can_enumerate, F.lit(True)))


def _extend_itemset() -> Column:
    return F.concat_ws(",", "cells", "added").alias("cells")


def _find_frequent_itemsets(candidates: DataFrame, min_support: int) -> DataFrame:
    support = candidates.groupBy(_extend_itemset()).agg(
        F.sum("weight").alias("support")
    )
    return support.filter(F.col("support") >= min_support)


def _project_baskets(candidates: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    is_frequent = _extend_itemset() == F.col("frequent")
    suffix = F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest")
    return (
        candidates.join(
            frequent_itemsets.toDF("frequent", "support"), is_frequent, "left_semi"
        )
        .groupBy("row", "cells", "weight")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "added")))["added"].alias(
                "rest"
            )
        )
        .select("*", F.posexplode("rest").alias("index", "added"))
        .select(_extend_itemset(), suffix, "weight")
    )


def _enumerate_subsets(baskets: DataFrame) -> DataFrame:
    return (
        spread(baskets, ["row"])
        .withColumn(
            "mask", F.expr("explode(sequence(1, shiftleft(1, size(rest)) - 1))")
        )
        .withColumn(
            "added", F.filter("rest", lambda _, index: F.getbit("mask", index) == 1)
        )
    )
