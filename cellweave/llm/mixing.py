"""Mix sources to target weights by entropy balancing (Hainmueller 2012), without UDFs.

Among the sampling rates that meet each source's target word count, those closest to 1 in relative
entropy are ``min(cap, exp(tilt * size))``, with one exponential ``tilt`` per source. The tilts
minimise a convex dual whose gradient is each source's expected word count minus its target. Sources
share no documents, so the Hessian is diagonal and one aggregation computes a Newton step for any
number of sources.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweave.errors import NotConvergedError
from cellweave.functions.rows import with_pushdown_barrier
from cellweave.llm.joins import join_groups, broadcast_if_small
from cellweave.operators.graph.iterate import replace_snapshot
from cellweave.sources.scratch import Snapshot, materialize, snapshot

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Relative convergence tolerance on each source's expected word count, with a floor of half a word.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100
# Bucket counts for narrowing down each source's priority cutoff. Only the final bucket is sorted.
PRIORITY_RANGES = (1 << 8, 1 << 16)

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeightFn = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeightFn:
    """Return a function that weights sources by name; the key None matches the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.when(F.col("source").isNull(), float(weights.get(None, default)))
        for name in weights.keys() - {None}:
            weight = weight.when(F.col("source") == name, float(weights[name]))
        return sources.withColumn("weight", weight.otherwise(float(default)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Return a function that weights sources round-robin in code point order, nulls last."""
    if min(weights) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(F.asc_nulls_last("source"))
        id_columns = {
            "part": F.spark_partition_id(),
            "mark": F.monotonically_increasing_id(),
        }
        indexed = materialize(ordered.withColumns(id_columns))
        # The global window and the broadcast only handle one row per partition.
        partitions = indexed.groupBy("part").agg(
            F.count("*").alias("n"), F.min("mark").alias("first")
        )
        preceding_rows = F.sum("n").over(Window.orderBy("part")) - F.col("n")
        offsets = partitions.select(
            "part", (preceding_rows - F.col("first")).alias("shift")
        )
        weight_idx = ((F.col("mark") + F.col("shift")) % len(weights)).cast("int")
        weight = F.get(F.lit(list(map(float, weights))), weight_idx).alias("weight")
        return indexed.join(F.broadcast(offsets), "part").select(
            *sources.columns, weight
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, rate, copies`` for each row of ``docs``.

    A budget of ``share`` times the total word count is allocated to the sources by weight. Each
    target is capped at ``max_copies`` times the source's word count, and the excess is
    redistributed. Each document's rate is rounded up or down so that its source misses the target
    by at most half a document.

    A null source is treated like any other source. Texts that are null or have no words get zero
    copies. Rows with the same ID and text get the same number of copies and count as one document
    in the error bound above. The result depends only on the rows and ``seed``.
    """
    rows = materialize(docs.select("doc_id", _sampling_columns(seed)))
    plan = _with_copies(
        rows, _balance_sources(rows, weight_fn, share, max_copies), max_copies
    )
    return plan.select(
        "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
    )


def mix(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to the copy counts given by :func:`plan_mix`, keeping all columns.

    The count depends only on the row and its source's parameters, so text is never joined by ID.
    """
    doc_stats = snapshot(docs.select(_sampling_columns(seed)))
    sources = _balance_sources(doc_stats.rows, weight_fn, share, max_copies)
    doc_stats.discard()
    rows = docs.select(F.struct("*").alias("row"), _sampling_columns(seed))
    explode_copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return (
        _with_copies(rows, sources, max_copies)
        .select("row", explode_copies)
        .select("row.*")
    )


def _sampling_columns(seed: int) -> Column:
    """Build the word count ``size``, a uniform ``draw`` and a null-safe source join ``key``."""
    return with_pushdown_barrier(
        key=F.struct("source"),
        size=F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "bigint"
        ),
        draw=(F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5)
        / 2**52,
    )


def _balance_sources(
    rows: DataFrame, weight_fn: SourceWeightFn, share: float, cap: int
) -> Snapshot:
    """Compute each source's ``target``, ``tilt`` and ``cutoff``."""
    if share < 0 or cap < 1:
        raise ValueError("the share must not be negative, and one copy must be allowed")
    # The dual only needs counts by source and size. W words give under sqrt(2W) distinct sizes.
    histogram = snapshot(rows.groupBy("key", "size").agg(F.count("*").alias("n")))
    totals = histogram.rows.groupBy("key").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        F.min(F.nullif("size", F.lit(0))).alias("least"),
        F.max("size").alias("greatest"),
    )
    weighted = snapshot(
        weight_fn(totals.withColumn("source", F.col("key.source"))).drop("source")
    )
    targets = weighted.rows.withColumn(
        "target", _allocate_targets(weighted.rows, share, cap)
    )
    tilts = _solve_tilts(
        histogram.rows,
        replace_snapshot(weighted, snapshot(_with_tilt_bounds(targets, cap))),
        cap,
    )
    histogram.discard()
    return replace_snapshot(tilts, snapshot(_with_cutoffs(rows, tilts, cap)))


def _allocate_targets(sources: DataFrame, share: float, cap: int) -> Column:
    """Allocate the word budget by weighted water-filling, redistributing capped sources' excess."""
    limit = cap * F.col("source_size").cast("double")
    level = 0.0
    prev_n_capped = None
    while True:
        is_capped = (F.col("weight") > 0) & (limit <= level * F.col("weight"))
        remaining = share * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        n_capped, next_level = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining, uncapped_weight)
        ).first()
        if next_level is None or n_capped == prev_n_capped:
            return F.least(limit, level * F.col("weight"))
        level = max(level, next_level)
        prev_n_capped = n_capped


def _with_tilt_bounds(sources: DataFrame, cap: int) -> DataFrame:
    """Add an initial ``tilt`` and the ``low`` and ``high`` bounds that bracket the solution."""
    log_ratio = F.log(F.try_divide("target", "source_size"))
    # exp(-1000) underflows to exactly zero in floating point.
    saturated_tilt = F.when(F.col("target") == 0, -1000.0).when(
        F.col("target") >= cap * F.col("source_size"), math.log(cap) + 1
    )
    endpoints = [
        F.coalesce(saturated_tilt, F.try_divide(log_ratio, size))
        for size in ("least", "greatest")
    ]
    typical_size = F.sqrt(F.col("source_size") / F.col("n_rows") * F.col("greatest"))
    tilt = F.coalesce(saturated_tilt, F.try_divide(log_ratio, typical_size))
    low = F.least(*endpoints)
    high = F.greatest(*endpoints)
    bounds = {"low": low, "high": high, "tilt": F.greatest(low, F.least(tilt, high))}
    return sources.withColumns(bounds).drop("least", "greatest", "weight")


def _solve_tilts(histogram: DataFrame, sources: Snapshot, cap: int) -> Snapshot:
    """Minimise the dual by Newton's method, bisecting when a step would leave the bracket."""
    expected_words = F.col("n") * F.col("size") * _sampling_rate(cap)
    curvature = F.when(
        _sampling_rate(cap) < cap, expected_words * F.col("size")
    ).otherwise(0.0)
    residual = F.col("expected") - F.col("target")
    unconverged = F.abs(residual) > F.greatest(F.lit(0.5), TOLERANCE * F.col("target"))
    low = F.when(residual < 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(residual > 0, F.col("tilt")).otherwise(F.col("high"))
    newton_tilt = F.col("tilt") - F.try_divide(residual, "hessian")
    midpoint = F.signum(low) * F.sqrt(low * high)
    next_tilt = F.when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    ).otherwise(midpoint)
    updates = {
        "low": low,
        "high": high,
        "tilt": F.when(unconverged, next_tilt).otherwise(F.col("tilt")),
    }
    state_columns = sources.rows.columns
    n_sources = sources.measure
    for _ in range(MAX_NEWTON_STEPS):
        next_state = (
            histogram.join(broadcast_if_small(sources), "key")
            .groupBy(*state_columns)
            .agg(
                _fixed_point_sum(expected_words).alias("expected"),
                _fixed_point_sum(curvature).alias("hessian"),
            )
            .withColumns({**updates, "is_open": unconverged})
        )
        checkpoint = replace_snapshot(
            sources, snapshot(next_state, F.count_if("is_open"))
        )
        sources = replace(checkpoint, measure=n_sources)
        if not checkpoint.measure:
            return sources
    raise NotConvergedError(
        f"the mix is unbalanced after {MAX_NEWTON_STEPS} Newton steps"
    )


def _with_cutoffs(rows: DataFrame, sources: Snapshot, cap: int) -> DataFrame:
    """Add the priority ``cutoff`` for rounding up that brings each source closest to its target."""
    candidates = join_groups(rows, sources, ["key"], "draw").select(
        "key",
        "size",
        _sampling_priority(cap).alias("priority"),
        (F.col("size") * F.floor(_sampling_rate(cap))).alias("certain"),
        F.col("target").alias("missing"),
    )
    for n_buckets in PRIORITY_RANGES:
        candidates = _select_cutoff_range(candidates, n_buckets)
    totals = candidates.groupBy("key", "range", "missing", "priority").agg(
        F.sum("size").alias("words")
    )
    running_total = F.sum("words").over(Window.partitionBy("key").orderBy("priority"))
    rejected = F.when(
        running_total - F.col("words") / 2 > F.col("missing"), F.col("priority")
    )
    cutoff = F.coalesce(F.min("refused"), (F.max("range") + 1) / PRIORITY_RANGES[-1])
    cutoffs = (
        totals.withColumn("refused", rejected)
        .groupBy("key")
        .agg(cutoff.alias("cutoff"))
    )
    source_params = sources.rows.select(
        "key", "n_rows", "source_size", "target", "tilt"
    )
    return source_params.join(cutoffs, "key", "left")


def _select_cutoff_range(candidates: DataFrame, n_buckets: int) -> DataFrame:
    """Keep each source's rows in the priority bucket (``range``) where it reaches its target.

    The remaining word budget (``missing``) is reduced by the guaranteed words (``certain``) and by
    the words in all earlier buckets.
    """
    bucketed = candidates.withColumn("range", F.floor(F.col("priority") * n_buckets))
    buckets = bucketed.groupBy("key", "missing", "range").agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("words"),
        F.sum("certain").alias("taken"),
    )
    window = Window.partitionBy("key")
    preceding_words = F.sum("words").over(window.orderBy("range")) - F.col("words")
    cutoff_buckets = snapshot(
        buckets.withColumn(
            "missing", F.col("missing") - F.sum("taken").over(window) - preceding_words
        )
        .filter("missing >= 0 AND missing < words")
        .select("key", "range", "missing", "n_rows", F.lit(0).alias("certain"))
    )
    projected = bucketed.select("key", "range", "priority", "size")
    return join_groups(projected, cutoff_buckets, ["key", "range"], "priority")


def _with_copies(rows: DataFrame, sources: Snapshot, cap: int) -> DataFrame:
    rounds_up = _sampling_priority(cap) < F.least(
        F.coalesce("cutoff", F.lit(0.0)), F.lit(1.0)
    )
    copies = F.floor(_sampling_rate(cap)) + rounds_up.cast("bigint")
    joined = join_groups(rows, sources, ["key"], "draw")
    return joined.withColumns({"rate": _sampling_rate(cap), "copies": copies})


def _sampling_rate(cap: int) -> Column:
    capped_rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(cap)))
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _sampling_priority(cap: int) -> Column:
    """Return the Pareto sampling priority (Rosén 1997), scaled to [0, 1].

    The probability that it is below 0.5 equals the fractional part of the sampling rate.
    """
    fraction = _sampling_rate(cap) % 1
    draw = F.col("draw")
    return draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))


def _fixed_point_sum(values: Column) -> Column:
    """Sum in fixed point so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(36, 6)")).cast("double")
