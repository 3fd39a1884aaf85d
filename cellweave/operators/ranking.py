"""Top-N ranking and exact quantiles."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of values in a range that is sorted in a single task.
MAX_SORTED_VALUES = 20_000
_SKETCH_ACCURACY = 2_000


def with_row_number(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number by ``order_by`` within each ``partition_by`` group."""
    return df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank as ``place``.

    Spark applies the limit before the shuffle too, so a task sends at most ``n`` rows per group.
    """
    return with_row_number(df, partition_by, order_by).filter(F.col("place") <= n)


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``order_by`` values, with their rank as ``place``."""
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries.row").alias("index", "row"))
        .select("row.*", (F.col("index") + 1).alias("place"))
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    max_sorted: int = MAX_SORTED_VALUES,
) -> list[float | None]:
    """Compute exact, linearly interpolated quantiles of a column's finite values.

    Each quantile is None if the column has no finite values.

    Spark's ``percentile`` collects every distinct value in one task. This function instead uses a
    quantile sketch to estimate a narrow range around each target rank and verifies it with an exact
    count, repeating until the range is small enough to sort. ``df`` is scanned several times and
    should be cheap to read.
    """
    values = df.select(F.col(column).cast("double").alias("value"))
    n_values = values.filter(_between(-math.inf, math.inf)).count()
    if n_values == 0:
        return [None] * len(probabilities)
    positions = [probability * (n_values - 1) for probability in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank = _values_at_ranks(values, n_values, sorted(ranks), max_sorted)
    bounds = [
        (value_by_rank[math.floor(p)], value_by_rank[math.ceil(p)], p % 1)
        for p in positions
    ]
    return [low + (high - low) * weight for low, high, weight in bounds]


@dataclass(frozen=True)
class _Range:
    """An open interval containing the values with ranks in ``[start, stop)``."""

    low: float
    high: float
    start: int
    stop: int

    def values(self) -> Column:
        return F.when(_between(self.low, self.high), F.col("value"))

    def pivots_around(self, rank: int) -> Column:
        probability = (rank - self.start) / (self.stop - self.start)
        margin = 2 / _SKETCH_ACCURACY
        probabilities = [max(0.0, probability - margin), min(1.0, probability + margin)]
        return F.percentile_approx(self.values(), probabilities, _SKETCH_ACCURACY)

    def cut(
        self, rank: int, pivot: float, n_below: int, n_at_or_below: int
    ) -> "_Range":
        """Split the range at ``pivot`` and return the side containing ``rank``.

        If the value at ``rank`` is the pivot itself, both bounds are set to the pivot.
        """
        if not self.low < pivot < self.high:
            return self
        if rank < n_below:
            return _Range(self.low, pivot, self.start, n_below)
        if rank >= n_at_or_below:
            return _Range(pivot, self.high, n_at_or_below, self.stop)
        return _Range(pivot, pivot, rank, rank)


def _values_at_ranks(
    values: DataFrame, n_values: int, ranks: list[int], max_sorted: int
) -> dict[int, float]:
    value = F.col("value")
    ranges = dict.fromkeys(ranks, _Range(-math.inf, math.inf, 0, n_values))
    while pending_ranks := [
        rank for rank, span in ranges.items() if span.stop - span.start > max_sorted
    ]:
        pivot_pairs = values.agg(
            *(ranges[rank].pivots_around(rank) for rank in pending_ranks)
        ).first()
        pivots = sorted({pivot for pair in pivot_pairs for pivot in pair})
        counts = values.agg(
            *(
                F.array(F.count_if(value < pivot), F.count_if(value <= pivot))
                for pivot in pivots
            )
        ).first()
        for pivot, pivot_counts in zip(pivots, counts, strict=True):
            ranges = {
                rank: span.cut(rank, pivot, *pivot_counts)
                for rank, span in ranges.items()
            }
    value_exprs = [
        F.coalesce(
            F.get(F.sort_array(F.collect_list(span.values())), rank - span.start),
            F.lit(span.low),
        )
        for rank, span in ranges.items()
    ]
    return dict(zip(ranks, values.agg(*value_exprs).first(), strict=True))


def _between(low: float, high: float) -> Column:
    return (F.col("value") > low) & (F.col("value") < high)
