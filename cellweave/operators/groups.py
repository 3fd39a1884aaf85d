"""Skew-aware row numbers and totals for groups that may be too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweave.operators.ranking import with_row_number
from cellweave.operators.skew import (
    get_heavy_key_threshold,
    find_heavy_keys,
    get_shuffle_partitions,
)
from cellweave.sources.scratch import materialize

KEY = "_key"


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by key, for window calculations that keep every row rather than the top N.

    Non-skewed keys use standard window functions that share one shuffle. A heavy key, such as a
    scanner probing millions of gateway names, is processed across multiple tasks. Both paths give
    the same results, and null is treated as a regular key.
    """

    keys: Sequence[str]
    light: DataFrame
    heavy: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize ``df`` once and split it into light and heavy groups by ``keys``."""
        df = materialize(df)
        heavy_keys = find_heavy_keys(df, keys, get_heavy_key_threshold(df.sparkSession))
        if heavy_keys is None:
            return cls(keys, df, None)
        heavy_keys = heavy_keys.select(F.struct(*keys).alias(KEY))
        join_condition = F.struct(*keys) == F.col(KEY)
        return cls(
            keys,
            df.join(heavy_keys, join_condition, "left_anti"),
            df.join(heavy_keys, join_condition),
        )

    def with_shares(self, **count_cols: str) -> Self:
        """Add each count's fraction of its group total, or null if the total is zero.

        ``count_cols`` maps output column names to input count columns.
        """
        group_window = Window.partitionBy(*self.keys)
        light = self.light.withColumns(
            {
                name: F.try_divide(count_col, F.sum(count_col).over(group_window))
                for name, count_col in count_cols.items()
            }
        )
        if self.heavy is None:
            return replace(self, light=light)
        # The totals are safe to broadcast: one row per heavy key.
        totals = (
            F.sum(count_col).alias(name) for name, count_col in count_cols.items()
        )
        heavy = self.heavy.join(
            F.broadcast(self.heavy.groupBy(KEY).agg(*totals)), KEY
        ).withColumns(
            {
                name: F.try_divide(count_col, name)
                for name, count_col in count_cols.items()
            }
        )
        return replace(self, light=light, heavy=heavy)

    def with_place(self, order_by: Sequence[Column | str]) -> Self:
        """Add ``place``, the 1-based row number within each group, sorted by ``order_by``.

        Heavy keys are range-partitioned and sorted across all tasks. Rows are numbered within each
        partition, then offset by the key's row count in the preceding partitions.
        """
        light = with_row_number(self.light, self.keys, order_by)
        if self.heavy is None:
            return replace(self, light=light)
        n_partitions = get_shuffle_partitions(self.heavy.sparkSession)
        partitioned = self.heavy.repartitionByRange(n_partitions, KEY, *order_by)
        index_cols = {
            "_part": F.spark_partition_id(),
            "_mark": F.monotonically_increasing_id(),
        }
        indexed = materialize(
            partitioned.sortWithinPartitions(KEY, *order_by).withColumns(index_cols)
        )

        # The window and broadcast stay small: at most one row per heavy key plus one per partition.
        group_cols = [KEY, "_part"]
        partition_stats = indexed.groupBy(*group_cols).agg(
            F.count("*").alias("_n"), F.max("_mark").alias("_last")
        )
        cumulative_count = F.sum("_n").over(Window.partitionBy(KEY).orderBy("_part"))
        offsets = partition_stats.select(
            *group_cols, (cumulative_count - F.col("_last")).alias("_shift")
        )
        row_number = (F.col("_mark") + F.col("_shift")).cast("int").alias("place")
        heavy = indexed.join(F.broadcast(offsets), group_cols).select(
            *self.heavy.columns, row_number
        )
        return replace(self, light=light, heavy=heavy)

    def rows(self) -> DataFrame:
        """Return the union of light and heavy rows, including any added columns."""
        return (
            self.light
            if self.heavy is None
            else self.light.unionByName(self.heavy.drop(KEY))
        )
