"""Skew-aware running window functions that split heavy keys across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellweave.functions.clock import bin_number
from cellweave.operators.skew import get_heavy_key_threshold, find_heavy_keys
from cellweave.sources.scratch import materialize

TIME_SLICE = timedelta(minutes=5)

KEY_NO, SLICE = "_key_no", "_slice"


@dataclass(frozen=True)
class SkewAwareSequences:
    """Deduplicated, ordered rows per key, with skew-aware window operations.

    Light keys use regular windows, which share one shuffle. A heavy key, such as a test device
    that reports all day, is split into consecutive slices. Each slice is windowed independently,
    then merged with a running aggregate over the one-row summaries of the preceding slices.

    Duplicates of a row would all land in the same slice, so heavy keys are deduplicated before the
    shuffle. Light keys are deduplicated during the sort that the windows already require.
    """

    keys: Sequence[str]
    order: Sequence[str]
    light: DataFrame
    heavy: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slice_expr: Column,
        num_partitions: int | None = None,
    ) -> Self:
        """Order ``df`` within ``keys``. ``slice_expr`` must be non-decreasing along ``order_by``.

        If ``num_partitions`` is given, light keys are sorted in that many partitions.
        """

        def deduplicate_light(df: DataFrame) -> DataFrame:
            return _drop_consecutive_duplicates(
                df.repartition(num_partitions, *keys) if num_partitions else df,
                keys,
                order_by,
            )

        heavy_keys = find_heavy_keys(df, keys, get_heavy_key_threshold(df.sparkSession))
        if heavy_keys is None:
            return cls(keys, order_by, deduplicate_light(df), None)
        # Wrap the key in a struct to make the join null-safe. Later steps use a surrogate key.
        join_key = F.struct(*keys)
        heavy_keys = heavy_keys.select(
            join_key.alias("_key"), F.monotonically_increasing_id().alias(KEY_NO)
        )
        is_heavy_key = join_key == F.col("_key")
        heavy = (
            df.join(heavy_keys, is_heavy_key)
            .drop("_key")
            .distinct()
            .withColumn(SLICE, slice_expr)
        )
        light = deduplicate_light(df.join(heavy_keys, is_heavy_key, "left_anti"))
        return cls(keys, order_by, light, materialize(heavy))

    @classmethod
    def in_time(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        tie_breakers: Sequence[str],
        num_partitions: int | None = None,
    ) -> Self:
        """Order ``df`` within ``keys`` by ``ts``, then by the ``tie_breakers`` columns."""
        return cls.of(
            df,
            keys,
            ["ts", *tie_breakers],
            bin_number("ts", TIME_SLICE),
            num_partitions,
        )

    def with_previous(self, name: str, *extra_cols: str) -> Self:
        """Add the previous row's sort columns and ``extra_cols`` as a struct, or null if none."""
        row = F.struct(*self.order, *extra_cols)
        return self._with_running(
            name,
            lambda partition_by: F.lag(row).over(
                Window.partitionBy(*partition_by).orderBy(*self.order)
            ),
            summary=(F.max, row),
            merge=F.coalesce,
        )

    def with_count(self, name: str, condition: Column | None = None) -> Self:
        """Add a running row count, optionally counting only rows that match ``condition``."""
        increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
        return self._with_running(
            name,
            lambda partition_by: F.sum(increment).over(
                _cumulative_window(0, partition_by, self.order)
            ),
            summary=(F.sum, increment),
            merge=lambda slice_count, offset: slice_count
            + F.coalesce(offset, F.lit(0)),
        )

    def with_least(self, name: str, value: Column, backwards: bool = False) -> Self:
        """Add the running minimum of non-null ``value``, in reverse order if ``backwards``."""
        return self._with_running(
            name,
            lambda partition_by: F.min(value).over(
                _cumulative_window(0, partition_by, self.order, backwards)
            ),
            summary=(F.min, value),
            merge=F.least,
            backwards=backwards,
        )

    def rows(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return all rows with the columns added so far.

        ``transform`` is a per-key operation, such as an aggregation. It is applied while the light
        keys are still partitioned by key, so they need no additional shuffle.
        """
        if self.heavy is None:
            return transform(self.light)
        return transform(self.light).unionByName(
            transform(self.heavy.drop(KEY_NO, SLICE))
        )

    def _with_running(
        self,
        name: str,
        window_fn: Callable[[Sequence[str]], Column],
        summary: tuple[Callable[[Column], Column], Column],
        merge: Callable[[Column, Column], Column],
        backwards: bool = False,
    ) -> Self:
        """Add the window expression that ``window_fn`` builds from the partition columns.

        ``summary`` is an associative aggregate and its argument. For heavy keys, ``merge`` combines
        the window's value within the slice with that aggregate over all preceding slices.
        """
        light = self.light.withColumn(name, window_fn(self.keys))
        if self.heavy is None:
            return replace(self, light=light)
        agg_fn, value = summary
        slice_keys = [KEY_NO, SLICE]
        preceding_total = agg_fn(F.col("_total")).over(
            _cumulative_window(-1, [KEY_NO], [SLICE], backwards)
        )
        slice_totals = self.heavy.groupBy(*slice_keys).agg(
            agg_fn(value).alias("_total")
        )
        heavy = (
            self.heavy.withColumn(name, window_fn(slice_keys))
            .join(
                slice_totals.select(*slice_keys, preceding_total.alias("_earlier")),
                slice_keys,
            )
            .withColumn(name, merge(F.col(name), F.col("_earlier")))
            .drop("_earlier")
        )
        return replace(self, light=light, heavy=heavy)


def _drop_consecutive_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sort_cols = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    previous_row = F.lag(F.struct(*sort_cols)).over(
        Window.partitionBy(*keys).orderBy(*sort_cols)
    )
    flagged = df.withColumn("_is_copy", previous_row.eqNullSafe(F.struct(*sort_cols)))
    return flagged.filter(~F.col("_is_copy")).drop("_is_copy")


def _cumulative_window(
    frame_end: int,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    backwards: bool = False,
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
