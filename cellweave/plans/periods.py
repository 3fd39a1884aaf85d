"""Reporting periods for jobs. All dates are in UTC."""

from datetime import date, timedelta
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession

from cellweave.functions.clock import WEEK, as_datetime
from cellweave.operators.records import filter_time_range
from cellweave.sources.tables import read_table

# Defaults for jobs that take a reporting day or week.
REPORT_DAY = date(2026, 9, 21)
REPORT_WEEK = REPORT_DAY
COMING_WEEK = REPORT_WEEK + WEEK


class Period(TypedDict, total=False):
    """A date range with inclusive ``start`` and exclusive ``end``; an omitted side is unbounded."""

    start: date | None
    end: date | None


def read_period(
    spark: SparkSession, data_dir: str, table_name: str, period: Period
) -> DataFrame:
    """Read the records in ``period``, with partition pruning if the table is partitioned by day."""
    return filter_time_range(
        read_table(spark, data_dir, table_name), *_get_period_bounds(**period)
    )


def extend_period(
    period: Period, before: timedelta, after: timedelta = timedelta(0)
) -> Period:
    """Extend ``period`` to cover the positions needed to locate connections near its boundaries."""
    start, end = _get_period_bounds(**period)
    return Period(
        start=start and as_datetime(start) - before,
        end=end and as_datetime(end) + after,
    )


def _get_period_bounds(
    start: date | None = None, end: date | None = None
) -> tuple[date | None, date | None]:
    return start, end
