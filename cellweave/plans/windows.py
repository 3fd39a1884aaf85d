"""Mobility analyses for all subscribers, with the input filtered to one time window first."""

from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL
from cellweave.operators import colocation, origins, spatial, traces
from cellweave.operators.asof import DEFAULT_TTL
from cellweave.operators.records import get_distinct_points
from cellweave.plans.periods import Period, read_period, extend_period
from cellweave.sources.files import write_tables
from cellweave.sources.scratch import new_scratch_path

REPORT_WINDOW = Period(
    start=datetime(2026, 9, 22, 1, tzinfo=UTC),
    end=datetime(2026, 9, 25, 13, tzinfo=UTC),
)


def mobility_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ttl: timedelta = DEFAULT_TTL,
    **period: Unpack[Period],
) -> DataFrame:
    """Count each subscriber's cells, stays, connections and co-travelers in a period.

    Writes ``stays``, ``origins``, ``co_travel`` and ``density``. Only the as-of join that locates
    connections uses position fixes from before the period, looking back up to ``ttl``.
    """
    connections = read_period(spark, data_dir, "connections", period)
    positions = read_period(spark, data_dir, "positions", period)
    recent_positions = read_period(
        spark, data_dir, "positions", extend_period(period, ttl)
    )
    details = write_tables(
        spark,
        output_dir or new_scratch_path(spark),
        stays=lambda: traces.detect_stays(positions),
        origins=lambda: origins.with_origin_cells(connections, recent_positions, ttl),
        co_travel=lambda: colocation.find_recurring_pairs(
            colocation.find_colocations(positions)
        ),
        density=lambda: spatial.geohash_density(get_distinct_points(positions)),
    )
    detail_dfs = [
        details["stays"].select("imsi", *CELL),
        details["origins"]
        .filter(F.isnotnull("imsi"))
        .select("imsi", "conn_id", "fix_ts"),
        details["co_travel"].select(
            F.explode(F.array("a", "b")).alias("imsi"), "n_bins"
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), detail_dfs
    )
    return combined.groupBy("imsi").agg(
        F.count_distinct(*CELL).alias("n_cells"),
        F.count("cellid").alias("n_stays"),
        F.count("conn_id").alias("n_connections"),
        F.count("fix_ts").alias("n_located"),
        F.count("n_bins").alias("n_companions"),
    )


def window_mobility_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **period: Unpack[Period],
) -> DataFrame:
    """Run ``mobility_report`` with the period bounds defaulting to ``REPORT_WINDOW``."""
    return mobility_report(spark, data_dir, output_dir, **REPORT_WINDOW | period)
