"""Stored tables that are updated incrementally, one named delivery (input batch) at a time.

Deliveries may arrive in any order. Merges are idempotent: an already merged delivery is skipped,
and an interrupted one is completed by retrying it.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.clock import DAY, epoch_micros, to_micros, utc_day
from cellweave.operators.anomaly import STATION_HOUR, has_reading, keep_latest
from cellweave.operators.calls import call_edges
from cellweave.operators.load import compute_hourly_load
from cellweave.operators.records import is_call
from cellweave.operators.skew import join_dimension
from cellweave.parallel import run_concurrently
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import snapshot
from cellweave.sources.stored import StoredTable
from cellweave.sources.tables import SCHEMAS, read_table, read_tables


@dataclass(frozen=True)
class HourlyHistory:
    """History with exactly one reading per station and hour.

    Rows without a reading are stored separately. Load computed from raw events has no
    ``received_at``, so any delivered counter takes precedence over it.
    """

    readings: StoredTable
    without_reading: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Open the history stored under ``folder``. A new history is empty."""
        schema = "station_id bigint, hour_start timestamp, x bigint, received_at timestamp, month date"
        return cls(
            StoredTable(spark, join_path(folder, "station_history"), schema, ["month"]),
            StoredTable(
                spark,
                join_path(folder, "hours_without_reading"),
                SCHEMAS["station_hours"],
            ),
        )

    def merge(self, station_hours: DataFrame, delivery: str) -> None:
        """Upsert a delivery of counters, rewriting only the affected month partitions."""
        updates = _with_month(
            station_hours.filter(has_reading()).withColumnRenamed("uniq_conn", "x")
        )
        run_concurrently(
            self.readings.spark,
            lambda: self.readings.merge(
                updates, keep_latest, delivery, unique_by=STATION_HOUR
            ),
            lambda: self.without_reading.append(
                station_hours.filter(~has_reading()), delivery
            ),
        )

    def merge_values(self, values: DataFrame) -> None:
        """Idempotently upsert hourly ``x`` values. Only delivered ones have a ``received_at``."""
        updates = values.unionByName(self.read().limit(0), allowMissingColumns=True)
        self.readings.merge(
            _with_month(updates), keep_latest, uuid4().hex, unique_by=STATION_HOUR
        )

    def read(self) -> DataFrame:
        """Return the current reading for each station and hour."""
        return self.readings.read().drop("month")


@dataclass(frozen=True)
class StoredCallGraph:
    """Call aggregates per day, caller and callee, plus processed record ids for deduplication."""

    edges: StoredTable
    counted: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Open the graph stored under ``folder``. A new graph is empty."""
        edge_schema = (
            "src bigint, dst bigint, n_calls bigint, total_s bigint, "
            "first_ts timestamp, last_ts timestamp, utc_day date"
        )
        id_schema = "conn_id bigint, utc_day date"
        return cls(
            StoredTable(
                spark, join_path(folder, "call_edges"), edge_schema, ["utc_day"]
            ),
            StoredTable(
                spark, join_path(folder, "counted_calls"), id_schema, ["utc_day"]
            ),
        )

    def merge(self, connections: DataFrame, delivery: str) -> None:
        """Merge a delivery's calls, deduplicating them against all other deliveries.

        Duplicates share a timestamp, so only the delivery's day partitions are read or rewritten.
        """
        calls = connections.filter(is_call())
        new_ids = self.counted.append_new(
            calls.select("conn_id", utc_day()), ["conn_id"], delivery
        )
        new_edges = call_edges(
            join_dimension(calls, new_ids.select("conn_id"), ["conn_id"]), utc_day()
        )
        edge_snapshot = snapshot(new_edges)
        self.edges.merge(
            edge_snapshot.rows, lambda df: _aggregate_edges(df, "utc_day"), delivery
        )
        edge_snapshot.discard()

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return the edges aggregated over the UTC days in ``[start, end)``."""
        daily_edges = self.edges.read()
        if start is not None:
            daily_edges = daily_edges.filter(
                F.col("utc_day") >= _to_date_literal(start)
            )
        if end is not None:
            daily_edges = daily_edges.filter(F.col("utc_day") < _to_date_literal(end))
        return _aggregate_edges(daily_edges)


def merge_station_hours(
    spark: SparkSession, data_dir: str, output_dir: str, *, delivery: str
) -> DataFrame:
    """Upsert the hourly counters and corrections under ``data_dir`` into the stored history."""
    history = HourlyHistory.at(spark, output_dir)
    history.merge(read_table(spark, data_dir, "station_hours"), delivery)
    return history.read()


def merge_hourly_load(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Aggregate the events under ``data_dir`` by station and hour, and upsert into the history."""
    history = HourlyHistory.at(spark, output_dir)
    tables = read_tables(
        spark, data_dir, "base_stations", "gprs_data", "station_uptime"
    )
    history.merge_values(compute_hourly_load(*tables))
    return history.read()


def merge_call_records(
    spark: SparkSession, data_dir: str, output_dir: str, *, delivery: str
) -> DataFrame:
    """Merge the connections under ``data_dir`` into the stored call graph, skipping duplicates."""
    graph = StoredCallGraph.at(spark, output_dir)
    graph.merge(read_table(spark, data_dir, "connections"), delivery)
    return graph.read()


def _with_month(values: DataFrame) -> DataFrame:
    return values.withColumn("month", F.trunc(utc_day("hour_start"), "month"))


def _to_date_literal(boundary: date) -> Column:
    epoch_days, remainder = divmod(epoch_micros(boundary), to_micros(DAY))
    if remainder:
        raise ValueError(
            f"counters are stored by UTC day and cannot be cut at {boundary}"
        )
    return F.date_from_unix_date(F.lit(epoch_days))


def _aggregate_edges(edges: DataFrame, *period_cols: str) -> DataFrame:
    return edges.groupBy(*period_cols, "src", "dst").agg(
        F.sum("n_calls").alias("n_calls"),
        F.sum("total_s").alias("total_s"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
