"""Streaming jobs that monitor the network: station load, anomaly scores and last positions."""

from datetime import date
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL
from cellweave.functions.clock import (
    WEEK,
    bin_number,
    epoch_micros,
    hour_start,
    utc_day,
)
from cellweave.operators.anomaly import (
    STATION_HOUR,
    keep_latest,
    readings,
    score_against_baseline,
)
from cellweave.operators.load import get_station_ids
from cellweave.operators.records import get_valid_positions
from cellweave.operators.traces import keep_last_position
from cellweave.plans.anomalies import seasonal_baseline
from cellweave.plans.periods import REPORT_WEEK
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import materialize
from cellweave.sources.stored import StoredTable
from cellweave.sources.tables import SCHEMAS, read_table
from cellweave.streaming.runner import FileStreamSource


def stream_station_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    tables_dir: str,
    files_per_batch: int | None = None,
    interval_s: int | None = None,
) -> DataFrame:
    """Incrementally update event and exact distinct subscriber counts per station and hour.

    Subscribers already counted for a station and hour are persisted too, so each batch adds only
    new ones. The station lookup table is read from ``tables_dir``.
    """
    key_ddl = "station_id bigint, hour_start timestamp, utc_day date"
    hourly_load, seen_subscribers = (
        StoredTable(
            spark, join_path(output_dir, name), f"{key_ddl}, {value_ddl}", ["utc_day"]
        )
        for name, value_ddl in (
            ("hourly_station_load", "n_gprs bigint, uniq_ident bigint"),
            ("counted_subscribers", "identificator string"),
        )
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*STATION_HOUR, "utc_day").agg(
            F.sum("n_gprs").alias("n_gprs"), F.sum("uniq_ident").alias("uniq_ident")
        )

    def process_batch(batch_df: DataFrame, delivery: str) -> None:
        stations_df = get_station_ids(read_table(spark, tables_dir, "base_stations"))
        cell_counts_df = batch_df.groupBy(
            *CELL, hour_start(), utc_day(), "identificator"
        ).agg(F.count("*").alias("n_gprs"))
        events_df = materialize(
            cell_counts_df.join(stations_df, list(CELL)).drop(*CELL)
        )
        new_subscribers_df = seen_subscribers.append_new(
            events_df, [*STATION_HOUR, "identificator"], delivery
        )
        increments_df = events_df.unionByName(
            new_subscribers_df.withColumn("uniq_ident", F.lit(1)),
            allowMissingColumns=True,
        )
        hourly_load.merge(increments_df, sum_counts, delivery)

    source = FileStreamSource(spark, data_dir, files_per_batch, interval_s)
    source.run("station_load", output_dir, SCHEMAS["gprs_data"], process_batch)
    return hourly_load.read().drop("utc_day")


def stream_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    tables_dir: str,
    week: date = REPORT_WEEK,
    files_per_batch: int | None = None,
    interval_s: int | None = None,
) -> DataFrame:
    """Score each hourly counter on arrival, and rescore it when a correction arrives.

    Baselines are fitted on the historical data in ``tables_dir`` and persisted: at startup for
    ``week``, and for any other week when its first counter arrives.
    """

    @cache
    def get_baseline(week_offset: int) -> DataFrame:
        return seasonal_baseline(
            spark, tables_dir, output_dir, week=week + week_offset * WEEK
        )

    initial_baseline_df = get_baseline(0)
    scores_table = StoredTable(
        spark,
        join_path(output_dir, "live_scores"),
        "station_id bigint, hour_start timestamp, x bigint, mad_score double, delta double, "
        "received_at timestamp, utc_day date",
        partition_by=["utc_day"],
    )

    def process_batch(batch_df: DataFrame, delivery: str) -> None:
        counters_df = materialize(readings(batch_df))
        time_offset = F.timestamp_micros(
            F.unix_micros("hour_start") - epoch_micros(week)
        )
        week_offsets = counters_df.agg(
            F.collect_set(bin_number(time_offset, WEEK))
        ).first()[0]
        baselines_df = reduce(
            DataFrame.union,
            map(get_baseline, set(week_offsets) - {0}),
            initial_baseline_df,
        )
        scored_df = score_against_baseline(counters_df, baselines_df).filter(
            F.col("status") == "ok"
        )
        scores_table.merge(
            scored_df.withColumn("utc_day", utc_day("hour_start")),
            keep_latest,
            delivery,
        )

    source = FileStreamSource(spark, data_dir, files_per_batch, interval_s)
    source.run(f"scores_{week}", output_dir, SCHEMAS["station_hours"], process_batch)
    return scores_table.read().drop("received_at", "utc_day")


def stream_last_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
    interval_s: int | None = None,
) -> DataFrame:
    """Track each subscriber's last known cell from positions that may arrive out of order.

    Each batch writes a delta for only its subscribers, which :func:`last_positions` merges on read.
    """
    table = _last_position_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, delivery: str) -> None:
        positions_df = get_valid_positions(batch_df).withColumns(
            {"first_ts": F.col("ts"), "last_ts": F.col("ts")}
        )
        table.append(keep_last_position(positions_df), delivery)

    source = FileStreamSource(spark, data_dir, files_per_batch, interval_s)
    source.run("last_positions", output_dir, SCHEMAS["positions"], process_batch)
    return table.read()


def last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each subscriber's last known cell from the output of ``stream_last_positions``."""
    return _last_position_table(spark, data_dir).read()


def _last_position_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = "imsi bigint, first_ts timestamp, last_ts timestamp, code bigint, lac bigint, cellid bigint"
    return StoredTable(
        spark, join_path(folder, "last_positions"), schema, fold=keep_last_position
    )
