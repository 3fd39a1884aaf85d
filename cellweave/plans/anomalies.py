"""Seasonal anomaly scoring for hourly station load.

Reads raw ``station_hours`` if present, falling back to the history maintained by the delivery jobs.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.clock import WEEK
from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.operators import anomaly
from cellweave.operators.anomaly import HISTORY_WEEKS, STATION_HOUR
from cellweave.operators.load import compute_hourly_load
from cellweave.operators.records import filter_time_range
from cellweave.parallel import run_concurrently
from cellweave.plans.deliveries import HourlyHistory
from cellweave.plans.periods import COMING_WEEK, REPORT_WEEK
from cellweave.sources.files import write_parquet, write_tables
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import materialize, new_scratch_path
from cellweave.sources.stored import StoredTable
from cellweave.sources.tables import has_table, read_table, read_tables

HISTORY_WINDOW = HISTORY_WEEKS * WEEK


def station_anomaly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
    low: float = 0.005,
    high: float = 0.995,
) -> DataFrame:
    """Build a history table from raw events and delivered counters, then score one week.

    Counters take precedence over event-derived load, and ``source`` records which was used. Writes
    ``hourly_load`` and ``station_history``, plus ``station_baseline``, ``station_scores``,
    ``insufficient_history``, ``score_thresholds`` and ``surges_and_drops`` partitioned by week.
    A rerun overwrites only its own week's partitions.
    """
    output_dir = output_dir or new_scratch_path(spark)
    *raw_tables, counters = read_tables(
        spark, data_dir, "base_stations", "gprs_data", "station_uptime", "station_hours"
    )
    event_load = write_parquet(
        compute_hourly_load(*raw_tables), join_path(output_dir, "hourly_load")
    )
    history_store = HourlyHistory.at(spark, output_dir)
    counter_load = counters.filter(anomaly.has_reading()).withColumnRenamed(
        "uniq_conn", "x"
    )
    history_store.merge_values(
        counter_load.unionByName(event_load, allowMissingColumns=True)
    )

    def write_week_partitions(**builders: Callable[[], DataFrame]) -> list[DataFrame]:
        builders_by_path = {
            join_path(name, f"week={week}"): build for name, build in builders.items()
        }
        return list(write_tables(spark, output_dir, **builders_by_path).values())

    def compute_thresholds() -> DataFrame:
        prior_scores = anomaly.station_scores(
            history, week - HISTORY_WINDOW, week
        ).select("mad_score")
        return spark.range(1).select(
            *anomaly.compute_score_limits(materialize(prior_scores), low, high)
        )

    history = history_store.read()
    baseline, thresholds = write_week_partitions(
        station_baseline=lambda: anomaly.compute_weekly_baseline(history, week),
        score_thresholds=compute_thresholds,
    )
    source = (
        F.when(F.isnull("received_at"), "events").otherwise("counter").alias("source")
    )
    week_load = filter_time_range(history, week, week + WEEK, "hour_start").select(
        *STATION_HOUR, source, "x"
    )
    scores = materialize(anomaly.score_against_baseline(week_load, baseline))
    scored = scores.filter("status = 'ok'").drop("status")
    flagged = anomaly.with_flag(
        scored, *(thresholds.select(name).scalar() for name in thresholds.columns)
    )
    unscored = scores.filter("status != 'ok'").select(*week_load.columns, "n_weeks")
    write_week_partitions(
        station_scores=lambda: scored,
        insufficient_history=lambda: unscored,
        surges_and_drops=lambda: flagged.filter("flag != 'normal'"),
    )
    return scores.drop("status", "ratio")


def station_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
) -> DataFrame:
    """Score one week of hourly station load against a year of the same weekday and hour.

    Writes ``station_scores``, and ``insufficient_history`` for the hours that cannot be scored.
    Both are partitioned by week, and a rerun overwrites that week's partition.
    """
    output_dir = output_dir or new_scratch_path(spark)
    load = _load_readings(spark, data_dir)
    week_load = filter_time_range(load, week, week + WEEK, "hour_start").select(
        *STATION_HOUR, "x"
    )
    scores = materialize(
        anomaly.score_against_baseline(
            week_load, anomaly.compute_weekly_baseline(load, week)
        )
    )
    scored = scores.filter(F.col("status") == "ok").drop("status")
    unscored = scores.filter(F.col("status") != "ok").select(
        *week_load.columns, "n_weeks"
    )
    run_concurrently(
        spark,
        lambda: write_parquet(
            scored, join_path(output_dir, "station_scores", f"week={week}")
        ),
        lambda: write_parquet(
            unscored, join_path(output_dir, "insufficient_history", f"week={week}")
        ),
    )
    return scores


def seasonal_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    week: date = COMING_WEEK,
) -> DataFrame:
    """Fit and write each station's baseline level and dispersion for every hour of one week."""
    baseline = anomaly.compute_weekly_baseline(_load_readings(spark, data_dir), week)
    output_path = join_path(
        output_dir or new_scratch_path(spark), "station_baseline", f"week={week}"
    )
    return write_parquet(baseline, output_path)


def anomaly_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every hour in the full history against its rolling one-year baseline."""
    return anomaly.station_scores(_load_readings(spark, data_dir)).drop("ratio")


def anomaly_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    low: float = 0.005,
    high: float = 0.995,
) -> DataFrame:
    """Flag one week's surges and drops using exact quantiles of the previous year's scores."""
    scores = anomaly.station_scores(
        _load_readings(spark, data_dir), week - HISTORY_WINDOW, week + WEEK
    )
    scores = materialize(scores.select(*STATION_HOUR, "x", "mad_score"))
    week_scores = filter_time_range(scores, week, None, "hour_start")
    return anomaly.flag_anomalies(
        week_scores, filter_time_range(scores, None, week, "hour_start"), low, high
    )


def approx_score_thresholds(
    spark: SparkSession, data_dir: str, *, week: date = COMING_WEEK
) -> DataFrame:
    """Estimate score quantiles for each hour of the day from the year before ``week``."""
    scores = anomaly.station_scores(
        _load_readings(spark, data_dir), week - HISTORY_WINDOW, week
    )
    return anomaly.hourly_thresholds(scores)


def anomaly_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 5.0,
    km: float = 1.0,
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Group neighbouring stations that surge or drop in the same hour into incidents."""
    scores = anomaly.station_scores(_load_readings(spark, data_dir))
    stations = read_table(spark, data_dir, "base_stations")
    return anomaly.group_incidents(scores, stations, min_score, km, plane)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    if not has_table(spark, data_dir, "station_hours"):
        history = HourlyHistory.at(spark, data_dir)
        if StoredTable.exists(spark, history.readings.folder):
            return history.read()
    return anomaly.readings(read_table(spark, data_dir, "station_hours"))
