"""Robust anomaly scores that measure how far a count deviates from its historical baseline.

Counts are log-transformed as ``v = ln(1 + x)``. The baseline level ``m`` is the median of the
historical ``v`` and the spread ``s`` is their median absolute deviation (MAD), floored at
``MIN_SPREAD``. The score is ``(v - m) / s``, in raw MAD units without a normalising factor.
Missing values are never treated as zero.

A station's history is the same weekday and hour in each of the previous 52 weeks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweave.functions.clock import (
    WEEK,
    bin_number,
    bin_offset,
    epoch_micros,
    hour_of_day,
    to_micros,
)
from cellweave.functions.geo import DEFAULT_PROJECTION, Plane
from cellweave.functions.robust import sorted_abs_deviations, sorted_median
from cellweave.functions.rows import with_pushdown_barrier
from cellweave.operators.density import assign_proximity_groups
from cellweave.operators.ranking import exact_quantiles
from cellweave.operators.records import filter_time_range
from cellweave.sources.scratch import materialize

# Scoring parameters: lookback in weeks, minimum weeks with a value, and minimum spread.
HISTORY_WEEKS = 52
MIN_WEEKS = 40
MIN_SPREAD = 0.05

# Floating-point tolerances for reaching a fixed threshold and for exceeding a calibrated one.
SCORE_TOLERANCE = 1e-9
LIMIT_TOLERANCE = 1e-6

STATION_HOUR = ("station_id", "hour_start")

# Each block spans this many lookback windows, so one row in this many is shuffled twice.
_HISTORIES_PER_BLOCK = 8


def has_reading() -> Column:
    """Return whether an hourly counter has a value. Null and negative counts are missing."""
    return F.col("uniq_conn").isNotNull() & (F.col("uniq_conn") >= 0)


def readings(station_hours: DataFrame) -> DataFrame:
    """Return the latest valid reading ``x`` and its ``received_at`` per station and hour."""
    valid_readings = station_hours.filter(has_reading()).withColumnRenamed(
        "uniq_conn", "x"
    )
    return keep_latest(valid_readings.select(*STATION_HOUR, "x", "received_at"))


def keep_latest(values: DataFrame) -> DataFrame:
    """Keep the last received row per station and hour, breaking ties by the largest ``x``."""
    order_cols = ["received_at", "x"]
    other_cols = [
        column
        for column in values.columns
        if column not in (*STATION_HOUR, *order_cols)
    ]
    latest = values.groupBy(*STATION_HOUR).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("latest")
    )
    return latest.select(*STATION_HOUR, "latest.*").select(*values.columns)


def compute_weekly_baseline(
    load: DataFrame,
    week_start: date,
    weeks: int = HISTORY_WEEKS,
    min_weeks: int = MIN_WEEKS,
) -> DataFrame:
    """Compute the baseline per station and ``target_hour`` for the week from ``week_start``.

    Every hour with history gets a row; ``status`` indicates whether it has at least ``min_weeks``
    values.
    """
    start_micros = epoch_micros(week_start)
    week_offset = F.pmod(
        F.unix_micros("hour_start") - start_micros, F.lit(to_micros(WEEK))
    )
    histories = (
        filter_time_range(load, week_start - weeks * WEEK, week_start, "hour_start")
        .groupBy(
            "station_id",
            F.timestamp_micros(week_offset + start_micros).alias("target_hour"),
        )
        .agg(F.collect_list(F.log1p("x")).alias("history"))
    )
    return _fit_baseline(histories).select(
        "station_id",
        "target_hour",
        F.col("n_history").alias("n_weeks"),
        "m",
        "mad",
        "s",
        F.expm1("m").alias("x_base"),
        _history_status(F.col("n_history") >= min_weeks),
    )


def score_against_baseline(load: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score hourly ``load`` against the output of :func:`compute_weekly_baseline`.

    Adds ``n_weeks``, ``status`` and the columns of :func:`score_columns`, which are null where
    the history is insufficient.
    """
    is_usable = F.col("status") == "ok"
    fitted = baseline.select(
        "station_id",
        F.col("target_hour").alias("hour_start"),
        "n_weeks",
        "status",
        F.when(is_usable, F.col("m")).alias("m"),
        "s",
    )
    return load.join(fitted, list(STATION_HOUR), "left").select(
        *load.columns,
        F.coalesce("n_weeks", F.lit(0)).alias("n_weeks"),
        _history_status(is_usable),
        *score_columns("x"),
    )


def score_columns(value_col: str) -> list[Column]:
    """Build ``mad_score``, baseline ``x_base``, ``delta`` and ``ratio`` from ``m`` and ``s``."""
    x, x_base = F.col(value_col), F.expm1("m")
    return [
        ((F.log1p(x) - F.col("m")) / F.col("s")).alias("mad_score"),
        x_base.alias("x_base"),
        (x - x_base).alias("delta"),
        ((x + 1.0) / (x_base + 1.0)).alias("ratio"),
    ]


def rolling_scores(
    df: DataFrame,
    value_col: str,
    series: Sequence[Column | str],
    period: Column,
    min_history: int,
    max_age: int | None = None,
) -> DataFrame:
    """Score each row against the earlier rows of its ``series``, which has one row per period.

    ``period`` is an integer, and the lookback window covers ``max_age`` periods, including missing
    ones. Rows with fewer than ``min_history`` historical values are dropped; the rest get
    ``n_history`` and :func:`score_columns`.

    If ``max_age`` is set, the series is partitioned into overlapping blocks that include the
    history of their first rows. This keeps the cost per row independent of the series length.
    """
    if max_age is None:
        primary_block = blocks = F.lit(0)
    else:
        block_size = _HISTORIES_PER_BLOCK * max(max_age, 1)
        primary_block = F.floor(period / block_size)
        blocks = F.explode(
            F.sequence(primary_block, F.floor((period + max_age) / block_size))
        )
    log_value = F.log1p(value_col)
    block_window = Window.partitionBy(*series, "_block").orderBy(period)

    def count_preceding(min_age: int) -> Column:
        return F.count(log_value).over(
            block_window.rangeBetween(Window.unboundedPreceding, -min_age)
        )

    # Collect each block once and slice it, since a sliding frame would be recomputed for each row.
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_expired = F.lit(0) if max_age is None else count_preceding(max_age + 1)
    windowed = df.withColumn("_block", blocks).select(
        "*",
        F.collect_list(log_value).over(full_window).alias("series"),
        (n_expired + 1).cast("int").alias("first"),
        (count_preceding(1) - n_expired).cast("int").alias("length"),
    )
    history = F.slice("series", F.col("first"), F.col("length")).alias("history")
    eligible = windowed.filter(
        (F.col("_block") == primary_block) & (F.col("length") >= min_history)
    )
    fitted = _fit_baseline(eligible.select(*df.columns, history))
    return fitted.select(*df.columns, "n_history", *score_columns(value_col))


def station_scores(
    load: DataFrame,
    start: date | None = None,
    end: date | None = None,
    weeks: int = HISTORY_WEEKS,
    min_weeks: int = MIN_WEEKS,
) -> DataFrame:
    """Score each station hour from ``start`` up to ``end`` against its rolling baseline."""
    with_lookback = filter_time_range(
        load, start and start - weeks * WEEK, end, "hour_start"
    )
    scores = rolling_scores(
        with_lookback.select(*STATION_HOUR, "x"),
        "x",
        series=["station_id", bin_offset("hour_start", WEEK)],
        period=bin_number("hour_start", WEEK),
        min_history=min_weeks,
        max_age=weeks,
    )
    return filter_time_range(scores, start, None, "hour_start").withColumnRenamed(
        "n_history", "n_weeks"
    )


def flag_anomalies(
    scores: DataFrame, calibration: DataFrame, low: float = 0.005, high: float = 0.995
) -> DataFrame:
    """Add the ``low`` and ``high`` quantiles of the ``calibration`` scores, and a ``flag``.

    Scores outside these limits are flagged 'drop' or 'surge'. If there are no calibration scores,
    every row is 'normal'.
    """
    return with_flag(scores, *compute_score_limits(calibration, low, high))


def compute_score_limits(
    calibration: DataFrame, low: float, high: float
) -> list[Column]:
    """Return two exact score quantiles as the literal columns ``low_limit`` and ``high_limit``."""
    limits = exact_quantiles(calibration, "mad_score", [low, high])
    named_limits = zip(("low_limit", "high_limit"), limits, strict=True)
    return [F.lit(limit).cast("double").alias(name) for name, limit in named_limits]


def with_flag(scores: DataFrame, low_limit: Column, high_limit: Column) -> DataFrame:
    """Flag scores as in :func:`flag_anomalies`, using precomputed limits."""
    flag = (
        F.when(F.col("mad_score") - high_limit > LIMIT_TOLERANCE, "surge")
        .when(low_limit - F.col("mad_score") > LIMIT_TOLERANCE, "drop")
        .otherwise("normal")
    )
    return scores.withColumns(
        {"low_limit": low_limit, "high_limit": high_limit, "flag": flag}
    )


def hourly_thresholds(
    scores: DataFrame,
    per_mille: Sequence[int] = (5, 50, 500, 950, 995),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate score quantiles per hour of day, with relative rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "mad_score", [level / 1000 for level in per_mille], accuracy
    )
    return (
        scores.groupBy(hour_of_day("hour_start"))
        .agg(F.count("*").alias("n_scores"), quantiles.alias("quantiles"))
        .select(
            "hour_of_day",
            "n_scores",
            F.posexplode("quantiles").alias("index", "threshold"),
        )
        .withColumn("per_mille", F.get(F.lit(list(per_mille)), "index"))
        .select("hour_of_day", "per_mille", "n_scores", "threshold")
    )


def group_incidents(
    scores: DataFrame,
    stations: DataFrame,
    min_score: float = 5.0,
    radius_km: float = 1.0,
    plane: Plane = DEFAULT_PROJECTION,
) -> DataFrame:
    """Cluster anomalous stations linked within ``radius_km``, per hour and surge/drop direction."""
    direction = (
        F.when(F.col("mad_score") > 0, "surge").otherwise("drop").alias("direction")
    )
    anomalies = (
        scores.filter(F.abs("mad_score") >= min_score - SCORE_TOLERANCE)
        .select("hour_start", direction, F.col("station_id").alias("id"), "delta")
        .join(stations.select("id", "lat", "lon"), "id")
    )
    return (
        assign_proximity_groups(
            materialize(anomalies), radius_km, ["hour_start", "direction"], plane
        )
        .groupBy("hour_start", "direction", F.col("group").alias("first_station"))
        .agg(F.count("*").alias("n_stations"), F.sum("delta").alias("total_delta"))
    )


def _fit_baseline(histories: DataFrame) -> DataFrame:
    """Replace the ``history`` array with ``n_history``, ``m``, ``mad`` and ``s``."""
    history = F.col("history")
    baseline_stats = with_pushdown_barrier(
        n_history=F.size(history), m="median", mad=sorted_median(F.col("deviations"))
    )
    return (
        histories.withColumn("history", F.sort_array(history))
        .withColumn("median", sorted_median(history))
        .withColumn("deviations", sorted_abs_deviations(history, F.col("median")))
        .select(*histories.drop("history").columns, baseline_stats)
        .withColumn("s", F.greatest("mad", F.lit(MIN_SPREAD)))
    )


def _history_status(is_sufficient: Column) -> Column:
    return F.when(is_sufficient, "ok").otherwise("insufficient_history").alias("status")
