"""Traffic aggregations by cell and station.

Distinct counts are exact. Spark first groups by cell *and* subscriber, so a high-traffic cell is
distributed across all tasks. The station table is joined only after aggregation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.cells import AREA, CELL
from cellweave.functions.clock import (
    DAY,
    HOUR,
    bin_number,
    bin_offset,
    day_of_week,
    epoch_micros,
    hour_of_day,
    to_micros,
    utc_day,
)
from cellweave.operators.ranking import top_n, top_n_per_group
from cellweave.operators.records import select_non_null, get_distinct_fixes
from cellweave.operators.skew import spread

# Each HyperLogLog sketch has 2^13 registers: at most 8 KB, with a standard error of about 1%.
SKETCH_PRECISION = 13


def partition_for_storage(facts: DataFrame) -> DataFrame:
    """Add and rebalance by ``utc_day``, then sort partitions by day, cell, time and subscriber.

    Rebalancing splits large days across as many tasks as needed.
    """
    rebalanced = facts.withColumn("utc_day", utc_day()).hint("rebalance", "utc_day")
    return rebalanced.sortWithinPartitions("utc_day", *CELL, "ts", "identificator")


def aggregate_cell_traffic(facts: DataFrame, *periods: Column) -> DataFrame:
    """Count events (``gprs_rows``) and subscribers (``uniq_ident``) by cell and any ``periods``."""
    return facts.groupBy(*periods, *CELL).agg(
        F.count("*").alias("gprs_rows"),
        F.count_distinct("identificator").alias("uniq_ident"),
    )


def get_top_cells(
    facts: DataFrame, n: int = 15, metric: str = "gprs_rows"
) -> DataFrame:
    """Return the top ``n`` cells by ``metric``, a column of :func:`aggregate_cell_traffic`.

    Ties are broken by ascending cell key.
    """
    return top_n(aggregate_cell_traffic(facts), [-F.col(metric), *CELL], n)


def station_load(stations: DataFrame, facts: DataFrame, *periods: Column) -> DataFrame:
    """Return ``n_gprs`` and ``uniq_ident`` per station, omitting idle stations and unknown cells."""
    traffic = aggregate_cell_traffic(facts, *periods).withColumnRenamed(
        "gprs_rows", "n_gprs"
    )
    period_names = traffic.columns[: len(periods)]
    return traffic.join(stations, list(CELL)).select(
        *period_names, "id", "lat", "lon", "n_gprs", "uniq_ident"
    )


def build_station_load_view_sql(
    stations_table: str, facts_table: str, start: date, end: date, by_day: bool
) -> str:
    """Build the SQL equivalent of :func:`station_load` for the range ``[start, end)``.

    Unlike a DataFrame, a view stored as SQL text refreshes its file listing on every read.
    Set ``by_day`` if the fact table is partitioned by ``utc_day``, to enable partition pruning.
    """
    first_micros = epoch_micros(start)
    last_micros = epoch_micros(end) - 1
    time_filter = f"ts BETWEEN timestamp_micros({first_micros}) AND timestamp_micros({last_micros})"
    if by_day:
        first_day, last_day = (
            micros // to_micros(DAY) for micros in (first_micros, last_micros)
        )
        time_filter += (
            f" AND utc_day BETWEEN date_from_unix_date({first_day})"
            f" AND date_from_unix_date({last_day})"
        )
    return f"""
        WITH traffic AS (
            SELECT code, lac, cellid,
                   count(*) AS n_gprs, count(DISTINCT identificator) AS uniq_ident
            FROM {facts_table} WHERE {time_filter} GROUP BY ALL
        )
        SELECT id, lat, lon, n_gprs, uniq_ident
        FROM traffic JOIN {stations_table} USING (code, lac, cellid)
    """


def get_station_ids(stations: DataFrame) -> DataFrame:
    """Return a lookup table from cell key to ``station_id``."""
    return stations.select(*CELL, F.col("id").alias("station_id"))


def compute_hourly_load(
    stations: DataFrame, facts: DataFrame, uptime: DataFrame | None = None
) -> DataFrame:
    """Count distinct subscribers (``x``) per station and hour, with weekday, hour and coordinates.

    Facts alone cannot distinguish an idle hour from an outage. An hour without events is
    zero-filled only if a single ``uptime`` period fully covers it and it falls within the time
    range of the facts; otherwise it is omitted.
    """
    hourly_counts = (
        aggregate_cell_traffic(facts, bin_number("ts", HOUR).alias("hour"))
        .join(get_station_ids(stations), list(CELL))
        .select("station_id", "hour", F.col("uniq_ident").alias("x"))
    )
    if uptime is not None:
        hourly_counts = _zero_fill_hours(
            hourly_counts, _get_observed_periods(uptime, facts)
        )
    hour_start = F.timestamp_micros(F.col("hour") * to_micros(HOUR))
    return hourly_counts.join(stations, F.col("station_id") == F.col("id")).select(
        "station_id",
        hour_start.alias("hour_start"),
        day_of_week(hour_start),
        hour_of_day(hour_start),
        "lat",
        "lon",
        "x",
    )


def _zero_fill_hours(hourly_counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Zero-fill missing hours in ``periods``, exploding them into hours only after the shuffle."""
    count_intervals = hourly_counts.selectExpr(
        "station_id", "hour AS first", "hour AS last", "x"
    )
    return (
        spread(
            count_intervals.unionByName(periods.withColumn("x", F.lit(0))),
            ["station_id"],
        )
        .withColumn("hour", F.explode(F.sequence("first", "last")))
        .groupBy("station_id", "hour")
        .agg(F.max("x").alias("x"))
    )


def _get_observed_periods(uptime: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each period's ``first`` and ``last`` full hour, clipped to the facts' time range."""
    hour_bounds = facts.agg(
        bin_number(F.min("ts"), HOUR), bin_number(F.max("ts"), HOUR)
    ).first()
    min_hour, max_hour = (F.lit(hour).cast("bigint") for hour in hour_bounds)
    first_full_hour = bin_number("up_from", HOUR) + (
        bin_offset("up_from", HOUR) > 0
    ).cast("int")
    periods = uptime.select(
        "station_id",
        F.greatest(first_full_hour, min_hour).alias("first"),
        F.least(bin_number("up_to", HOUR) - 1, max_hour).alias("last"),
    ).filter(max_hour.isNotNull() & (F.col("first") <= F.col("last")))
    return periods.distinct()


def get_daily_top_cells(positions: DataFrame, n: int = 15) -> DataFrame:
    """Return each day's top ``n`` cells by distinct subscribers, breaking ties by lowest cell key."""
    daily_counts = (
        get_distinct_fixes(positions)
        .groupBy(utc_day(), *CELL)
        .agg(
            F.count_distinct("imsi").alias("n_subscribers"),
            F.count("*").alias("n_fixes"),
        )
    )
    return top_n_per_group(
        daily_counts, ["utc_day"], [F.desc("n_subscribers"), *CELL], n
    ).select("utc_day", "place", *CELL, "n_subscribers", "n_fixes")


def build_area_sketches(positions: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and a HyperLogLog ``sketch`` of subscribers per location area and day."""
    return (
        select_non_null(positions, "imsi", "ts", *AREA)
        .groupBy(*AREA, utc_day())
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("imsi", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_area_subscribers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subscribers per area from the output of :func:`build_area_sketches`.

    Each area has one row per day, plus a rollup row with ``time_span`` set to 'all'.
    """
    time_spans = F.explode(F.array(F.col("utc_day").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("time_span", time_spans)
        .groupBy(*AREA, "time_span")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_subscribers"
            ),
        )
    )
