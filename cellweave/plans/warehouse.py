"""Jobs that build the warehouse of stations and GPRS events and compute load metrics from it."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL
from cellweave.functions.clock import DAY, utc_day
from cellweave.operators import load
from cellweave.operators.ranking import top_n
from cellweave.operators.records import filter_time_range
from cellweave.plans.periods import REPORT_DAY
from cellweave.sources.catalog import Database
from cellweave.sources.files import write_parquet
from cellweave.sources.folders import join_path, to_absolute_uri
from cellweave.sources.scratch import new_scratch_path
from cellweave.sources.stored import StoredTable
from cellweave.sources.tables import (
    SCHEMAS,
    get_input_database,
    read_validated_table,
    read_table,
    read_tables,
    validate_no_input_overwrite,
    sql_name,
    table_path,
)
from cellweave.streaming.facts import FactLoader
from cellweave.streaming.runner import FileStreamSource

STATIONS = "base_stations"
FACTS = "gprs_data"
LOAD_VIEW = "bs_load"


def warehouse_init(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date = REPORT_DAY,
    name: str | None = None,
) -> DataFrame:
    """Rebuild the station and fact tables in the catalog, and define the load view for ``day``.

    The input is validated before anything is dropped. Facts are partitioned by day and sorted by
    cell, time and subscriber. Returns row counts read back from the catalog. Without
    ``output_dir``, this is a trial run that uses scratch space and the ``<database>_trial``
    database. ``name`` overrides the database name in the session config.
    """
    stations, facts = (
        read_validated_table(spark, data_dir, table_name)
        for table_name in (STATIONS, FACTS)
    )
    database = Database.configured(spark, name)
    if output_dir is None:
        database = database.sibling("trial")
        output_dir = new_scratch_path(spark)
    validate_no_input_overwrite(spark, data_dir, output_dir)
    if database == get_input_database(spark, data_dir):
        raise ValueError(
            f"the warehouse must differ from the input database {database.name}"
        )
    database.create(output_dir)
    database.drop_view(LOAD_VIEW)
    database.recreate_table(
        STATIONS, stations.orderBy("id"), table_path(output_dir, STATIONS)
    )
    database.recreate_table(
        FACTS,
        load.partition_for_storage(facts),
        table_path(output_dir, FACTS),
        ["utc_day"],
    )
    relations = database.qualified(STATIONS), database.qualified(FACTS)
    database.define_view(
        LOAD_VIEW,
        load.build_station_load_view_sql(*relations, day, day + DAY, by_day=True),
    )

    n_rows = F.count("*").alias("n_rows")
    counts = database.table(FACTS).groupBy("utc_day").agg(n_rows)
    counts = counts.select(F.lit(FACTS), F.date_format("utc_day", "yyyyMMdd"), "n_rows")
    for object_name in (STATIONS, LOAD_VIEW):
        counts = counts.union(
            database.table(object_name).select(F.lit(object_name), F.lit("all"), n_rows)
        )
    return counts.toDF("object_name", "stored_day", "n_rows")


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    name: str | None = None,
    files_per_batch: int | None = None,
    interval_s: int | None = None,
) -> DataFrame:
    """Append the CSV files under ``data_dir`` to the existing warehouse in ``output_dir``.

    Each file is loaded once, and malformed records are quarantined. Partitions without new facts
    are untouched, and new facts become visible in the catalog table and view. Returns the load view.
    """
    database = Database.configured(spark, name)
    loader = FactLoader.at(spark, output_dir)
    if to_absolute_uri(spark, database.location(FACTS)) != to_absolute_uri(
        spark, loader.facts.folder
    ):
        raise ValueError(
            f"the database {database.name} is not the warehouse in {output_dir}"
        )
    source = FileStreamSource(spark, data_dir, files_per_batch, interval_s)
    loader.load(source, announce=partial(database.announce_days, FACTS))
    return database.table(LOAD_VIEW)


def catalog_preview(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    n_stations: int = 20,
    n_cells: int = 15,
) -> DataFrame:
    """List the warehouse's first stations by ID, its busiest cells and its fact row count.

    If ``data_dir`` is a directory, its Parquet files are previewed instead. They are registered
    as external tables in the ``<database>_landing`` database, without copying.
    """
    database = (
        Database.configured(spark)
        if data_dir is None
        else get_input_database(spark, data_dir)
    )
    load_table = (
        database.table if database else partial(_load_catalog_table, spark, data_dir)
    )
    stations = load_table(STATIONS)
    facts = load_table(FACTS)
    first_stations = top_n(stations, ["id"], n_stations).withColumn(
        "listing", F.lit("stations")
    )
    top_cells = load.get_top_cells(facts, n_cells).withColumn(
        "listing", F.lit("top_cells")
    )
    total = facts.selectExpr(
        "'total' AS listing", "1 AS place", "count(*) AS gprs_rows"
    )
    return (
        first_stations.unionByName(top_cells, allowMissingColumns=True)
        .unionByName(total, allowMissingColumns=True)
        .withColumnRenamed("place", "row_no")
        .select(
            "listing", "row_no", "id", "lat", "lon", *CELL, "gprs_rows", "uniq_ident"
        )
    )


def station_load(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | date = REPORT_DAY,
    end: datetime | date | None = None,
) -> DataFrame:
    """Count GPRS events and exact distinct subscribers per station, by default for one day.

    Also registers the result as the temp view ``bs_load``, which scans the current files on each read.
    """
    end = end or start + DAY
    relations = [sql_name(spark, data_dir, name) for name in (STATIONS, FACTS)]
    is_day_partitioned = "utc_day" in read_table(spark, data_dir, FACTS).columns
    query = load.build_station_load_view_sql(*relations, start, end, is_day_partitioned)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {LOAD_VIEW} AS {query}")
    return spark.table(LOAD_VIEW)


def load_station_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Recompute and overwrite the daily station load partitions in ``[start, end)``.

    Other partitions are unchanged. Returns the whole table.
    """
    table = StoredTable(
        spark,
        join_path(output_dir, "station_load_daily"),
        "utc_day date, id bigint, lat double, lon double, n_gprs bigint, uniq_ident bigint",
        partition_by=["utc_day"],
    )
    stations, facts = read_tables(spark, data_dir, STATIONS, FACTS)
    table.replace(
        load.station_load(stations, filter_time_range(facts, start, end), utc_day()),
        covers=lambda partition: (start or date.min)
        <= date.fromisoformat(partition[0])
        < (end or date.max),
    )
    return table.read()


def station_load_daily_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Build the daily load table: backfill before ``day``, load the rest, then refresh ``day``."""
    output_dir = output_dir or new_scratch_path(spark)
    load_station_days(spark, data_dir, output_dir, end=day)
    load_station_days(spark, data_dir, output_dir, start=day)
    return load_station_days(spark, data_dir, output_dir, start=day, end=day + DAY)


def cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct subscribers per cell, including cells not in the station table."""
    stations, facts = read_tables(spark, data_dir, STATIONS, FACTS)
    return load.aggregate_cell_traffic(facts).join(
        load.get_station_ids(stations), list(CELL), "left"
    )


def top_cells_by_subscribers(
    spark: SparkSession, data_dir: str, *, n: int = 15
) -> DataFrame:
    """Return the top ``n`` cells per day, ranked by distinct subscriber count."""
    return load.get_daily_top_cells(read_table(spark, data_dir, "positions"), n)


def hourly_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct subscribers per station and hour, distinguishing zeros from missing data."""
    return load.compute_hourly_load(
        *read_tables(spark, data_dir, STATIONS, FACTS, "station_uptime")
    )


def approx_area_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable daily sketches and use them to estimate distinct subscribers per location area."""
    sketches = load.build_area_sketches(read_table(spark, data_dir, "positions"))
    path = join_path(output_dir or new_scratch_path(spark), "area_sketches")
    return load.estimate_area_subscribers(write_parquet(sketches, path))


def _load_catalog_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if StoredTable.exists(spark, join_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    database = Database.configured(spark).sibling("landing")
    database.create(new_scratch_path(spark))
    database.attach_table(name, SCHEMAS[name], table_path(data_dir, name))
    return database.table(name)
