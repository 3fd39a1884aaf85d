"""Schemas and readers for the input tables.

Each table under ``data_dir`` is either a Parquet file or directory named ``<table>.parquet``, or a
``StoredTable`` named ``<table>`` that an ingest job populates. A ``data_dir`` of the form
``catalog:<database>`` refers to a database in any configured catalog instead. Tables partitioned
by day have an additional ``utc_day`` column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellweave.errors import InvalidTableError
from cellweave.sources.catalog import Database, quoted
from cellweave.sources.folders import join_path, exists, to_absolute_uri
from cellweave.sources.stored import StoredTable

CATALOG_PREFIX = "catalog:"

_CELL_DDL = "code bigint, lac bigint, cellid bigint"

SCHEMAS = {
    "base_stations": f"id bigint, lat double, lon double, {_CELL_DDL}",
    "gprs_data": f"ts timestamp, identificator string, {_CELL_DDL}",
    "gprs_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "positions": (
        f"imsi bigint, ts timestamp, {_CELL_DDL}, lat double, lon double, received_at timestamp"
    ),
    "connections": (
        "conn_id bigint, imsi bigint, ts timestamp, conn_type string, service string, "
        "peer bigint, apn string, duration_s bigint, n_bytes bigint, received_at timestamp"
    ),
    "station_hours": (
        "station_id bigint, hour_start timestamp, day_of_week int, hour_of_day int, "
        "lat double, lon double, uniq_conn bigint, received_at timestamp"
    ),
    "station_uptime": "station_id bigint, up_from timestamp, up_to timestamp",
    "geofences": "fence_id bigint, fence_name string, ring array<struct<lat: double, lon: double>>",
    "zones": (
        "zone_id bigint, zone_name string, priority int, lat double, lon double, radius_km double"
    ),
    "watchlist": "entry_id bigint, imsi bigint, added_at timestamp, remark string",
    "graph_anchors": "imsi bigint, anchor_kind string",
    "fraud_verdicts": "imsi bigint, is_fraud boolean, decided_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table ``name`` under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def get_input_database(spark: SparkSession, data_dir: str) -> Database | None:
    """Return the database that ``data_dir`` refers to, or None if it is a directory."""
    if not str(data_dir).startswith(CATALOG_PREFIX):
        return None
    catalog, _, name = data_dir.removeprefix(CATALOG_PREFIX).rpartition(".")
    return Database(spark, catalog or spark.catalog.currentCatalog(), name)


def validate_no_input_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Raise if writing to ``output_dir`` would overwrite the input tables in ``data_dir``."""
    input_path = data_dir
    if database := get_input_database(spark, data_dir):
        input_path = spark.catalog.getDatabase(database.qualified()).locationUri
    if input_path and to_absolute_uri(spark, input_path) == to_absolute_uri(
        spark, output_dir
    ):
        raise ValueError(
            f"the output folder must differ from the input folder {input_path}"
        )


def declared_columns(name: str) -> list[str]:
    """Return the column names in a table's declared schema."""
    return StructType.fromDDL(SCHEMAS[name]).fieldNames()


def sql_name(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the SQL identifier of an input table."""
    if database := get_input_database(spark, data_dir):
        return database.qualified(name)
    if StoredTable.exists(spark, join_path(data_dir, name)):
        return StoredTable.open(spark, join_path(data_dir, name)).sql_name()
    return f"parquet.{quoted(table_path(data_dir, name))}"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists in any supported format."""
    if database := get_input_database(spark, data_dir):
        return spark.catalog.tableExists(database.qualified(name))
    parquet_exists = exists(spark, table_path(data_dir, name))
    return parquet_exists or StoredTable.exists(spark, join_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    if database := get_input_database(spark, data_dir):
        df = database.table(name)
    elif StoredTable.exists(spark, join_path(data_dir, name)):
        df = StoredTable.open(spark, join_path(data_dir, name)).read()
    else:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    partition_ddl = ", utc_day date" if "utc_day" in df.columns else ""
    return df.to(StructType.fromDDL(SCHEMAS[name] + partition_ddl))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising if a declared column is missing or contains nulls.

    The null predicate is pushed down to the scan, which evaluates it from Parquet's null counts.
    """
    expected_columns = declared_columns(name)
    actual_columns = spark.table(sql_name(spark, data_dir, name)).columns
    if missing_columns := [
        column for column in expected_columns if column not in actual_columns
    ]:
        raise InvalidTableError(f"{name} lacks the columns {missing_columns}")
    df = read_table(spark, data_dir, name).select(*expected_columns)
    if row := df.filter(
        " OR ".join(f"{column} IS NULL" for column in expected_columns)
    ).first():
        null_columns = [column for column in expected_columns if row[column] is None]
        raise InvalidTableError(f"{name} has nulls in {null_columns}")
    return df
