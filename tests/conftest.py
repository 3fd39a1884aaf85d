"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from cellweave.session import build_session
from cellweave.sources.tables import SCHEMAS, table_path

pytest.register_assert_rewrite("tests.support")

# Maps each table to its key columns and its nullable columns.
NULLABLE = {
    "positions": ("imsi, ts", ["imsi", "code", "lac", "cellid", "lat", "lon"]),
    "connections": ("conn_id", ["imsi", "peer", "apn", "duration_s", "n_bytes"]),
    "station_hours": ("station_id, received_at", ["uniq_conn"]),
    "station_uptime": ("station_id, up_from", ["up_to"]),
    "fraud_verdicts": ("imsi", ["is_fraud"]),
}


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with a non-UTC time zone and implicit cross joins disabled."""
    session = build_session(
        "cellweave-tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the sf0.01 tables with injected nulls and duplicate rows."""
    source_dir = sample_dir("sf0.01")
    target_dir = str(tmp_path_factory.mktemp("rough"))
    for name in SCHEMAS:
        query = f"FROM '{table_path(source_dir, name)}'"
        if name in NULLABLE:
            key, nullable_columns = NULLABLE[name]
            null_exprs = ", ".join(
                f"if(hash(concat({key}, '{column}')) % 100 = 0, NULL, {column}) AS {column}"
                for column in nullable_columns
            )
            duplicate_expr = f"unnest(range(if(hash({key}) % 20 = 0, 3, 1)))"
            query = f"SELECT * EXCLUDE n FROM (SELECT * REPLACE ({null_exprs}), {duplicate_expr} AS n {query})"
        duckdb.sql(query).write_parquet(table_path(target_dir, name))
    return target_dir
