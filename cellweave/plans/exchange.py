"""Jobs that export tables as files for other systems and audit delivered files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators.lines import audit_lines
from cellweave.sources.files import (
    logged,
    read_csv,
    read_lines,
    write_csv,
    write_parquet,
)
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import new_scratch_path
from cellweave.sources.tables import (
    SCHEMAS,
    declared_columns,
    read_table,
    validate_no_input_overwrite,
    table_path,
)

log = logging.getLogger(__name__)

PUBLISH_SETTING = "spark.cellweave.publishDir"


def publish_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "positions",
) -> DataFrame:
    """Publish a table as Parquet, overwriting any previous version, and read it back.

    ``output_dir`` defaults to the directory or object store URI in ``spark.cellweave.publishDir``.
    """
    output_dir = output_dir or _get_publish_dir(spark)
    validate_no_input_overwrite(spark, data_dir, output_dir)
    output_path = table_path(output_dir, table)
    published = write_parquet(read_table(spark, data_dir, table), output_path)
    with logged("read", output_path):
        log.info("published %d rows at %s", published.count(), output_path)
    return published


def parquet_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "positions",
) -> DataFrame:
    """Smoke-test a storage target by writing a table, overwriting it and reading it back."""
    output_dir = output_dir or _get_publish_dir(spark)
    publish_parquet(spark, data_dir, output_dir, table=table)
    return publish_parquet(spark, data_dir, output_dir, table=table)


def csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "connections",
) -> DataFrame:
    """Export a table as CSV, copy it without a schema, and read the copy back losslessly."""
    output_dir = output_dir or _get_publish_dir(spark)
    export_path = join_path(output_dir, f"{table}_csv")
    copy_path = join_path(output_dir, f"{table}_csv_copy")
    write_csv(
        read_table(spark, data_dir, table).select(*declared_columns(table)), export_path
    )
    write_csv(read_csv(spark, export_path), copy_path)
    return read_csv(spark, copy_path, SCHEMAS[table])


def audit_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the contents of each plain or gzip-compressed text file under ``data_dir``."""
    return audit_lines(read_lines(spark, data_dir))


def _get_publish_dir(spark: SparkSession) -> str:
    return spark.conf.get(PUBLISH_SETTING, None) or new_scratch_path(spark)
