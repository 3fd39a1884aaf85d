"""I/O for Parquet, CSV and text datasets at a file system path or object store URI."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.parallel import run_concurrently
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# RFC 4180 quoting, no whitespace trimming, and UTC timestamps with microsecond precision.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Multiline CSV files are not splittable (one task reads each), so cap the rows per file.
CSV_ROWS_PER_FILE = 2_000_000


def read_parquet(spark: SparkSession, address: str) -> DataFrame:
    """Read a Parquet dataset using its stored schema."""
    with logged("read", address):
        return spark.read.parquet(address)


def write_parquet(df: DataFrame, address: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``address`` and return a DataFrame that reads it back."""
    with logged("write", address):
        df.write.mode("overwrite").parquet(address)
    with logged("read", address):
        return df.sparkSession.read.schema(df.schema).parquet(address)


def write_tables(
    spark: SparkSession, output_dir: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build the tables concurrently, overwrite ``output_dir/<name>`` with each, and read them back.

    Each table's scratch data is deleted as soon as that table is written.
    """

    def write_table(name: str) -> DataFrame:
        with scratch_scope(spark):
            return write_parquet(builders[name](), join_path(output_dir, name))

    dfs = run_concurrently(spark, *(partial(write_table, name) for name in builders))
    return dict(zip(builders, dfs, strict=True))


def read_csv(spark: SparkSession, address: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header row; without ``schema``, every column is a string.

    An unquoted empty field is null and a quoted one is an empty string. The read fails if a header
    or value does not match the schema.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    # Spark reads any field equal to nullValue as null, so use a sentinel that no file contains.
    options = {**CSV_DIALECT, "nullValue": uuid4().hex}
    with logged("read", address):
        return reader.options(**options).csv(
            address, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )


def write_csv(df: DataFrame, address: str) -> None:
    """Overwrite the CSV dataset at ``address`` in a format that round-trips with :func:`read_csv`."""
    writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    with logged("write", address):
        writer.mode("overwrite").csv(address)


def read_lines(spark: SparkSession, address: str) -> DataFrame:
    """Read all plain or compressed text files under ``address`` as ``file_path, line_text``."""
    with logged("read", address):
        lines = spark.read.text(address, recursiveFileLookup=True)
    return lines.select("_metadata.file_path", F.col("value").alias("line_text"))


@contextmanager
def logged(action: str, address: str) -> Iterator[None]:
    """Log ``action`` and ``address`` if the block raises, then re-raise the exception."""
    try:
        yield
    except Exception:
        log.error("could not %s %s", action, address)
        raise
