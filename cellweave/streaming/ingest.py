"""Raw data ingestion: partition valid records by day and quarantine the rest with a reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.clock import utc_day
from cellweave.parallel import run_concurrently
from cellweave.sources.folders import join_path
from cellweave.sources.stored import StoredTable
from cellweave.sources.tables import SCHEMAS
from cellweave.streaming.facts import FactLoader
from cellweave.streaming.runner import FileStreamSource


def ingest_fact_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
    interval_s: int | None = None,
) -> DataFrame:
    """Load packet event CSV files into the fact table and quarantine invalid lines.

    Each file is loaded exactly once, even across reruns. Returns the lines from both tables.
    """
    loader = FactLoader.at(spark, output_dir)
    loader.load(FileStreamSource(spark, data_dir, files_per_batch, interval_s))
    return loader.lines()


def ingest_connections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
    interval_s: int | None = None,
) -> DataFrame:
    """Ingest connections exactly once, partitioned by day and type, and quarantine invalid ones.

    A duplicate has the same day, type and status as its original, so deduplication reads only that
    partition, however late it arrives. Returns counts from both tables by day, type and status.
    """
    schema = f"{SCHEMAS['connections']}, utc_day date"
    connections = StoredTable(
        spark, join_path(output_dir, "connections"), schema, ["utc_day", "conn_type"]
    )
    quarantine = StoredTable(
        spark,
        join_path(output_dir, "connection_quarantine"),
        f"{schema}, status string",
        ["utc_day"],
    )
    status = (
        F.when(F.isnull("imsi"), "no_imsi")
        .when(
            ~F.coalesce(F.col("conn_type").isin("GSM", "GPRS"), F.lit(False)),
            "bad_type",
        )
        .when((F.col("duration_s") < 0) | (F.col("n_bytes") < 0), "negative_value")
        .otherwise("ok")
    )

    def process_batch(batch_df: DataFrame, delivery: str) -> None:
        records_df = batch_df.withColumns({"status": status, "utc_day": utc_day()})
        run_concurrently(
            spark,
            lambda: connections.append_new(
                records_df.filter(_is_ok()), ["conn_id"], delivery
            ),
            lambda: quarantine.append_new(
                records_df.filter(~_is_ok()), ["conn_id"], delivery
            ),
        )

    source = FileStreamSource(spark, data_dir, files_per_batch, interval_s)
    source.run("connections", output_dir, SCHEMAS["connections"], process_batch)
    return (
        quarantine.read()
        .unionByName(connections.read().withColumn("status", F.lit("ok")))
        .groupBy("utc_day", "conn_type", "status")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("imsi").alias("n_subscribers"),
        )
    )


def _is_ok() -> Column:
    return F.col("status") == "ok"
