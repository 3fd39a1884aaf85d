"""Exactly-once micro-batch processing of incoming files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellweave.sources.folders import join_path
from cellweave.sources.scratch import scratch_scope

# By default Spark ignores files over a week older than the newest, which would skip a backlog.
MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source for files under ``folder``, at most ``files_per_batch`` per micro-batch.

    If ``interval_s`` is set, the query polls for new files at that interval until it is stopped.
    Otherwise it processes all available files and terminates.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    interval_s: int | None = None

    def run(
        self,
        name: str,
        output_dir: str,
        schema: str,
        process_batch: Callable[[DataFrame, str], None],
        file_format: str = "parquet",
    ) -> None:
        """Call ``process_batch`` with each micro-batch (``file_path`` added) and its delivery ID.

        The checkpoint is stored in ``output_dir/_progress/<name>``. On restart, an unfinished batch
        is replayed with the same rows and ID, so stored tables commit it only once. IDs derive from
        the batch number, so the checkpoint and the tables must be retained or deleted together.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, f"{name}-{batch_id}")

        reader = self.spark.readStream.format(file_format).schema(schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        writer = (
            reader.load(self.folder, recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
            .select("*", "_metadata.file_path")
            .writeStream.option(
                "checkpointLocation", join_path(output_dir, "_progress", name)
            )
            .foreachBatch(run_batch)
        )
        if self.interval_s is None:
            query = writer.trigger(availableNow=True).start()
        else:
            query = writer.trigger(processingTime=f"{self.interval_s} seconds").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
