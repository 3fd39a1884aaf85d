"""Plain day-partitioned Parquet tables with exactly-once batch appends.

Unlike ``StoredTable``, reads need no transaction log, so SQL and any catalog can use the files
directly. Each batch is staged and committed in the hidden ``_deliveries`` directory, then moved
into its day partitions. Replaying a batch completes an interrupted move and is otherwise a no-op.
Only one writer at a time is supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellweave.sources.folders import join_path, list_names, resolve
from cellweave.sources.journal import TransactionLog

# Placeholder partition with a zero-row file, so readers can infer the schema of an empty table.
_EMPTY_DAY_PARTITION = "utc_day=1970-01-01"


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table with the DDL ``schema`` in ``folder/utc_day=<day>``, each file sorted by ``sort_by``."""

    spark: SparkSession
    folder: str
    schema: str
    sort_by: Sequence[str] = ()

    def create(self) -> None:
        """Write an empty placeholder partition if the table has none, so that it can be read."""
        if not _list_day_partitions(self.spark, self.folder):
            fields = StructType.fromDDL(self.schema)
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in fields
            ]
            self.spark.range(0).select(*null_cols).write.parquet(
                join_path(self.folder, _EMPTY_DAY_PARTITION)
            )

    def read(self) -> DataFrame:
        """Read the table, including the ``utc_day`` partition column."""
        return self.spark.read.schema(f"{self.schema}, utc_day date").parquet(
            self.folder
        )

    def append(self, df: DataFrame, batch_id: str) -> list[str]:
        """Append ``df`` once per ``batch_id`` and return the batch's days; other days are untouched."""
        staging_dir = join_path(self.folder, "_deliveries")
        txn_log = TransactionLog(self.spark, staging_dir)
        if txn_log.entry_of(batch_id) is None:
            staging_id = uuid4().hex
            typed_df = df.to(StructType.fromDDL(f"{self.schema}, utc_day date"))
            sorted_df = typed_df.hint("rebalance", "utc_day").sortWithinPartitions(
                "utc_day", *self.sort_by
            )
            sorted_df.write.partitionBy("utc_day").parquet(
                join_path(staging_dir, staging_id)
            )
            txn_log.add(
                batch_id,
                draft=staging_id,
                days=_list_day_partitions(
                    self.spark, join_path(staging_dir, staging_id)
                ),
            )
        entry = txn_log.entry_of(batch_id)
        for day_dir in entry["days"]:
            self._move_files(
                join_path(staging_dir, entry["draft"], day_dir),
                join_path(self.folder, day_dir),
            )
        return [day_dir.partition("=")[2] for day_dir in entry["days"]]

    def _move_files(self, source_dir: str, target_dir: str) -> None:
        fs, target_path = resolve(self.spark, target_dir)
        fs.mkdirs(target_path)
        for name in list_names(self.spark, source_dir):
            src, dst = (
                resolve(self.spark, join_path(parent, name))[1]
                for parent in (source_dir, target_dir)
            )
            if not fs.rename(src, dst):
                raise OSError(f"could not move {name} into {target_dir}")


def _list_day_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.startswith("utc_day=")]
