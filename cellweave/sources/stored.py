"""Parquet tables with atomic, idempotent batch writes.

Spark cannot overwrite a table that it is reading, and object store committers reject dynamic
partition overwrite. Each transaction therefore writes only the affected partitions to a new
``change=<id>`` directory, then commits by adding a small file to ``_log`` that lists the active
directories. A job that fails before the commit leaves the table unchanged, and a batch whose ID
(``delivery``) is already in the log is skipped. Concurrent writers are not supported.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellweave.errors import InvalidTableError
from cellweave.sources.folders import join_path, to_absolute_uri, list_names
from cellweave.sources.journal import TransactionLog

# Once a partition has this many directories in one tier, they are compacted into one in the next.
# Write amplification and directories per partition thus grow logarithmically with the append count.
FOLDERS_PER_TIER = 8

Partition = tuple[str, ...]


@dataclass(frozen=True)
class StoredTable:
    """A table at ``folder`` with the DDL ``schema``, which includes the ``partition_by`` columns.

    Partition columns must be non-null and low-cardinality, such as dates. If ``fold`` is set, rows
    are treated as deltas and merged by that function on read and during compaction.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a table with at least one commit."""
        return _open_transaction_log(spark, folder).last() is not None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the existing table at ``folder`` with the schema and layout of its latest commit."""
        if (entry := _open_transaction_log(spark, folder).last()) is None:
            raise FileNotFoundError(f"there is no stored table at {folder}")
        return cls(
            spark, folder, entry["schema"], entry["partition_by"], entry["sort_by"]
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, which later commits do not affect."""
        return self._folded(self._live())

    def sql_name(self) -> str:
        """Register a temporary view and return its name. Commits in this session refresh it."""
        self.read().createOrReplaceTempView(self._view())
        return self._view()

    def append(self, rows: DataFrame, delivery: str) -> None:
        """Append ``rows``, unless ``delivery`` is already committed."""
        if self._entry_of(delivery) is None:
            self._commit(delivery, self._write(rows))
            self._compact_full_tiers()

    def append_new(
        self, rows: DataFrame, key: Sequence[str], delivery: str
    ) -> DataFrame:
        """Insert and return the distinct ``rows`` whose ``key`` is not yet in the table.

        Rows that share a key must be exact duplicates. Replaying ``delivery`` inserts nothing and
        returns the same rows, so downstream processing can resume.
        """
        if self._entry_of(delivery) is None:
            existing_df = self._scan(self._touched_by(rows))
            incoming_df = rows.select(*existing_df.columns).distinct()
            # Semi-join first so that a small batch can be broadcast against the table.
            matched_df = existing_df.join(incoming_df, list(key), "left_semi")
            self.append(incoming_df.join(matched_df, list(key), "left_anti"), delivery)
        return self._scan(self._entry_of(delivery)["added"])

    def replace(self, rows: DataFrame, covers: Callable[[Partition], bool]) -> None:
        """Overwrite the partitions whose values, as strings, satisfy ``covers`` with ``rows``."""
        replaced_paths = [
            path for path in self._live() if covers(_parse_partition_values(path))
        ]
        self._commit(f"replace-{uuid4().hex}", self._write(rows), replaced_paths)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        delivery: str,
        unique_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``rows``, unless ``delivery`` is already committed.

        ``merge_fn`` receives the union of ``rows`` and the existing rows of the affected
        partitions, and returns the new contents of those partitions. If the result has a duplicate
        ``unique_by`` key, the merge fails and the table is left unchanged.
        """
        if self._entry_of(delivery) is not None:
            return
        affected_paths = self._touched_by(rows)
        existing_df = self._scan(affected_paths)
        added = self._write(
            merge_fn(existing_df.unionByName(rows.select(*existing_df.columns)))
        )
        if unique_by:
            duplicates_df = (
                self._scan(added).groupBy(*unique_by).count().filter(F.col("count") > 1)
            )
            if duplicate := duplicates_df.first():
                raise InvalidTableError(
                    f"{delivery} would repeat {duplicate} in {self.folder}"
                )
        self._commit(delivery, added, affected_paths)

    def compact(self) -> None:
        """Compact each partition that is fragmented across multiple directories."""
        active_paths = self._live()
        dir_counts = Counter(map(_parse_partition_values, active_paths))
        if fragmented := [
            path
            for path in active_paths
            if dir_counts[_parse_partition_values(path)] > 1
        ]:
            added = self._write(
                self._folded(fragmented), max(map(_parse_tier, fragmented)) + 1
            )
            self._commit(f"compact-{uuid4().hex}", added, fragmented)

    def stale_folders(self) -> list[str]:
        """List replaced or uncommitted directories for a retention job to delete."""
        change_dirs = [
            name for name in list_names(self.spark, self.folder) if "=" in name
        ]
        stale_paths = set(self._partitions_in(change_dirs)) - set(self._live())
        return [join_path(self.folder, path) for path in sorted(stale_paths)]

    def _compact_full_tiers(self) -> None:
        active_paths = self._live()
        dir_counts = Counter(
            (_parse_tier(path), _parse_partition_values(path)) for path in active_paths
        )
        candidates = [
            path
            for path in active_paths
            if dir_counts[_parse_tier(path), _parse_partition_values(path)]
            >= FOLDERS_PER_TIER
        ]
        if candidates:
            tier = min(map(_parse_tier, candidates))
            paths_to_compact = [
                path for path in candidates if _parse_tier(path) == tier
            ]
            added = self._write(self._folded(paths_to_compact), tier + 1)
            self._commit(f"compact-{uuid4().hex}", added, paths_to_compact)
            self._compact_full_tiers()

    def _folded(self, paths: list[str]) -> DataFrame:
        return self.fold(self._scan(paths)) if self.fold else self._scan(paths)

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).filter(F.lit(False))
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*(join_path(self.folder, path) for path in paths)).select(
            *schema.names
        )

    def _write(self, rows: DataFrame, tier: int = 0) -> list[str]:
        change_dir = f"change=c{uuid4().hex}-{tier}"
        rows = rows.to(StructType.fromDDL(self.schema))
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        rows.write.partitionBy(*self.partition_by).parquet(
            join_path(self.folder, change_dir)
        )
        return self._partitions_in([change_dir])

    def _partitions_in(self, change_dirs: list[str]) -> list[str]:
        paths = change_dirs
        for column in self.partition_by:
            paths = [
                join_path(path, name)
                for path in paths
                for name in list_names(self.spark, join_path(self.folder, path))
                if name.startswith(f"{column}=")
            ]
        return paths

    def _touched_by(self, rows: DataFrame) -> list[str]:
        active_paths = self._live()
        if not active_paths or not self.partition_by:
            return active_paths
        values_df = rows.select(
            *(F.col(column).cast("string") for column in self.partition_by)
        )
        affected_partitions = {tuple(row) for row in values_df.distinct().collect()}
        return [
            path
            for path in active_paths
            if _parse_partition_values(path) in affected_partitions
        ]

    def _live(self) -> list[str]:
        entry = _open_transaction_log(self.spark, self.folder).last()
        return entry["live"] if entry else []

    def _entry_of(self, delivery: str) -> dict | None:
        return _open_transaction_log(self.spark, self.folder).entry_of(delivery)

    def _commit(
        self, delivery: str, added: list[str], removed: Sequence[str] = ()
    ) -> None:
        _open_transaction_log(self.spark, self.folder).add(
            delivery,
            added=added,
            live=sorted(set(self._live()) - set(removed) | set(added)),
            schema=self.schema,
            partition_by=self.partition_by,
            sort_by=self.sort_by,
        )
        if self.spark.catalog.tableExists(self._view()):
            self.sql_name()

    def _view(self) -> str:
        return f"stored_{sha256(to_absolute_uri(self.spark, self.folder).encode()).hexdigest()}"


def _open_transaction_log(spark: SparkSession, folder: str) -> TransactionLog:
    return TransactionLog(spark, join_path(folder, "_log"))


def _parse_tier(part: str) -> int:
    return int(part.partition("/")[0].rpartition("-")[2])


def _parse_partition_values(part: str) -> Partition:
    return tuple(unquote(name.partition("=")[2]) for name in part.split("/")[1:])
