"""Access to the warehouse database in a Spark catalog.

The catalog and database names come from the session configs ``spark.cellweave.catalog`` and
``spark.cellweave.database``. Configure an external catalog, including its URI and credentials,
under the standard ``spark.sql.catalog.<name>`` keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellweave.sources.folders import to_absolute_uri

CATALOG_SETTING = "spark.cellweave.catalog"
DATABASE_SETTING = "spark.cellweave.database"


def quoted(identifier: str) -> str:
    """Escape and backtick-quote ``identifier`` for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Database:
    """A database in a Spark catalog."""

    spark: SparkSession
    catalog: str
    name: str

    @classmethod
    def configured(cls, spark: SparkSession, name: str | None = None) -> Self:
        """Return the database from the session config, or database ``name`` in the same catalog."""
        catalog = spark.conf.get(CATALOG_SETTING, "spark_catalog")
        return cls(
            spark, catalog, name or spark.conf.get(DATABASE_SETTING, "cellweave")
        )

    def sibling(self, suffix: str) -> Self:
        """Return the ``<name>_<suffix>`` database, for tables that must not overwrite this one's."""
        return replace(self, name=f"{self.name}_{suffix}")

    def qualified(self, *names: str) -> str:
        """Return the fully qualified name of the database, or of a table or view in it."""
        return ".".join(map(quoted, (self.catalog, self.name, *names)))

    def create(self, path: str) -> None:
        """Create the database at ``path`` if it does not exist."""
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {self.qualified()} LOCATION :address"
        )
        self.spark.sql(statement, args={"address": to_absolute_uri(self.spark, path)})

    def table(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(name))

    def drop_table(self, name: str) -> None:
        """Drop a table if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def recreate_table(
        self, name: str, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Drop a table and recreate it from ``df``, stored as Parquet at ``path``."""
        self.drop_table(name)
        writer = df.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
        uri = to_absolute_uri(self.spark, path)
        writer.saveAsTable(
            self.qualified(name), path=uri, partitionOverwriteMode="static"
        )

    def attach_table(self, name: str, schema: str, path: str) -> None:
        """Register the Parquet files at ``path`` as an external table, without copying them."""
        self.drop_table(name)
        self.spark.catalog.createTable(
            self.qualified(name),
            to_absolute_uri(self.spark, path),
            "parquet",
            StructType.fromDDL(schema),
            recursiveFileLookup="true",
        )

    def location(self, name: str) -> str:
        """Return a table's storage location."""
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata}["Location"]

    def announce_days(self, name: str, days: Sequence[str]) -> None:
        """Register the given ``utc_day`` partitions and refresh the table to pick up new files."""
        if partitions := " ".join(f"PARTITION (utc_day = '{day}')" for day in days):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {partitions}"
            )
            self.spark.catalog.refreshTable(self.qualified(name))

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view, which is evaluated on each read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
