"""Incremental loading of packet event CSV files into a fact table."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.cells import CELL
from cellweave.functions.clock import utc_day
from cellweave.operators.lines import format_fact_line, parse_fact_lines
from cellweave.parallel import run_concurrently
from cellweave.sources.days import DayPartitionedTable
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import materialize
from cellweave.sources.stored import StoredTable
from cellweave.sources.tables import SCHEMAS, table_path
from cellweave.streaming.runner import FileStreamSource


@dataclass(frozen=True)
class FactLoader:
    """Loader for ``facts`` (in the warehouse layout) and their ``quarantine`` under ``folder``.

    The raw line is stored in ``odd_spelling`` only if formatting the parsed fields would not
    reproduce it.
    """

    folder: str
    facts: DayPartitionedTable
    quarantine: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Create a loader for the tables under ``folder``, which need not exist yet."""
        fact_schema = f"{SCHEMAS['gprs_data']}, odd_spelling string"
        sort_columns = [*CELL, "ts", "identificator"]
        quarantine_schema = "line_text string, status string, file_path string"
        return cls(
            folder,
            DayPartitionedTable(
                spark, table_path(folder, "gprs_data"), fact_schema, sort_columns
            ),
            StoredTable(spark, join_path(folder, "gprs_quarantine"), quarantine_schema),
        )

    def load(
        self,
        source: FileStreamSource,
        announce: Callable[[list[str]], None] | None = None,
    ) -> None:
        """Load each source file once, calling ``announce`` with the days each batch appended to."""

        def process_batch(batch_df: DataFrame, delivery: str) -> None:
            is_valid = F.col("status") == "ok"
            raw_line = F.when(
                ~is_valid | (F.col("line_text") != format_fact_line()),
                F.col("line_text"),
            )
            parsed_df = materialize(
                parse_fact_lines(batch_df).withColumn("line_text", raw_line)
            )
            valid_df = parsed_df.filter(is_valid).select(
                "*", F.col("line_text").alias("odd_spelling")
            )
            affected_days, _ = run_concurrently(
                source.spark,
                lambda: self.facts.append(
                    valid_df.withColumn("utc_day", utc_day()), delivery
                ),
                lambda: self.quarantine.append(parsed_df.filter(~is_valid), delivery),
            )
            if announce:
                announce(affected_days)

        self.facts.create()
        source.run(
            "fact_files",
            self.folder,
            "line_text string",
            process_batch,
            file_format="text",
        )

    def lines(self) -> DataFrame:
        """Return all lines from both tables with their ``status`` and, if valid, parsed fields."""
        restored_columns = {
            "line_text": F.coalesce("odd_spelling", format_fact_line()),
            "status": F.lit("ok"),
        }
        facts_df = self.facts.read().withColumns(restored_columns)
        combined_df = self.quarantine.read().unionByName(
            facts_df, allowMissingColumns=True
        )
        return combined_df.drop("file_path", "odd_spelling", "utc_day")
