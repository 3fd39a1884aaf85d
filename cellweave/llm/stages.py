"""Pipeline stages that turn raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output and the input table directory. All but
the last preserve the input columns, including any extra ones. Null texts are treated as empty, and
empty input produces empty output.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cellweave.llm import bpe, exact_dedup, mixing, simhash
from cellweave.llm.jobs import (
    MAX_COPIES,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    TOXICITY_HOLDOUT_FOLD,
)
from cellweave.llm.toxicity import ToxicityModel
from cellweave.sources.scratch import run_with_scratch_cleanup
from cellweave.sources.tables import table_path

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a text-only toxicity model on the documents and drop those classified as toxic."""
    labels = TOXICITY_HOLDOUT_FOLD.others(
        spark.read.parquet(table_path(data_dir, "labels")), "toxic"
    )
    return ToxicityModel.fit(docs, labels).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last)."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Repeated rows keep the same id."""
    return mixing.mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row, duplicates included, as token ``ids`` with digests of ids and decoded text."""
    return bpe.encode_and_decode(docs, bpe.Vocabulary.from_file()).drop("decoded")


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named ``stages`` in order on the ``documents`` table.

    Each stage's output is written as Parquet to the shared directory and read by the next stage.
    After the write, the stage's scratch data and the previous stage's output are cleaned up.
    """
    if not stages:
        return spark.read.parquet(table_path(data_dir, "documents"))
    *upstream_stages, (name, last_stage) = stages

    def run_stage() -> DataFrame:
        docs = run_stages(spark, data_dir, upstream_stages)
        log.info("starting the stage %s", name)
        return last_stage(spark, docs, data_dir)

    return run_with_scratch_cleanup(spark, run_stage)
