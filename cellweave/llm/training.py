"""Shared classifier training utilities: labels, holdout folds and size-limited samples."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweave.operators.graph.iterate import replace_snapshot
from cellweave.sources.scratch import Snapshot, snapshot

# Maximum total text size of a sample. Texts are never truncated to fit.
MAX_SAMPLE_BYTES = 128 << 20


@dataclass(frozen=True)
class Fold:
    """A holdout fold: documents where the CRC-32 of the id string modulo ``of`` is ``number``."""

    number: int
    of: int

    def holds(self) -> Column:
        """Return whether a row's ``doc_id`` is in this fold. Null ids belong to no fold."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.of).eqNullSafe(
            self.number
        )

    def others(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return ``doc_id, label`` for rows outside this fold, with ``label_col`` as the label."""
        return labels.filter(~self.holds()).select(
            "doc_id", F.col(label_col).alias("label")
        )


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per id, dropping nulls and averaging conflicting labels."""
    valid_df = labels.select("doc_id", F.col("label").cast("double")).dropna()
    return valid_df.groupBy("doc_id").agg(F.avg("label").alias("label"))


def sample_by_hash(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Deterministically sample the ``max_rows`` rows with the smallest id hash (``draw``).

    A hash threshold first narrows the input to about twice that many rows, so only those are sorted.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    hashed_df = df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    candidates_df = hashed_df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
    return candidates_df.orderBy("draw", *df.columns).limit(max_rows)


def fetch_training_examples(
    docs: DataFrame, sample_df: DataFrame, max_bytes: int = MAX_SAMPLE_BYTES
) -> Snapshot:
    """Join the output of :func:`sample_by_hash` to its documents, up to ``max_bytes`` of text.

    Documents that share an id are deduplicated to one row.
    """
    content = F.struct(*(name for name in docs.columns if name != "doc_id"))
    joined = snapshot(
        docs.join(F.broadcast(sample_df), "doc_id")
        .groupBy(*sample_df.columns)
        .agg(F.min(content).alias("content"))
        .select(*sample_df.columns, "content.*"),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
    )
    if joined.measure <= max_bytes:
        return joined
    lengths_df = joined.rows.select(
        "draw", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")
    )
    running_totals_df = lengths_df.withColumn(
        "total", F.sum("n").over(Window.orderBy("draw"))
    )
    hash_cutoff = (
        running_totals_df.filter(F.col("total") <= max_bytes)
        .agg(F.max("draw"))
        .scalar()
    )
    return replace_snapshot(
        joined, snapshot(joined.rows.filter(F.col("draw") <= hash_cutoff))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
