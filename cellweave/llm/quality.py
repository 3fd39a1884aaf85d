"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Pairwise terms capture feature interactions, such as between word repetition and text length. The
model is fitted on a bounded sample and scores the corpus in one pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from xxhash import xxh32_intdigest

from cellweave.llm import arrays
from cellweave.llm.arrays import (
    flatten_to_bytes,
    flat_lists,
    to_list_array,
    tokenize_lowercase,
    lengths_to_offsets,
    sum_segments,
)
from cellweave.llm.factorisation import FactorisationMachine, SparseRows
from cellweave.llm.tasks import map_texts
from cellweave.llm.training import (
    fetch_training_examples,
    sample_by_hash,
    aggregate_labels,
    sigmoid,
)

MAX_TRAINING_ROWS = 10_000
HASH_BUCKETS = 1 << 18
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "distinct_word_share",
    "stutter_share",
    "distinct_line_share",
    "symbol_share",
    "digit_share",
    "capital_share",
)
# Feature layout: the statistics, a bias term, then the hash buckets for words and metadata.
_N_DENSE = len(STATISTICS) + 1
# Standardisation limits: the floor on the standard deviation and the z-score clipping threshold.
_MIN_STDDEV = 0.02
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its ``metadata`` columns and feature scaling parameters."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        rank: int = 8,
        max_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> Self:
        """Fit on at most ``max_rows`` documents, given ``doc_id, label`` rows labelled 0 or 1.

        ``metadata`` lists additional feature columns. Numeric values are bucketed by order of
        magnitude, and null is a separate category. With no labels, every score is 0.5.
        """
        sampled_labels = sample_by_hash(aggregate_labels(labels), max_rows, seed)
        sample = fetch_training_examples(_select_inputs(docs, metadata), sampled_labels)

        def compute(texts: pa.Array, tags: pa.Array, label: pa.Array) -> dict:
            rows = _extract_features(texts, tags)
            flat_columns = {"features": rows.features, "values": rows.values}
            return {"label": label} | {
                name: to_list_array(flat_columns[name], rows.offsets)
                for name in flat_columns
            }

        schema = "label double, features array<int>, values array<float>"
        features_df = map_texts(sample.rows, compute, schema, ["text", "tags", "label"])
        table = features_df.toArrow().sort_by("doc_id")
        sample.discard()
        features, offsets = flat_lists(table["features"].combine_chunks())
        rows = SparseRows(
            offsets, features, flat_lists(table["values"].combine_chunks())[0].copy()
        )
        statistics = (
            rows.values[_statistic_indices(rows)] if len(table) else np.zeros((1, 1))
        )
        mean = statistics.mean(axis=0)
        stddev = np.maximum(statistics.std(axis=0), _MIN_STDDEV)
        _standardise(rows, mean, stddev)
        targets = table["label"].to_numpy()
        machine = FactorisationMachine.fit(
            rows, targets, _N_DENSE + HASH_BUCKETS, rank, seed
        )
        return cls(machine, tuple(metadata), mean, stddev)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for each row, where the score is the probability of label 1.

        A null text is treated as empty and scored on its statistics and metadata alone. The id
        does not affect the score, so it may be null or duplicated.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def compute(texts: pa.Array, tags: pa.Array) -> dict:
            model = broadcast_model.value
            rows = _extract_features(texts, tags)
            _standardise(rows, model.mean, model.spread)
            return {"score": sigmoid(model.machine.logits(rows))}

        return map_texts(
            _select_inputs(docs, self.metadata),
            compute,
            "score double",
            ["text", "tags"],
        )


def _select_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.asinh(value))
        return F.pmod(F.xxhash64(F.lit(name), value), F.lit(HASH_BUCKETS))

    tags = F.array(*map(hash_column, metadata)).cast("array<int>")
    return docs.select("doc_id", "text", tags.alias("tags"))


def _extract_features(texts: pa.Array, tags: pa.Array) -> SparseRows:
    """Build sparse features: raw statistics, bias, metadata and sqrt of relative term frequency."""
    words = tokenize_lowercase(texts)
    text_indices, word_codes, counts = words.bag()
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_pylist()
    buckets = (
        np.fromiter(map(xxh32_intdigest, vocab_bytes), np.int64, len(vocab_bytes))
        % HASH_BUCKETS
    )
    n_distinct = np.bincount(text_indices, minlength=len(texts))
    dense = np.column_stack(
        [*_compute_statistics(texts, words, n_distinct), np.ones(len(texts))]
    )
    tag_buckets, tag_offsets = flat_lists(tags)
    feature_groups = [
        (*np.indices(dense.shape).reshape(2, -1), dense.ravel()),
        (
            arrays.offsets_to_segment_ids(tag_offsets),
            _N_DENSE + tag_buckets,
            np.ones(len(tag_buckets)),
        ),
        (
            text_indices,
            _N_DENSE + buckets[word_codes],
            np.sqrt(counts / np.diff(words.offsets)[text_indices]),
        ),
    ]
    row_indices, features, values = map(
        np.concatenate, zip(*feature_groups, strict=True)
    )
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        lengths_to_offsets(np.bincount(row_indices)),
        features[order],
        np.float32(values[order]),
    )


def _compute_statistics(
    texts: pa.Array, words: arrays.TokenizedTexts, n_distinct: np.ndarray
) -> list[np.ndarray]:
    """Compute the statistics for each text, in ``STATISTICS`` order."""
    data, offsets = flatten_to_bytes(texts)
    classes = arrays.char_classes(data)
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    distinct_lines = arrays.count_pairs(
        lines.value_parent_indices().to_numpy(), line_codes
    )[0]
    n_lines = lines.value_lengths().to_numpy()
    n_words = np.maximum(np.diff(words.offsets), 1)
    repeats_previous = np.append(np.diff(words.codes, prepend=-1) == 0, False)
    repeats_previous[words.offsets] = False

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, offsets, np.int32) / np.maximum(np.diff(offsets), 1)

    return [
        np.log(n_words),
        np.log1p(np.diff(offsets) / n_words),
        np.log1p(np.diff(offsets) / n_lines),
        n_distinct / n_words,
        sum_segments(repeats_previous, words.offsets, np.int32) / n_words,
        np.bincount(distinct_lines) / n_lines,
        byte_fraction(classes == arrays.OTHER),
        byte_fraction(classes == arrays.NUMBER),
        byte_fraction((data >= ord("A")) & (data <= ord("Z"))),
    ]


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.offsets[:-1, None] + np.arange(len(STATISTICS))


def _standardise(rows: SparseRows, mean: np.ndarray, stddev: np.ndarray) -> None:
    indices = _statistic_indices(rows)
    z_scores = (rows.values[indices] - mean) / stddev
    rows.values[indices] = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE)
