"""A toxicity classifier trained by weak supervision.

1. Lexicon and regex labeling functions vote on every document. Optional hand labels are used to
   mine extra lexicons, which cover languages and slang that the built-in ones lack.
2. A generative label model estimates the functions' accuracies and correlations from all votes.
3. A linear classifier is trained on that model's posterior labels, so it generalises to words that
   co-occur with the ones the labeling functions match.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm.arrays import count_pairs, flat_lists, offsets_to_segment_ids
from cellweave.llm.joins import broadcast_if_small, text_digest
from cellweave.llm.label_model import MAX_LABELING_FUNCTIONS, LabelModel
from cellweave.llm.tasks import map_texts, text_column
from cellweave.llm.training import (
    fetch_training_examples,
    sample_by_hash,
    aggregate_labels,
    sigmoid,
)
from cellweave.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LexiconLabelingFunction,
    Terms,
    LabelingFunction,
    compute_vote_masks,
)
from cellweave.operators.ranking import top_n_per_group
from cellweave.sources.scratch import Snapshot, snapshot

MAX_TRAINING_ROWS = 10_000
# Maximum vocabulary size of a mined lexicon or the classifier.
MAX_TERMS = 20_000
# Minimum toxic fraction of the documents containing a term, for lexicons and classifier features.
LEXICON_PRECISION = 0.8
FEATURE_PRECISION = 0.5
# Number of candidate lexicon terms taken from each toxic example, highest support first.
NOMINATIONS = 6

L1_PENALTY = 0.4
L2_PENALTY = 0.02
DESCENT_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over ``terms``, with the ``voters`` and ``label_model`` used to train it."""

    terms: pa.Array
    weights: np.ndarray
    bias: float
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
        max_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> Self:
        """Train on ``docs`` and optional hand ``labels`` (``doc_id, label``, where 1 is toxic).

        Duplicates add no evidence, so texts are deduplicated and their labels averaged. The label
        model is fitted on all texts. Lexicon mining uses at most ``max_rows`` hand-labeled texts,
        and the classifier at most ``max_rows`` texts with posterior labels. Both samples exclude
        null ids and null labels. With no training signal, every text is classified as clean.
        """
        spark = docs.sparkSession
        texts_df = docs.select("doc_id", "text")
        empty_labels_df = texts_df.select("doc_id", F.lit(0).alias("label")).limit(0)
        hand_labels = snapshot(
            aggregate_labels(empty_labels_df if labels is None else labels)
        )
        hashed_df = texts_df.withColumn("digest", text_digest())
        if hand_labels.measure:
            labels_by_digest = _aggregate_by_digest(
                hashed_df.drop("text").join(broadcast_if_small(hand_labels), "doc_id")
            )
            labeling_functions = [
                *labeling_functions,
                *_mine_labeling_functions(
                    _sample_examples(texts_df, labels_by_digest.rows, max_rows, seed)
                ),
            ]
            labels_by_digest.discard()
        if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters, mined ones included"
            )

        def compute_votes(texts: pa.Array, digest: pa.Array) -> dict:
            return {
                "digest": digest,
                "ballot": compute_vote_masks(texts, labeling_functions),
            }

        votes_df = map_texts(
            hashed_df, compute_votes, "digest binary, ballot bigint", ["text", "digest"]
        )
        votes_by_digest = _aggregate_by_digest(
            votes_df.join(broadcast_if_small(hand_labels), "doc_id", "left"), "ballot"
        )
        vote_counts = (
            votes_by_digest.rows.groupBy("ballot", F.rint("label").alias("label"))
            .count()
            .toArrow()
        )
        vote_counts = vote_counts.sort_by(
            [("ballot", "ascending"), ("label", "ascending")]
        )
        vote_masks, label, count = (column.to_numpy() for column in vote_counts.columns)
        label_model = LabelModel.fit(
            vote_masks, count, label, [lf.says_toxic for lf in labeling_functions]
        )

        unique_masks = np.unique(vote_masks)
        posterior = pa.table(
            {"ballot": unique_masks, "label": label_model.posterior(unique_masks)}
        )
        posterior_df = F.broadcast(spark.createDataFrame(posterior))
        soft_labels_df = (
            votes_by_digest.rows.drop("label").dropna().join(posterior_df, "ballot")
        )
        classifier = _fit_classifier(
            _sample_examples(texts_df, soft_labels_df, max_rows, seed + 1)
        )
        hand_labels.discard()
        votes_by_digest.discard()
        return cls(*classifier, tuple(labeling_functions), label_model)

    def column(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return text_column(
            lambda texts: broadcast_model.value.chances(texts), "double", text
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` per row. Ids are passed through and may be null or repeated."""
        return docs.select("doc_id", self.column().alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows that score below ``threshold``. Preserves all columns and does not shuffle."""
        return docs.filter(self.column() < threshold)

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in an array."""
        row_idx, term_idx, values = _build_design_matrix(Terms(texts).among(self.terms))
        return sigmoid(
            self.bias
            + np.bincount(row_idx, self.weights[term_idx] * values, len(texts))
        )


def _aggregate_by_digest(df: DataFrame, *group_cols: str) -> Snapshot:
    """Compute the mean ``label`` and minimum id (``holder``) per ``digest`` and ``group_cols``."""
    aggregations = (F.avg("label").alias("label"), F.min("doc_id").alias("holder"))
    return snapshot(df.groupBy("digest", *group_cols).agg(*aggregations))


def _sample_examples(
    texts_df: DataFrame, deduplicated_df: DataFrame, max_rows: int, seed: int
) -> Snapshot:
    """Sample at most ``max_rows`` deduplicated texts, using their digest as ``doc_id``.

    Only rows with a representative id (``holder``) are fetched. The digest distinguishes different
    texts that share that id.
    """
    keyed_df = deduplicated_df.select(
        F.col("digest").alias("doc_id"), "holder", "label"
    )
    sampled_keys = snapshot(sample_by_hash(keyed_df, max_rows, seed))
    representative_ids_df = F.broadcast(
        sampled_keys.rows.select(F.col("holder").alias("doc_id"))
    )
    matched_df = texts_df.join(representative_ids_df, "doc_id", "semi").select(
        text_digest().alias("doc_id"), "text"
    )
    sample = fetch_training_examples(matched_df, sampled_keys.rows.drop("holder"))
    sampled_keys.discard()
    return sample


def _mine_labeling_functions(sample: Snapshot) -> list[LabelingFunction]:
    """Build lexicon labeling functions from terms that distinguish toxic examples from clean ones.

    When a toxic text has a few near-duplicates, all of its rare words look predictive. Keeping only
    each document's highest-support terms filters those out, since abusive terms also occur in
    other documents.
    """
    predictive_df = F.broadcast(
        _select_predictive_terms(sample.rows, LEXICON_PRECISION)
    )
    matches_df = (
        _explode_terms(sample.rows.filter("label > 0.5"))
        .join(predictive_df, "term")
        .distinct()
    )
    candidates_df = top_n_per_group(
        matches_df, ["doc_id"], [F.desc("support"), "term"], NOMINATIONS
    )
    selected_df = candidates_df.groupBy("term").count().filter("count > 1")
    terms = sorted(selected_df.toArrow()["term"].to_pylist())
    sample.discard()
    words = [term for term in terms if not term.endswith("*")]
    stems = [term for term in terms if term.endswith("*")]
    return [
        LexiconLabelingFunction("mined_word", words),
        LexiconLabelingFunction("mined_words", words, min_hits=2),
        LexiconLabelingFunction("mined_stems", stems, min_hits=2),
        LexiconLabelingFunction("mined_terms", terms, min_hits=3),
    ]


def _explode_terms(sample_df: DataFrame) -> DataFrame:
    def extract_terms(texts: pa.Array, label: pa.Array) -> dict:
        return {"label": label, "terms": Terms(texts).listed()}

    terms_df = map_texts(
        sample_df, extract_terms, "label double, terms array<string>", ["text", "label"]
    )
    return terms_df.select("doc_id", "label", F.explode("terms").alias("term"))


def _select_predictive_terms(sample_df: DataFrame, min_precision: float) -> DataFrame:
    """Return ``term, support`` for the top terms by support with mean label >= ``min_precision``."""
    support = F.sum(F.col("label").cast("decimal(7, 6)")).alias("support")
    return (
        _explode_terms(sample_df)
        .groupBy("term")
        .agg(support, F.count("*").alias("n"))
        .filter(
            (F.col("support") > 1.5) & (F.col("support") >= min_precision * F.col("n"))
        )
        .select("term", "support")
        .orderBy(F.desc("support"), "term")
        .limit(MAX_TERMS)
    )


def _fit_classifier(sample: Snapshot) -> tuple[pa.Array, np.ndarray, float]:
    """Fit the classifier and return the positively weighted terms, their weights and the bias."""
    terms = (
        _select_predictive_terms(sample.rows, FEATURE_PRECISION)
        .toArrow()["term"]
        .combine_chunks()
    )

    def extract_features(texts: pa.Array, label: pa.Array) -> dict:
        return {"label": label, "hits": Terms(texts).among(terms)}

    features_df = map_texts(
        sample.rows,
        extract_features,
        "label double, hits array<int>",
        ["text", "label"],
    )
    table = features_df.toArrow().sort_by("doc_id")
    sample.discard()
    labels = table["label"].to_numpy()
    weights = _fit_logistic_regression(
        table["hits"].combine_chunks(), labels, len(terms)
    )
    positive_idx = np.flatnonzero(weights[:-1] > 0)
    return terms.take(positive_idx), weights[positive_idx], float(weights[-1])


def _build_design_matrix(hits: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log-scaled term counts as sparse COO arrays: row indices, term indices and values."""
    terms, offsets = flat_lists(hits)
    row_idx, term_idx, counts = count_pairs(offsets_to_segment_ids(offsets), terms)
    return row_idx, term_idx, np.log2(1 + counts)


def _fit_logistic_regression(
    hits: pa.Array, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Fit elastic-net weights by accelerated projected gradient descent. The bias comes last.

    Term weights are non-negative, so padding a toxic text with harmless words cannot lower its
    score. A synthetic clean example with no terms keeps the bias negative when there is no
    training signal.
    """
    labels = np.append(labels, 0.0)
    bias_column = (
        np.arange(len(labels)),
        np.full(len(labels), n_terms),
        np.ones(len(labels)),
    )
    row_idx, term_idx, values = map(
        np.concatenate, zip(_build_design_matrix(hits), bias_column, strict=True)
    )
    is_term = np.arange(n_terms + 1) < n_terms
    # A diagonal upper bound on the Hessian gives a safe step size for each weight.
    curvature = (
        np.bincount(term_idx, values * np.bincount(row_idx, values)[row_idx]) / 4
        + L2_PENALTY
    )
    weights = lookahead = np.zeros(n_terms + 1)
    for step in range(DESCENT_STEPS):
        errors = sigmoid(np.bincount(row_idx, lookahead[term_idx] * values)) - labels
        penalty = is_term * (L1_PENALTY + L2_PENALTY * lookahead)
        gradient = np.bincount(term_idx, errors[row_idx] * values) + penalty
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_term, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
