"""Corpus jobs. Each applies one operator to a full table under ``data_dir`` and returns a report.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``pages`` (page_id, url, html), each a Parquet file or directory ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm import (
    bpe,
    exact_dedup,
    mixing,
    multiset_hash,
    simhash,
    token_files,
    warc,
)
from cellweave.llm.license_templates import DEFAULT_TEMPLATES, read_templates
from cellweave.llm.licenses import scan_licenses
from cellweave.llm.quality import QualityModel
from cellweave.llm.toxicity import ToxicityModel
from cellweave.llm.training import Fold
from cellweave.llm.warc_format import CorruptArchiveError
from cellweave.sources.folders import join_path
from cellweave.sources.scratch import new_scratch_path, scratch_scope
from cellweave.sources.tables import table_path

QUALITY_HOLDOUT_FOLD = Fold(2, of=4)
TOXICITY_HOLDOUT_FOLD = Fold(0, of=5)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
EOS_TOKEN_ID = 2


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, make them seekable, and read each record via the index."""
    seekable_dir = join_path(output_dir or new_scratch_path(spark), "archives")
    with scratch_scope(spark):
        staging_dir = new_scratch_path(spark)
        warc.write_archives(_read(spark, data_dir, "pages"), staging_dir)
        failure = (
            warc.normalise(spark, staging_dir, seekable_dir)
            .filter("error IS NOT NULL")
            .first()
        )
    if failure:
        raise CorruptArchiveError(f"{failure.archive}: {failure.error}")
    records = warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def normalise_archives(
    spark: SparkSession, data_dir: str, output_dir: str, *, level: int = 6
) -> DataFrame:
    """Rewrite a directory of gzipped WARC files with one member per record and a sidecar index."""
    warc.normalise(spark, data_dir, output_dir, level).write.parquet(
        join_path(output_dir, "_report")
    )
    return spark.read.parquet(join_path(output_dir, "_report"))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Write all documents as Simple-8b token files, and read back their offsets and checksums."""
    tokens_dir = join_path(output_dir or new_scratch_path(spark), "tokens")
    token_files.write_documents(
        _read(spark, data_dir, "documents"), tokens_dir, end_id, tokenizer
    )
    token_ids = token_files.read_ids(spark, tokens_dir, as_uint32=True)
    return token_ids.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score document quality with a factorisation machine, holding out one fold of labels."""
    docs = _read(spark, data_dir, "documents")
    train_labels = QUALITY_HOLDOUT_FOLD.others(
        _read(spark, data_dir, "labels"), "quality"
    )
    model = QualityModel.fit(docs, train_labels, metadata=["n_chars"])
    return _select_predictions(model.score(docs), QUALITY_HOLDOUT_FOLD, threshold)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Plan a source mix by entropy balancing and report the sampled word count per document."""
    weight_fn = mixing.cyclic_weights(SOURCE_WEIGHTS)
    plan = mixing.plan_mix(
        _read(spark, data_dir, "documents"), weight_fn, share, max_copies
    )
    n_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_words, "source", "rate", "copies"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates by SimHash, using each cluster's minimum ID as its component ID."""
    docs = _read(spark, data_dir, "documents")
    clusters = simhash.find_near_duplicates(docs, shingle_words, max_distance)
    fingerprint_hex = F.lpad(_to_hex("fingerprint"), 16, "0")
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Score document toxicity with weak supervision, holding out one fold of labels."""
    docs = _read(spark, data_dir, "documents")
    train_labels = TOXICITY_HOLDOUT_FOLD.others(
        _read(spark, data_dir, "labels"), "toxic"
    )
    return _select_predictions(
        ToxicityModel.fit(docs, train_labels).score(docs),
        TOXICITY_HOLDOUT_FOLD,
        threshold,
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent, incrementally updatable hash of each document's paragraphs."""
    return multiset_hash.compute_fingerprints(_read(spark, data_dir, "documents"))


def license_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    templates: str | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Detect licence texts and notices; ``templates`` is a directory of additional templates."""
    all_templates = [
        *DEFAULT_TEMPLATES,
        *(read_templates(templates) if templates else []),
    ]
    return scan_licenses(_read(spark, data_dir, "documents"), all_templates, min_dice)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token IDs and decoded text."""
    docs = _read(spark, data_dir, "documents")
    vocabulary = bpe.Vocabulary.from_file(tokenizer)
    return bpe.encode_and_decode(docs, vocabulary).drop("ids", "decoded")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates by text, marking the largest ID in each group as the one to keep."""
    decisions = exact_dedup.find_exact_duplicates(_read(spark, data_dir, "documents"))
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        _to_hex("digest").alias("text_sha256"),
    )


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _select_predictions(
    scores: DataFrame, holdout_fold: Fold, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", holdout_fold.holds().alias("held_out"), "score", predicted
    )


def _to_hex(column: str) -> Column:
    return F.lower(F.hex(column))
