"""SimHash near-duplicate detection, using the codewords of a covering code as join keys.

The codewords ("anchors") are those of the length-63 Hamming code plus one free bit: the 64-bit
words whose set bit positions XOR to zero. That XOR is a word's syndrome, and flipping the bit at
that position gives the word's home anchor, so the covering radius is 1. Any word within ``d`` bits
of a fingerprint is within ``1 + d`` bits of its home anchor. Each fingerprint is therefore
replicated to the anchors within ``1 + d`` bits and compared with the fingerprints that have that
home anchor (Afrati, Das Sarma, Menestrina, Parameswaran and Ullman 2012).

At most 64 distinct fingerprints share a home anchor, so there are no hot keys regardless of the
corpus, and the work scales linearly with the number of distinct fingerprints.
"""

from functools import reduce
from itertools import combinations, repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellweave.llm.joins import join_groups, apply_dedup_decisions, text_digest
from cellweave.llm.tasks import text_column
from cellweave.operators.graph.components import edge_components
from cellweave.operators.skew import lookup_join, spread
from cellweave.sources.scratch import materialize, snapshot

BITS = 64
HASH_SEED = 42
COVERING_RADIUS = 1
# A fingerprint has about 33, 680 and 10,600 candidate anchors at distances 1, 2 and 3.
MAX_DISTANCE = 3

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text or one with no words hashes to zero.
    """

    def compute(texts: pa.Array) -> np.ndarray:
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return np.array(
            [_simhash(content, shingle_words) for content in contents], np.int64
        )

    return text_column(compute, "bigint", text)


def links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return ``src, dst`` pairs of distinct fingerprints within Hamming distance ``max_distance``.

    A pair would match at both of its home anchors. It is only compared at the smaller one, so
    replicas whose anchor is greater than their home anchor are dropped before the shuffle.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    with_home_anchor = fingerprints.select(
        "fingerprint", _syndrome("fingerprint").alias("syndrome")
    ).select(
        "*",
        F.expr(
            "if(syndrome = 0, fingerprint, fingerprint ^ shiftleft(1L, syndrome)) AS home"
        ),
    )
    # XORing a word with a mask that has the same syndrome gives an anchor.
    masks = _generate_masks(fingerprints.sparkSession, COVERING_RADIUS + max_distance)
    replicas = (
        spread(with_home_anchor, ["fingerprint"])
        .join(F.broadcast(masks), "syndrome")
        .filter("fingerprint ^ mask <= home")
        .selectExpr("fingerprint ^ mask AS anchor", "fingerprint AS dst")
    )
    by_home_anchor = with_home_anchor.selectExpr("home AS anchor", "fingerprint AS src")
    # A word that differs from an anchor only in the free bit is itself an anchor.
    is_cross_anchor = F.expr(
        f"bit_count(anchor ^ dst) > {COVERING_RADIUS} OR anchor ^ dst = 1"
    )
    return (
        replicas.join(by_home_anchor.hint("shuffle_hash"), "anchor")
        .filter(F.expr("bit_count(src ^ dst)") <= max_distance)
        .filter(is_cross_anchor | (F.col("src") < F.col("dst")))
        .select("src", "dst")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, digest, fingerprint, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.
    Texts without words, including nulls, have fingerprint zero and are linked like any other. Null
    ids sort last, and ties between different texts go to the smaller digest. Rows with the same id
    and text get the same decision.
    """
    hashed_docs = materialize(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    candidate = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    distinct = snapshot(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(candidate).alias("own"), F.count("*").alias("n_rows")
        )
    )
    components = edge_components(links(distinct.rows, max_distance))
    members = snapshot(
        distinct.rows.join(components, F.col("fingerprint") == F.col("id"))
    )
    representatives = members.rows.groupBy("component").agg(
        F.min("own").alias("keeper")
    )
    assignments = lookup_join(members.rows, representatives, ["component"]).select(
        "fingerprint", "keeper"
    )
    duplicate_groups = snapshot(
        distinct.rows.join(assignments, "fingerprint", "left")
        .filter("n_rows > 1 OR keeper IS NOT NULL")
        .select("fingerprint", "n_rows", F.coalesce("keeper", "own").alias("keeper"))
    )
    distinct.discard()
    members.discard()
    representative = F.coalesce("keeper", candidate)
    return join_groups(
        hashed_docs, duplicate_groups, ["fingerprint"], "doc_id", "left"
    ).select(
        "doc_id",
        "digest",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == candidate).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group found by :func:`find_near_duplicates`, preserving all columns."""
    return apply_dedup_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + step : start + step + _SHINGLE_BATCH_SIZE]
            for step in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _syndrome(col_name: str) -> Column:
    """Compute the Hamming syndrome: bit ``k`` is the parity of bits whose index has bit ``k`` set."""
    parities = []
    for k in range(BITS.bit_length() - 1):
        parity_mask = sum(
            1 << position for position in range(BITS) if position >> k & 1
        )
        masked_bits = F.col(col_name).bitwiseAND(
            F.lit(parity_mask - (1 << BITS)).cast("bigint")
        )
        parities.append(F.bit_count(masked_bits) % 2 * (1 << k))
    return reduce(add, parities)


def _generate_masks(spark: SparkSession, radius: int) -> DataFrame:
    """Return each ``mask`` of up to ``radius`` set bits and its ``syndrome`` (max 679,121 rows)."""
    bits = [1 << position for position in range(BITS)]
    masks = [
        sum(set_bits) for n in range(radius + 1) for set_bits in combinations(bits, n)
    ]
    masks_df = spark.createDataFrame(
        pa.table({"mask": np.array(masks, np.uint64).view(np.int64)})
    )
    return masks_df.withColumn("syndrome", _syndrome("mask"))
