"""Tests for order-independent, incrementally updatable multiset hashes."""

import struct
from hashlib import sha256, shake_128

import pytest

from cellweave.llm import multiset_hash
from cellweave.llm.multiset_hash import (
    apply_edits,
    corpus_fingerprint,
    compute_fingerprints,
    estimate_cosine_similarity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import assert_rows, make_df, collect_sorted_rows


def reference_multiset_hash(text: str | None) -> bytes:
    lines = [line.encode() for line in (text or "").split("\n") if line]
    vectors = [struct.unpack("<1024h", shake_128(line).digest(2048)) for line in lines]
    return struct.pack(
        "<1024I", *(sum(lane) % 2**32 for lane in zip([0] * 1024, *vectors))
    )


def make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {k}" for k in range(start, stop))


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    texts = ["a\nb\nb", "b\r\n\r\na\nb\n", "a\nb", "a\na\nb", "a\n" * 65_536, None, ""]
    hashes = [
        digest
        for _, digest in collect_sorted_rows(
            compute_fingerprints(make_documents(spark, enumerate(texts)))
        )
    ]
    assert (
        hashes[0] == hashes[1] == reference_multiset_hash(texts[0])
        and len(set(hashes)) == 5
    )
    assert hashes[5] == hashes[6] == bytes(4096)


def test_apply_edits_updates_fingerprints_incrementally(spark):
    edits = [
        (1, reference_multiset_hash("a\nb\nc"), "d\na", "b"),
        (2, None, "a", None),
        (3, reference_multiset_hash("a"), "", "a"),
    ]
    schema = "doc_id bigint, fingerprint binary, inserted string, deleted string"
    expected = [
        (1, reference_multiset_hash("a\na\nc\nd")),
        (2, reference_multiset_hash("a")),
        (3, reference_multiset_hash("")),
    ]
    assert_rows(apply_edits(make_df(spark, schema, edits)), expected)


def test_corpus_fingerprint_matches_concatenated_edge_case_rows(
    spark, odd_docs, no_docs
):
    concatenated_df = make_documents(
        spark, [(0, "\n".join(text or "" for _, text, _ in EDGE_CASE_ROWS))]
    )
    assert (
        corpus_fingerprint(compute_fingerprints(odd_docs))
        == compute_fingerprints(concatenated_df).first().fingerprint
    )
    assert corpus_fingerprint(compute_fingerprints(no_docs)) == bytes(4096)


@pytest.mark.parametrize("shared", [0, 10, 30, 40])
def test_cosine_similarity_estimates_paragraph_overlap(shared):
    first = reference_multiset_hash(make_paragraphs(0, 40))
    second = reference_multiset_hash(make_paragraphs(40 - shared, 80 - shared))
    assert estimate_cosine_similarity(first, second) == pytest.approx(
        shared / 40, abs=0.1
    )


def test_incremental_update_matches_full_recompute(spark):
    pairs = [
        (make_paragraphs(0, 9), make_paragraphs(1, 10)),
        ("é", make_paragraphs(0, 3)),
        (None, ""),
        ("a", None),
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string, new string",
        [(None, *pair) for pair in pairs],
    )
    expected = []
    for old, new in pairs:
        parts = (
            reference_multiset_hash(old),
            (new or "").encode(),
            reference_multiset_hash(new),
        )
        digests = (sha256(part).hexdigest() for part in parts)
        expected.append(
            (
                None,
                len(old or ""),
                *digests,
                estimate_cosine_similarity(
                    reference_multiset_hash(old), reference_multiset_hash(new)
                ),
            )
        )
    assert_rows(multiset_hash.compare_versions(docs, ["new"]), expected)
