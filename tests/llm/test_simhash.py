"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute force."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cellweave.llm import jobs, simhash
from tests.llm.corpus import NO_BROADCAST, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_rows, make_df, collect_sorted_rows, run_sql, settings


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = {fingerprint: {fingerprint} for _, fingerprint in hashed_rows}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 2:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    rows_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_rows
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (i for i, other in rows_with_id if other in groups[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


def signed(word: int) -> int:
    return word - (word >> 63 << 64)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for base_hash in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))):
        bits = [0, 63, *rng.sample(range(1, 63), 7)]
        flips = (rng.sample(bits, rng.randint(0, 3)) for _ in range(40))
        fingerprints |= {
            base_hash ^ sum(1 << bit for bit in flipped) for flipped in flips
        }
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(signed(fingerprint),) for fingerprint in fingerprints],
    )
    pairs_df = simhash.links(fingerprints_df, distance).selectExpr(
        "least(src, dst)", "greatest(src, dst)"
    )
    assert_rows(pairs_df, [sorted(map(signed, pair)) for pair in expected_pairs])


@pytest.mark.parametrize("plan", [{}, NO_BROADCAST])
def test_edge_case_rows_and_chained_edits_match_brute_force(spark, plan):
    words = generate_text(9, 900).split()
    rows = [*EDGE_CASE_ROWS, *((200 - k, " ".join(words[3 * k :])) for k in range(40))]
    expected = [
        (doc_id, signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 5
    with settings(spark, plan):
        result = simhash.find_near_duplicates(make_documents(spark, rows))
        assert_rows(result.select("doc_id", "fingerprint", "component_id"), expected)


def test_drop_near_duplicates_handles_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).collect() == []


def test_job_matches_brute_force(spark, tiny_dir):
    groups = reference_groups(
        collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", tiny_dir))
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_rows(jobs.simhash_groups(spark, tiny_dir), expected)
