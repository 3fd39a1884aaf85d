"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import json
import random
import struct
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cellweave.llm import bpe, jobs, pretokens
from cellweave.llm.arrays import lengths_to_offsets
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, make_df, collect_sorted_rows, run_sql

# Pre-tokenization edge cases, concatenated at random to build test inputs.
TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b\x00'''sStdmae19²½.,-é数🙂\u0301\u0558",
    *(
        "re",
        "ve",
        "ll",
        "the",
        "aaaa",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "\U0010ffff",
    ),
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file()


def generate_random_texts(n: int) -> list[str]:
    rng = random.Random(n)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(n)
    ]


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def reference_encode(tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encoding_random_texts_matches_reference(vocabulary, tokenizer):
    encoder = vocabulary.encoder()
    for texts in (
        generate_random_texts(20_000),
        generate_random_texts(3_000),
        [""],
        ["a"],
        ["'"],
        [],
    ):
        assert encode_texts(encoder, texts) == reference_encode(tokenizer, texts)


def test_encoding_matches_reference_around_scan_limit(vocabulary, tokenizer):
    lengths = [*range(bpe.MAX_SCANNED_BYTES - 2, bpe.MAX_SCANNED_BYTES + 3), 20_001]
    long_word = "".join(filter(str.isalpha, generate_text(7, 9_000)))
    texts = [
        text[:n]
        for n in lengths
        for text in (long_word, "a" * n, " " * n, "=-" * n, "0" * n)
    ]
    assert encode_texts(vocabulary.encoder(), texts) == reference_encode(
        tokenizer, texts
    )


def test_cache_pressure_does_not_change_token_ids(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(pretokens, "_SLOT_BITS", 3)
    monkeypatch.setattr(pretokens, "_POOL_IDS", 500)
    encoder, prefix = vocabulary.encoder(), "x" * 22
    for seed in range(30):
        texts = [
            generate_text(seed),
            f"{prefix}a {prefix}b {prefix}bc {prefix}bd {prefix}bcd",
        ]
        assert encode_texts(encoder, texts) == reference_encode(tokenizer, texts)


def test_decoding_random_ids_matches_reference(vocabulary, tokenizer):
    rng = random.Random(0)
    candidate_ids = [*range(256), *rng.sample(range(50_256), 100), 50_256, 60_000]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 8)) for _ in range(5_000)]
    decoded = vocabulary.decode(
        np.array(sum(sequences, [])), lengths_to_offsets(list(map(len, sequences)))
    )
    assert decoded.to_pylist() == tokenizer.decode_batch(
        sequences, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    lowercase_config = json.loads(pretokens.read_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="not a plain"):
        bpe.Vocabulary.from_file(str(tmp_path / "other.json"))


def test_round_trip_handles_edge_cases_and_empty_input(odd_docs, no_docs, vocabulary):
    decoded_df = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    assert_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    )
    assert bpe.encode_and_decode(no_docs, vocabulary).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    df = make_df(
        spark,
        "doc_id bigint, ids array<bigint>",
        [(1, None), (2, [64, None, -1, 2**40])],
    )
    assert_rows(bpe.decode(df, vocabulary), [(1, ""), (2, "a")])


def test_round_trip_job_digests_match_reference(spark, corpus_dir, tokenizer):
    doc_ids, texts = zip(
        *collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", corpus_dir))
    )
    encoded_rows = [
        (doc_id, len(tokens), struct.pack(f"<{len(tokens)}I", *tokens), text.encode())
        for doc_id, text, tokens in zip(
            doc_ids, texts, reference_encode(tokenizer, texts)
        )
    ]
    expected = [
        (*row[:2], *(sha256(data).hexdigest() for data in row[2:]))
        for row in encoded_rows
    ]
    assert_rows(jobs.bpe_round_trip(spark, corpus_dir), expected)
