"""Tests for Simple-8b encoding and the token file format that uses it."""

import io
import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from xxhash import xxh64_digest

from cellweave.llm import jobs, simple8b, token_files
from cellweave.llm.simple8b import BLOCK_VALUES
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.test_bpe import encode_texts, reference_encode, generate_random_texts
from tests.support import assert_rows, make_df, collect_sorted_rows, run_sql

SELECTORS = list(zip(simple8b.COUNTS.tolist(), simple8b.WIDTHS.tolist()))


def generate_bit_width_runs(seed: int, widths: list[int]) -> np.ndarray:
    rng = np.random.default_rng(seed)
    runs = zip(rng.choice(widths, 200), rng.choice([1, 2, 5, 70, 400], 200))
    return np.concatenate([rng.integers(0, 1 << int(bits), n) for bits, n in runs])


def reference_simple8b_encode(values: list[int]) -> list[int]:
    words, offset = [], 0
    while offset < len(values):
        remaining = min(len(values) - offset, BLOCK_VALUES - offset % BLOCK_VALUES)
        for selector, (n, bits) in enumerate(SELECTORS):
            if n <= remaining and max(values[offset : offset + n]) < 1 << bits:
                payload = sum(
                    value << bits * k
                    for k, value in enumerate(values[offset : offset + n])
                )
                words.append(selector << 60 | payload)
                offset += n
                break
    return words


@pytest.mark.parametrize("seed", range(3))
def test_pack_matches_greedy_reference(seed):
    values = generate_bit_width_runs(seed, [0, 0, *range(33), 58])
    words, _ = simple8b.pack(values)
    assert words.tolist() == reference_simple8b_encode(values.tolist())
    assert np.array_equal(simple8b.unpack(words), values)


def test_every_selector_is_used():
    for selector, (n, bits) in enumerate(SELECTORS):
        values = np.full(n, (1 << min(bits, 59)) - 1)
        (word,), _ = simple8b.pack(values)
        assert word >> 60 == selector
        assert np.array_equal(simple8b.unpack(np.array([word])), values)


def test_escaped_values_round_trip_and_blocks_decode_independently():
    values = generate_bit_width_runs(9, [0, 3, 16])
    extremes = [-100, -1, 2**59 - 1, 2**59, 2**63 - 1, -(2**63)]
    values[::97] = np.resize(extremes, len(values[::97]))
    values[BLOCK_VALUES - 1 : BLOCK_VALUES + 2] = -1
    words, block_offsets = simple8b.pack(values)
    blocks = [simple8b.unpack(block) for block in np.split(words, block_offsets[1:])]
    assert {len(block) for block in blocks[:-1]} == {BLOCK_VALUES}
    assert np.array_equal(np.concatenate(blocks), values)


def test_empty_array_round_trips():
    assert len(simple8b.unpack(simple8b.pack(np.array([], np.int64))[0])) == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name, tokenizer):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    texts = generate_random_texts(5_000)
    expected = reference_encode(tokenizer.from_file(path), texts)
    assert encode_texts(token_files.LibraryEncoder(path), texts) == expected


@pytest.mark.parametrize(
    "texts", [[""], [text.replace("<|", "<") for text in generate_random_texts(5_000)]]
)
def test_encoding_without_special_tokens_matches_reference(tokenizer, texts):
    encoder = token_files.LibraryEncoder()
    unicode_text = "".join(map(chr, range(0x900)))
    for batch in (texts, texts, [unicode_text]):
        assert encode_texts(encoder, batch) == reference_encode(tokenizer, batch)


def test_edge_case_rows_are_written_in_order(spark, odd_docs, tokenizer, tmp_path):
    token_files.write_documents(odd_docs, str(tmp_path), end_id=2)
    ordered = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    ids = [
        [*tokens, 2]
        for tokens in reference_encode(tokenizer, [row[1] or "" for row in ordered])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(token_ids), token_ids)
        for row, offset, token_ids in zip(ordered, offsets, ids)
    ]
    assert_rows(token_files.read_ids(spark, str(tmp_path)), expected)


def test_null_id_rows_are_distributed_across_tasks_in_order(spark, tokenizer, tmp_path):
    def get_sort_key(text: str) -> tuple[str, int]:
        return text[:16], int.from_bytes(xxh64_digest(text.encode(), 42), signed=True)

    texts = sorted(
        (f"{k % 2} is how this text opens, {k} its end" for k in range(600)),
        key=get_sort_key,
    )
    docs = make_df(
        spark, "doc_id bigint, text string", [(None, text) for text in reversed(texts)]
    )
    manifest = collect_sorted_rows(
        token_files.write_documents(docs, str(tmp_path), end_id=2)
    )
    assert max(n_docs for _, n_docs, *_ in manifest) < len(texts) / 3
    stored = collect_sorted_rows(
        token_files.read_ids(spark, str(tmp_path)).select("start", "ids")
    )
    assert [ids for _, ids in stored] == [
        (*ids, 2) for ids in reference_encode(tokenizer, texts)
    ]


def test_duplicate_rows_do_not_cause_partition_skew(spark, tokenizer, tmp_path):
    docs = spark.range(0, 1600, 1, 16).selectExpr(
        "7 AS doc_id", "'the same again' AS text"
    )
    manifest = collect_sorted_rows(
        token_files.write_documents(docs, str(tmp_path), end_id=2)
    )
    assert max(n_docs for _, n_docs, *_ in manifest) <= 400
    ids = [*tokenizer.encode("the same again").ids, 2]
    expected = [(7, k * len(ids), len(ids), ids) for k in range(1600)]
    assert_rows(token_files.read_ids(spark, str(tmp_path)), expected)


def test_shards_roll_over_and_allow_random_access(spark, tmp_path):
    lengths = [700_000, 0, 700_000, 5, 700_000]
    rows = [(7, [k, -100, *range(n)]) for k, n in enumerate(lengths)] + [
        (8, None),
        (9, []),
    ]
    encoded_df = make_df(spark, "doc_id bigint, ids array<bigint>", rows)
    manifest = collect_sorted_rows(
        token_files.write_ids(encoded_df, str(tmp_path), shard_tokens=1000)
    )
    assert len(manifest) >= 3 and sum(row[1] for row in manifest) == len(rows)
    stored_df = token_files.read_ids(spark, str(tmp_path))
    assert_rows(stored_df.filter("doc_id > 7").select("ids"), [([],)] * 2)
    content = (tmp_path / manifest[0][0]).read_bytes()
    assert token_files.ShardReader(io.BytesIO(content)).tokens(5002, 5005).tolist() == [
        5000,
        5001,
        5002,
    ]
    with pytest.raises(ValueError, match="not a whole"):
        token_files.ShardReader(io.BytesIO(content[:-8]))


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(
    spark, no_docs, tmp_path
):
    token_files.write_documents(no_docs, str(tmp_path), end_id=2)
    assert token_files.read_ids(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        token_files.write_documents(no_docs, str(tmp_path), end_id=2)


def test_job_checksums_match_reference_tokenizer(spark, corpus_dir, tokenizer):
    doc_ids, texts = zip(
        *collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", corpus_dir))
    )
    ids = [[*tokens, 2] for tokens in reference_encode(tokenizer, texts)]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)) for token_ids in ids
    ]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_rows(jobs.token_file_round_trip(spark, corpus_dir), expected)
