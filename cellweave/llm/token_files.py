"""Read and write token ids as Simple-8b encoded files, sorted by ``doc_id`` ascending.

A dataset is a folder of shards and a Parquet ``_manifest`` that lists them in order. It is
complete once the manifest exists. A shard is a sequence of little-endian 64-bit integers::

    MAGIC | packed words | word offset of each block, then the word count
          | id of each document | token offset of each document, then the token count
          | block count, document count, count of leading null ids, MAGIC
"""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from cellweave.llm import simple8b
from cellweave.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    flat_lists,
    to_list_array,
    lengths_to_offsets,
)
from cellweave.llm.pretokens import (
    ALPHABET,
    Tokens,
    CachedWordEncoder,
    is_plain_byte_bpe,
    read_tokenizer,
)
from cellweave.llm.storage import create_file, open_file, create_output_folder
from cellweave.llm.tasks import Batches, map_batches, slice_batches
from cellweave.operators.skew import get_shuffle_partitions
from cellweave.sources.folders import join_path, to_absolute_uri

MAGIC = int.from_bytes(b"S8BTOK01", "little")
MANIFEST = "_manifest"
# A shard is closed after the batch that reaches either limit, so it may exceed them.
SHARD_TOKENS = 1 << 27
SHARD_DOCUMENTS = 1 << 22

_READ_TOKENS = 1 << 19
_WORDS_PER_LINE = 64
# Rows with the same id are sorted by a prefix of this many characters or tokens, then by a content
# hash. Compared with using the full content, this keeps the range partitioning sample small.
_HEADER_BYTES = 16

# Document ids, flattened token ids and token offsets for a batch of documents.
TokenBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class LibraryEncoder:
    """Encodes texts with the tokenizers library, without truncating, padding or adding tokens.

    A byte-level tokenizer encodes each word independently, so only uncached words are passed to
    the library. Other tokenizers receive the full texts.
    """

    def __init__(self, path: str | None = None) -> None:
        tokenizer_json = read_tokenizer(path)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.encode: Callable[[pa.Array], Tokens] = self._encode_whole
        if is_plain_byte_bpe(tokenizer_json):
            vocabulary = self._tokenizer.get_vocab()
            added_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            self._specials = pa.array(added_tokens, pa.large_string())
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self.encode = CachedWordEncoder(self._encode_words, added_tokens).encode

    def _encode_whole(self, texts: pa.Array) -> Tokens:
        return _encode_texts(self._tokenizer, texts.fill_null("").to_pylist())

    def _encode_words(self, words: pa.Array) -> Tokens:
        """Map pre-tokenized words to the byte-level alphabet and run the BPE model directly."""
        if pc.is_in(words, self._specials).true_count:
            return self._encode_whole(words)
        word_tokenizer = Tokenizer(self._tokenizer.model)
        word_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        data, offsets = flatten_to_bytes(words)
        mapped_text = (
            np.insert(ALPHABET[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        line_bounds = [
            *(offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_LINE],
            len(mapped_text),
        ]
        ids, _ = _encode_texts(
            word_tokenizer,
            [mapped_text[start:stop] for start, stop in pairwise(line_bounds)],
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


class ShardReader:
    """Random-access reader for one shard. Only the footer tables are read on open."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        n_words = stream.seek(0, io.SEEK_END) // 8
        trailer = self._read(max(n_words - 4, 0), n_words).tolist()
        if n_words < 7 or trailer[-1] != MAGIC:
            raise ValueError("not a whole token shard")
        n_blocks, n_docs, n_null_ids, _ = trailer
        tables = self._read(n_words - 6 - n_blocks - 2 * n_docs, n_words - 4)
        self._blocks, ids, self.offsets = np.split(
            tables, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_ids = pa.array(ids, mask=np.arange(n_docs) < n_null_ids)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, decoding only the blocks that contain them."""
        first_block, offset = divmod(start, simple8b.BLOCK_VALUES)
        words = self._read(
            self._blocks[first_block], self._blocks[-(-stop // simple8b.BLOCK_VALUES)]
        )
        return simple8b.unpack(words.view("<u8"))[offset : offset + stop - start]

    def _read(self, start: int, stop: int) -> np.ndarray:
        self._stream.seek(8 * start)
        return np.frombuffer(self._stream.read(8 * (stop - start)), "<i8")


def write_documents(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write to a new ``folder``, and return the manifest.

    Sorting happens before tokenization because texts are smaller than their token ids. A null or
    empty text encodes to just ``end_id``. Every row is written, null ids first. Ties on ``doc_id``
    are broken by the first 16 characters of the text, then by XXH64. Rows with the same id are
    spread across tasks even if they are exact duplicates.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(LibraryEncoder(tokenizer_path))

    def tokenize(texts: pa.Array) -> Tokens:
        ids, offsets = encoder.value.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return _write(
        docs,
        "text",
        F.substring("text", 1, _HEADER_BYTES),
        tokenize,
        folder,
        shard_tokens,
    )


def write_ids(
    encoded_df: DataFrame, folder: str, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Like :func:`write_documents`, for ``doc_id, ids`` rows of arbitrary 64-bit integers."""
    return _write(
        encoded_df,
        "ids",
        F.slice("ids", 1, _HEADER_BYTES),
        flat_lists,
        folder,
        shard_tokens,
    )


def read_ids(spark: SparkSession, folder: str, as_uint32: bool = False) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ``start`` is its global token offset.

    With ``as_uint32``, ``ids`` is a blob of little-endian unsigned 32-bit integers, not an array.
    """
    folder = to_absolute_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(join_path(folder, entry["shard"])) as stream:
                yield from _read_shard(ShardReader(stream), entry["start"], as_uint32)

    manifest_df = spark.read.parquet(join_path(folder, MANIFEST)).select(
        "shard", "start"
    )
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    ids_type = "binary" if as_uint32 else "array<bigint>"
    return map_batches(
        partitioned_df,
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Tokens:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    offsets = lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))
    ids = chain.from_iterable(encoding.ids for encoding in encodings)
    return np.fromiter(ids, np.int32, offsets[-1]), offsets


def _read_shard(shard: ShardReader, shard_start: int, as_uint32: bool) -> Batches:
    batch_starts = np.flatnonzero(
        np.diff(shard.offsets[1:] // _READ_TOKENS, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts, len(shard.doc_ids)]):
        offsets = shard.offsets[start : stop + 1]
        ids = shard.tokens(offsets[0], offsets[-1])
        batch_offsets = offsets - offsets[0]
        columns = {
            "doc_id": shard.doc_ids[start:stop],
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": (
                to_binary_array(ids.astype("<u4"), batch_offsets)
                if as_uint32
                else to_list_array(ids, batch_offsets)
            ),
        }
        yield pa.record_batch(columns)


def _write(
    df: DataFrame,
    column: str,
    sort_prefix: Column,
    tokenize: Callable[[pa.Array], Tokens],
    folder: str,
    shard_tokens: int,
) -> DataFrame:
    spark = df.sparkSession
    folder = create_output_folder(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        token_batches = (
            (batch["doc_id"], *tokenize(batch[column]))
            for batch in slice_batches(batches)
        )
        for shard_index, first_batch in zip(count(), token_batches):
            name = f"part-{TaskContext.get().partitionId():07d}-{shard_index:05d}.s8b"
            with create_file(join_path(folder, name)) as stream:
                stats = _write_shard(
                    stream,
                    _take_shard_batches(
                        chain([first_batch], token_batches), shard_tokens
                    ),
                )
            yield pa.RecordBatch.from_pylist([{"shard": name, **stats}])

    # The order of exact duplicates is irrelevant, so split them by source partition to avoid skew.
    tiebreakers = {
        "opening": sort_prefix,
        "hash": F.xxhash64(column),
        "origin": F.spark_partition_id(),
    }
    sorted_df = (
        df.select(F.col("doc_id").cast("bigint"), column)
        .withColumns(tiebreakers)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers, column)
        .drop(*tiebreakers)
    )
    shards_df = map_batches(
        sorted_df, write_partition, "shard string, n_docs bigint, n_tokens bigint"
    )
    # The unpartitioned window is cheap because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df.withColumn("start", start).write.parquet(join_path(folder, MANIFEST))
    return spark.read.parquet(join_path(folder, MANIFEST))


def _take_shard_batches(
    token_batches: Iterable[TokenBatch], shard_tokens: int
) -> Iterator[TokenBatch]:
    n_docs = n_tokens = 0
    for doc_ids, ids, offsets in token_batches:
        yield doc_ids, ids, offsets
        n_docs = n_docs + len(doc_ids)
        n_tokens = n_tokens + len(ids)
        if n_docs >= SHARD_DOCUMENTS or n_tokens >= shard_tokens:
            return


def _write_shard(
    stream: BinaryIO, token_batches: Iterable[TokenBatch]
) -> dict[str, int]:
    block_starts, doc_id_chunks, lengths = [], [], []

    def write_int64s(values: Iterable[int]) -> None:
        stream.write(np.asarray(values).astype("<i8").tobytes())

    def write_blocks(ids: np.ndarray) -> None:
        words, word_offsets = simple8b.pack(ids)
        block_starts.append(stream.tell() // 8 + word_offsets)
        write_int64s(words)

    write_int64s([MAGIC])
    remainder = np.empty(0, np.int64)
    for doc_ids, ids, offsets in token_batches:
        # Copy the ids, because a slice would keep the whole batch's texts in memory.
        doc_id_chunks.append(doc_ids.take(np.arange(len(doc_ids))))
        lengths.append(np.diff(offsets))
        ids = np.concatenate([remainder, ids])
        full_blocks, remainder = np.split(
            ids, [len(ids) - len(ids) % simple8b.BLOCK_VALUES]
        )
        write_blocks(full_blocks)
    write_blocks(remainder)

    doc_ids = pa.concat_arrays(doc_id_chunks)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    block_offsets = np.concatenate([*block_starts, [stream.tell() // 8]])
    for table in (block_offsets, doc_ids.fill_null(0), offsets):
        write_int64s(table)
    write_int64s([len(block_offsets) - 1, len(doc_ids), doc_ids.null_count, MAGIC])
    return {"n_docs": len(doc_ids), "n_tokens": int(offsets[-1])}
