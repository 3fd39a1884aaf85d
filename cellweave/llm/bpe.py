"""Byte-level byte-pair encoding (BPE) and decoding using contiguous rank arrays.

Each word is stored as its tokens and the merge rank of each adjacent pair. Each step merges the
lowest-ranked pair and recomputes the two neighbouring ranks, until no mergeable pair remains.
Words with the same token count are batched as rows of a matrix to vectorise the step.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from hashlib import sha256
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    flat_lists,
    to_list_array,
    expand_ranges,
)
from cellweave.llm.pretokens import (
    ALPHABET,
    Tokens,
    CachedWordEncoder,
    is_plain_byte_bpe,
    read_tokenizer,
)
from cellweave.llm.tasks import map_texts

# Scanning is quadratic in word length, so longer words use a heap instead.
MAX_SCANNED_BYTES = 64
NO_RANK = np.iinfo(np.int32).max

_CHAR_TO_BYTE = {chr(code_point): byte for byte, code_point in enumerate(ALPHABET)}


class Vocabulary:
    """A BPE vocabulary: token ``ids``, ``merges`` in rank order, and special tokens."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Iterable[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ) -> None:
        merges = list(merges)
        ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self.specials = dict(special_tokens)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pairs = pd.Index(list(ranks), dtype=np.int64)
        self._ranks = np.array([*ranks.values(), NO_RANK], np.int32)
        self._merged = np.array([ids[left + right] for left, right in merges], np.int32)
        pieces = {token_id: piece for piece, token_id in ids.items()}
        pieces |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._pieces = pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 2)]
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a byte-level BPE file in ``tokenizers`` format, rejecting other tokenizer types."""
        tokenizer_json = read_tokenizer(path)
        if not is_plain_byte_bpe(tokenizer_json):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        config = json.loads(tokenizer_json)
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_level_tokens = {
            token for token in model["vocab"] if _CHAR_TO_BYTE.keys() >= set(token)
        }
        token_bytes = {
            token: bytes(map(_CHAR_TO_BYTE.get, token)) for token in byte_level_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = {piece: model["vocab"][token] for token, piece in token_bytes.items()}
        return cls(
            ids,
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            special_tokens,
        )

    def encoder(self) -> CachedWordEncoder:
        """Create an encoder for full texts."""
        return CachedWordEncoder(self.encode_words, self.specials)

    def encode_words(self, words: pa.Array) -> Tokens:
        """Encode non-empty ``words``, writing merged IDs in place at each word's start offset."""
        data, offsets = flatten_to_bytes(words)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        special_idx = pc.index_in(words, pa.array(list(self.specials), words.type))
        is_special = special_idx.is_valid().to_numpy(zero_copy_only=False)
        ids[starts[is_special]] = np.take(
            [*self.specials.values()], special_idx.drop_null().to_numpy()
        )
        counts[is_special] = 1
        long_word_indices = np.flatnonzero(counts > MAX_SCANNED_BYTES)
        self._merge_by_scanning(ids, starts, counts)
        for i in long_word_indices:
            merged = self._merge_by_heap(ids[starts[i] : offsets[i + 1]])
            ids[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)
        positions, id_offsets = expand_ranges(starts, counts)
        return ids[positions], id_offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each ID sequence, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        empty_piece_id = len(self._pieces) - 1
        pieces = self._pieces.take(
            np.where((ids >= 0) & (ids < empty_piece_id), ids, empty_piece_id)
        )
        data, piece_offsets = flatten_to_bytes(pieces)
        texts = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_by_scanning(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge short words in place. Each merge moves a word to the batch with one fewer token."""
        initial_ranks = self._rank(ids[:-1], ids[1:])
        lengths = np.where(counts <= MAX_SCANNED_BYTES, counts, 0)
        batches = defaultdict(list)
        for width in range(lengths.max(initial=0), 0, -1):
            word_indices = np.flatnonzero(lengths == width)
            positions = starts[word_indices, None] + np.arange(width)
            batches[width].append(
                (word_indices, ids[positions], initial_ranks[positions[:, :-1]])
            )
            word_indices, tokens, ranks = map(
                np.concatenate, zip(*batches.pop(width), strict=True)
            )
            done = ranks.min(axis=1, initial=NO_RANK) == NO_RANK
            ids[starts[word_indices[done], None] + np.arange(width)] = tokens[done]
            counts[word_indices[done]] = width
            if not done.all():
                merged = self._delete_least_boundary(tokens[~done], ranks[~done])
                batches[width - 1].append((word_indices[~done], *merged))

    def _delete_least_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> list[np.ndarray]:
        """Merge the lowest-ranked pair in each row, choosing the leftmost on ties."""
        rows = np.arange(len(tokens))
        merge_pos = ranks.argmin(axis=1)
        tokens[rows, merge_pos + 1] = self._merged[ranks[rows, merge_pos]]
        keep_mask = np.arange(tokens.shape[1]) != merge_pos[:, None]
        tokens = tokens[keep_mask].reshape(len(rows), -1)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), -1)
        for pair_pos in (merge_pos - 1, merge_pos):
            in_bounds = (pair_pos >= 0) & (pair_pos < ranks.shape[1])
            row, left = rows[in_bounds], pair_pos[in_bounds]
            ranks[row, left] = self._rank(tokens[row, left], tokens[row, left + 1])
        return [tokens, ranks]

    def _merge_by_heap(self, ids: np.ndarray) -> list[int]:
        """Apply BPE merges to one long word using a min-heap, skipping stale entries."""
        tokens = ids.tolist()
        ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), NO_RANK]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_RANK)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[removed] = (
                int(self._merged[rank]),
                None,
                NO_RANK,
            )
            next_pos[pos], prev_pos[next_pos[removed]], ranks[pos] = (
                next_pos[removed],
                pos,
                NO_RANK,
            )
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if left >= 0 and right < len(tokens):
                    pair, ranks[left] = tokens[left] << 32 | tokens[right], NO_RANK
                    if pair in self._pairs:
                        ranks[left] = int(self._ranks[self._pairs.get_loc(pair)])
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row as ``doc_id, ids`` without truncation. Null or empty text yields no IDs.

    Special tokens that appear in the text map to their IDs; none are added automatically.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(vocabulary.encoder())

    def encode_batch(texts: pa.Array) -> dict:
        return {"ids": to_list_array(*broadcast_encoder.value.encode(texts))}

    return map_texts(docs, encode_batch, "ids array<int>")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``doc_id, ids`` row to ``doc_id, text``.

    Special tokens are preserved. Null and unknown IDs are skipped; a null list is treated as empty.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array) -> dict:
        return {"text": broadcast_vocab.value.decode(*flat_lists(ids))}

    return map_texts(encoded_df, decode_batch, "text string", inputs=["ids"])


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, for verifying a lossless round trip.

    Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids, decoded`` for each row, even if its
    ``doc_id`` is null or duplicated. Token IDs are hashed as little-endian uint32 values.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, vocabulary.encoder())
    )

    def round_trip_batch(texts: pa.Array) -> dict:
        decoder, encoder = broadcast_codec.value
        ids, offsets = encoder.encode(texts)
        packed_ids = ids.astype("<u4")
        return {
            "ids": to_list_array(ids, offsets),
            "ids_sha256": [
                sha256(packed_ids[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ],
            "decoded": decoder.decode(ids, offsets),
        }

    round_trip_df = map_texts(
        docs, round_trip_batch, "ids array<int>, ids_sha256 string, decoded string"
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    digest_cols = ("ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
    return round_trip_df.select("doc_id", n_tokens, *digest_cols, "ids", "decoded")
