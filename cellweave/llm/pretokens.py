"""Byte-level pre-tokenization, with a cache that avoids re-encoding repeated words."""

import json
import os
import re
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from cellweave.llm.arrays import (
    SPACE,
    char_classes,
    flatten_to_bytes,
    expand_ranges,
    to_string_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Vocabulary files store these bytes as is and map the rest to code points starting at U+0100.
_IS_PRINTABLE = np.isin(
    range(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
ALPHABET = np.where(_IS_PRINTABLE, range(256), 0xFF + np.cumsum(~_IS_PRINTABLE)).astype(
    "<u2"
)

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_KEY_BYTES = 24
_SLOT_BITS = 20
_POOL_IDS = 1 << 22
# Keys are padded with 0xFF, which never occurs in UTF-8. Row n is the padding for an n-byte word.
_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
# Odd multipliers that mix a key into the high bits of its hash.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

# A flat array of token ids, and the offsets of each text or word into it.
Tokens = tuple[np.ndarray, np.ndarray]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def is_plain_byte_bpe(tokenizer_json: str) -> bool:
    """Return whether a tokenizer only applies byte-level BPE to words from :func:`split_words`."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
    )


def split_words(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Iterable[str] = ()
) -> np.ndarray:
    r"""Return the word offsets in UTF-8 texts, treating each special token as a single word.

    Text between special tokens is split into matches of this pattern::

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """
    spans = _find_special_token_spans(data, offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 4, bool)
    is_hard_boundary[offsets] = is_hard_boundary[spans.ravel()] = True
    classes = char_classes(data)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1 : len(data)] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_space = classes == SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1 : len(data)]
    )
    is_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[: len(data)])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for step, letter in enumerate(suffix, 1):
            starts = starts[
                (data.take(starts + step, mode="clip") == letter)
                & ~is_hard_boundary[starts + step]
            ]
        is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True

    is_boundary[expand_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)[0]] = (
        False
    )
    return np.flatnonzero(is_boundary)


class CachedWordEncoder:
    """Encodes texts word by word, caching the token ids of recently seen words.

    The cache is a fixed-size, direct-mapped table of about 50 MB, keyed by each word's raw bytes.
    False hits are therefore impossible, and a miss only costs a call to ``encode_words``.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], Tokens], special_tokens: Iterable[str]
    ) -> None:
        self._encode_words = encode_words
        self._specials = list(special_tokens)
        self._pool, self._used = np.empty(0, np.int32), 0

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode ``texts`` as token ids and offsets. Null texts produce no tokens."""
        data, offsets = flatten_to_bytes(texts)
        if self._used + len(data) >= len(self._pool):
            self._forget(room=len(data))
        boundaries = split_words(data, offsets, self._specials)
        lengths = np.minimum(np.diff(boundaries), _KEY_BYTES)
        padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
        windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
        keys = windows[boundaries[:-1]].view(np.uint64).reshape(-1, 3) | _PADDING.take(
            lengths, axis=0
        )
        slots = (keys @ _MULTIPLIERS >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

        entries = self._table.take(slots, axis=0)
        # Each reference packs a word's pool offset (high 32 bits) and token count (low 32 bits).
        pool_refs = entries[:, 3].astype(np.int64)
        mismatches = entries[:, :3] != keys
        misses = np.flatnonzero(mismatches[:, 0] | mismatches[:, 1] | mismatches[:, 2])
        pool_refs[misses] = self._learn(to_string_array(data, boundaries).take(misses))
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        self._table[slots[cacheable]] = np.column_stack(
            [keys[cacheable], pool_refs[cacheable].view(np.uint64)]
        )

        positions, word_offsets = expand_ranges(pool_refs >> 32, pool_refs & 0xFFFFFFFF)
        return (
            self._pool.take(positions),
            word_offsets[np.searchsorted(boundaries, offsets)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        dict_encoded = words.dictionary_encode()
        ids, offsets = self._encode_words(dict_encoded.dictionary)
        self._pool[self._used : self._used + len(ids)] = ids
        pool_refs = (self._used + offsets[:-1]) << 32 | np.diff(offsets)
        self._used += len(ids)
        return pool_refs[dict_encoded.indices.to_numpy()]

    def _forget(self, room: int) -> None:
        self._table = np.full((1 << _SLOT_BITS, 4), _PADDING[0, 0])
        self._pool, self._used = np.empty(_POOL_IDS + room, np.int32), 0


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Iterable[str]
) -> np.ndarray:
    longest_first = sorted(
        (token.encode() for token in special_tokens), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    content = data.tobytes()
    text_bounds = pairwise(offsets.tolist()) if longest_first else ()
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(content, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
