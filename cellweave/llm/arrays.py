"""Vectorised text utilities over flat arrays of bytes, character classes and words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

LETTER, NUMBER, SPACE, OTHER, _UNKNOWN = range(5)

# Use the tokenizers library's regex engine so character classes match its Unicode version.
_CHAR_CLASS_REMOVERS = {
    char_class: normalizers.Replace(Regex(pattern), "")
    for char_class, pattern in {
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
        SPACE: r"\s",
    }.items()
}
_char_class_cache = np.full(0x110000, _UNKNOWN, np.uint8)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: ``codes`` holds each word's ``vocabulary`` index, in text order.

    The words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def bag(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as parallel arrays of text index, word code and count."""
        return count_pairs(offsets_to_segment_ids(self.offsets), self.codes)


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase each text and split it into alphanumeric tokens."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    is_alnum = char_classes(data) <= NUMBER
    starts, ends = find_true_runs(is_alnum, offsets)
    encoded = to_string_array(
        data[is_alnum], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def char_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 ``data`` to the class of the character it belongs to."""
    lookup_table = _classify_code_points(np.arange(128)).tobytes() + bytes(
        [OTHER] * 128
    )
    classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for byte_offset in range(1, width):
            code_points = code_points << 6 | data[starts + byte_offset] & 0x3F
        multibyte_classes = _classify_code_points(code_points)
        for byte_offset in range(width):
            classes[starts + byte_offset] = multibyte_classes
    return classes


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    blobs = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from valid UTF-8; the inverse of :func:`flatten_to_bytes`."""
    return to_binary_array(data, offsets).view(pa.large_string())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``values`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_list_array`, treating null lists as empty and dropping null elements."""
    values = column.flatten()
    offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    if values.null_count:
        offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return values.drop_null().to_numpy(), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of all ranges and the offsets that delimit them."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype or values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with their counts."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    for code_point in set(
        code_points[_char_class_cache[code_points] == _UNKNOWN].tolist()
    ):
        matches = (
            char_class
            for char_class, remover in _CHAR_CLASS_REMOVERS.items()
            if not remover.normalize_str(chr(code_point))
        )
        _char_class_cache[code_point] = next(matches, OTHER)
    return _char_class_cache[code_points]
