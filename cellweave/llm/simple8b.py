"""Simple-8b word-aligned encoding of 64-bit integers (Anh and Moffat 2010).

The top 4 bits of each 64-bit word select how many values are packed into the remaining 60, starting
at the lowest bits. A value that is negative or needs over 59 bits, such as a label mask of -100, is
escaped: one word stores the escape flag and the high 32 bits, and the next stores the low 32 bits.

Each block of ``BLOCK_VALUES`` values starts on a word boundary, so readers can seek to any block.
"""

import numpy as np

from cellweave.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_VALUES = 1024

_PAYLOAD_BITS = np.uint64(60)
_HALF_BITS = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)
_ESCAPE = np.uint64(1 << 59)
_ONE_VALUE = np.uint64(15 << 60)
# Maximum number of values per word, indexed by the bit width a value requires.
_CAPACITY_BY_BIT_WIDTH = np.array(
    [COUNTS[WIDTHS >= min(bits, 60)].max() for bits in range(66)], np.uint8
)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values``, returning the packed words and the index of each block's first word."""
    codes = values.astype(np.int64).view(np.uint64)
    escaped = np.flatnonzero(codes >= _ESCAPE)
    low_halves = _ONE_VALUE | codes[escaped] & _LOW_HALF
    codes[escaped] = _ESCAPE | codes[escaped] >> _HALF_BITS

    counts = _max_packable_counts(codes)
    starts = _word_starts(counts)
    counts = counts[starts]
    words = np.empty(len(starts), np.uint64)
    for selector, (count, width) in enumerate(
        zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)
    ):
        word_indices = np.flatnonzero(counts == count)
        value_starts = starts[word_indices]
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        for slot in range(count if width and len(word_indices) else 0):
            packed |= codes[value_starts + slot] << np.uint64(slot * width)
        words[word_indices] = packed

    block_starts = np.arange(0, len(codes), BLOCK_VALUES)
    block_offsets = np.searchsorted(starts, block_starts) + np.searchsorted(
        escaped, block_starts
    )
    return (
        np.insert(words, np.searchsorted(starts, escaped) + 1, low_halves),
        block_offsets,
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode a sequence of complete blocks, vectorised over words with the same selector."""
    escape_indices = np.flatnonzero(words >= _ONE_VALUE | _ESCAPE)
    escaped_values = (
        words[escape_indices] << _HALF_BITS | words[escape_indices + 1] & _LOW_HALF
    )
    words = np.delete(words, escape_indices + 1)

    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for selector, (count, width) in enumerate(
        zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)
    ):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = offsets[word_indices]
        packed = words[word_indices]
        for slot in range(count if width and len(word_indices) else 0):
            values[value_starts + slot] = packed >> np.uint64(slot * width) & np.uint64(
                (1 << width) - 1
            )
    values[offsets[escape_indices - np.arange(len(escape_indices))]] = escaped_values
    return values.view(np.int64)


def _max_packable_counts(codes: np.ndarray) -> np.ndarray:
    """Return how many values fit in a word starting at each position, without crossing a block.

    Each window's minimum capacity is computed from two shorter windows. If a selector fits, so do
    all selectors with fewer values, so summing the increments between them gives the count.
    """
    n_blocks = -(-len(codes) // BLOCK_VALUES)
    capacity = np.zeros((n_blocks, BLOCK_VALUES), np.uint8)
    capacity.ravel()[: len(codes)] = _CAPACITY_BY_BIT_WIDTH[
        np.frexp(codes.view(np.int64).astype(np.float64))[1]
    ]
    counts, window = np.ones_like(capacity), 1
    for count in COUNTS[-2::-1].tolist():
        capacity = np.minimum(
            capacity[:, : window - count], capacity[:, count - window :]
        )
        fits = capacity >= count
        if not fits.any():
            break
        counts[:, : capacity.shape[1]] += fits * np.uint8(count - window)
        window = count
    return counts.ravel()[: len(codes)]


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Return each word's start index under greedy packing, processing all blocks in lockstep."""
    is_start = np.zeros(len(counts), bool)
    cursors = np.arange(0, len(counts), BLOCK_VALUES)
    while len(cursors):
        is_start[cursors] = True
        cursors += counts[cursors]
        cursors = cursors[(cursors % BLOCK_VALUES > 0) & (cursors < len(counts))]
    return np.flatnonzero(is_start)
