"""Licence text and notice detection using the Dice coefficient over word bigrams.

A passage is any contiguous span of words, from part of a sentence to a whole document, so a notice
is detected regardless of the surrounding text. Text is tokenised, lowercased and normalised for
spelling. For bigram multisets A (passage) and T (template), Dice is ``2 |A & T| / (|A| + |T|)``.
It can reach a threshold t only if A is between ``t / (2 - t)`` and ``(2 - t) / t`` times the size
of T and their overlap is at least that lower bound. These bounds prune nearly all document-template
pairs with no false negatives.
"""

import heapq
import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.llm import arrays
from cellweave.llm.arrays import (
    count_pairs,
    tokenize_lowercase,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from cellweave.llm.license_templates import DEFAULT_TEMPLATES, Template
from cellweave.llm.tasks import map_texts

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
}
MATCH_SCHEMA = "struct<license: string, dice: double, start: bigint, end: bigint>"

_SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)


class Match(NamedTuple):
    """A passage at code point offsets ``[start, end)`` that matches a template of ``license``."""

    license: str
    dice: float
    start: int
    end: int


class TemplateIndex:
    """Per-template bigram counts and an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[Template], min_dice: float) -> None:
        if not 0 < min_dice <= 1:
            raise ValueError("the least Dice coefficient must be above 0 and at most 1")
        texts = pa.array([template.text for template in templates], pa.string())
        template_words = tokenize_lowercase(texts).vocabulary.to_pylist()
        vocab = sorted(
            {*template_words, *SPELLING_VARIANTS, *SPELLING_VARIANTS.values()}
        )
        word_to_code = {word: code for code, word in enumerate(vocab)}
        self._words = pa.array(vocab, pa.large_string())
        self._word_codes = np.array(
            [*(word_to_code[SPELLING_VARIANTS.get(word, word)] for word in vocab), -1]
        )
        self._licenses = [template.license for template in templates]
        self._min_dice = min_dice

        codes, offsets = self._codes(texts)
        self._bags = [
            Counter(_bigrams(codes[a:b]).tolist()) for a, b in pairwise(offsets)
        ]
        self._sizes = np.array([bag.total() for bag in self._bags])
        if not templates or not self._sizes.all():
            raise ValueError("there must be templates, each of at least two words")
        self._least = self._sizes * min_dice / (2 - min_dice) - 1e-9
        postings = [
            (bigram, t, n)
            for t, bag in enumerate(self._bags)
            for bigram, n in bag.items()
        ]
        self._bigrams, self._holders, self._counts = np.array(sorted(postings)).T.copy()

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return the non-overlapping matches in each text, best first."""
        is_candidate = self._shared_bigrams(texts) >= self._least
        matches = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            matches[i] = self._matches(
                texts[i].as_py(), np.flatnonzero(is_candidate[i])
            )
        return matches

    def _codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's template vocabulary code (-1 if unknown) and the per-text offsets."""
        words = tokenize_lowercase(texts)
        vocab_indices = (
            pc.index_in(words.vocabulary, self._words).fill_null(-1).to_numpy()
        )
        return self._word_codes[vocab_indices][words.codes], words.offsets

    def _shared_bigrams(self, texts: pa.Array) -> np.ndarray:
        """Count shared bigrams per text and template, an upper bound on any passage's overlap."""
        codes, offsets = self._codes(texts)
        bigrams = _bigrams(codes)
        segment_ids = offsets_to_segment_ids(offsets)
        positions = np.flatnonzero(
            (bigrams >= 0) & (segment_ids[:-1] == segment_ids[1:])
        )
        starts = np.searchsorted(self._bigrams, bigrams[positions])
        is_indexed = self._bigrams.take(starts, mode="clip") == bigrams[positions]
        text_ids, starts, counts = count_pairs(
            segment_ids[positions[is_indexed]], starts[is_indexed]
        )
        n_postings = (
            np.searchsorted(self._bigrams, self._bigrams[starts], "right") - starts
        )
        posting_ids, _ = expand_ranges(starts, n_postings)
        overlap = np.minimum(np.repeat(counts, n_postings), self._counts[posting_ids])
        n_shared = np.zeros((len(texts), len(self._bags)), np.int32)
        np.add.at(
            n_shared,
            (np.repeat(text_ids, n_postings), self._holders[posting_ids]),
            overlap,
        )
        return n_shared

    def _matches(self, text: str, candidates: np.ndarray) -> list[Match]:
        """Greedily select non-overlapping matches by margin (shared minus unshared bigrams).

        Only the best passage from each start hit is queued. If it overlaps a better match, it is
        replaced by the best passage that ends before the overlap.
        """
        codes, _ = self._codes(pa.array([text]))
        bigrams = _bigrams(codes)
        positions = np.flatnonzero(bigrams >= 0)
        occurrences = list(
            zip(positions.tolist(), bigrams[positions].tolist(), strict=True)
        )
        matchers = {
            t: _PassageMatcher(occurrences, self._bags[t], self._min_dice)
            for t in candidates
        }
        heap = []
        is_matched = np.zeros(len(codes), bool)
        matches = []

        def push_best_passage(template_id: int, start_hit: int, stop: int) -> None:
            if passage := matchers[template_id].best(start_hit, stop):
                heapq.heappush(
                    heap,
                    (*passage, self._licenses[template_id], template_id, start_hit),
                )

        for template_id, matcher in matchers.items():
            for start_hit in matcher.openings(self._least[template_id]):
                push_best_passage(template_id, start_hit, len(codes))
        while heap:
            _, neg_dice, first, last, license, template_id, start_hit = heapq.heappop(
                heap
            )
            overlap = is_matched[first : last + 1]
            if not overlap.any():
                overlap[:] = True
                matches.append((license, -neg_dice, first, last))
            elif not overlap[0]:
                push_best_passage(template_id, start_hit, first + overlap.argmax())
        if not matches:
            return []
        starts, ends = _word_spans(text)
        return [
            Match(name, dice, int(starts[a]), int(ends[b]))
            for name, dice, a, b in matches
        ]


class _PassageMatcher:
    """Finds the passages that match one template, given a text's ``(position, bigram)`` pairs.

    A hit is a bigram that occurs in the template. Trimming a non-hit from either end of a passage
    improves its score, so only passages that start and end on a hit need to be compared.
    """

    def __init__(
        self, occurrences: list[tuple[int, int]], bag: Counter, min_dice: float
    ) -> None:
        self._size, self._min_dice = bag.total(), min_dice
        self._longest = int(self._size * (2 - min_dice) / min_dice + 1e-9)
        hits = [(position, bigram) for position, bigram in occurrences if bigram in bag]
        self._places = np.array([position for position, _ in hits], np.int64)
        # Hit i exceeds its bigram's template count in passages starting at or before _spent[i].
        self._spent = np.full(len(hits), -1)
        hits_by_bigram = {}
        for hit, (_, bigram) in enumerate(hits):
            previous_hits = hits_by_bigram.setdefault(bigram, [])
            if len(previous_hits) >= bag[bigram]:
                self._spent[hit] = previous_hits[-bag[bigram]]
            previous_hits.append(hit)

    def openings(self, min_hits: float) -> list[int]:
        """Return the start hits that have at least ``min_hits`` hits within the length limit."""
        window_ends = self._places.searchsorted(self._places + self._longest)
        return np.flatnonzero(
            window_ends - np.arange(len(window_ends)) >= min_hits
        ).tolist()

    def best(self, start_hit: int, stop: int) -> tuple[int, float, int, int] | None:
        """Return the best match from ``start_hit`` that ends before word ``stop``, or None.

        The result is ``(-margin, -dice, first word index, last word index)``.
        """
        first = int(self._places[start_hit])
        window = slice(
            start_hit, self._places.searchsorted(min(first + self._longest, stop - 1))
        )
        n_shared = (self._spent[window] < start_hit).cumsum()
        ends = self._places[window] + 1
        total_sizes = ends - first + self._size
        dice = 2 * n_shared / total_sizes
        loss = total_sizes - 3 * n_shared
        candidates = np.flatnonzero(dice >= self._min_dice)
        if not len(candidates):
            return None
        best_idx = candidates[np.lexsort((-dice[candidates], loss[candidates]))[0]]
        return int(loss[best_idx]), -float(dice[best_idx]), first, int(ends[best_idx])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id, license, dice, matches`` for each row, in one pass and without a shuffle.

    ``matches`` lists every :class:`Match`. ``license`` and ``dice`` come from the best match and
    are null if there is none, as for null or empty text. Ties are broken by earliest passage, then
    by lowest licence identifier. ``doc_id`` is only passed through and may be null or duplicated.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates, min_dice))

    def scan_batch(texts: pa.Array) -> dict:
        return {
            "matches": [
                list(map(Match._asdict, matches)) for matches in index.value.scan(texts)
            ]
        }

    best_match = F.get("matches", 0)
    return map_texts(docs, scan_batch, f"matches array<{MATCH_SCHEMA}>").select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def _word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in code points, including sentence-boundary punctuation."""
    sentences = list(_SENTENCE.finditer(text))
    data, offsets = arrays.flatten_to_bytes(pc.utf8_lower(pa.array([text])))
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    in_word = arrays.char_classes(data) <= arrays.NUMBER
    starts, ends = (
        char_offsets[bounds] for bounds in arrays.find_true_runs(in_word, offsets)
    )
    sent_starts, sent_ends = np.array([sentence.span() for sentence in sentences]).T
    first = starts.searchsorted(sent_starts)
    stop = starts.searchsorted(sent_ends)
    has_words = first < stop
    starts[first[has_words]], ends[stop[has_words] - 1] = (
        sent_starts[has_words],
        sent_ends[has_words],
    )
    return starts, ends


def _bigrams(codes: np.ndarray) -> np.ndarray:
    """Pack adjacent word codes into bigram codes, negative if either word is out of vocabulary."""
    return codes[:-1] << 32 | codes[1:]
