"""Labeling functions: cheap, noisy heuristics that vote on whether a text is toxic, or abstain.

A term is either a lowercase word or a stem: a prefix of a longer word followed by ``*``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellweave.llm.arrays import to_list_array, tokenize_lowercase, lengths_to_offsets

STEM_LENGTHS = range(4, 8)
# Cap each word's count per text: a second occurrence adds evidence, but a hundredth does not.
MAX_REPEATS = 2


class Terms:
    """Terms extracted from a batch of texts. Each word contributes itself and its stems."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.fill_null("")
        words = tokenize_lowercase(texts)
        text_ids, word_ids, counts = words.bag()
        self._texts, self._words = np.repeat(
            [text_ids, word_ids], np.minimum(counts, MAX_REPEATS), axis=1
        )
        vocabulary = words.vocabulary.cast(pa.string())
        terms = pa.concat_arrays(
            [vocabulary, *(_stems(vocabulary, n) for n in STEM_LENGTHS)]
        )
        encoded = terms.dictionary_encode()
        self._names = encoded.dictionary
        # One row of term ids per distinct word, with -1 where the word has no stem of that length.
        self._forms = (
            encoded.indices.fill_null(-1)
            .to_numpy()
            .reshape(1 + len(STEM_LENGTHS), -1)
            .T
        )

    def listed(self) -> pa.Array:
        """Return the list of terms in each text."""
        term_ids, offsets = self._per_text(self._forms)
        return to_list_array(self._names.take(term_ids), offsets)

    def among(self, lexicon: pa.Array) -> pa.Array:
        """Return, for each text, the ``lexicon`` indices of its matching terms."""
        return to_list_array(*self._per_text(self._places(lexicon)))

    def words_among(self, lexicon: pa.Array) -> np.ndarray:
        """Count the words in each text that match a term in ``lexicon``."""
        in_lexicon = (self._places(lexicon) >= 0).any(axis=1)
        return np.bincount(
            self._texts[in_lexicon[self._words]], minlength=len(self.texts)
        )

    def _places(self, lexicon: pa.Array) -> np.ndarray:
        return np.append(pc.index_in(self._names, lexicon).fill_null(-1), -1)[
            self._forms
        ]

    def _per_text(self, term_ids_by_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matched_idx = np.flatnonzero((term_ids_by_word >= 0).any(axis=1)[self._words])
        term_ids = term_ids_by_word[self._words[matched_idx]]
        text_ids = np.repeat(self._texts[matched_idx], (term_ids >= 0).sum(axis=1))
        return term_ids[term_ids >= 0], lengths_to_offsets(
            np.bincount(text_ids, minlength=len(self.texts))
        )


@dataclass(frozen=True)
class LexiconLabelingFunction:
    """Votes when at least ``min_hits`` words in a text match one of the ``terms``."""

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    says_toxic: bool = True

    def fires(self, terms: Terms) -> np.ndarray:
        """Return a boolean mask of the texts this function votes on."""
        return terms.words_among(pa.array(self.terms, pa.string())) >= self.min_hits


@dataclass(frozen=True)
class RegexLabelingFunction:
    """Votes when a text contains a case-insensitive match for the RE2 ``pattern``."""

    name: str
    pattern: str
    says_toxic: bool = True

    def fires(self, terms: Terms) -> np.ndarray:
        """Return a boolean mask of the texts this function votes on."""
        matches = pc.match_substring_regex(terms.texts, self.pattern, ignore_case=True)
        return matches.to_numpy(zero_copy_only=False)


LabelingFunction = LexiconLabelingFunction | RegexLabelingFunction


def compute_vote_masks(
    texts: pa.Array, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return a bitmask per text, with bit ``j`` set if labeling function ``j`` voted."""
    terms = Terms(texts)
    return sum(
        lf.fires(terms).astype(np.int64) << bit
        for bit, lf in enumerate(labeling_functions)
    )


def _stems(words: pa.Array, length: int) -> pa.Array:
    longer_words = pc.if_else(pc.greater(pc.utf8_length(words), length), words, None)
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(longer_words, 0, length), "*", ""
    )


# Common abusive words, by category.
INSULTS = "clown cretin dimwit fool idiot idiots imbecile jerk loser losers moron morons".split()
CONTEMPT = "brainless despicable disgusting dumb pathetic repulsive stupid vile worthless".split()
DEGRADING = "filth garbage lowlife parasites scum subhuman trash vermin".split()
PROFANITY = "asshole bastard bitch bullshit fuck fucking shit".split()
FRENCH = "abruti connard crétin débile imbécile ordure salaud".split()
GERMAN = "abschaum arschloch drecksau dummkopf trottel versager vollidiot".split()
SPANISH = "asqueroso cabrón escoria estúpido gilipollas idiota imbécil".split()
ABUSE = [*INSULTS, *CONTEMPT, *DEGRADING, *PROFANITY]

DEFAULT_LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    LexiconLabelingFunction("insults", INSULTS),
    LexiconLabelingFunction("contempt", CONTEMPT),
    LexiconLabelingFunction("degrading", DEGRADING),
    LexiconLabelingFunction("profanity", PROFANITY),
    LexiconLabelingFunction("foreign_insults", [*FRENCH, *GERMAN, *SPANISH]),
    LexiconLabelingFunction("varied_abuse", ABUSE, min_hits=2),
    RegexLabelingFunction(
        "name_calling",
        rf"\byou(?:'re| are)?(?: such)?(?: an?)? (?:{'|'.join(ABUSE)})\b",
    ),
    RegexLabelingFunction(
        "threat", r"\b(?:i|we)(?:'ll| will) (?:beat|destroy|hurt|kill) you\b"
    ),
    RegexLabelingFunction(
        "dismissal", r"\b(?:drop dead|get lost|go to hell|nobody likes you|shut up)\b"
    ),
    RegexLabelingFunction(
        "masked_profanity", r"\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[*$]{2}hole)"
    ),
    RegexLabelingFunction(
        "courtesy",
        r"\b(?:best regards|kind regards|much appreciated|thank you)\b",
        False,
    ),
)
