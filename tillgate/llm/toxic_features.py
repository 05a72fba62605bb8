"""Vectorised extraction of dense features for toxicity classification."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillgate.llm.batches import segment_count, bounds_to_segment_ids, flatten_texts
from tillgate.llm.words import (
    Words,
    find_sorted,
    hash_slices,
    words_from_mask,
    hash_with_scope,
)

# Common English insults, counted even when the labelled sample is too small to learn them.
INSULTS = """
asshole bastard bitch clown cretin disgusting dumb dumbass fool garbage idiot idiots imbecile jerk
loser losers moron morons pathetic scum stupid trash ugly useless worthless
"""
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
you your yours yourself du dich dir dein deine euch tu toi ton vous votre tú usted ustedes vosotros
"""
# Leetspeak digits and symbols, and the letters they represent.
_STAND_INS, _MEANT = b"013457@$!", b"oieastasi"

TERM_KINDS = ("word", "stem")
FEATURES = (
    "log_words",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "second_person_density",
    "insult_count",
    "insult_density",
    *(
        f"{kind}_{name}"
        for kind in TERM_KINDS
        for name in ("strongest", "variety", "density")
    ),
    "second_person_proximity",
)

_STEM_BYTES = 6
_DEOBFUSCATION_TABLE = bytes.maketrans(_STAND_INS, _MEANT)


class Lexicon(NamedTuple):
    """Sorted term hashes and their toxicity weights, from 0 to 1."""

    terms: np.ndarray
    weights: np.ndarray


class Terms(NamedTuple):
    """Tokenised texts, lower-cased and with leetspeak normalised to letters."""

    words: Words
    obfuscated: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        data, bounds = flatten_texts(pc.utf8_lower(texts))
        is_letter = _in_byte_range(data, "a", "z") | (data >= 0x80)
        is_alnum = is_letter | _in_byte_range(data, "0", "9")
        # A symbol is part of a word only before an alphanumeric, as in "$tupid" but not "stupid!".
        precedes_alnum = np.append(is_alnum, False)
        precedes_alnum[bounds] = False
        in_word = is_alnum | (_in_byte_set(data, b"@$!*") & precedes_alnum[1:])
        deobfuscated = np.frombuffer(
            data.tobytes().translate(_DEOBFUSCATION_TABLE), np.uint8
        )
        words = words_from_mask(deobfuscated, bounds, in_word)

        word_idx = np.searchsorted(
            words.ends, np.flatnonzero(in_word & ~is_letter), "right"
        )
        n_non_letters = np.bincount(word_idx, minlength=len(words.starts))
        return cls(
            words, (n_non_letters > 0) & (n_non_letters < words.ends - words.starts)
        )

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word and stem hashes of every word. Stems let rare forms share statistics."""
        data, starts, ends, _ = self.words
        stems = hash_slices(data, starts, np.minimum(ends, starts + _STEM_BYTES))
        return self.words.hashes(), ~stems


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with all zeros for null or empty texts."""
    data, bounds = flatten_texts(texts)
    terms = Terms.of(texts)
    hashes = terms.hashes()
    word_bounds = terms.words.bounds
    text_idx = bounds_to_segment_ids(word_bounds)
    n_words = np.maximum(terms.words.counts(), 1)

    def sum_per_text(
        word_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx[word_idx], weights, len(texts))

    def max_per_text(word_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_idx[word_idx], values)
        return maxima

    insults, pronouns = (
        _find_listed_words(word_list, hashes[0])
        for word_list in (INSULTS, SECOND_PERSON)
    )
    columns = [
        np.log(n_words),
        segment_count(_in_byte_range(data, "A", "Z"), bounds)
        / np.maximum(np.diff(bounds), 1),
        segment_count(_in_byte_set(data, b"!?"), bounds) / n_words,
        segment_count(_in_byte_set(data, b".,;:#$%&*"), bounds) / n_words,
        segment_count(terms.obfuscated, word_bounds) / n_words,
        sum_per_text(pronouns) / n_words,
        sum_per_text(insults),
        sum_per_text(insults) / n_words,
    ]
    proximity = max_per_text(
        insults, _inverse_distance_to_targets(insults, pronouns, text_idx)
    )
    for term_hashes in hashes:
        hits, lexicon_idx = find_sorted(lexicon.terms, term_hashes)
        weights = lexicon.weights[lexicon_idx]
        first_idx = np.unique(
            hash_with_scope(term_hashes[hits], text_idx[hits]), return_index=True
        )[1]
        variety = sum_per_text(hits[first_idx], weights[first_idx] ** 2)
        columns += [
            max_per_text(hits, weights),
            variety,
            sum_per_text(hits, weights**2) / n_words,
        ]
        proximity = np.maximum(
            proximity,
            max_per_text(
                hits, weights * _inverse_distance_to_targets(hits, pronouns, text_idx)
            ),
        )
    return np.column_stack([*columns, proximity])


def _find_listed_words(word_list: str, word_hashes: np.ndarray) -> np.ndarray:
    return find_sorted(
        np.sort(Terms.of(pa.array([word_list])).words.hashes()), word_hashes
    )[0]


def _inverse_distance_to_targets(
    word_idx: np.ndarray, target_idx: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return each word's inverse distance to the nearest target in the same text, or 0 if none."""
    if not len(target_idx):
        return np.zeros(len(word_idx))
    nearest = target_idx.take(
        np.searchsorted(target_idx, word_idx) - np.array([[1], [0]]), mode="clip"
    )
    same_text = text_idx[nearest] == text_idx[word_idx]
    return (same_text / np.maximum(np.abs(nearest - word_idx), 1)).max(axis=0)


def _in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for byte in byte_set:
        mask |= data == byte
    return mask
