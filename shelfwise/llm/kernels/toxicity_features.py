"""Term counting and dense feature extraction for toxicity classification."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.kernels.arrays import to_list_array
from shelfwise.llm.kernels.words import (
    TokenizedTexts,
    chunks,
    split_batches,
    split_words,
)

# A word's terms are the word itself and its prefixes of these lengths, marked with a hyphen.
STEM_LENGTHS = (4, 6)
# Minimum evidence, in nats, for a term to be included in each tier of the lexicon.
EVIDENCE_TIERS = (4.0, 8.0, 16.0, 32.0, 64.0)
CONTEXT_WINDOW_WORDS = 4
# Cap on the occurrences of a term that are counted from a single text.
MAX_TERM_OCCURRENCES = 8

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves you're u ur "
    "du dich dir dein deine ihr euch tu toi ton ta tes vous votre tú te usted ustedes vosotros"
).split()
# Maps leetspeak characters to letters and removes separators inserted to obfuscate a word.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_PUNCTUATION = f"{string.punctuation}¡¿«»“”„‘’…"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document (``texts``) and occurrence (``uses``) counts by term, fold and label."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        text_indices = words.owners()
        for terms in _iter_words_and_stems(_normalise(words.vocabulary)[0]):
            encoded = terms.dictionary_encode(null_encoding="encode")
            pair_keys = (
                encoded.indices.to_numpy().astype(np.int64)[words.codes] * len(batch)
                + text_indices
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            codes, row_indices = np.divmod(pair_keys, len(batch))
            keys = {
                "code": codes,
                **{name: batch[name].take(row_indices) for name in ("fold", "label")},
            }
            grouped = pa.table(
                {**keys, "uses": counts.clip(max=MAX_TERM_OCCURRENCES)}
            ).group_by([*keys], False)
            codes, *other_columns = grouped.aggregate(
                [("uses", "count"), ("uses", "sum")]
            ).columns
            column_names = ["term", "fold", "label", "texts", "uses"]
            yield from pa.table(
                [encoded.dictionary.take(codes), *other_columns], column_names
            ).to_batches()


def extract_text_features(
    texts: pa.Array, terms: pa.Array, evidence: np.ndarray
) -> pa.Array:
    """Return a feature vector for each text, given lexicon terms and their toxicity evidence."""
    feature_chunks = [
        _compute_features(split_words(texts[rows]), terms, evidence)
        for rows in chunks(texts)
    ]
    return to_list_array(np.vstack(feature_chunks))


def _normalise(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased, punctuation-trimmed, deobfuscated words and a mask of the obfuscated ones."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    is_candidate = pc.or_(
        pc.invert(pc.utf8_is_alpha(trimmed)),
        pc.match_substring_regex(trimmed, _REPEATED_LETTER_PATTERN),
    )
    deobfuscated = pa.array(
        map(_deobfuscate, trimmed.filter(is_candidate).to_pylist()), pa.string()
    )
    normalised = pc.replace_with_mask(trimmed, is_candidate, deobfuscated)
    return normalised, np.asarray(pc.not_equal(normalised, trimmed), bool)


def _deobfuscate(word: str) -> str:
    cleaned = re.sub(r"(.)\1{2,}", r"\1", word.translate(_DEOBFUSCATION_TABLE))
    return cleaned if cleaned.isalpha() and any(map(str.isalpha, word)) else word


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with nulls where a word is too short."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.greater(lengths, 0), words, None)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "-", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _compute_features(
    words: TokenizedTexts, terms: pa.Array, evidence: np.ndarray
) -> np.ndarray:
    vocabulary = words.vocabulary
    text_indices = words.owners()
    word_counts = np.diff(words.bounds)
    normalised, is_obfuscated = _normalise(vocabulary)

    def find_positions(mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(mask, bool)[words.codes])

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(word_counts))

    weights = np.append(evidence, 0.0)
    word_scores, *stem_scores = (
        weights[pc.index_in(forms, terms).fill_null(-1).to_numpy()]
        for forms in _iter_words_and_stems(normalised)
    )
    max_scores = np.max([word_scores, *stem_scores], axis=0)
    hits = [
        count_per_text(find_positions(scores >= tier))
        for scores in (word_scores, max_scores)
        for tier in EVIDENCE_TIERS
    ]

    toxic_positions = find_positions(max_scores >= EVIDENCE_TIERS[1])
    is_second_person = pc.is_in(normalised, pa.array(_SECOND_PERSON_PRONOUNS))
    # Offset positions per text so that a context window never crosses a text boundary.
    pronoun_offsets, toxic_offsets = (
        pos + text_indices[pos] * CONTEXT_WINDOW_WORDS
        for pos in (find_positions(is_second_person), toxic_positions)
    )
    left, right = pronoun_offsets.searchsorted(
        [toxic_offsets - CONTEXT_WINDOW_WORDS, toxic_offsets + CONTEXT_WINDOW_WORDS + 1]
    )
    masks = [
        is_second_person,
        pc.and_(
            pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(normalised), 1)
        ),
        *(
            pc.match_substring_regex(vocabulary, pattern)
            for pattern in ("!", r"\?", "[#$%&*@]")
        ),
        is_obfuscated,
        is_obfuscated & (max_scores > 0),
    ]
    signal_counts = [
        count_per_text(toxic_positions[left < right]),
        *(count_per_text(find_positions(mask)) for mask in masks),
    ]
    rates = np.array([*hits, *signal_counts]) / np.maximum(word_counts, 1)
    # Text length is excluded because trees would use it to memorise individual training examples.
    return np.vstack([rates, hits]).T
