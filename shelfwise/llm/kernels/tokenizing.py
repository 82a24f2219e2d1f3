"""Tokenize texts with the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfwise.llm.kernels.words import pretokenize

_WORDS_PER_BATCH = 200
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_ID_LIST_TYPE = pa.list_(pa.uint32())
# Covers every kind of boundary that pretokenize splits on.
_PROBE_TEXT = "It is, as said:\nthe end.\n\nWhy?  Well; it's 12.5% (or so)!\nand more.com,\n of\nthe one"


class BatchTokenizer:
    """Encodes text columns as token ids, treating special tokens in the input as ordinary text.

    Falls back to encoding whole texts if a probe shows that tokens can span word boundaries.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        upper = string.ascii_uppercase
        lower = string.ascii_lowercase
        self._ignores_case_and_spaces = self._ids(f" {upper}") == self._ids(lower)
        self._ends_word = self._word_endings()
        self.by_words = next(
            self._word_by_word(pa.array([_PROBE_TEXT]))
        ).tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text as a little-endian uint32 array."""
        if self.by_words:
            return self._word_by_word(texts)
        return (np.array(self._ids(text.as_py()), "<u4") for text in texts)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        vocabulary, text_chunks = pretokenize(texts)
        if self._ignores_case_and_spaces:
            normalised = pc.ascii_lower(pc.ascii_ltrim(vocabulary, " "))
            vocabulary = pc.if_else(
                pc.string_is_ascii(vocabulary), normalised, vocabulary
            )
        distinct = vocabulary.dictionary_encode()
        ids_by_word = self._encode_distinct(distinct.dictionary).take(distinct.indices)
        for _, words in text_chunks:
            id_lists = words.expand(ids_by_word)
            yield from np.split(
                id_lists.values.to_numpy().astype("<u4"),
                id_lists.offsets[1:-1].tolist(),
            )

    def _word_endings(self) -> np.ndarray | None:
        """Return a mask of end-of-word token ids, if the tokenizer marks them and drops spaces."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not (suffix and self._ignores_case_and_spaces):
            return None
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return (
            is_word_end
            if is_word_end[self._ids(" ".join(_LETTERS))].sum() == len(_LETTERS)
            else None
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, joining alphabetic ones as call overhead dominates for short words."""
        if self._ends_word is None:
            return self._encode_each(words)
        is_alpha = pc.match_substring_regex(words, f"^ ?[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        id_lists = [self._encode_each(words.filter(~is_alpha))]
        alpha_words = words.filter(is_alpha)
        for start in range(0, len(alpha_words), _WORDS_PER_BATCH):
            id_lists.append(
                self._encode_together(alpha_words.slice(start, _WORDS_PER_BATCH))
            )
        return pa.concat_arrays(id_lists).take(
            is_alpha.argsort(kind="stable").argsort()
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one text and split at word ends; encode separately on a count mismatch."""
        text = " ".join(pc.ascii_ltrim(words, " ").to_numpy(zero_copy_only=False))
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), ids)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        id_lists = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            word_batch = (
                words.slice(start, _WORDS_PER_BATCH)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                word_batch, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_lists)
