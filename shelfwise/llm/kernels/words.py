"""Split a text column into words so that expensive operations run once per distinct word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
LARGE_BATCH_BYTES = 16 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

# Byte class lookup tables. A word is a run of bytes of one non-zero class; 0 is ASCII whitespace.
BY_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
BY_SPACE_AND_PUNCTUATION = bytes(
    2 if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(BY_SPACE)
)
# UTF-8 lead bytes of characters that cannot be Unicode whitespace.
_SURELY_VISIBLE = np.array(
    [b > 0x20 and b not in b"\xc2\xe1\xe2\xe3" for b in range(256)]
)
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
_CLOSES_WORD = bytes(chr(byte) in ".,;:!?\n" for byte in range(256))


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words of several texts. Text ``i`` starts at ``bounds[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each word."""
        return hash_strings(pc.utf8_lower(self.vocabulary))[self.codes]

    def expand(self, lookup: pa.ListArray) -> pa.ListArray:
        """Look up each word's list by vocabulary index and concatenate the lists per text."""
        word_lists = lookup.take(self.codes)
        return pa.ListArray.from_arrays(
            word_lists.offsets.take(self.bounds), word_lists.values
        )


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices, each with about ``CHUNK_BYTES`` of text or one longer text."""
    # Add a per-row overhead, since even short texts produce fixed-size results.
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 256
    starts = np.unique((sizes.cumsum() - sizes) // CHUNK_BYTES, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into :func:`chunks` based on its ``text`` column."""
    return (
        batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about ``LARGE_BATCH_BYTES``, for steps that deduplicate across texts."""
    buffered: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffered)
        buffered.clear()
        return combined

    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= LARGE_BATCH_BYTES:
            yield flush()
    if buffered:
        yield flush()


def split_words(texts: pa.Array, class_table: bytes = BY_SPACE) -> TokenizedTexts:
    """Split non-null texts into words."""
    return split_words_with_offsets(texts, class_table)[0]


def split_words_with_offsets(
    texts: pa.Array, class_table: bytes = BY_SPACE
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Split texts into words and return each word's start and end byte offsets within its text."""
    data, offsets = _get_utf8_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    encoded = _split_at_offsets(data, boundaries).take(word_indices).dictionary_encode()
    text_bounds = np.searchsorted(boundaries[word_indices], offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(text_bounds))
    words = TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), text_bounds)
    return (
        words,
        boundaries[word_indices] - text_starts,
        boundaries[word_indices + 1] - text_starts,
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, list[tuple[slice, TokenizedTexts]]]:
    """Split texts losslessly at boundaries that word-based tokenizers also split on.

    Splits occur before a space that precedes a word, around a newline that precedes a word, and
    between a letter and closing punctuation. Returns a shared vocabulary and the pre-tokens of
    each of the texts' :func:`chunks`.
    """
    row_slices = list(chunks(texts))
    pretokens = []
    text_bounds = []
    for row_slice in row_slices:
        data, offsets = _get_utf8_buffers(texts[row_slice])
        boundaries = _find_token_boundaries(data, offsets)
        # Append an empty pre-token so that a chunk with no text is not skipped below.
        pretokens.append(_split_at_offsets(data, np.append(boundaries, len(data))))
        text_bounds.append(np.searchsorted(boundaries, offsets))
    encoded = pa.chunked_array(pretokens).dictionary_encode().chunks
    vocabulary = encoded[-1].dictionary
    words = [
        TokenizedTexts(vocabulary, chunk.indices.to_numpy(), bounds)
        for chunk, bounds in zip(encoded, text_bounds)
    ]
    return vocabulary, list(zip(row_slices, words))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word shingle starting at each word. Shingles may cross text boundaries."""
    padded = np.append(hashes, np.zeros(length, np.uint64))
    shingle_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(length):
        shingle_hashes *= GOLDEN
        shingle_hashes += padded[offset : offset + len(hashes)]
    return mix64(shingle_hashes)


def number_repeats(hashes: np.ndarray) -> np.ndarray:
    """Make duplicate hashes distinct by adding their occurrence index, turning a multiset into a set."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    distinct_hashes = hashes.copy()
    distinct_hashes[order] += (
        np.arange(len(order)) - sorted_hashes.searchsorted(sorted_hashes)
    ).astype(np.uint64)
    return distinct_hashes


def _get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True

    def find_leading_separators(separator: int) -> np.ndarray:
        positions = np.flatnonzero(data[:-1] == separator)
        return positions[
            _SURELY_VISIBLE[data[positions + 1]] & ~is_text_start[positions + 1]
        ]

    newlines = find_leading_separators(0x0A)
    word_ends = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_CLOSES_WORD), bool)
    )
    word_ends = word_ends[_IS_LETTER[data[word_ends - 1]]]
    is_boundary = is_text_start.copy()
    for positions in (find_leading_separators(0x20), newlines, newlines + 1, word_ends):
        is_boundary[positions] = True
    return np.flatnonzero(is_boundary)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
