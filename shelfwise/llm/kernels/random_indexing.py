"""Build word vectors with random indexing (Kanerva et al., 2000) and pool them per text.

Tokens are case-sensitive words and runs of punctuation. Each is hashed into one of a fixed number
of *slots* (hash buckets), so every token has a vector regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfwise.llm.kernels.words import (
    BY_SPACE_AND_PUNCTUATION,
    TokenizedTexts,
    chunks,
    hash_strings,
    split_batches,
    split_words,
)

_NUM_NONZEROS = 4
_LAGS = (1, 2)
_TOKENS_PER_BATCH = 1 << 16


def build_index_vectors(slots: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of the non-zero entries in each slot's sparse index vector."""
    rng = np.random.default_rng(0)
    indices = rng.random((slots, dimensions), np.float32).argsort(axis=1)[
        :, :_NUM_NONZEROS
    ]
    return indices.T.astype(np.int32), rng.choice(np.int8([-1, 1]), indices.T.shape)


def sum_contexts(
    batches: Iterator[pa.RecordBatch], slots: int, dimensions: int, window: int
) -> Iterator[pa.RecordBatch]:
    """For each slot, sum the index vectors of all tokens within ``window`` of its tokens."""
    indices, signs = build_index_vectors(slots, dimensions)
    # A padding slot with a zero index vector separates consecutive texts.
    indices, signs = (np.pad(table, ((0, 0), (0, 1))) for table in (indices, signs))
    sums = np.zeros((slots + 1, dimensions), np.int64)
    for batch in split_batches(batches):
        words, token_slots = _hash_to_slots(batch["text"], slots)
        token_slots = np.insert(token_slots, words.bounds[1:].repeat(window), slots)
        row_offsets = token_slots * dimensions
        for index, sign in zip(indices, signs):
            index = index[token_slots]
            sign = sign[token_slots].astype(np.int64)
            for lag in range(1, window + 1):
                np.add.at(sums.ravel(), row_offsets[lag:] + index[:-lag], sign[:-lag])
                np.add.at(sums.ravel(), row_offsets[:-lag] + index[lag:], sign[lag:])
    nonzero_slots = np.flatnonzero(sums[:slots].any(axis=1))
    column_names = ["slot", *(f"sum_{dimension}" for dimension in range(dimensions))]
    yield pa.record_batch([nonzero_slots, *sums[nonzero_slots].T], column_names)


def build_word_vectors(contexts: np.ndarray) -> np.ndarray:
    """Add each slot's index vector to its mean-centred context vector and L2-normalise the result."""
    unit_contexts = _l2_normalize(contexts.astype(np.float32))
    vectors = _l2_normalize(unit_contexts - unit_contexts.mean(axis=0))
    indices, signs = build_index_vectors(*contexts.shape)
    vectors[np.arange(len(vectors)), indices] += signs / np.sqrt(len(indices))
    return _l2_normalize(vectors)


def pool_text_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row per text: mean token vector, token similarity per lag, and the mean's norm."""
    features = np.zeros((len(texts), vectors.shape[1] + len(_LAGS) + 1), np.float32)
    means = features[:, : vectors.shape[1]]
    similarities = features[:, vectors.shape[1] : -1]
    for row_slice in chunks(texts):
        words, token_slots = _hash_to_slots(texts[row_slice], len(vectors))
        for row, text_slots in enumerate(
            np.split(token_slots, words.bounds[1:-1]), row_slice.start
        ):
            for start in range(0, len(text_slots), _TOKENS_PER_BATCH):
                block = vectors.take(
                    text_slots[start : start + _TOKENS_PER_BATCH + max(_LAGS)], axis=0
                )
                means[row] += block[:_TOKENS_PER_BATCH].sum(axis=0) / len(text_slots)
                for column, lag in enumerate(_LAGS):
                    shifted = block[lag : lag + _TOKENS_PER_BATCH]
                    similarities[row, column] += np.vdot(
                        block[: len(shifted)], shifted
                    ) / len(text_slots)
    features[:, -1] = np.linalg.norm(means, axis=1)
    return features


def _hash_to_slots(texts: pa.Array, slots: int) -> tuple[TokenizedTexts, np.ndarray]:
    words = split_words(texts, BY_SPACE_AND_PUNCTUATION)
    return words, (hash_strings(words.vocabulary) % slots).astype(np.int64)[words.codes]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
