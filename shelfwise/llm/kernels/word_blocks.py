"""Convert texts to and from blocks of deduplicated words for byte-pair encoding (BPE).

A block is a run of rows within a partition: one row per distinct word, whose ``values`` are token
ids, followed by one row per text, whose ``values`` are indices into the block's words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shelfwise.kernels.arrays import runs
from shelfwise.llm.kernels.words import TokenizedTexts, coalesce_batches, pretokenize

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_BATCH = 20_000
_ID_LIST_TYPE = pa.list_(pa.int32())


def to_blocks(
    batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one block per coalesced batch, with words encoded as single-byte token ids.

    Words that are already a token, or are longer than ``max_bytes``, are emitted fully merged.
    """
    find_words = regex.compile(WORD_PATTERN).findall
    byte_ids = [ranks[bytes([byte])] for byte in range(256)]

    def encode_word(word: bytes) -> list[int]:
        if word in ranks:
            return [ranks[word]]
        if len(word) > max_bytes:
            return merge_long_word(word, ranks)
        return [byte_ids[byte] for byte in word]

    for block_id, batch in enumerate(coalesce_batches(batches)):
        pretokens, text_chunks = pretokenize(batch["text"])
        matches = pa.concat_arrays(
            [
                pa.array(map(find_words, chunk), pa.list_(pa.binary()))
                for chunk in _iter_numpy_batches(pretokens)
            ]
        )
        words = matches.values.dictionary_encode()
        for chunk in _iter_numpy_batches(words.dictionary):
            token_ids = pa.array(map(encode_word, chunk), _ID_LIST_TYPE)
            yield _build_record_batch(
                block_id, True, pa.nulls(len(chunk), pa.int64()), token_ids
            )
        words_by_pretoken = pa.ListArray.from_arrays(matches.offsets, words.indices)
        for row_slice, texts in text_chunks:
            yield _build_record_batch(
                block_id,
                False,
                batch["doc_id"][row_slice],
                texts.expand(words_by_pretoken),
            )


def from_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``doc_id`` and token ``ids`` of each text. Block rows must arrive in order."""
    block_id, words = None, []
    for batch in batches:
        section_keys = 2 * batch["block"].to_numpy() + np.asarray(batch["is_word"])
        for start, stop in zip(*runs(section_keys)):
            rows = batch[start:stop]
            if rows["block"][0].as_py() != block_id:
                block_id = rows["block"][0].as_py()
                words = [pa.array([], _ID_LIST_TYPE)]
            if rows["is_word"][0].as_py():
                words.append(rows["values"].cast(_ID_LIST_TYPE))
                continue
            words = [pa.concat_arrays(words)]
            lengths = pc.list_value_length(rows["values"]).to_numpy()
            for chunk_start, chunk_stop in zip(
                *runs(lengths.cumsum() // (10 * _WORDS_PER_BATCH))
            ):
                codes = rows["values"][chunk_start:chunk_stop].flatten().to_numpy()
                texts = TokenizedTexts(
                    words[0],
                    codes,
                    np.append(0, lengths[chunk_start:chunk_stop].cumsum()),
                )
                ids = texts.expand(words[0])
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"][chunk_start:chunk_stop], "ids": ids}
                )


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE-encode a word using a heap, merging the lowest rank first like the fold-based version."""
    size = len(word)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_merge_candidate(start: int) -> None:
        stop = next_start[next_start[start]]
        if stop <= size and word[start:stop] in ranks:
            heapq.heappush(heap, (ranks[word[start:stop]], start, stop))

    for start in range(size - 1):
        push_merge_candidate(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = next_start[start]
        if middle and next_start[middle] == stop:
            next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
            push_merge_candidate(start)
            if start:
                push_merge_candidate(prev_start[start])
    return [
        ranks[word[start:stop]] for start, stop in enumerate(next_start[:size]) if stop
    ]


def _iter_numpy_batches(values: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(values), _WORDS_PER_BATCH):
        yield values.slice(start, _WORDS_PER_BATCH).to_numpy(zero_copy_only=False)


def _build_record_batch(
    block_id: int, is_word: bool, doc_ids: pa.Array, values: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": np.full(len(values), block_id, np.int32),
            "is_word": np.full(len(values), is_word),
            "doc_id": doc_ids,
            "values": values,
        }
    )
