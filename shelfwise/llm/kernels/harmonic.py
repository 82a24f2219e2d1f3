"""Tokenize a partition's texts and pack them with Harmonic bin packing (Lee and Lee, 1985)."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwise.llm.kernels.tokenizing import BatchTokenizer
from shelfwise.llm.kernels.words import coalesce_batches

_SEQUENCES_PER_BATCH = 500
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, stored as little-endian uint32."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class HarmonicRule(NamedTuple):
    """Harmonic bin packing, where size class ``k`` covers lengths with ``capacity // length == k``."""

    capacity: int
    classes: int
    slack: float

    def class_of(self, length: int) -> int:
        """Return the size class of a length. The last class also covers all shorter lengths."""
        return min(self.capacity // length, self.classes)

    def cut(self, length: int) -> Iterator[int]:
        """Yield piece lengths that each waste at most a ``slack`` fraction of their bin slot."""
        while length:
            size_class = self.class_of(length)
            piece_length = length
            if size_class == 0 or (
                size_class < self.classes
                and length < (1 - self.slack) * (self.capacity // size_class)
            ):
                piece_length = self.capacity // (size_class + 1)
            yield piece_length
            length -= piece_length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield bins of ``k`` pieces for size class ``k``, using next-fit for the last class.

        Pieces left in open bins at the end are repacked together with first-fit decreasing.
        """
        open_bins: dict[int, list[Piece]] = {}
        free_space = self.capacity
        for piece in pieces:
            size_class = self.class_of(piece.length)
            if size_class == self.classes:
                if piece.length > free_space:
                    yield open_bins.pop(size_class)
                    free_space = self.capacity
                free_space -= piece.length
            open_bins.setdefault(size_class, []).append(piece)
            if size_class < self.classes and len(open_bins[size_class]) == size_class:
                yield open_bins.pop(size_class)
        yield from self._first_fit(itertools.chain(*open_bins.values()))

    def _first_fit(self, pieces: Iterable[Piece]) -> list[list[Piece]]:
        bins, free_space = [], []
        for piece in sorted(pieces, key=lambda piece: -piece.length):
            bin_index = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(bins),
            )
            if bin_index == len(bins):
                bins.append([])
                free_space.append(self.capacity)
            bins[bin_index].append(piece)
            free_space[bin_index] -= piece.length
        return bins


def pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    end_id: int,
    rule: HarmonicRule,
) -> Iterator[pa.RecordBatch]:
    """Pack a partition into sequences numbered from ``first_sequence``, with one row per piece."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    documents = _tokenize(
        coalesce_batches(itertools.chain([first_batch], batches)),
        tokenizer_json,
        end_id,
    )
    pieces = (
        piece
        for doc_id, ids in documents
        for piece in _split_into_pieces(doc_id, ids, rule)
    )
    sequences = enumerate(rule.fill(pieces), first_batch["first_sequence"][0].as_py())
    while sequence_batch := list(itertools.islice(sequences, _SEQUENCES_PER_BATCH)):
        rows = [
            {
                **piece._asdict(),
                "sequence_id": sequence_id,
                "offset": stop - piece.length,
            }
            for sequence_id, sequence in sequence_batch
            for piece, stop in zip(
                sequence, itertools.accumulate(piece.length for piece in sequence)
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, _PIECES_SCHEMA)


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each row's document id and token ids, with ``end_id`` appended."""
    tokenizer = BatchTokenizer(tokenizer_json)
    end_token = end_id.to_bytes(4, "little")
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"])
        ):
            yield doc_id, ids.tobytes() + end_token


def _split_into_pieces(
    doc_id: int | None, ids: bytes, rule: HarmonicRule
) -> Iterator[Piece]:
    start, num_tokens = 0, len(ids) // 4
    for length in rule.cut(num_tokens):
        yield Piece(
            doc_id, start, length, num_tokens, ids[4 * start : 4 * (start + length)]
        )
        start += length
