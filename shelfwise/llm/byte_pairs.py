"""Byte-level byte-pair encoding (BPE) and decoding using the ranks in a ``.tiktoken`` file.

Each task extracts the distinct words from its input texts. Spark's higher-order functions merge
the bytes of those words, looking up ranks in a literal map, and the task then concatenates the
words' token ids. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
)

from shelfwise.llm.documents import select_row_texts
from shelfwise.llm.expressions import let, literal
from shelfwise.llm.kernels.word_blocks import from_blocks, to_blocks
from shelfwise.llm.tokenizer_files import read_tokenizer_file

TokenRanks = Mapping[bytes, int]

# The fold operates on token boundaries, including both ends of the word. From high bits to low,
# each boundary packs its merge rank, its position, and the left and right token ids, so the
# smallest value identifies the next merge.
_ID_BITS, _POSITION_BITS = 18, 8
_PAIR_BITS = 2 * _ID_BITS
_RANK_SHIFT = _PAIR_BITS + _POSITION_BITS
_SENTINEL_ID = (1 << _ID_BITS) - 1
_UNRANKED = (1 << _RANK_SHIFT) - 1
# The fold is quadratic in word length, so the rare longer words are merged with a heap.
_MAX_FOLD_LENGTH = (1 << _POSITION_BITS) - 1
# Spark map lookups are linear scans, so the ranks are bucketed into this many small maps.
_NUM_RANK_MAPS = 16_381

_BLOCKS_SCHEMA = "block int, is_word boolean, doc_id bigint, values array<int>"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read token ranks, which are also token ids, from lines of a Base64 token and its rank."""
    lines = map(bytes.split, read_tokenizer_file(spark, path).strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: TokenRanks) -> DataFrame:
    """Tokenize each row's text, returning ``doc_id`` and token ``ids`` without special tokens.

    Null or empty text produces no tokens. Duplicate rows and rows with a null id are encoded like
    any other. When pairs have equal rank, the leftmost is merged first.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _SENTINEL_ID
    ):
        raise ValueError(
            f"A vocabulary needs a token for every byte, and ranks below {_SENTINEL_ID}"
        )
    build_blocks = partial(to_blocks, ranks=dict(ranks), max_bytes=_MAX_FOLD_LENGTH)
    values = col("values")
    needs_merge = col("is_word") & size(values).between(2, _MAX_FOLD_LENGTH)
    return (
        select_row_texts(docs)
        .mapInArrow(build_blocks, _BLOCKS_SCHEMA)
        .withColumn(
            "values",
            when(needs_merge, apply_bpe_merges(values, ranks)).otherwise(values),
        )
        .mapInArrow(from_blocks, "doc_id bigint, ids array<int>")
    )


def decode(ids: Column, ranks: TokenRanks) -> Column:
    """Decode an array of token ids to bytes. An out-of-range id is an error."""
    tokens = {rank: token for token, rank in ranks.items()}
    return concat_pieces(
        ids, [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
    )


def concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Look up each id in ``pieces`` and concatenate the resulting bytes."""
    lookup = literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    # Only strings can be joined in linear time, and the casts preserve every byte.
    lookup = lookup.cast("array<string>")
    return array_join(transform(ids, lambda position: lookup[position]), "").cast(
        "binary"
    )


def apply_bpe_merges(token_ids: Column, ranks: TokenRanks) -> Column:
    """Repeatedly merge a word's lowest-ranked token pair until no pair is in the vocabulary."""
    pair_ranks = _build_pair_rank_maps(ranks)

    def pack_boundary(right_id: Column, position: Column) -> Column:
        left_id = coalesce(get(token_ids, position - 1), lit(_SENTINEL_ID))
        high_bits = shiftleft(position, _ID_BITS).bitwiseOR(left_id).cast("bigint")
        return shiftleft(high_bits, _ID_BITS).bitwiseOR(right_id)

    def add_rank(boundary: Column) -> Column:
        pair = boundary.bitwiseAND((1 << _PAIR_BITS) - 1)
        rank = coalesce(pair_ranks[pair % _NUM_RANK_MAPS][pair], lit(_SENTINEL_ID))
        return boundary.bitwiseOR(shiftleft(rank, _RANK_SHIFT))

    def merge(boundaries: Column, best: Column, position: Column) -> Column:
        """Remove the boundary at ``position`` and update both neighbours with the merged id."""
        merged_id = shiftright(best, _RANK_SHIFT)

        def update_boundary(boundary: Column, index: Column) -> Column:
            shifted = boundary - (1 << _PAIR_BITS)
            left = boundary.bitwiseAND(_UNRANKED ^ _SENTINEL_ID).bitwiseOR(merged_id)
            right = shifted.bitwiseAND(_UNRANKED ^ _SENTINEL_ID << _ID_BITS)
            right = right.bitwiseOR(shiftleft(merged_id, _ID_BITS))
            reranked = let(when(index < position, left).otherwise(right), add_rank)
            return (
                when(index > position, shifted)
                .when(index < position - 1, boundary)
                .otherwise(reranked)
            )

        return transform(array_remove(boundaries, best), update_boundary)

    def merge_best_pair(boundaries: Column, _: Column) -> Column:
        def merge_if_ranked(best: Column) -> Column:
            position = (
                shiftright(best, _PAIR_BITS).bitwiseAND(_MAX_FOLD_LENGTH).cast("int")
            )
            merged = let(position, partial(merge, boundaries, best))
            return when(best < _SENTINEL_ID << _RANK_SHIFT, merged).otherwise(
                boundaries
            )

        return let(array_min(boundaries), merge_if_ranked)

    def extract_token_ids(boundaries: Column) -> Column:
        ids = transform(
            boundaries, lambda boundary: boundary.bitwiseAND(_SENTINEL_ID).cast("int")
        )
        return array_remove(ids, _SENTINEL_ID)

    boundaries = transform(
        transform(array_append(token_ids, _SENTINEL_ID), pack_boundary), add_rank
    )
    return aggregate(token_ids, boundaries, merge_best_pair, extract_token_ids)


def _build_pair_rank_maps(ranks: TokenRanks) -> Column:
    """Build bucketed maps from a packed pair of token ids to the rank of their merged token."""
    maps: list[dict[int, int]] = [{} for _ in range(_NUM_RANK_MAPS)]
    for token, rank in ranks.items():
        for split_idx in range(1, len(token)):
            if token[:split_idx] in ranks and token[split_idx:] in ranks:
                pair = ranks[token[:split_idx]] << _ID_BITS | ranks[token[split_idx:]]
                maps[pair % _NUM_RANK_MAPS][pair] = rank
    return literal(maps, "array<map<string,bigint>>").cast("array<map<bigint,bigint>>")
