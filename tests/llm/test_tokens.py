"""Check byte-pair encoding against tiktoken, and sequence packing against the tokenizers library."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from shelfwise.llm import byte_pairs, queries
from shelfwise.llm.kernels.harmonic import HarmonicRule, Piece
from shelfwise.llm.kernels.tokenizing import BatchTokenizer
from shelfwise.llm.kernels.word_blocks import WORD_PATTERN
from shelfwise.llm.packing import assemble_sequences, pack_documents
from tests import support
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import rows

TEXT_FRAGMENTS = [
    *"aab  \n\t\r'sT1٣.,!é中ΣİЖ🙂\0\x1c\x85\xa0\u0301\u2003\u3000\ufeff",
    *("'ll", "'re", " the", "ing", "<|endoftext|>"),
]


def generate_edge_case_texts():
    """Generate texts with edge-case characters and words near the BPE fold's length limit."""
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(400)
    ]
    texts += [char * size for char in "a =" for size in (2, 3, 7, 254, 255, 256, 3_000)]
    return texts + [
        "".join(rng.choices("etaoinshr", k=size)) for size in (255, 256, 900, 20_000)
    ]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks(spark, tokenizer_dir):
    return byte_pairs.read_ranks(
        spark, f"{tokenizer_dir}/{queries.BYTE_PAIR_RANKS_FILE}"
    )


@pytest.fixture(scope="module")
def tokenize(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.PACKING_TOKENIZER_FILE}")
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.usefixtures("separate_batches")
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    records = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(), 10)]
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        encoded = byte_pairs.encode(make_edge_case_documents(spark, records), ranks)
        actual = encoded.withColumn(
            "text", byte_pairs.decode(col("ids"), ranks)
        ).toArrow()
    encode = build_reference_encoder(ranks)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in records
    ]
    assert sorted(zip(*actual.to_pydict().values()), key=repr) == sorted(
        expected, key=repr
    )


def test_encoding_respects_arbitrary_merge_ranks(spark):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aba",
        b"bab",
        b"ab",
        b"aa",
        b"bbbb",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        f"{number:b}".translate({48: "a", 49: "b"})[1:] for number in range(1, 256)
    ]
    actual = rows(byte_pairs.encode(documents(spark, texts), ranks))
    assert actual == list(enumerate(map(build_reference_encoder(ranks), texts)))
    with pytest.raises(ValueError, match="every byte"):
        byte_pairs.encode(documents(spark, texts), {b"a": 0})


def test_round_trip_query_matches_tiktoken(spark, folders, ranks):
    encode = build_reference_encoder(ranks)
    expected = []
    for doc_id, text, *_ in rows(
        spark.read.parquet(f"{folders['tiny']}/documents.parquet")
    ):
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(encode(text)), text.encode())
        )
        expected.append((doc_id, len(encode(text)), *digests))
    assert rows(queries.byte_pair_round_trip(spark, folders["tiny"])) == expected


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(tokenizer_dir, name):
    reference = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    reference.encode_special_tokens = True
    tokenizer = BatchTokenizer(reference.to_str())
    texts = [*generate_edge_case_texts(), "J\u030c j\u030c"]
    assert tokenizer.by_words
    actual = [ids.tolist() for ids in tokenizer.encode(pa.array(texts))]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_falls_back_to_full_text_when_tokens_span_words():
    vocab = {"f": 0, " ": 1, "t": 2, "f ": 3, "t ": 4}
    cross_word_tokenizer = Tokenizer(models.BPE(vocab, [("f", " "), ("t", " ")]))
    tokenizer = BatchTokenizer(cross_word_tokenizer.to_str())
    assert not tokenizer.by_words
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(["f t", ""]))] == [
        [3, 2],
        [],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 300)), st.integers(1, 12), st.sampled_from([0, 0.1, 1]))
def test_bins_hold_every_piece_once_and_never_overflow(lengths, num_classes, slack):
    rule = HarmonicRule(64, num_classes, slack)
    assert all(sum(rule.cut(length)) == length for length in lengths)
    piece_lengths = [part for length in lengths for part in rule.cut(length)]
    pieces = [
        Piece(i, 0, length, length, b"") for i, length in enumerate(piece_lengths)
    ]
    bins = list(rule.fill(pieces))
    assert sorted(piece for bin_pieces in bins for piece in bin_pieces) == pieces
    assert all(
        0 < sum(piece.length for piece in bin_pieces) <= 64 for bin_pieces in bins
    )


def test_bin_of_size_class_k_holds_k_pieces():
    rule = HarmonicRule(60, 6, 1)
    assert [list(rule.cut(length)) for length in (31, 60, 130)] == [
        [31],
        [60],
        [60, 60, 10],
    ]
    pieces = [Piece(0, 0, length, length, b"") for length in (21, 16, 31, 20, 30, 17)]
    bins = [[piece.length for piece in bin_pieces] for bin_pieces in rule.fill(pieces)]
    assert bins == [[31], [21, 30], [16, 20, 17]]


def test_packing_query_packs_every_token_once_with_low_padding(
    spark, folders, tokenize
):
    texts = rows(
        spark.read.parquet(f"{folders['tiny']}/documents.parquet"), "doc_id", "text"
    )
    ids_by_doc = {doc_id: tokenize(text) for doc_id, text in texts}
    pieces = queries.packed_pieces(spark, folders["tiny"]).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(ids[piece.start :][: piece.length])
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer_dir, tokenize
):
    records = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(), 10)]
    path = f"{tokenizer_dir}/{queries.PACKING_TOKENIZER_FILE}"
    pieces = pack_documents(
        make_edge_case_documents(spark, records).repartition(3), path, 1, capacity=512
    )
    sequences = dict(rows(assemble_sequences(pieces, 512), "sequence_id", "ids"))
    assert {len(ids) for ids in sequences.values()} == {4 * 512}
    actual, expected = [], []
    for piece in pieces.collect():
        piece_bytes = sequences[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
        actual.append((piece.doc_id, piece.start, piece_bytes))
    for doc_id, text in records:
        ids, start = tokenize(text), 0
        for length in HarmonicRule(512, 32, 0.02).cut(len(ids)):
            expected.append(
                (doc_id, start, pack_token_ids(ids[start : start + length]))
            )
            start += length
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_and_null_or_empty_texts(spark, empty, ranks):
    assert byte_pairs.encode(empty, ranks).isEmpty()
    assert queries.pack_for_training(empty).isEmpty()
    blank_docs = documents(spark, [None, ""])
    assert rows(byte_pairs.encode(blank_docs, ranks)) == [(0, []), (1, [])]
    assert rows(queries.pack_for_training(blank_docs), "length", "offset") == [
        (1, 0),
        (1, 1),
    ]
