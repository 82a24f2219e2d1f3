"""Tests for batching distinct words into one call when the tokenizer has an end-of-word suffix."""

import itertools

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, trainers

from shelfwise.llm.kernels.tokenizing import BatchTokenizer

WORDS = ["".join(letters) for letters in itertools.product("abéßñÜ", repeat=4)]


@pytest.fixture
def tokenizer():
    bpe_tokenizer = Tokenizer(models.BPE(end_of_word_suffix="</w>"))
    bpe_tokenizer.normalizer = normalizers.Lowercase()
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    bpe_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Whitespace(),
            pre_tokenizers.Split("zz", "isolated"),
            byte_level,
        ]
    )
    trainer = trainers.BpeTrainer(
        vocab_size=600,
        end_of_word_suffix="</w>",
        initial_alphabet=byte_level.alphabet(),
    )
    bpe_tokenizer.train_from_iterator([*WORDS, *map(chr, range(33, 256))], trainer)
    return bpe_tokenizer


def test_only_non_alphabetic_words_are_encoded_individually(tokenizer, monkeypatch):
    batch_tokenizer = BatchTokenizer(tokenizer.to_str())
    unbatched = []
    encode_each = batch_tokenizer._encode_each
    monkeypatch.setattr(
        batch_tokenizer,
        "_encode_each",
        lambda words: unbatched.extend(words) or encode_each(words),
    )
    text = " ".join([*WORDS, "it's", "a1b"])
    assert (
        next(batch_tokenizer.encode(pa.array([text]))).tolist()
        == tokenizer.encode(text).ids
    )
    assert {word.as_py() for word in unbatched} == {"it's", "a1b", ""}


@pytest.mark.parametrize("text", ["ab azzb ba", "", "12 %", "ab"])
def test_words_split_by_pre_tokenizer_keep_their_token_ids(tokenizer, text):
    [ids] = BatchTokenizer(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text).ids
