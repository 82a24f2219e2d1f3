"""Shared fixtures for the corpus tests."""

import os

import pytest

from shelfwise.llm.kernels import words
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture
def empty(spark):
    return make_edge_case_documents(spark, [])


@pytest.fixture
def separate_batches(monkeypatch):
    """Disable batch coalescing so that a small table spans multiple Arrow batches."""
    monkeypatch.setattr(words, "LARGE_BATCH_BYTES", 1)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
