"""Shared vocabulary and tokenizer fixtures."""

import os

import pytest
import tokenizers

from burbuja.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request: pytest.FixtureRequest) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="session")
def tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer(vocabulary)


@pytest.fixture(scope="session")
def library(vocabulary: str) -> tokenizers.Tokenizer:
    """Load the reference tokenizer with the library that defines the vocabulary file format."""
    return tokenizers.Tokenizer.from_file(vocabulary)
