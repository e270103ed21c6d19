"""Fixtures for the tokenizer under test and the ``tokenizers`` reference implementation."""

import os

import pytest
from tokenizers import Tokenizer

from oncoloom.llm.tokenizer import DEFAULT_VOCABULARY, BytePairTokenizer


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def tokenizer(tokenizer_folder) -> BytePairTokenizer:
    return BytePairTokenizer.load(f"{tokenizer_folder}/{DEFAULT_VOCABULARY}")


@pytest.fixture(scope="session")
def library_ids(tokenizer_folder):
    """Return a function that encodes a full text to token IDs with the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        f"{tokenizer_folder}/{DEFAULT_VOCABULARY}"
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
