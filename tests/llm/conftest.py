"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from strandloom.llm.tokenizing import TokenizerFile
from strandloom.sources.scratch import materialize
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_rows():
    return made_up.edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return materialize(made_up.table(spark, odd_rows)).df


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(made_up.table(spark, [])).df


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.load()


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes a full text to token IDs directly with ``tokenizers``."""
    reference_tokenizer = Tokenizer.from_buffer(tokenizer.content)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
