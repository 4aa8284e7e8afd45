"""Shared vocabulary fixtures for the tokenization tests."""

import pytest
import tiktoken

from billstrata.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture(scope="session")
def encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "plain", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
