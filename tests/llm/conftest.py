"""Fixtures for the public tokenizers used as reference implementations."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from adshelf.llm.queries import BYTE_BPE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return resolve_tokenizer_path(BYTE_BPE)


@pytest.fixture(scope="session")
def library_ids(bpe_path: str) -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
