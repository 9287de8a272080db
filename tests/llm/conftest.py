from pathlib import Path

import pytest

from signalyard.llm.fragments import get_tokenizer_path
from signalyard.llm.plans import COUNTING_TOKENIZER, PACKING_TOKENIZER


@pytest.fixture(scope="session")
def word_tokenizer() -> Path:
    return get_tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> Path:
    return get_tokenizer_path(PACKING_TOKENIZER)
