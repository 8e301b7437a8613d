import random

import pytest

from tallyhouse.llm.bpe import Codec
from tallyhouse.llm.tables import resolve_tokenizer_path
from tests.building import read_rows


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def documents(small) -> list[dict]:
    return read_rows(small, "documents")


@pytest.fixture(scope="session")
def codec(spark) -> Codec:
    return Codec.read(spark, resolve_tokenizer_path())
