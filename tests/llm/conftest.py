from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

from wattloom.llm.queries import SENTENCEPIECE_MODEL
from wattloom.llm.support.storage import get_tokenizer_path


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(SENTENCEPIECE_MODEL)
