from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wattloom.llm.queries import WORD_TOKENIZER
from wattloom.llm.support.storage import get_tokenizer_path
from wattloom.llm.token_store import Encoder

LETTERS = st.text(st.characters(categories=["L"]), min_size=1, max_size=6)
WORDS = st.builds(str.__add__, LETTERS, st.text(".,;:!?'", max_size=2)) | st.text(
    max_size=4
)


@pytest.fixture(scope="module")
def encoders() -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json, by_word=True), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.lists(WORDS).map(" ".join)))
@example(
    texts=[
        "Letters that split in lower case: İİ, Diyarbakır İzmir. ΟΔΟΣ <|endoftext|> <|ENDOFTEXT|> end?!"
    ]
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
