from __future__ import annotations

from unittest.mock import Mock, patch

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df
from wattloom.llm import piece_codec, token_store
from wattloom.llm.queries import WORD_TOKENIZER
from wattloom.llm.support.memo import WordCache, get_worker_cache
from wattloom.llm.support.storage import get_tokenizer_path


def get_cache_misses(cache: WordCache, *batches: str) -> list[str]:
    misses = []

    def compute(words: pa.Array) -> pa.Array:
        misses.extend(words.to_pylist())
        return words

    for batch in batches:
        cache.recall(pa.array(batch.split(), pa.string()), compute)
    return misses


@given(
    st.lists(st.lists(st.text("abé", max_size=3), unique=True)),
    st.sampled_from([0, 100, 1 << 20]),
)
def test_results_are_independent_of_cache_state(batches, max_bytes):
    cache = WordCache(max_bytes)
    for batch in batches:
        words = pa.array(batch, pa.string())
        assert cache.recall(words, pc.utf8_upper) == pc.utf8_upper(words)


def test_each_word_is_computed_once():
    assert get_cache_misses(WordCache(), "a b", "", "b c", "c a") == ["a", "b", "c"]


def test_full_cache_evicts_all_but_latest_batch():
    assert get_cache_misses(WordCache(max_bytes=1), "a b", "b c", "c a") == [
        "a",
        "b",
        "c",
        "a",
    ]


def test_worker_cache_resets_when_owner_changes():
    misses = [
        get_cache_misses(get_worker_cache(owner), "a")
        for owner in ("first", "first", "second", "first")
    ]
    assert misses == [["a"], [], ["a"], ["a"]]


def test_piece_cache_is_scoped_to_one_call(piece_model):
    codec = piece_codec.load_codec(piece_model)
    miss_counts = []
    for _ in range(2):
        with patch.object(piece_codec, "annotate") as annotate_mock, patch.object(
            piece_codec, "whole_text"
        ):
            piece_codec.encode_documents(Mock(), codec)
        for _ in range(2):
            with patch.object(
                codec, "_encode_segments", wraps=codec._encode_segments
            ) as encode_spy:
                annotate_mock.call_args.args[2](pa.array(["one two"]))
            miss_counts.append(len(encode_spy.call_args.args[0]))
    assert miss_counts == [2, 0, 2, 0]


def test_token_id_cache_is_scoped_to_one_call(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "one two")])
    miss_counts = []

    def spy(target: type, name: str):
        return patch.object(
            target, name, autospec=True, side_effect=getattr(target, name)
        )

    for name in ("first", "second"):
        with spy(type(docs_df), "mapInArrow") as map_spy:
            token_store.write_tokens(
                docs_df,
                str(tmp_path / name),
                get_tokenizer_path(WORD_TOKENIZER),
                1,
                by_word=True,
            )
        # Simulate a worker in this process, running two tasks from each call.
        for partition_id in (100, 101):
            task = Mock(
                **{
                    "partitionId.return_value": partition_id,
                    "taskAttemptId.return_value": 0,
                }
            )
            with patch("pyspark.TaskContext.get", lambda: task), spy(
                token_store.Encoder, "_encode_words"
            ) as encode_spy:
                list(
                    map_spy.call_args.args[1](
                        [pa.record_batch({"doc_id": [1], "text": ["red fox"]})]
                    )
                )
            miss_counts.append(len(encode_spy.call_args.args[1]))
    assert miss_counts == [2, 0, 2, 0]
