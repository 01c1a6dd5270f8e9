from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import batched, combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    Document,
    apply_random_edits,
    make_documents_df,
    generate_text,
    shared_words,
    with_edge_case_rows,
)
from wattloom.llm import phrases, queries, repeats, suffix_array
from wattloom.llm.repeats import (
    remove_duplicate_spans,
    find_duplicate_spans,
    kept_bytes,
)
from wattloom.llm.suffix_array import sort_suffixes
from wattloom.llm.support.storage import Workspace


def brute_force_deduplicate(rows: list[Document], width: int) -> list[tuple]:
    """Return the ID, duplicate spans and remaining bytes for each document."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + width])
        for text in texts
        for i in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[hash(text[i : i + width])] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, masked in zip(text, duplicate_mask) if not masked),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[Document], width: int, **options
) -> None:
    spans_df = find_duplicate_spans(
        make_documents_df(spark, rows, "digest runs removed_spans found docs"),
        width,
        **options,
    )
    result_rows = spans_df.select("doc_id", "removed_spans", kept_bytes()).collect()
    actual = (
        (doc_id, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in result_rows
    )
    assert Counter(actual) == Counter(brute_force_deduplicate(rows, width))


def test_suffixes_are_sorted_to_given_depth(spark, rng):
    strings = [
        [rng.random() < 0.1 for _ in range(length)]
        for length in (1, 2, 3, 4, 30, 61, 200)
    ] + [[0] * 70] * 2
    rows = [
        (string_id, i, int(symbol))
        for string_id, string in enumerate(strings)
        for i, symbol in enumerate(string)
    ]
    with Workspace(spark) as workspace:
        symbols_df = spark.createDataFrame(
            rows, "string long, position int, symbol long"
        )
        suffixes = sorted(
            sort_suffixes(symbols_df, 25, workspace).collect(),
            key=lambda row: row.place,
        )
    prefixes = [strings[row.string][row.position :][:25] for row in suffixes]
    assert [row.place for row in suffixes] == list(range(len(rows)))
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("depth", [6, 18])
def test_suffixes_of_64_bit_symbols_are_ranked_in_one_sort(
    spark, rng, monkeypatch, depth
):
    monkeypatch.setattr(
        suffix_array, "_placed", sort_spy := Mock(wraps=suffix_array._placed)
    )
    string = rng.choices([0, 1, 8, 2**63 - 2, 2**63 - 1], k=90)
    with Workspace(spark) as workspace:
        rows = [(0, i, symbol) for i, symbol in enumerate(string)]
        symbols_df = spark.createDataFrame(
            rows, "string long, position int, symbol long"
        )
        prefixes = {
            row.place: string[row.position :][:depth]
            for row in sort_suffixes(symbols_df, depth, workspace).collect()
        }
    assert [prefixes[rank] for rank in range(len(string))] == sorted(prefixes.values())
    assert [call.args[1] == ["rank"] for call in sort_spy.call_args_list] == {
        6: [True],
        18: [False, True],
    }[depth]


@pytest.mark.parametrize("depth", [7, 18])
def test_merge_sorts_sampled_suffixes_once_and_unsampled_twice(
    spark, rng, monkeypatch, depth
):
    monkeypatch.setattr(
        suffix_array, "_placed", sort_spy := Mock(wraps=suffix_array._placed)
    )
    monkeypatch.setattr(Workspace, "__exit__", Mock(return_value=None))
    strings = [rng.choices([0, 1], [5, 1], k=length) for length in range(1, 45)] * 3
    rows = [
        (string_id, i, symbol)
        for string_id, string in enumerate(strings)
        for i, symbol in enumerate(string)
    ]
    symbols_df = spark.createDataFrame(rows, "string long, position int, symbol long")
    suffixes = sorted(
        sort_suffixes(symbols_df, depth, Workspace(spark)).collect(),
        key=lambda row: row.place,
    )
    prefixes = [strings[row.string][row.position :][:depth] for row in suffixes]
    assert [row.place for row in suffixes] == list(range(len(rows)))
    assert prefixes == sorted(
        strings[string_id][i:][:depth] for string_id, i, _ in rows
    )

    merged = sort_spy.call_args_list[0].args[0].select("string", "position").collect()
    assert Counter(map(tuple, merged)) == {
        (string_id, i): 1 if i % 3 else 2 for string_id, i, _ in rows
    }


def test_block_is_split_into_phrases_once_across_replays(rng, monkeypatch):
    monkeypatch.setattr(repeats, "Phrases", phrases_spy := Mock(wraps=phrases.Phrases))
    text = generate_text(rng, 300).encode()
    n_phrases = len(phrases.Phrases(text, np.array([0, len(text)]), 400).names)
    runs = [{"first_phrase": 0, "shared": list(range(n_phrases, 0, -1))}]
    batch = pa.RecordBatch.from_pylist(
        [{"doc_id": 1, "digest": 2, "text": text, "runs": runs}]
    )
    block = repeats._build_edge_block(400, 18, batch)
    for _ in range(3):
        coroutine, responses = repeats._find_block_spans(400, 0, block), None
        with pytest.raises(StopIteration) as exc_info:
            while True:
                responses = [
                    list(request.sums) for request in coroutine.send(responses)
                ]
        assert exc_info.value.value["spans"].to_pylist() == [
            [{"start": 0, "end": len(text)}]
        ]
    assert phrases_spy.call_count == 1


@pytest.mark.parametrize("width", [16, 400, 40_000])
@pytest.mark.parametrize("count", [0, 1, 60, 3_000])
def test_hashes_match_iff_windows_are_equal(rng, width, count):
    data = rng.randbytes(70_001) * 3
    offsets = rng.sample(range(70_001), count)
    starts = sorted([*offsets, *(offset + 70_001 for offset in offsets[::2])])
    hashes = phrases.hash_windows(data, np.array(starts, np.int64), width).tolist()
    assert (
        len(set(zip((start % 70_001 for start in starts), hashes, strict=True)))
        == len(set(hashes))
        == count
    )


def test_duplicate_spans_have_exact_byte_offsets(spark, rng):
    passage = generate_text(rng, 400)
    original = generate_text(rng, 600)
    ascii_text = generate_text(rng, 300).replace("é", "e")
    excerpts = [
        passage[rng.randrange(900) :][: rng.randrange(350, 900)] for _ in range(60)
    ]
    texts = [
        *(
            f"{generate_text(rng, rng.randrange(60))} {excerpt} {generate_text(rng, rng.randrange(60))}"
            for excerpt in excerpts
        ),
        *(apply_random_edits(rng, original, rng.randrange(8)) for _ in range(20)),
        *(f"{marker}{ascii_text[:400]}{marker}" for marker in "AB"),
        *(f"{marker}{ascii_text[450:849]}{marker}" for marker in "CD"),
        f"{(repeated := generate_text(rng, 150))} and {repeated}",
        f"{generate_text(rng, 40_000)} {passage}",
        *(
            f"{generate_text(rng, 20)}{char * count}{generate_text(rng, 20)}"
            for char, count in zip("-=*", (399, 401, 3_000))
        ),
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), 400)


@pytest.mark.parametrize("depth", [2, 30])
def test_periodic_and_random_texts_match_brute_force_at_any_depth(spark, rng, depth):
    random_texts = [
        "".join(rng.choices("ab", [1, 3], k=rng.randrange(15, 500))) for _ in range(40)
    ]
    assert_matches_brute_force(
        spark,
        with_edge_case_rows([*random_texts, "z" * 24, "y" * 25, "abc" * 700, "é" * 40]),
        24,
        depth=depth,
    )


def test_span_removal_preserves_columns_and_valid_utf8(spark):
    shared = "a passage that two of these documents have"
    rows = [
        (1, f"one ¤{shared}ä end"),
        (2, f"two ä{shared}ö stop"),
        (3, f" {shared}\n"),
        (4, None),
        (5, " "),
    ]
    docs_df = make_documents_df(spark, rows, "kept rest removed_spans")
    deduplicated_df = remove_duplicate_spans(docs_df, 30)
    assert deduplicated_df.columns == docs_df.columns
    expected = {1: "one  end", 2: "two  stop", 4: None, 5: " "}
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (*row, "junk", "junk", "junk") for row in expected.items()
    ]


def test_accepts_empty_input_and_rejects_width_below_minimum(spark):
    assert_matches_brute_force(spark, [], 400)
    with pytest.raises(ValueError, match="at least"):
        find_duplicate_spans(make_documents_df(spark, []), 8)


def test_repeated_spans_query_hashes_remaining_bytes(spark, tables):
    rows = list(
        map(
            tuple,
            queries.read_table(spark, tables, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (_, text), (doc_id, spans, remaining) in zip(
            rows, brute_force_deduplicate(rows, 400)
        )
    ]
    expected = [
        (*row, n_shared, n_shared > 0)
        for row, n_shared in zip(expected, shared_words(rows, 51))
    ]
    assert sorted(
        map(tuple, queries.repeated_spans(spark, tables).collect())
    ) == sorted(expected)


def test_spans_are_removed_at_byte_or_character_boundaries(spark):
    text = "aé日🙂\ufffdz"
    data = text.encode()
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    cases = [
        list(batched(bounds, 2))
        for count in (0, 2, 4)
        for bounds in combinations(range(len(data) + 1), count)
    ]
    schema = "text string, removed_spans array<struct<start: long, end: long>>"
    spans_df = spark.createDataFrame([(text, spans) for spans in cases], schema)

    for spans, by_byte, by_character in spans_df.select(
        "removed_spans", kept_bytes(), kept_bytes(True)
    ).collect():
        removed_offsets = {i for start, end in spans for i in range(start, end)}
        removed_char_indices = {byte_to_char[i] for i in removed_offsets}
        assert by_byte == bytes(
            byte for i, byte in enumerate(data) if i not in removed_offsets
        )
        assert by_character.decode() == "".join(
            char for i, char in enumerate(text) if i not in removed_char_indices
        )
