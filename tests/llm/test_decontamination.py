from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    generate_text,
    vocabulary,
    with_edge_case_rows,
)
from wattloom.llm import latent_space, queries
from wattloom.llm.decontamination import (
    SearchSettings,
    drop_contaminated,
    find_matches,
    flag_documents,
    longest_common_subsequence,
)

WORDS = vocabulary(
    "ba ce di fo gu ha je ki lo mu na pe qi ro su ta ve wi xo yu za bro cli dre sto"
)
BENCHMARK_SCHEMA = "item_id long, text string"


def test_lcs_matches_dynamic_programming_reference(rng):
    for _ in range(200):
        pattern, terms = (
            [rng.randrange(5) for _ in range(rng.randrange(80))] for _ in range(2)
        )
        row = [0] * (len(terms) + 1)
        for pattern_term in pattern:
            prev_row, row = row, [0]
            for i, term in enumerate(terms):
                row.append(
                    prev_row[i] + 1
                    if term == pattern_term
                    else max(prev_row[i + 1], row[i])
                )
        assert longest_common_subsequence(pattern, terms) == row[-1]


def test_randomized_svd_approximates_top_singular_values(spark, rng):
    topics = [WORDS[start : start + 30] for start in range(0, 120, 30)]
    texts = [
        " ".join(rng.choices(topic, k=60))
        for weight, topic in enumerate(topics, 1)
        for _ in range(10 * weight)
    ]
    sample_df = spark.createDataFrame(zip(texts), "text string").repartition(3)
    passages = latent_space.Strips.of(
        *latent_space.hash_terms(pa.array(texts))
    ).passages()
    frequencies = latent_space.count_frequencies(sample_df)
    buckets = np.unique(passages)
    counts = (passages[:, :, None] == buckets).sum(axis=1)
    assert (
        frequencies.passages == len(passages)
        and (frequencies.counts[buckets] == (counts > 0).sum(axis=0)).all()
    )

    space = latent_space.fit_space(
        sample_df, np.zeros((1, 1), np.int32), frequencies, rank=16, common_terms=1_000
    )
    tfidf = counts * frequencies.idf()[buckets]
    expected = np.linalg.svdvals(tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True))
    assert space.singular_values[:4] == pytest.approx(expected[:4], rel=0.02)


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), SearchSettings(block_bytes=150_000, sample_passages=500)],
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, rng, settings):
    items = [
        generate_text(rng, rng.choice([15, 25, 40, 60, 150]), WORDS)
        for _ in range(1_000)
    ]
    transforms = {
        "copy": lambda item: item.upper().replace(" ", ",\n"),
        "reworded": lambda item: apply_random_edits(rng, item, item.count(" ") // 4),
        "reordered": lambda item: f"{item[len(item) // 2 :]} {item[: len(item) // 2]}",
    }
    injected = {
        1_000 + item_id: (item_id, variant)
        for item_id, variant in enumerate([*transforms] * 100)
    }
    rows = with_edge_case_rows(generate_text(rng, 300, WORDS) for _ in range(300))
    for doc_id, (item_id, variant) in injected.items():
        prefix = generate_text(
            rng, 30_000 if item_id == 0 else rng.randrange(100), WORDS
        )
        rows.append(
            (
                doc_id,
                f"{prefix} {transforms[variant](items[item_id])} {generate_text(rng, rng.randrange(100), WORDS)}",
            )
        )
    benchmark = spark.createDataFrame(
        [*enumerate(items), (0, items[0]), (None, None), (-1, ""), (-2, "ba")],
        BENCHMARK_SCHEMA,
    )

    matches = find_matches(
        make_documents_df(spark, rows, "item_id answer"), benchmark, settings
    ).collect()

    assert all(injected[match.doc_id][0] == match.item_id for match in matches)
    match_counts = Counter(injected[match.doc_id][1] for match in matches)
    assert (
        match_counts["copy"] == 100
        and match_counts["reworded"] >= 90
        and match_counts["reordered"] >= 90
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(
    spark, rng, monkeypatch
):
    def product_spy(*args):
        product, num_passages = original_product(*args)
        passage_counts.append(num_passages)
        return product, num_passages

    passage_counts = []
    original_product = latent_space._distributed_product
    monkeypatch.setattr(latent_space, "_distributed_product", product_spy)
    texts = [
        " ".join(rng.choices(WORDS[:500], k=1_001 * latent_space.STRIP_TERMS))
        for _ in range(150)
    ]
    benchmark = spark.createDataFrame([(1, " ".join(WORDS[500:520]))], BENCHMARK_SCHEMA)
    assert find_matches(
        make_documents_df(spark, list(enumerate(texts))), benchmark
    ).isEmpty()
    assert passage_counts == [150_000, 150_000]


def test_small_partitions_are_coalesced_before_distributed_product(
    spark, rng, monkeypatch
):
    def product_spy(blocks, *args):
        partition_counts.append(blocks.rdd.getNumPartitions())
        return original_product(blocks, *args)

    partition_counts = []
    original_product = latent_space._distributed_product
    monkeypatch.setattr(latent_space, "_distributed_product", product_spy)
    texts = [generate_text(rng, 40, WORDS) for _ in range(100)]
    benchmark = spark.createDataFrame([(1, texts[7])], BENCHMARK_SCHEMA)
    matches = find_matches(
        make_documents_df(spark, list(enumerate(texts))).repartition(20), benchmark
    )
    assert [match.doc_id for match in matches.collect()] == [7]
    assert partition_counts == [1, 1]


def test_strip_gram_product_matches_dense_computation(rng):
    texts = [
        " ".join(rng.choices(WORDS[:40], k=length))
        for length in (0, 1, 12, 13, 100_000, 25, 0)
    ]
    strips = latent_space.Strips.of(*latent_space.hash_terms(pa.array(texts)))
    strips = strips._replace(buckets=strips.buckets % 31)
    idf = np.arange(31, dtype=np.float32)
    directions = np.random.default_rng(0).random((31, 5), np.float32)
    matrix = (strips.passages()[:, :, None] == np.arange(31)).sum(axis=1) * idf
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    expected = matrix.T @ matrix @ directions
    assert latent_space._strip_gram_product(strips, idf, directions) == pytest.approx(
        expected, rel=1e-5
    )


def test_second_pass_aggregates_small_square_matrix_and_gives_exact_singular_values(
    spark, rng, monkeypatch
):
    def product_spy(*args):
        product, num_passages = original_product(*args)
        shapes.append(product.shape)
        return product, num_passages

    shapes = []
    original_product = latent_space._distributed_product
    monkeypatch.setattr(latent_space, "_distributed_product", product_spy)
    texts = [
        " ".join(rng.choices(WORDS[:60], k=length)) for length in (0, 5, 24, 30, 48)
    ]
    passages = latent_space.Strips.of(
        *latent_space.hash_terms(pa.array(texts))
    ).passages()
    corpus = make_documents_df(spark, list(enumerate(texts)))
    frequencies = latent_space.count_frequencies(corpus)
    space = latent_space.fit_space(
        corpus, passages, frequencies, rank=4, common_terms=100
    )

    terms = np.unique(passages)
    matrix = (np.vstack([passages, passages])[:, :, None] == terms).sum(
        axis=1
    ) * frequencies.idf()[terms]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert space.singular_values == pytest.approx(
        np.linalg.svdvals(matrix)[:4], rel=1e-4
    )
    assert shapes == [(len(terms), 12), (12, 12)]


def test_finds_all_exact_copies_of_short_items_in_full_block(spark, rng):
    long_words = [word * 4 for word in WORDS[:5_000]]
    items = [generate_text(rng, 6 + i % 9, long_words) for i in range(11_000)]
    assert 0.9 < sum(len(item) + 8 for item in items) / SearchSettings.block_bytes <= 1
    texts = [
        f"{generate_text(rng, 24 + i % 13, long_words)} {items[i]} {generate_text(rng, 24, long_words)}"
        for i in range(270)
    ]
    first_word, remainder = items[0].split(" ", 1)
    rows = list(enumerate([*texts, items[0], first_word, remainder]))
    item_id_by_words = {
        tuple(item.split()): item_id for item_id, item in enumerate(items)
    }
    expected_pairs = {
        (doc_id, item_id_by_words[ngram])
        for doc_id, words in ((doc_id, text.split()) for doc_id, text in rows)
        for start in range(len(words))
        for ngram_size in range(6, 15)
        if (ngram := tuple(words[start : start + ngram_size])) in item_id_by_words
    }

    matches = find_matches(
        make_documents_df(spark, rows),
        spark.createDataFrame(enumerate(items), BENCHMARK_SCHEMA),
    ).collect()

    actual_pairs = {
        (match.doc_id, match.item_id) for match in matches if match.overlap == 1
    }
    assert len(actual_pairs & expected_pairs) == len(expected_pairs)
    for match in matches:
        assert (
            longest_common_subsequence(
                items[match.item_id].split(), rows[match.doc_id][1].split()
            )
            >= 6
        )


def test_matches_long_quote_from_any_position_in_item(spark, rng):
    words = rng.sample(WORDS, 150)
    filler_words = sorted(set(WORDS) - set(words))
    quotes = [
        words[start : start + length]
        for length in (12, 13)
        for start in range(len(words) - length + 1)
    ]
    texts = [
        " ".join(
            [
                generate_text(rng, i % 31, filler_words),
                *quote,
                generate_text(rng, i % 7, filler_words),
            ]
        )
        for i, quote in enumerate(quotes)
    ]

    matches = find_matches(
        make_documents_df(spark, list(enumerate(texts))),
        spark.createDataFrame([(1, " ".join(words))], BENCHMARK_SCHEMA),
    )

    matched_ids = sorted(match.doc_id for match in matches.collect())
    assert matched_ids == [
        doc_id for doc_id, quote in enumerate(quotes) if len(quote) == 13
    ]


def test_paraphrased_question_matches_only_with_its_answer(spark, rng):
    question = " ".join(rng.sample(WORDS, 30))
    paraphrase = apply_random_edits(rng, question, 11)
    rows = [
        (1, question),
        (2, f"{paraphrase}? Forty-two."),
        (3, f"{paraphrase}? Two, or forty."),
        (None, question),
    ]
    docs = make_documents_df(spark, rows, "contaminated item_ids")
    matches = find_matches(
        docs,
        spark.createDataFrame(
            [(9, question, "forty two")], f"{BENCHMARK_SCHEMA}, answer string"
        ),
    )
    flags_by_doc_id = {
        row.doc_id: (row.contaminated, row.item_ids)
        for row in flag_documents(docs, matches).collect()
    }
    assert flags_by_doc_id == {
        1: (True, [9]),
        2: (True, [9]),
        3: (False, []),
        None: (True, [9]),
    }
    assert drop_contaminated(docs, matches).collect() == [(*rows[2], "junk", "junk")]


def test_empty_inputs_produce_no_matches(spark, rng):
    single_row = [(1, generate_text(rng, 40))]
    for rows, items in (([], single_row), (single_row, []), ([(1, None)], single_row)):
        assert find_matches(
            make_documents_df(spark, rows),
            spark.createDataFrame(items, BENCHMARK_SCHEMA),
        ).isEmpty()


def test_contamination_query_includes_all_brute_force_matches(spark, tables):
    def load_normalized_texts(table: str) -> dict[int, str]:
        rows = queries.read_table(spark, tables, table).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = load_normalized_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in load_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, tables)
        .where("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )
