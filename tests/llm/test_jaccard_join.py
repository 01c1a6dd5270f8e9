from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    Document,
    apply_random_edits,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from wattloom.llm.jaccard_join import count_links, drop_near_copies, find_similar_groups
from wattloom.llm.partenum import SignatureScheme, ShingleSets


def shingles(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_similar_pairs(
    rows: list[Document], shingle_size: int, threshold: float
) -> set[tuple[int, int, float]]:
    shingle_sets = [
        (doc_id, doc_shingles)
        for doc_id, text in rows
        if doc_id is not None and (doc_shingles := shingles(text, shingle_size))
    ]
    pairs = (
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    )
    return {
        (max(id_a, id_b), min(id_a, id_b), jaccard)
        for id_a, id_b, jaccard in pairs
        if jaccard >= threshold
    }


def brute_force_components(
    rows: list[Document], links: set[tuple]
) -> dict[int | None, int | None]:
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for id_a, id_b, _ in links:
        components |= dict.fromkeys(
            merged := components[id_a] | components[id_b], merged
        )
    return {doc_id: min(component) for doc_id, component in components.items()}


@pytest.mark.parametrize(
    "scheme",
    [
        SignatureScheme(Fraction(17, 20)),
        SignatureScheme(Fraction(1, 2), 5, 2),
        SignatureScheme(Fraction(1)),
    ],
)
def test_sets_at_threshold_share_prefix_signature(scheme):
    np_rng = np.random.default_rng(1)
    for union_size in [*range(1, 300), 5_000]:
        elements = np.sort(np_rng.integers(0, 2**64, union_size, np.uint64))
        diff_indices = np_rng.permutation(union_size)[
            : int(union_size * (1 - scheme.threshold))
        ]
        sets = [
            np.delete(elements, indices)
            for indices in np.split(
                diff_indices, [np_rng.integers(len(diff_indices) + 1)]
            )
        ]
        signatures = scheme.signatures(
            ShingleSets(
                np.concatenate(sets),
                np.array([len(shingle_set) for shingle_set in sets]),
            )
        )
        key_counts, prefixes = Counter(signatures.keys.tolist()), [set(), set()]
        for keys, set_index, length in zip(
            np.split(signatures.keys, np.cumsum(signatures.counts)),
            signatures.owners,
            signatures.prefixes,
        ):
            prefixes[set_index].update(
                sorted(keys.tolist(), key=lambda key: (key_counts[key], key))[:length]
            )
        assert prefixes[0] & prefixes[1]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(4, 0.85, 900), (5, 0.8, 400_000)]
)
def test_similar_groups_match_brute_force(spark, rng, width, threshold, block_shingles):
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 130)
    long_text = generate_text(rng, 20_000)
    edit_chain = [generate_text(rng, 100)]
    while len(edit_chain) < 25:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    boundary_words = [f"word{i}" for i in range(width + 19)]
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(6)) for _ in range(90)),
        *(
            f"{boilerplate} {generate_text(rng, rng.randrange(5, 40))}"
            for _ in range(60)
        ),
        *(generate_text(rng, rng.randrange(1, 9)) for _ in range(60)),
        *(
            " ".join(boundary_words[: len(boundary_words) - num_removed])
            for num_removed in (0, round(20 * (1 - threshold)))
        ),
        *edit_chain,
        original.upper(),
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(
        [*texts, long_text, apply_random_edits(rng, long_text, 100), "ONE"]
    )
    reference_links = brute_force_similar_pairs(rows, width, threshold)
    component_ids = brute_force_components(rows, reference_links)

    docs = make_documents_df(spark, rows, "component_id home row node")
    groups = find_similar_groups(docs, width, threshold, block_shingles=block_shingles)

    expected = [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, groups.members.collect())) == Counter(expected)
    actual_links = {
        (max(id_a, id_b), min(id_a, id_b), jaccard)
        for id_a, id_b, jaccard in groups.links.collect()
    }
    assert (
        actual_links <= reference_links
        and brute_force_components(rows, actual_links) == component_ids
    )
    assert threshold in {jaccard for *_, jaccard in actual_links}
    deduped_rows = drop_near_copies(docs, groups).select("doc_id", "text").collect()
    assert Counter(map(tuple, deduped_rows)) == Counter(
        row for row in rows if component_ids[row[0]] == row[0]
    )


@pytest.mark.parametrize("block_shingles", [900, 400_000])
def test_link_counts_match_brute_force(spark, rng, block_shingles):
    original = generate_text(rng, 150)
    long_text = generate_text(rng, 20_000)
    edit_chain = [generate_text(rng, 100)]
    while len(edit_chain) < 40:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    boundary_words = [f"word{i}" for i in range(24)]
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(5)) for _ in range(90)),
        *edit_chain,
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(
        [*texts, original.upper(), long_text, apply_random_edits(rng, long_text, 100)]
    )
    reference_links = brute_force_similar_pairs(
        [(i, text) for i, (_, text) in enumerate(rows)], 5, 0.8
    )
    degrees = Counter(i for *pair, _ in reference_links for i in pair)

    link_counts = count_links(
        make_documents_df(spark, rows, "n_links digest copies home"),
        block_shingles=block_shingles,
    ).collect()

    assert Counter(map(tuple, link_counts)) == Counter(
        (doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)
    )


def test_link_count_stays_linear_for_large_duplicate_group(spark, rng):
    original = generate_text(rng, 200)
    groups = find_similar_groups(
        make_documents_df(
            spark,
            [
                (doc_id, apply_random_edits(rng, original, doc_id % 2))
                for doc_id in range(3000)
            ],
        )
    )
    assert groups.members.groupBy("component_id").count().collect() == [(0, 3000)]
    assert groups.links.count() < 2 * 3000


def test_empty_input_produces_no_groups(spark):
    groups = find_similar_groups(make_documents_df(spark, []))
    assert groups.members.isEmpty() and groups.links.isEmpty()
    assert count_links(make_documents_df(spark, [])).isEmpty()
