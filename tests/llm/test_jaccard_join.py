"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from signalmill.llm import jaccard_join
from signalmill.llm.jaccard_join import jaccard_links, near_duplicate_groups
from signalmill.llm.shingles import SimilarityConfig
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, apply_random_edits, generate_text


def make_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> set[tuple[int, int]]:
    return {
        (left, right)
        for left, right in combinations(sorted(shingle_sets), 2)
        if shingle_sets[left]
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= threshold_pct * len(shingle_sets[left] | shingle_sets[right])
    }


def make_edge_case_texts() -> list[str | None]:
    """Generate near-duplicates around the threshold and size band limits, a chain, boilerplate and degenerate texts."""
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "x " * 50,
        "x " * 9,
        "w" * 40,
        "w" * 41,
    ]
    for size in (8, 20, 36, 68, 75, 132, 270):
        original = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 22))
            for _ in range(25)
        ]
        texts += [
            " ".join(original.split()[: 4 + (size - 4) * 3 // 4 + delta])
            for delta in (-1, 0)
        ]
    chain_words = generate_text(rng, 400).split()
    footer = generate_text(rng, 19)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    texts += [f"{footer} {generate_text(rng, rng.randint(2, 7))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_connected_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_ENTRIES_PER_SHELF", 8)
    texts_by_id = dict(enumerate(make_edge_case_texts(), start=-3))
    shingle_sets = {
        doc_id: make_shingles(text, 5) for doc_id, text in texts_by_id.items()
    }
    component_ids = {doc_id: doc_id for doc_id in texts_by_id}
    for left, right in brute_force_similar_pairs(shingle_sets, 75):
        merged = {component_ids[left], component_ids[right]}
        component_ids = {
            doc_id: min(merged) if label in merged else label
            for doc_id, label in component_ids.items()
        }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in texts_by_id
    ]

    long_text = " ".join(map(str, range(30_000)))
    extra_rows = [
        (1000, long_text),
        (1000, "short"),
        (1001, f"{long_text} more"),
        (5, texts_by_id[5]),
        (None, long_text),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, [*texts_by_id.items(), *extra_rows])
    )
    assert collect_sorted_rows(groups_df) == [
        *expected,
        (1000, 29_996, 1000),
        (1001, 29_997, 1000),
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=45)]
)
def test_finds_all_links_between_equivalence_classes(spark, similarity):
    texts = make_edge_case_texts()
    members_df, links_df = jaccard_links(documents(spark, enumerate(texts)), similarity)
    shingle_sets = [make_shingles(text, similarity.words) for text in texts]
    assert collect_sorted_rows(members_df) == [
        (doc_id, shingle_sets.index(shingles) if shingles else doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    classes = {shingle_sets.index(shingles): shingles for shingles in shingle_sets}
    assert collect_sorted_rows(links_df, "class_id", "partner_class_id") == sorted(
        brute_force_similar_pairs(classes, similarity.percent)
    )


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    original_verify = jaccard_join._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rng = random.Random(4)
    original = generate_text(rng, 150)
    groups_df = near_duplicate_groups(
        documents(
            spark,
            enumerate(
                [original, *(apply_random_edits(rng, original, 3) for _ in range(999))]
            ),
        )
    )
    assert (
        groups_df.filter("component_id = 0").count() == 1000 and sum(pair_counts) < 2000
    )
