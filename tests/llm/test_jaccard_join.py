"""Test that the R-tree join finds the same connected components as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np

from strandloom.llm import jaccard_join, shingles
from strandloom.llm.count_tree import (
    N_GROUPS,
    Boxes,
    count_vector,
    find_candidate_pairs,
)
from strandloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from strandloom.llm.shingles import SimilarityConfig
from strandloom.sources.scratch import materialize
from tests.compare import assert_rows, collect_rows
from tests.llm import brute_force, made_up


def test_edge_cases_match_reference(odd_docs, odd_rows):
    groups = find_near_duplicate_groups(odd_docs, SimilarityConfig(4, 0.85))
    assert_rows(groups, brute_force.similar_groups(odd_rows, 4, 0.85))


def test_finds_matches_across_page_boundaries(spark, as_if_large):
    """With a 20-word vocabulary, each set shares every shingle with many non-matching sets."""
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(20)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(4, 8)))) for n in range(220)
    ]
    expected = brute_force.similar_groups(rows, 1, 0.6)
    assert 30 < len({row[2] for row in expected}) < 190
    assert_rows(
        find_near_duplicate_groups(
            made_up.table(spark, rows), SimilarityConfig(1, 0.6), 4
        ),
        expected,
    )


def test_threshold_is_inclusive_and_single_edge_merges_dense_clusters(spark):
    def make_text(start, end, *extra_words):
        return " ".join([*(f"w{n}" for n in range(start, end)), *extra_words])

    at_threshold = [make_text(0, 20), make_text(0, 17)]
    below_threshold = [make_text(100, 200), make_text(100, 184)]
    cluster_texts = [
        make_text(start, start + 100, f"{start}-{n}")
        for start in (300, 308)
        for n in range(6)
    ]
    rows = list(
        enumerate(
            [
                *at_threshold,
                *below_threshold,
                make_text(300, 400),
                make_text(308, 408),
                *cluster_texts,
            ]
        )
    )
    groups = find_near_duplicate_groups(
        made_up.table(spark, rows), SimilarityConfig(1, 0.85)
    )
    assert_rows(
        groups.select("doc_id", "component_id"), enumerate([0, 0, 2, 3] + [4] * 14)
    )


def test_large_near_duplicate_groups_generate_few_candidate_pairs(spark, monkeypatch):
    """Each set is closest to its own group, but also matches every set in the other group."""

    def verify_spy(candidates, *args, original_verify=jaccard_join._verified):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    rng, candidate_counts = random.Random(4), []
    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    text = made_up.random_text(rng, 300)
    unrelated_text = made_up.random_text(rng, 300)
    versions = [text, made_up.with_random_edits(rng, text, 3)]
    rows = [(n, f"{versions[n % 2]} {n}") for n in range(1, 600)] + [
        (0, unrelated_text)
    ] * 2
    docs = made_up.table(spark, [*rows, (700, None), (701, "")])

    deduped_df = drop_near_duplicates(docs, page_sets=16)

    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df, set(collect_rows(docs.where("doc_id IN (0, 1, 700, 701)"))))
    assert sum(candidate_counts) < 8 * len(rows)


def test_tree_returns_exactly_the_pairs_passing_the_overlap_bound():
    rng = np.random.default_rng(5)
    base_sets = [
        rng.integers(0, 2**63, size, np.uint64) for size in (30, 32, 200, 40_000)
    ]
    sets = [base[rng.random(len(base)) < 0.9] for base in base_sets * 25]
    counts = np.array([list(count_vector(members)) for members in sets], np.uint8)
    size = np.array(list(map(len, sets)))
    cell = np.arange(100) // 45
    label = np.arange(100) % 9
    points = Boxes.of_points(counts.reshape(-1, N_GROUPS), size, size, cell, label)

    batches = find_candidate_pairs(points, Fraction(4, 5))
    candidates = sorted(
        pair for left, right, _ in batches for pair in zip(left, right, strict=True)
    )

    def meets_threshold(a, b, overlap):
        return 5 * overlap >= 4 * (size[a] + size[b] - overlap)

    def overlap_upper_bound(a, b):
        return int(np.minimum(counts[a], counts[b]).sum()) + min(
            points.overflow[[a, b]]
        )

    eligible_pairs = [
        (a, b)
        for a, b in combinations(range(100), 2)
        if cell[a] == cell[b] and (a - b) % 9
    ]
    matches = {
        (a, b)
        for a, b in eligible_pairs
        if meets_threshold(a, b, np.isin(sets[a], sets[b], True).sum())
    }
    assert candidates == [
        (a, b)
        for a, b in eligible_pairs
        if meets_threshold(a, b, overlap_upper_bound(a, b))
    ]
    assert (
        matches
        and matches <= set(candidates)
        and len(candidates) < len(eligible_pairs) / 3
    )


def test_long_texts_with_low_overlap_are_pruned_before_verification(spark, monkeypatch):
    """Each pair shares words unique to it; the last two texts match exactly at the threshold."""

    def verify_spy(candidates, *args, original_verify=jaccard_join._verified):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    def make_text(doc_id):
        shared_words = (
            f"{min(doc_id, n)}-{max(doc_id, n)}-{word}"
            for n in range(20)
            for word in range(12)
        )
        return " ".join([*shared_words, *(f"{doc_id}w{word}" for word in range(6_000))])

    candidate_counts = []
    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    monkeypatch.setattr(shingles, "_commonness", lambda *_: np.zeros(1 << 20, np.uint8))
    near_duplicates = [
        " ".join(f"x{n}" for n in range(start, start + 4_500)) for start in (0, 500)
    ]
    docs = made_up.table(
        spark, list(enumerate([*map(make_text, range(20)), *near_duplicates]))
    )

    groups = find_near_duplicate_groups(docs, SimilarityConfig(1, 0.8))

    assert_rows(groups.select("doc_id", "component_id"), enumerate([*range(21), 20]))
    assert sum(candidate_counts) <= 2


def test_batching_dense_candidates_avoids_shuffling_text_per_pair(spark):
    pairs = spark.range(400**2).selectExpr("id DIV 400 AS src", "id % 400 AS dst")
    batched_pairs = collect_rows(
        jaccard_join._assign_batches(materialize(pairs.where("src < dst")))
    )
    assert sorted(row[:2] for row in batched_pairs) == list(combinations(range(400), 2))
    assert (
        len(
            {
                (endpoint, batch)
                for *endpoints, batch in batched_pairs
                for endpoint in endpoints
            }
        )
        <= 3 * 400
    )


def test_empty_input(no_docs):
    assert_rows(find_near_duplicate_groups(no_docs), [])
