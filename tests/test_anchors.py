"""Test that anchor runs contain exactly the long-read anchors, regardless of block size."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from strandloom.operators import anchors
from strandloom.operators.gathering import Gathering
from strandloom.operators.long_reads import anchor_chains
from tests.compare import physical_plan, collect_rows

SCHEMA = "long_id BIGINT, seq STRING"


def reverse_complement(seq):
    return seq[::-1].translate(str.maketrans("ACGT", "TGCA"))


@pytest.fixture(scope="module")
def rows():
    # Synthetic reads with errors, sampled from both strands of a random genome containing a repeat.
    rng, reads = random.Random(3), []
    genome = "".join(rng.choices("ACGT", k=1_500))
    genome = genome[:700] + genome[640:]
    for long_id in [None, *range(-3, 20)]:
        start = rng.randrange(1_200)
        error_pos = rng.randrange(300)
        seq = genome[start : start + 360]
        seq = seq[:error_pos] + rng.choice(["N", "", "AC"]) + seq[error_pos + 1 :]
        reads.append((long_id, rng.choice([seq, reverse_complement(seq)])))
    return reads


def compute_expected_anchors(rows, k, repeat):
    postings = defaultdict(lambda: defaultdict(list))
    for long_id, seq in rows:
        for pos in range(len(seq) - k + 1):
            if "N" not in (kmer := seq[pos : pos + k]):
                hit = (long_id, kmer, pos, len(seq) - k - pos)
                postings[min(kmer, reverse_complement(kmer))][long_id].append(hit)
    for read_hits in postings.values():
        unique_hits = [
            hits[0]
            for hits in read_hits.values()
            if len(hits) == 1 and len(read_hits) < repeat
        ]
        for (src, src_kmer, src_pos, _), (
            dst,
            dst_kmer,
            dst_pos,
            dst_rev_pos,
        ) in combinations(unique_hits, 2):
            yield src, dst, src_kmer == dst_kmer, src_pos, (
                dst_pos if src_kmer == dst_kmer else dst_rev_pos
            )


@pytest.mark.parametrize(
    "k, block_windows", [(21, 10**6), (31, 10**6), (21, 700), (6, 700)]
)
def test_anchor_runs_contain_each_anchor_exactly_once(
    spark, rows, monkeypatch, k, block_windows
):
    monkeypatch.setattr(anchors, "_BLOCK_WINDOWS", block_windows)
    gather_plan = Gathering.plan(spark.createDataFrame(rows, SCHEMA))
    runs = collect_rows(anchors.find_anchor_runs(gather_plan, k, repeat=6))
    actual = [
        (*pair, src_pos + i, dst_pos + i)
        for *pair, src_pos, dst_pos, n in runs
        for i in range(n)
    ]
    expected = set(compute_expected_anchors(rows, k, repeat=6))
    assert expected and set(actual) == expected and len(actual) == len(expected)


def test_anchor_chains_plan_does_not_sort_by_kmer(spark, rows, as_if_large):
    plan = physical_plan(anchor_chains(spark.createDataFrame(rows, SCHEMA)))
    assert "Sort [kmer" not in plan


def test_anchor_chains_is_empty_without_shared_kmers(spark, rows):
    assert not collect_rows(
        anchor_chains(spark.createDataFrame([rows[1], (7, "ACGT")], SCHEMA))
    )
