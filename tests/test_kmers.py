"""Test k-mer keys and windows against hand-computed values and brute-force implementations."""

import random

import pytest

from strandloom.functions.kmers import kmer_array, decode_kmer, reverse_complement_kmer
from strandloom.operators.kmers import (
    NO_KMER,
    canonical_windows,
    key_occurrences,
    kmer_windows,
    read_keys,
)
from strandloom.operators.long_reads import minimizers
from tests import brute_force, made_up
from tests.brute_force import reverse_complement, pack
from tests.compare import assert_rows, physical_plan


@pytest.fixture(scope="module")
def sequences():
    """Generate sequences whose lengths span word boundaries, with varying invalid-base rates."""
    rng = random.Random(3)
    alphabets = [
        "ACGT",
        "ACGTacgt",
        "ACGT" * 12 + "Nn",
        "ATNX",
        "ACGT" * 40 + made_up.INVALID_BASES,
    ]
    seqs = [
        made_up.random_dna(rng, size, alphabet)
        for alphabet in alphabets
        for size in range(101)
    ]
    # The last two sequences overflow and underflow a signed 64-bit integer, respectively.
    return [
        *seqs,
        None,
        "N" * 70,
        "X" * 70,
        "C" + "T" * 30 + "NA",
        "G" + "A" * 30 + "XA",
    ]


@pytest.fixture(scope="module")
def reads(spark, sequences):
    return spark.createDataFrame(enumerate(sequences), "read_id BIGINT, seq STRING")


@pytest.mark.parametrize(
    ("mode", "k", "seq", "keys"),
    [
        ("rolling", 1, "ANA", [0, 4]),
        ("rolling", 2, "AC", []),
        ("rolling", 2, "ACGTA", [1, 6, 27]),
        ("rolling", 2, "AXAC", [-1, 60]),
        ("rolling", 2, "XAA", [-4]),
        ("rolling", 2, "NNNN", [20, 20]),
        ("rolling", 2, "CGACGT", [6, 24, 33, 6]),
        ("rolling", 3, "acgtacgt", [6, 27, 108, 433, 710]),
        ("rolling", 17, "T" * 40, [4**size - 1 for size in range(17, 32)] + [-1] * 8),
        ("exact", 2, "ACGTA", [1, 6, 11, 12]),
        ("exact", 2, "ACNGT", [1, 11]),
        ("canonical", 2, "ACGTT", [1, 6, 1, 0]),
    ],
)
def test_kmer_array_matches_hand_computed_keys(spark, mode, k, seq, keys):
    assert spark.range(1).select(kmer_array(f"'{seq}'", k, mode)).first()[0] == keys


@pytest.mark.parametrize("k", [1, 2, 5, 15, 16, 17, 21, 32, 33, 70])
def test_rolling_keys_match_brute_force(reads, sequences, k):
    expected = [
        (read_id, pos, key)
        for read_id, seq in enumerate(sequences)
        for pos, key in enumerate(brute_force.rolling_keys(seq, k), k)
    ]
    assert_rows(key_occurrences(reads, k), expected)
    assert_rows(read_keys(reads, k), {(read_id, key) for read_id, _, key in expected})


@pytest.mark.parametrize("k", [1, 4, 21, 31])
def test_windows_match_brute_force_on_both_strands(reads, sequences, k):
    expected = [
        (read_id, pos, len(seq) - k, pack(bases), pack(reverse_complement(bases)))
        for read_id, seq in enumerate(sequences)
        for pos, bases in brute_force.windows(seq, k)
    ]
    assert_rows(kmer_windows(reads, k), expected)
    assert_rows(
        canonical_windows(reads, k),
        [(*loc, min(fwd, rev), fwd <= rev) for *loc, fwd, rev in expected],
    )
    assert_rows(read_keys(reads, k, "exact"), {(row[0], row[3]) for row in expected})
    assert_rows(
        read_keys(reads, k, "canonical"), {(row[0], min(row[3:])) for row in expected}
    )


def test_keep_all_retains_windows_with_invalid_bases(spark):
    windows_df = canonical_windows(spark.sql("SELECT 'ACNAA' AS seq"), 2, keep_all=True)
    assert_rows(
        windows_df.select("pos", "kmer"), [(0, 1), (1, NO_KMER), (2, NO_KMER), (3, 0)]
    )


def test_decodes_and_reverse_complements_packed_kmers(spark):
    packed_df = spark.sql(f"SELECT {pack('AACGT')}L AS kmer")
    result_df = packed_df.select(
        decode_kmer("kmer", 5), reverse_complement_kmer("kmer", 5)
    )
    assert_rows(result_df, [("AACGT", pack("ACGTT"))])


def test_minimizer_positions_are_one_based(spark):
    reads_df = spark.sql("SELECT 7 AS long_id, 'AACGCTTT' AS seq")
    expected = [
        (7, 1, "AAC", "+"),
        (7, 2, "ACG", "+"),
        (7, 5, "AAG", "-"),
        (7, 6, "AAA", "-"),
    ]
    assert_rows(minimizers(reads_df, k=3, run=3), expected)


@pytest.mark.parametrize(
    ("k", "mode"), [(0, "rolling"), (32, "exact"), (5, "sideways")]
)
def test_read_keys_rejects_invalid_k_or_mode(reads, k, mode):
    with pytest.raises(ValueError, match="must be|at most"):
        read_keys(reads, k, mode)


@pytest.mark.parametrize("cut", [read_keys, key_occurrences, canonical_windows])
def test_kmer_extraction_avoids_shuffles_and_python_udfs(spark, cut):
    plan = physical_plan(
        cut(spark.range(9).selectExpr("repeat('ACGT', int(id)) AS seq"))
    )
    assert "Exchange" not in plan and "Python" not in plan
