"""Test that assembly and error correction recover the synthetic genome the reads were sampled from."""

import random
from functools import reduce
from statistics import mean

import pytest
from strandloom.operators.chimeras import find_junctions
from strandloom.operators.consensus import correct_by_consensus
from tests import made_up
from tests.brute_force import canonical_kmers, reverse_complement
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def draw():
    return random.Random(9)


def test_consensus_corrects_substitutions_and_indels(spark, draw):
    genome = made_up.random_dna(draw, 900)
    # Inject errors at different positions in each copy.
    mutated_seqs = [
        made_up.with_substitution(genome, 100),
        genome[:200] + genome[203:],
        genome[:300] + "GATTA" + genome[300:700] + genome[701:],
        made_up.with_letter(genome, 400, "\U0001f9ec").lower(),
        reverse_complement(genome[:500] + "C" + genome[500:600] + genome[601:]),
        genome,
    ]
    unrelated = made_up.random_dna(draw, 300)
    reads_df = spark.createDataFrame(
        enumerate([*mutated_seqs, unrelated, ""]), "long_id BIGINT, seq STRING"
    )

    result_df = correct_by_consensus(reads_df).select(
        "long_id", "corrected_seq", "n_partners"
    )

    expected = [
        (long_id, reverse_complement(genome) if long_id == 4 else genome, 5)
        for long_id in range(6)
    ]
    assert_rows(result_df, [*expected, (6, unrelated, 0), (7, "", 0)])


def long_reads(spark, seqs):
    return spark.createDataFrame(enumerate(seqs), "long_id BIGINT, seq STRING")


def test_consensus_corrects_read_ends_and_long_unanchored_regions(spark, draw):
    genome = made_up.random_dna(draw, 1_900)
    end_subs = reduce(made_up.with_substitution, (10, 450, len(genome) - 10), genome)
    unanchored = reduce(made_up.with_substitution, range(300, 1_500, 15), genome)
    end_indels = (
        genome[:12] + genome[13:-12] + reverse_complement(genome[-12]) + genome[-12:]
    )
    seqs = [
        end_subs,
        reverse_complement(end_subs),
        unanchored,
        end_indels,
        end_subs[440:900],
        *[genome] * 5,
    ]

    result_df = correct_by_consensus(long_reads(spark, seqs)).select(
        "long_id", "corrected_seq"
    )

    expected = [
        genome,
        reverse_complement(genome),
        genome,
        genome,
        genome[440:900],
        *[genome] * 5,
    ]
    assert_rows(result_df, enumerate(expected))


def test_consensus_corrects_reads_at_high_coverage(spark, draw):
    genome = made_up.random_dna(draw, 400)
    seqs = [made_up.with_substitution(genome, 200), *[genome] * 34]
    result_df = correct_by_consensus(long_reads(spark, seqs))
    assert_rows(
        result_df, [(long_id, genome, 34, int(long_id == 0)) for long_id in range(35)]
    )


def test_consensus_corrects_most_errors_in_noisy_reads(spark, draw):
    genome = made_up.random_dna(draw, 3_000)
    seqs = [
        made_up.with_noise(draw, seq, 0.03)
        for seq in made_up.shotgun_reads(draw, genome, 900, 70)
    ]
    genome_kmers = set(canonical_kmers(genome, 21))

    def compute_kmer_accuracy(reads):
        return mean(
            kmer in genome_kmers for seq in reads for kmer in canonical_kmers(seq, 21)
        )

    corrected_seqs = [
        row[1] for row in collect_rows(correct_by_consensus(long_reads(spark, seqs)))
    ]
    assert (
        compute_kmer_accuracy(seqs) < 0.6
        and compute_kmer_accuracy(corrected_seqs) > 0.93
    )


def test_detects_most_chimeric_junctions_in_noisy_reads(spark, draw):
    genome = made_up.random_dna(draw, 24_000)
    starts = range(1_000, 11_000, 500)
    chimeras = [
        genome[start : start + 500] + genome[-start - 500 : -start] for start in starts
    ]
    non_chimeric = made_up.shotgun_reads(draw, genome, 1_000, 200)
    seqs = [made_up.with_noise(draw, seq, 0.01) for seq in chimeras + non_chimeric]

    junctions = find_junctions(long_reads(spark, seqs)).collect()

    assert all(
        row.long_id < len(chimeras) and abs(row.left_end - 500) < 80
        for row in junctions
    )
    assert len(junctions) >= 0.85 * len(chimeras)


def test_consensus_leaves_read_with_single_overlap_unchanged(spark, draw):
    genome = made_up.random_dna(draw, 300)
    rows = [(1, genome), (2, made_up.with_substitution(genome, 150))]
    result_df = correct_by_consensus(
        spark.createDataFrame(rows, "long_id BIGINT, seq STRING")
    )
    assert_rows(result_df, [(*row, 1, 0) for row in rows])


def test_detects_junction_only_in_chimeric_read(spark, draw):
    ref_a = made_up.random_dna(draw, 1_500)
    ref_b = made_up.random_dna(draw, 1_500)
    non_chimeric = made_up.shotgun_reads(draw, ref_a, 800, 150) + made_up.shotgun_reads(
        draw, ref_b, 800, 150
    )
    # This non-chimeric read has a coverage gap in the middle, where its overlapping reads simply end.
    # The alignments that do stop mid-read come from repeats, some of them adjacent to the gap.
    low_cov = made_up.random_dna(draw, 1_400)
    repeats = [low_cov[:250], low_cov[560:650], low_cov[700:790], low_cov[1_150:]]
    repeat_seqs = [
        made_up.random_dna(draw, 200) + seq + made_up.random_dna(draw, 200)
        for seq in repeats
    ]
    chimera = ref_a[200:700] + reverse_complement(ref_b[300:800])
    seqs = [
        chimera,
        *non_chimeric,
        low_cov,
        low_cov[:650],
        low_cov[700:],
        *repeat_seqs,
        "",
    ]
    reads_df = spark.createDataFrame(enumerate(seqs), "long_id BIGINT, seq STRING")
    (junction,) = find_junctions(reads_df).collect()
    assert junction.long_id == 0
    assert 500 <= junction.left_end < 505 and 496 < junction.right_start <= 501
