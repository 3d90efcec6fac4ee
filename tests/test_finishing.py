"""Test gap filling and scaffolding on a synthetic genome with known expected results."""

import random

import pytest

from strandloom.operators.finishing import fill_gaps, scaffold
from tests import made_up
from tests.brute_force import reverse_complement
from tests.compare import assert_rows

CONTIGS_SCHEMA = "contig_id BIGINT, seq STRING"


@pytest.fixture
def draw():
    return random.Random(21)


def test_gap_filling_requires_majority_of_at_least_two_reads(spark, draw):
    a, b, c, d, e, f, repeat = (made_up.random_dna(draw, 40) for _ in range(7))
    draft = f"{a}NNN{b.lower()}n{c}NN{d}N{e}N{repeat}ß{f}N"
    contigs = [(1, draft), (2, reverse_complement(repeat)), (3, None), (4, "NN")]
    seqs = [
        f"{a}GATT{b}",
        reverse_complement(f"{a}GATT{b}").lower(),
        f"{a}C{b}",
        f"{a}GNT{b}",
        f"{b}T{a}",
    ]
    seqs += [
        b + c,
        reverse_complement(b + c),
        f"{c}A{d}",
        f"{c}A{d}{c}",
        f"{c}A{reverse_complement(d)}",
    ]
    seqs += [f"{d}A{e}", f"{d}C{e}", f"{e}G{repeat}"] * 2
    reads_df = spark.createDataFrame(enumerate(seqs), "read_id BIGINT, seq STRING")

    filled_df = fill_gaps(spark.createDataFrame(contigs, CONTIGS_SCHEMA), reads_df)

    expected_seq = f"{a}GATT{b.lower()}{c}NN{d}N{e}N{repeat}ß{f}N"
    unchanged_rows = [
        (2, reverse_complement(repeat), 0, 0),
        (3, None, 0, 0),
        (4, "NN", 1, 0),
    ]
    assert_rows(filled_df, [(1, expected_seq, 6, 2), *unchanged_rows])


def test_scaffolding_follows_paths_and_cycles_and_stops_at_ties(spark, draw):
    contigs = {contig_id: made_up.random_dna(draw, 80) for contig_id in range(1, 12)}

    def concat(*signed_ids):
        return "".join(
            contigs[n] if n > 0 else reverse_complement(contigs[-n]) for n in signed_ids
        )

    seqs = [concat(3, -1, 2), concat(-2, 1, -3), concat(-1, 2), concat(10, 11)]
    seqs += [
        concat(7, 2),
        concat(5, -4),
        concat(-4, 6),
        concat(6, 5),
        concat(8, 9),
        concat(8, -9),
    ] * 2
    reads_df = spark.createDataFrame(enumerate(seqs), "long_id BIGINT, seq STRING")

    scaffolds_df = scaffold(
        spark.createDataFrame([*contigs.items(), (12, None)], CONTIGS_SCHEMA), reads_df
    )

    path_rows = [(2, 2, 1, "-", False), (1, 2, 2, "+", False), (3, 2, 3, "-", False)]
    cycle_rows = [(4, 4, 1, "+", True), (5, 4, 2, "-", True), (6, 4, 3, "-", True)]
    assert_rows(
        scaffolds_df,
        [*path_rows, *cycle_rows, *((n, n, 1, "+", False) for n in range(7, 13))],
    )
