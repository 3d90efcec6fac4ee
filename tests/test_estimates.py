"""Test sketches and models on synthetic data large enough to exercise their error bounds."""

import os
import random
from collections import Counter

import pytest

from strandloom.operators import sketches, taxon_model
from strandloom.operators.set_similarity import similar_reads
from strandloom.plans import learning
from tests import made_up, plan_checks
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def draw():
    return random.Random(17)


@pytest.mark.parametrize(
    "adapter", ["", made_up.ADAPTER], ids=["plain", "with adapter"]
)
def test_links_reads_with_fivefold_length_difference(spark, draw, adapter):
    seqs = []
    for _ in range(200):
        full_seq = made_up.random_dna(draw, 5_000)
        start = draw.randrange(3_500)
        seqs += [
            adapter + full_seq,
            adapter + full_seq[start : start + draw.randint(1_030, 1_270)],
        ]
    reads_df = spark.createDataFrame(enumerate(seqs), "long_id BIGINT, seq STRING")

    actual_pairs = {row[:2] for row in collect_rows(similar_reads(reads_df))}

    assert (
        actual_pairs <= {(i, i + 1) for i in range(0, 400, 2)}
        and len(actual_pairs) >= 0.95 * 200
    )


def test_spectrum_from_quarter_sample_is_within_error_bounds(spark, draw):
    genome = made_up.random_dna(draw, 60_000)
    starts = (draw.randrange(len(genome)) for _ in range(4_000))
    seqs = [
        made_up.with_noise(draw, genome[start : start + 120], 0.003) for start in starts
    ]
    depths = plan_checks.kmer_depths(seqs)
    expected = Counter(min(depth, 30) for depth in depths.values())
    reads_df = spark.createDataFrame([(seq,) for seq in seqs], "seq STRING")

    estimates = collect_rows(
        sketches.estimate_spectra(reads_df, [21], sketch_size=len(depths) // 6)
    )

    assert all(n_kmers % 4 == 0 for _, _, n_kmers in estimates)
    for _, depth, n_kmers in estimates:
        assert abs(n_kmers - expected[depth]) <= 0.1 * expected[depth] + 0.002 * len(
            depths
        )


def test_taxon_model_distinguishes_600_taxa(spark, draw):
    genomes = [(i, made_up.random_dna(draw, 200), f"taxon {i}") for i in range(600)]
    train_df = spark.createDataFrame(
        genomes, "read_id BIGINT, seq STRING, taxon STRING"
    )
    model = taxon_model.train(train_df.drop("taxon"), train_df.drop("seq"))
    reads_df = train_df.selectExpr("read_id", "substr(seq, 50, 90) AS seq")

    predictions_df = taxon_model.classify(reads_df, model)

    assert_rows(
        predictions_df.select("read_id", "taxon"),
        [(i, taxon) for i, _, taxon in genomes],
    )


@pytest.mark.parametrize("name", ["read_taxon_classifier", "overlap_classifier"])
def test_classifiers_meet_accuracy_threshold_with_enough_labels(spark, test_data, name):
    data_dir = os.path.join(test_data, "sf0.01")
    assert plan_checks.table(data_dir, "read_labels", "fold").count(("train",)) > 1_050
    assert plan_checks.table(data_dir, "seq_pairs", "fold").count(("train",)) > 220
    getattr(plan_checks, name)(getattr(learning, name)(spark, data_dir), data_dir)
