"""Test alignments against hand-computed examples and reference dynamic programming matrices."""

import random

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from strandloom.operators.edit_join import close_pairs
from tests import brute_force, made_up
from tests.compare import assert_rows

sequences = st.text("ACa-\0\U0001f9ec", max_size=14)
pair_lists = st.lists(st.tuples(sequences, sequences), min_size=1, max_size=6)
penalties = st.integers(0, 4) | st.sampled_from([100, 2**31 - 1])
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize(("max_edits", "crowd"), [(1, 2), (2, 4), (3, 64)])
def test_close_pairs_matches_brute_force_on_repetitive_sequences(
    spark, max_edits, crowd
):
    rng = random.Random(max_edits)
    templates = [
        "A" * 24,
        "AC" * 12,
        "",
        "AC",
        *(made_up.random_dna(rng, 8) + "A" * 16 for _ in range(8)),
    ]
    seqs = [made_up.with_noise(rng, template, 0.07) for template in templates * 12]
    seqs_df = spark.createDataFrame([(seq,) for seq in seqs], "seq STRING")
    assert_rows(
        close_pairs(seqs_df, max_edits, crowd), brute_force.close_pairs(seqs, max_edits)
    )
