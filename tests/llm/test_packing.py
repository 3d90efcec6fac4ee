"""Test that packing follows best-fit decreasing and preserves every document's tokens."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_best_fit,
)
from tests.compare import assert_rows
from tests.llm import brute_force

EOS_ID = 2


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_plan_matches_brute_force_best_fit(lengths):
    sequence_lengths = Counter()
    placed_counts = Counter()
    for slots in plan_best_fit(Counter(lengths), 16):
        assert slots.first_rank == placed_counts[slots.length]
        placed_counts[slots.length] = slots.end_rank
        for i in range(slots.end_rank - slots.first_rank):
            seq_idx, slot_idx = divmod(i, slots.per_sequence)
            assert (
                sequence_lengths[slots.first_sequence + seq_idx]
                == slots.first_offset + slot_idx * slots.length
            )
            sequence_lengths[slots.first_sequence + seq_idx] += slots.length
    assert placed_counts == Counter(lengths)
    assert sorted(sequence_lengths.values()) == brute_force.best_fit_fills(lengths, 16)


def test_plan_stays_compact_for_trillions_of_pieces():
    assert (
        len(plan_best_fit({size: 10**12 // size for size in range(1, 1025)}, 1024))
        < 20_000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_best_fit({9: 1}, 8)


def test_edge_case_rows_round_trip_through_packing(
    odd_docs, odd_rows, tokenizer, library_ids
):
    capacity = 256
    packed_df = pack_pieces(
        chunk_documents(odd_docs, tokenizer, capacity, EOS_ID), capacity
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual[row.doc_id, row.piece, row.start, tuple(ids)] += 1

    expected = Counter()
    for doc_id, text, _ in odd_rows:
        ids = (*library_ids(text), EOS_ID)
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            expected[doc_id, piece, start, ids[start:end]] += 1
    assert actual == expected
    lengths = [len(piece[-1]) for piece in expected.elements()]
    assert sorted(sequence_lengths.values()) == brute_force.best_fit_fills(
        lengths, capacity
    )


def test_empty_input(no_docs, tokenizer):
    assert_rows(pack_pieces(chunk_documents(no_docs, tokenizer, 8, EOS_ID), 8), [])
