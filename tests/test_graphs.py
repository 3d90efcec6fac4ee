"""Test graph operators on long paths, cycles, stars and dense subgraphs."""

import random
from itertools import pairwise

import pytest

from strandloom.operators import components
from strandloom.operators.graph import evidence_report, vertex_table
from strandloom.operators.graph_cleaning import clip_tips
from strandloom.operators.strong_components import strong_components
from tests import brute_force, made_up
from tests.compare import assert_rows


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src BIGINT, dst BIGINT")


@pytest.fixture(scope="module")
def path_ring_and_hub():
    """Return path, cycle and star edges, with IDs shuffled so they do not reflect traversal order."""
    ids = random.Random(5).sample(range(-5_000, 5_000), 1_500)
    path, cycle, (hub, *spokes) = ids[:700], ids[700:1_300], ids[1_300:]
    star = [(hub, spoke) for spoke in spokes] + [(spoke, hub) for spoke in spokes[::3]]
    return [*pairwise(path), (path[90], path[60]), *pairwise(cycle + cycle[:1]), *star]


def test_unknown_endpoint_becomes_default_vertex(spark):
    reads_df = spark.createDataFrame(
        [(1, "A"), (1, "C"), (3, None)], "read_id BIGINT, seq STRING"
    )
    vertices_df = vertex_table(
        reads_df, create_edges_df(spark, [(1, 2), (1, 1)]), default_seq="?"
    )
    assert_rows(
        vertices_df,
        [(1, "C", False, 2, 1), (2, "?", True, 0, 1), (3, "?", False, 0, 0)],
    )


def test_connected_components_with_multiple_contraction_levels(
    spark, path_ring_and_hub
):
    result_df = components.connected_components(
        create_edges_df(spark, path_ring_and_hub)
    )
    assert_rows(result_df, brute_force.connected_components(path_ring_and_hub))


def test_strong_components_with_multiple_contraction_levels(spark, path_ring_and_hub):
    result_df = strong_components(create_edges_df(spark, path_ring_and_hub))
    assert_rows(result_df, brute_force.strong_components(path_ring_and_hub))


def test_strong_components_on_dense_non_contractible_subgraphs(spark):
    rng = random.Random(6)
    dense_edges = [
        (offset + rng.randrange(40), offset + rng.randrange(40))
        for offset in (0, 100, 200)
        for _ in range(500)
    ]
    edges = [*dense_edges, (5, 105), (106, 205), (7, 300)]
    result_df = strong_components(create_edges_df(spark, edges))
    assert_rows(result_df, brute_force.strong_components(edges))


def test_clip_tips_iterates_until_no_tips_remain(spark):
    rng = random.Random(7)
    tree = [
        (rng.randrange(max(vertex - 6, 0), vertex), vertex) for vertex in range(1, 60)
    ]
    edges = [*tree, *((-dst, -src) for src, dst in tree)]
    removal_rounds_df, remaining_edges_df = clip_tips(create_edges_df(spark, edges))
    expected_rounds, expected_edges = brute_force.clip_tips(edges)
    assert 2 in expected_rounds.values()
    assert_rows(removal_rounds_df, expected_rounds.items())
    assert_rows(remaining_edges_df, expected_edges)


def test_evidence_report_scores_edges_by_shared_kmers(spark):
    genome = made_up.random_dna(random.Random(8), 200)
    seqs = [
        genome[:60],
        genome[30:90],
        brute_force.reverse_complement(genome[65:125]),
        genome[140:],
        "ACGT",
    ]
    reads_df = spark.createDataFrame(enumerate(seqs), "read_id BIGINT, seq STRING")
    edges = [(0, 1, "true"), (0, 1, "true"), (1, 2, "true"), (2, 2, "true")]
    edges += [(0, 3, "false"), (0, 4, "false"), (0, 99, None)]
    edges_df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT, attr STRING")

    report_df = evidence_report(reads_df, edges_df)

    assert_rows(
        report_df,
        [("true", 2, 2, 2, 7.5), ("false", 2, 1, 0, 0.0), (None, 1, 0, 0, None)],
    )
