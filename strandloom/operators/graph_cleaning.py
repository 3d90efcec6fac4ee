"""Local read graph simplification: transitive edge removal, bubble detection and tip clipping.

The graph consists of the distinct ``(src, dst)`` input edges, excluding self-loops.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.scalars import collect_sorted_list
from strandloom.operators.graph import (
    degrees,
    simple_edges,
    vertex_ids,
    remove_vertices,
)
from strandloom.operators.joins import lookup, materialize_for_lookup
from strandloom.sources.scratch import Stored, materialize, tidy


@tidy
def remove_shortcuts(edges: DataFrame) -> DataFrame:
    """Remove transitive edges, whose endpoints are also connected by a two-hop path.

    A remaining edge is ``unambiguous`` if it is the only edge out of ``src`` and into ``dst``.
    """
    graph = materialize(simple_edges(edges))
    remaining = graph.df.join(
        _find_transitive_edges(graph).hint("merge"), ["src", "dst"], "left_anti"
    )
    return _with_endpoint_degrees(materialize(remaining).df).selectExpr(
        "src", "dst", "out_degree = 1 AND in_degree = 1 AS unambiguous"
    )


def find_bubbles(edges: DataFrame, reads: DataFrame) -> DataFrame:
    """Return ``(source_id, sink_id, branch_ids, kept_id)`` for bubbles of single-read branches.

    The branch to keep is the longest read, with ties broken by smallest id.
    """
    lengths = reads.groupBy(F.col("read_id").alias("id")).agg(
        F.max(F.length("seq")).alias("size")
    )
    return (
        degrees(simple_edges(edges))
        .where("in_degree = 1 AND out_degree = 1 AND predecessor != successor")
        .join(lengths, "id", "left")
        .groupBy(
            F.col("predecessor").alias("source_id"), F.col("successor").alias("sink_id")
        )
        .agg(
            collect_sorted_list("id").alias("branch_ids"),
            F.expr("min(struct(-zeroifnull(size), id)).id AS kept_id"),
        )
        .where("size(branch_ids) > 1")
    )


def clip_tips(edges: DataFrame, max_length: int = 3) -> tuple[DataFrame, DataFrame]:
    """Remove all tips of up to ``max_length`` vertices in each round, until none remain.

    Returns every vertex with the round that removed it (``removed_round``, null if retained), and
    the remaining edges.
    """
    graph = original = materialize(simple_edges(edges))
    removed = []
    for round_no in count(1):
        vertices = materialize(degrees(graph.df))
        tips = materialize(_find_tip_vertices(vertices, max_length))
        vertices.discard()
        removed.append(tips.df.withColumn("removed_round", F.lit(round_no)))
        if not tips.rows:
            break
        previous = graph
        graph = materialize(remove_vertices(graph.df, tips))
        if previous is not original:
            previous.discard()
    statuses = vertex_ids(original.df).join(
        reduce(DataFrame.unionByName, removed), "id", "left"
    )
    return statuses, graph.df


def _find_transitive_edges(graph: Stored) -> DataFrame:
    """Return the edges whose endpoints are also connected by a two-hop path.

    Each search starts at the lower-degree endpoint: forward from the source (``ahead``) or backward
    from the target. This avoids pairing up the neighbours of a high-degree vertex, and bounds the
    searches per vertex by the square root of the number of edges.
    """
    searches = _with_endpoint_degrees(graph.df).selectExpr(
        "src", "dst", "out_degree <= in_degree AS ahead", "if(ahead, src, dst) AS start"
    )
    hops = graph.df.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (ahead, start, via)"
    )
    candidates = lookup(hops, searches, ["ahead", "start"]).selectExpr(
        "src",
        "dst",
        "if(ahead, via, src) AS last_src",
        "if(ahead, dst, via) AS last_dst",
    )
    closing_edges = graph.select("src AS last_src", "dst AS last_dst")
    triangles = lookup(candidates, closing_edges, ["last_src", "last_dst"], "left_semi")
    return triangles.select("src", "dst").distinct()


def _with_endpoint_degrees(edges: DataFrame) -> DataFrame:
    """Add the ``out_degree`` of ``src`` and the ``in_degree`` of ``dst``."""
    vertices = materialize(degrees(edges).select("id", "out_degree", "in_degree"))
    with_out_degree = lookup(edges, vertices.select("id AS src", "out_degree"), "src")
    return lookup(
        with_out_degree, vertices.select("id AS dst", "in_degree"), "dst", hot_in=edges
    )


def _find_tip_vertices(vertices: Stored, max_length: int) -> DataFrame:
    """Return vertices on dead-end paths that reach a branch point within ``max_length`` hops."""
    paths = vertices.df.where("in_degree + out_degree = 1").selectExpr(
        "array(id) AS tip",
        "in_degree = 1 AS outward",
        "coalesce(predecessor, successor) AS id",
        "false AS at_fork",
    )
    for _ in range(max_length):
        paths = (
            lookup(materialize_for_lookup(paths, vertices), vertices, "id")
            .withColumn("at_fork", F.expr("if(outward, out_degree, in_degree) > 1"))
            .where("at_fork OR (in_degree = 1 AND out_degree = 1)")
            .selectExpr(
                "if(at_fork, tip, array_append(tip, id)) AS tip",
                "outward",
                "CASE WHEN at_fork THEN id WHEN outward THEN predecessor ELSE successor END AS id",
                "at_fork",
            )
        )
    return paths.where("at_fork").selectExpr("explode(tip) AS id")
