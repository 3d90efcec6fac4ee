"""Strongly connected components of graphs with long paths, cycles and hubs.

Plain label propagation would need one iteration per read on the longest path. Instead, each level
contracts non-adjacent low-degree vertices, replacing the paths through them with shortcut edges.
This preserves reachability and shortens every path by about a third, until no edges remain. The
levels are then processed in reverse, assigning each contracted vertex to the component that
contains both a predecessor and a successor of it.

A dense subgraph with only high-degree vertices cannot be contracted. It is split by label
propagation, where the number of iterations follows its diameter.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.operators.components import (
    min_vertex_by_hash,
    assign_component_ids,
    with_endpoint_labels,
)
from strandloom.operators.graph import ENDPOINT_COLUMNS, simple_edges, vertex_ids
from strandloom.operators.grouping import smallest_per_key
from strandloom.operators.joins import lookup
from strandloom.sources.scratch import Stored, discard, materialize, tidy

# Vertices above this degree are not contracted, which bounds the shortcut edges added per vertex.
_MAX_DEGREE = 12

# If a level removes at most this fraction of the edges, only dense subgraphs remain.
_STALL_THRESHOLD = 0.02

_LABELS_PER_FILE = 1_000_000


@tidy
def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component_id, component_size)`` for each vertex in ``edges``.

    A component is a set of vertices that are mutually reachable along directed edges, identified
    by its smallest vertex id. Self-loops are ignored.
    """
    all_edges = materialize(simple_edges(edges))
    graph, n_edges = all_edges.df, all_edges.rows
    levels = []
    label_dfs = [graph.selectExpr("src AS id", "dst AS label").limit(0)]
    while n_edges:
        is_removed = F.col("src_gone") | F.col("dst_gone")
        level = materialize(
            _contract_vertices(graph, draw=len(levels)), gone=F.count_if(is_removed)
        )
        levels.append(level)
        graph = level.df.where(~is_removed).select(*ENDPOINT_COLUMNS)
        n_edges = level.rows - level.metrics["gone"]
        if level.metrics["gone"] <= _STALL_THRESHOLD * level.rows:
            labels, unresolved_edges = _extract_pivot_components(
                graph, draw=len(levels)
            )
            label_dfs.append(labels)
            graph = unresolved_edges.df
            n_edges = unresolved_edges.rows

    # An unlabelled vertex is either on no cycle or is the representative of its component.
    known_labels = materialize(reduce(DataFrame.union, label_dfs))
    for level in reversed(levels):
        n_files = 1 + (known_labels.rows + level.rows) // _LABELS_PER_FILE
        labels = known_labels.df.union(
            _label_contracted_vertices(level.df, known_labels)
        ).coalesce(n_files)
        prev_labels = known_labels
        known_labels = materialize(labels)
        discard(prev_labels, level)
    vertices = vertex_ids(all_edges.df).join(known_labels.join_side(), "id", "left")
    return assign_component_ids(
        materialize(vertices.withColumn("label", F.coalesce("label", "id")))
    )


def _contract_vertices(edges: DataFrame, draw: int) -> DataFrame:
    """Return the existing edges and new shortcut edges as ``(src, dst, src_gone, dst_gone)``.

    A low-degree vertex is removed if it is a source or sink, or if its hash, seeded by ``draw``,
    is lower than those of all its neighbours.
    """
    adjacency = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (id, other, outward)"
    )
    is_local_min = (
        f"forall(entries, e -> xxhash64({draw}, id) < xxhash64({draw}, e.other))"
    )
    edge_updates = """inline(concat(
        transform(sources, s -> (s AS src, id AS dst, false AS src_gone, true AS dst_gone)),
        transform(targets, t -> (id AS src, t AS dst, true AS src_gone, false AS dst_gone)),
        flatten(transform(sources, s -> transform(
            targets, t -> (s AS src, t AS dst, false AS src_gone, false AS dst_gone))))))"""
    return (
        smallest_per_key(adjacency, ["id"], ["outward", "other"], _MAX_DEGREE + 1)
        .where(F.size("entries") <= _MAX_DEGREE)
        .where(
            f"entries[0].outward = element_at(entries, -1).outward OR {is_local_min}"
        )
        .selectExpr(
            "id",
            "filter(entries, e -> NOT e.outward).other AS sources",
            "filter(entries, e -> e.outward).other AS targets",
        )
        .selectExpr(edge_updates)
        .union(edges.selectExpr(*ENDPOINT_COLUMNS, "false", "false"))
        .where("src != dst")
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            *(
                F.bool_or(f"{endpoint}_gone").alias(f"{endpoint}_gone")
                for endpoint in ENDPOINT_COLUMNS
            )
        )
    )


def _label_contracted_vertices(level: DataFrame, known_labels: Stored) -> DataFrame:
    """Return ``(id, label)`` for the vertices contracted at this level that lie on a cycle."""
    both_directions = "stack(2, src, dst, true, src_gone, dst, src, false, dst_gone)"
    adjacency = level.selectExpr(f"{both_directions} AS (id, other, outward, gone)")
    return (
        lookup(
            adjacency.where("gone"),
            known_labels.select("id AS other", "label"),
            "other",
            "left",
        )
        .groupBy("id", F.coalesce("label", "other").alias("label"))
        .agg(F.expr("min(outward) != max(outward) AS on_both_sides"))
        .where("on_both_sides")
        .select("id", "label")
    )


def _extract_pivot_components(edges: DataFrame, draw: int) -> tuple[DataFrame, Stored]:
    """Return labels for the components of the minimum-hash pivots, and the unresolved edges.

    A vertex belongs to a pivot's component if each is reachable from the other. An edge whose
    endpoints have different forward or backward labels cannot lie on a cycle.
    """
    label_pairs = materialize(
        _propagate_labels(edges, draw)
        .groupBy("id")
        .agg(
            F.expr(
                "struct(max_by(label, along) AS forth, min_by(label, along) AS back) AS label"
            )
        )
    )
    resolved_labels = label_pairs.df.where("label.forth = label.back").selectExpr(
        "id", "label.forth AS label"
    )
    unresolved_edges = with_endpoint_labels(edges, label_pairs).where(
        "src_label = dst_label AND src_label.forth != src_label.back"
    )
    return resolved_labels, materialize(unresolved_edges.select(*ENDPOINT_COLUMNS))


def _propagate_labels(edges: DataFrame, draw: int) -> DataFrame:
    """Label each vertex with the minimum-hash vertex that reaches it, once per direction.

    ``along`` is true for forward propagation and false for backward. ``draw`` seeds the hash.
    """
    adjacency = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (id, next, along)"
    )
    initial_labels = vertex_ids(edges).selectExpr(
        "id", "explode(array(true, false)) AS along", "id AS label", "true AS fresh"
    )
    state = materialize(initial_labels, fresh=F.count_if("fresh"))
    while state.metrics["fresh"]:
        current_labels = state.df.selectExpr("id", "along", "label", "label AS held")
        messages = lookup(adjacency, state.where("fresh"), ["id", "along"])
        updated_labels = (
            current_labels.union(messages.selectExpr("next", "along", "label", "NULL"))
            .groupBy("id", "along")
            .agg(
                min_vertex_by_hash("label", draw).alias("label"),
                F.max("held").alias("held"),
            )
            .selectExpr("id", "along", "label", "label != held AS fresh")
        )
        prev_state = state
        state = materialize(updated_labels, fresh=F.count_if("fresh"))
        prev_state.discard()
    return state.df
