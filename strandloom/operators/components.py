"""Connected components for graphs with long paths and high-degree vertices.

Label propagation would need one iteration per read on the longest path. Instead, each level
contracts the graph by a constant factor until no edges remain, and the labels are then mapped back
to the original vertices.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.operators.graph import (
    ENDPOINT_COLUMNS,
    closed_neighbourhoods,
    simple_edges,
)
from strandloom.operators.joins import lookup
from strandloom.sources.scratch import Stored, discard, materialize, tidy


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component_id, component_size)`` for each vertex in ``edges``.

    ``component_id`` is the smallest id in the component. Edge direction and self-loops are ignored.
    """
    return assign_component_ids(component_labels(edges))


def component_labels(edges: DataFrame) -> Stored:
    """Return ``(id, label)``, where the label is an arbitrary representative of the component."""
    return _label_by_contraction(
        materialize(edges.select(*ENDPOINT_COLUMNS).where("src != dst")), level=0
    )


def cluster_reads(reads: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(read_id, cluster_id, cluster_size)`` per read. Unlinked reads are singletons."""
    components = connected_components(sparsify_edges(links)).withColumnRenamed(
        "id", "read_id"
    )
    return (
        reads.select("read_id")
        .distinct()
        .join(components, "read_id", "left")
        .selectExpr(
            "read_id",
            "coalesce(component_id, read_id) AS cluster_id",
            "coalesce(component_size, 1) AS cluster_size",
        )
    )


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce the number of edges in dense neighbourhoods while preserving connected components.

    Each vertex and its smaller neighbours are linked to the smallest of them, so reads from one
    locus produce the same few edges (the small-star operation of Kiveris et al., "Connected
    components in MapReduce and beyond", 2014). This is valid for any subset of the neighbours, so
    the edges of a high-degree vertex may be split across batches.
    """

    def apply_small_star(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            src, dst = batch.columns
            is_group_start = np.append(True, pc.not_equal(dst[1:], dst[:-1]))
            min_src = src.filter(is_group_start).take(np.cumsum(is_group_start) - 1)
            yield pa.record_batch(
                {"src": min_src, "dst": pc.if_else(is_group_start, dst, src)}
            )

    canonical_edges = edges.where("src != dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    sorted_edges = canonical_edges.hint("rebalance", "dst").sortWithinPartitions(
        "dst", "src"
    )
    return simple_edges(
        sorted_edges.mapInArrow(apply_small_star, canonical_edges.schema)
    )


def _label_by_contraction(graph: Stored, level: int) -> Stored:
    """Merge each vertex into the lowest-hash vertex within two hops until no edges remain.

    Łącki et al., "Connected components at scale via local contractions" (2018).
    """
    if not graph.rows:
        return graph.select("src AS id", "dst AS label")
    adjacency = closed_neighbourhoods(graph.df)
    one_hop = materialize(
        adjacency.groupBy("id").agg(min_vertex_by_hash("near", level).alias("label"))
    )
    candidates = lookup(adjacency, one_hop.select("id AS near", "label"), "near")
    two_hop = materialize(
        candidates.groupBy("id").agg(min_vertex_by_hash("label", level).alias("label"))
    )
    relabelled_edges = with_endpoint_labels(graph.df, two_hop).selectExpr(
        "least(src_label, dst_label) AS src", "greatest(src_label, dst_label) AS dst"
    )
    contracted_graph = materialize(simple_edges(relabelled_edges))
    discard(graph, one_hop)
    root_labels = _label_by_contraction(contracted_graph, level + 1)
    if not root_labels.rows:
        discard(root_labels)
        return two_hop
    joined = lookup(
        two_hop.df, root_labels.select("id AS label", "label AS final"), "label", "left"
    )
    labels = materialize(joined.selectExpr("id", "coalesce(final, label) AS label"))
    discard(two_hop, root_labels)
    return labels


def assign_component_ids(labels: Stored) -> DataFrame:
    """Convert ``(id, label)`` to ``(id, component_id, component_size)``."""
    components = labels.df.groupBy("label").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(labels.df, components, "label").drop("label")


def min_vertex_by_hash(vertex: str, level: int) -> Column:
    """Return the vertex with the smallest hash in the group, salting the hash with ``level``."""
    return F.expr(f"min_by({vertex}, xxhash64({level}, {vertex}))")


def with_endpoint_labels(edges: DataFrame, labels: Stored) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` to materialized edges."""
    labelled = edges
    for end in ENDPOINT_COLUMNS:
        endpoint_labels = labels.select(f"id AS {end}", f"label AS {end}_label")
        labelled = lookup(labelled, endpoint_labels, end, hot_in=edges)
    return labelled
