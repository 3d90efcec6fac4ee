"""Detect read graph communities by label propagation (Raghavan et al., Phys. Rev. E 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.operators.graph import closed_neighbourhoods
from strandloom.operators.joins import lookup
from strandloom.sources.scratch import materialize


def propagate_labels(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``(id, community_id, community_size)`` after synchronous label propagation.

    Edges are treated as undirected. Each vertex starts with its own id as its label. In each
    iteration it adopts the most frequent label among itself and its neighbours, with ties broken
    by the smallest label.
    """
    adjacency = materialize(closed_neighbourhoods(edges.where("src != dst")).distinct())
    labels = materialize(
        adjacency.df.where("id = near").selectExpr("id", "id AS label")
    )
    for _ in range(iterations):
        next_labels = (
            lookup(adjacency.df, labels.select("id AS near", "label"), "near")
            .groupBy("id", "label")
            .count()
            .groupBy("id")
            .agg(F.expr("min(struct(-count, label)).label AS label"))
        )
        prev_labels = labels
        labels = materialize(next_labels)
        prev_labels.discard()
    adjacency.discard()
    sizes = labels.df.groupBy("label").count()
    return lookup(labels.df, sizes, "label").selectExpr(
        "id", "label AS community_id", "count AS community_size"
    )
