"""Build, clean and partition the graph of candidate links between reads."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import graph, graph_cleaning
from strandloom.operators.chains import unbranched_chains
from strandloom.operators.communities import propagate_labels
from strandloom.operators.reads import deduplicate_reads
from strandloom.operators.strong_components import strong_components
from strandloom.plans.inputs import edges
from strandloom.sources.scratch import scratch_path
from strandloom.sources.tables import load_table, replace_table


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vertex table with degrees, adding default vertices for unknown endpoints."""
    return graph.vertex_table(
        load_table(spark, data_dir, "dna_reads"), edges(spark, data_dir)
    )


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to its source and destination sequences, for alignment or export."""
    return graph.triplets(
        load_table(spark, data_dir, "dna_reads"), edges(spark, data_dir)
    )


def edge_evidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate links confirmed by shared 21-mers, grouped by evidence type."""
    reads = deduplicate_reads(load_table(spark, data_dir, "dna_reads"))
    return graph.evidence_report(reads, edges(spark, data_dir))


def graph_shortcut_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove transitive edges implied by a two-hop path."""
    return graph_cleaning.remove_shortcuts(edges(spark, data_dir))


def graph_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-read bubbles caused by errors or variants, and select the read to keep."""
    reads = load_table(spark, data_dir, "dna_reads")
    return graph_cleaning.find_bubbles(edges(spark, data_dir), reads)


def graph_tip_removal(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Clip tips until convergence, write the remaining edges and return reads' removal rounds."""
    removal_rounds, remaining_edges = graph_cleaning.clip_tips(edges(spark, data_dir))
    replace_table(remaining_edges, path or scratch_path(spark, "clipped-edges"))
    return removal_rounds.withColumnRenamed("id", "read_id")


def graph_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order reads along the non-branching paths and cycles of the graph."""
    return unbranched_chains(edges(spark, data_dir)).withColumnRenamed("id", "read_id")


def graph_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, which reveal repeats and circular molecules."""
    return strong_components(edges(spark, data_dir)).withColumnRenamed("id", "read_id")


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by label propagation, so that hubs do not merge unrelated regions."""
    return propagate_labels(edges(spark, data_dir)).withColumnRenamed("id", "read_id")
