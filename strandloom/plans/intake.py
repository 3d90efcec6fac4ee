"""Ingest raw read files into tables, indexes, graphs and alignments."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.jobs import read_intake
from strandloom.jobs.kmer_index import build_text_index
from strandloom.jobs.read_alignment import align_read_files
from strandloom.jobs.read_graph import build_read_graph
from strandloom.operators.graph import adjacency
from strandloom.operators.lines import validation_report
from strandloom.plans.inputs import read_files
from strandloom.sources.scratch import scratch_path
from strandloom.sources.tables import load_table


def kmer_index_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build a text index from read files and return its keys and output lines."""
    path = path or scratch_path(spark, "index")
    return build_text_index(spark, read_files(spark, data_dir), path).select(
        "kmer", "value"
    )


def read_lines_ingest(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest raw lines into a typed reads table, quarantining malformed lines."""
    lines = load_table(spark, data_dir, "read_lines")
    return read_intake.ingest(lines, path or scratch_path(spark, "ingest"))


def read_lines_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per file by validation status.

    Flags malformed lines, conflicting IDs, reads too short to produce a key, and invalid
    characters that distort keys.
    """
    return validation_report(load_table(spark, data_dir, "read_lines"))


def read_renumbering(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Assign sequential IDs so that lines with conflicting or non-numeric IDs can be indexed."""
    lines = load_table(spark, data_dir, "read_lines")
    return read_intake.renumber(lines, path or scratch_path(spark, "renumbered"))


def read_graph_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the graph of reads that share a key and return its adjacency lists."""
    path = path or scratch_path(spark, "graph")
    vertices, edges = build_read_graph(spark, read_files(spark, data_dir), path)
    return adjacency(vertices, edges).withColumnRenamed("id", "read_id")


def read_alignment_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Index, link and align read files, and return alignment costs for strongly linked pairs."""
    path = path or scratch_path(spark, "alignment")
    return align_read_files(spark, read_files(spark, data_dir), path)
