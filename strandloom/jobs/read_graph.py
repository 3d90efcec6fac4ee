"""Turn read files into a graph: a table of reads, and one of the pairs that share a k-mer."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strandloom.jobs.command import build_index_parser, run_command
from strandloom.operators.links import link_reads
from strandloom.operators.postings import filtered_postings
from strandloom.operators.reads import deduplicate_reads
from strandloom.settings import DEFAULT_BOUNDS, INDEX_K, CoverageBounds
from strandloom.sources.files import validate_output_path
from strandloom.sources.read_files import scan_reads, quarantine_malformed_lines
from strandloom.sources.tables import replace_table


def build_read_graph(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = INDEX_K,
    coverage: int = DEFAULT_BOUNDS.coverage,
    strict: bool | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``vertices``, ``edges`` and ``malformed`` tables, and return the first two.

    Vertices are ``(id, seq)``. Edges are ``(src, dst, attr)`` from the smaller id to the larger,
    with an empty ``attr``.
    """
    validate_output_path(spark, input_path, output_path)
    reads = scan_reads(spark, input_path, strict)
    links = link_reads(filtered_postings(reads, k, CoverageBounds(coverage)))
    vertices = deduplicate_reads(reads).withColumnRenamed("read_id", "id")
    edges = links.selectExpr("src", "dst", "'' AS attr")
    quarantine_malformed_lines(spark, input_path, f"{output_path}/malformed")
    return (
        replace_table(vertices, f"{output_path}/vertices"),
        replace_table(edges, f"{output_path}/edges"),
    )


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(
        build_read_graph, build_index_parser("read_graph", __doc__), argv
    )


if __name__ == "__main__":
    sys.exit(main())
