"""The read graph as a table of vertices and a table of directed ``(src, dst)`` edges.

Any vertex may be a hot key, so degrees use partial aggregation and edges are joined to vertex
tables with the skew-aware ``lookup``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.kmers import kmer_array
from strandloom.functions.scalars import collect_sorted_list
from strandloom.operators.joins import lookup
from strandloom.operators.reads import linked_pairs, deduplicate_reads, with_sequences
from strandloom.settings import CANONICAL_K
from strandloom.sources.scratch import Stored

ENDPOINT_COLUMNS = ("src", "dst")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` edges, excluding self-loops."""
    return edges.select(*ENDPOINT_COLUMNS).where("src != dst").distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for each edge and its reverse."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def closed_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Pair each endpoint with its neighbour and itself as ``(id, near)``, keeping duplicates."""
    return edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (id, near)"
    )


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return edges.selectExpr("explode(array(src, dst)) AS id").distinct()


def remove_vertices(edges: DataFrame, vertices: Stored) -> DataFrame:
    """Drop the edges incident to any ``id`` in ``vertices``."""
    result = edges
    for end in ENDPOINT_COLUMNS:
        result = lookup(
            result, vertices.select(f"id AS {end}"), end, "left_anti", hot_in=edges
        )
    return result.select(edges.columns)


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``out_degree``, ``in_degree``, and min ``successor`` and ``predecessor`` per id."""
    endpoints = edges.selectExpr(
        "stack(2, src, dst, NULL, dst, NULL, src) AS (id, successor, predecessor)"
    )
    return endpoints.groupBy("id").agg(
        F.count("successor").alias("out_degree"),
        F.count("predecessor").alias("in_degree"),
        F.min("successor").alias("successor"),
        F.min("predecessor").alias("predecessor"),
    )


def vertex_table(
    reads: DataFrame, edges: DataFrame, default_seq: str = ""
) -> DataFrame:
    """Return every read and edge endpoint with its sequence and degrees.

    Endpoints missing from ``reads`` get ``default_seq`` and are flagged ``is_default``. Reads and
    endpoints are unioned and aggregated together to avoid a join.
    """
    read_vertices = reads.selectExpr("read_id", "seq", "false AS is_default")
    endpoints = edges.selectExpr(
        "stack(2, src, true, dst, false) AS (read_id, is_src)", "true AS is_default"
    )
    return (
        read_vertices.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("read_id")
        .agg(
            F.coalesce(F.max("seq"), F.lit(default_seq)).alias("seq"),
            F.bool_and("is_default").alias("is_default"),
            F.count_if(F.col("is_src")).alias("out_degree"),
            F.count_if(~F.col("is_src")).alias("in_degree"),
        )
    )


def triplets(reads: DataFrame, edges: DataFrame, default_seq: str = "") -> DataFrame:
    """Add the endpoint sequences ``src_seq`` and ``dst_seq`` to every edge row."""
    joined = with_sequences(edges, deduplicate_reads(reads)).fillna(
        default_seq, ["seq_a", "seq_b"]
    )
    return joined.selectExpr(*edges.columns, "seq_a AS src_seq", "seq_b AS dst_seq")


def evidence_report(
    reads: DataFrame, edges: DataFrame, k: int = CANONICAL_K
) -> DataFrame:
    """Summarize k-mer support for the distinct edges of each ``attr``, excluding self-loops.

    Of ``n_edges``, ``n_checked`` have k-mers at both ends, and ``n_confirmed`` share one on either
    strand. ``mean_shared_kmers`` is over the checked edges. ``reads`` has one row per id.
    """
    distinct_edges = (
        edges.select(*ENDPOINT_COLUMNS, "attr").where("src != dst").distinct()
    )
    has_kmers = (F.size("kmers_a") > 0) & (F.size("kmers_b") > 0)
    return (
        linked_pairs(distinct_edges, reads)
        .withColumns(
            {f"kmers_{end}": kmer_array(f"seq_{end}", k, "canonical") for end in "ab"}
        )
        .withColumn(
            "shared", F.when(has_kmers, F.size(F.array_intersect("kmers_a", "kmers_b")))
        )
        .groupBy("attr")
        .agg(
            F.count("*").alias("n_edges"),
            F.count("shared").alias("n_checked"),
            F.count_if(F.col("shared") > 0).alias("n_confirmed"),
            F.avg("shared").alias("mean_shared_kmers"),
        )
    )


def adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex ``(id, seq)`` with its sorted ``successors`` and its ``in_degree``."""
    adjacency_lists = (
        edges.selectExpr("stack(2, src, dst, dst, NULL) AS (id, successor)")
        .groupBy("id")
        .agg(
            collect_sorted_list("successor").alias("successors"),
            F.count_if(F.isnull("successor")).alias("in_degree"),
        )
    )
    return vertices.join(adjacency_lists, "id", "left").selectExpr(
        "id",
        "seq",
        "coalesce(successors, array()) AS successors",
        "zeroifnull(in_degree) AS in_degree",
    )
