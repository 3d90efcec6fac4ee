"""Minimizers and overlap detection by anchor chaining for noisy long reads.

The operators expect one row per ``long_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.chaining import longest_increasing_subsequence
from strandloom.functions.kmers import decode_kmer
from strandloom.functions.packing import bind, low_digits_mask
from strandloom.functions.scalars import prevent_inlining, collect_sorted_list
from strandloom.functions.sequences import strand_sign
from strandloom.operators.anchors import find_anchor_runs
from strandloom.operators.gathering import Gathering
from strandloom.operators.kmers import kmer_windows
from strandloom.settings import CANONICAL_K, DEFAULT_BOUNDS, CoverageBounds


def minimizers(reads: DataFrame, k: int = CANONICAL_K, run: int = 10) -> DataFrame:
    """Select the smallest canonical k-mer in every window of ``run`` consecutive k-mers.

    Ties go to the leftmost, and ``pos`` is 1-based. A whole run is packed in one word, so its
    minimum needs no window function; ``k + run - 1`` can therefore be at most 31.

    Returns ``(long_id, pos, kmer, strand)``.
    """
    if run < 2:
        raise ValueError(f"a run has at least 2 k-mers, not {run}")
    n_slots = 2 * run

    def sort_key_sql(word: str, from_end: int, slot: int) -> str:
        return f"(shiftright({word}, {2 * from_end}) & {low_digits_mask(k)}) * {n_slots} + {slot}"

    # Candidates sort by k-mer, then by offset in the run, then forward before reverse.
    forward = [
        sort_key_sql("kmer", run - 1 - offset, 2 * offset) for offset in range(run)
    ]
    reverse = [sort_key_sql("mirror", offset, 2 * offset + 1) for offset in range(run)]
    return (
        kmer_windows(reads.select("long_id", "seq"), k + run - 1)
        .selectExpr(
            "long_id", "pos", f"least({', '.join(forward + reverse)}) AS choice"
        )
        .selectExpr(
            "long_id",
            f"int(pos + choice % {n_slots} DIV 2 + 1) AS pos",
            f"choice DIV {n_slots} AS kmer",
            "choice % 2 = 0 AS forward",
        )
        .distinct()
        .withColumns(
            {"kmer": decode_kmer("kmer", k), "strand": strand_sign(F.col("forward"))}
        )
        .drop("forward")
    )


def anchor_chains(
    reads: DataFrame,
    k: int = CANONICAL_K,
    coverage: int = DEFAULT_BOUNDS.coverage,
    min_chain: int = 50,
) -> DataFrame:
    """Find read pairs that share a collinear chain of at least ``min_chain`` anchors.

    An anchor is a non-repeat k-mer that occurs exactly once in both reads. ``chain`` lists the
    longest collinear chain as 0-based ``(p, q)`` positions in ``src`` and in ``dst`` oriented to
    the same strand. A pair's anchor count is bounded by the length of its shorter read.

    Returns ``(src, dst, strand, chain_len, n_anchors, chain)``.
    """
    partitioning = Gathering.plan(reads.select("long_id", "seq"))
    anchor_runs = find_anchor_runs(partitioning, k, CoverageBounds(coverage).repeat)
    dst_positions = F.expr(
        "flatten(transform(stretches, s -> sequence(s.q, s.q + s.n - 1)))"
    )
    run_anchors = (
        "transform(sequence(0, s.n - 1), i -> struct(s.p + i AS p, s.q + i AS q))"
    )
    anchors = f"flatten(transform(stretches, s -> {run_anchors}))"
    chain = bind("anchors", anchors, "transform(places, place -> anchors[place])")
    return (
        partitioning.regroup(anchor_runs, "src", "dst")
        .groupBy("src", "dst", strand_sign(F.col("along")).alias("strand"))
        .agg(
            F.sum("n").alias("n_anchors"),
            collect_sorted_list(F.struct("p", "q", "n")).alias("stretches"),
        )
        .where(F.col("n_anchors") >= min_chain)
        .withColumn(
            "places", prevent_inlining(longest_increasing_subsequence(dst_positions))
        )
        .where(F.size("places") >= min_chain)
        .selectExpr(
            "src",
            "dst",
            "strand",
            "bigint(size(places)) AS chain_len",
            "n_anchors",
            f"{chain} AS chain",
        )
    )
