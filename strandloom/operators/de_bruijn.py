"""Find neighbours and variant sites in the de Bruijn graph of solid k-mers.

The operators take ``(kmer, depth)`` with packed canonical k-mers. k must be odd, so that no k-mer
is its own reverse complement.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.kmers import decode_kmer, reverse_complement_kmer
from strandloom.functions.packing import low_digits_mask
from strandloom.functions.sequences import BASES
from strandloom.settings import CANONICAL_K


def oriented_nodes(nodes: DataFrame, k: int = CANONICAL_K) -> DataFrame:
    """Return both strands of each k-mer as ``node``, with adjacency masks for its (k - 1)-prefix.

    ``alongside`` is a bitmask of the last bases of the nodes that share this prefix. ``facing`` is
    the same mask for nodes that start with the prefix's reverse complement; the reverse complements
    of those nodes are this node's predecessors. At most eight nodes share a junction, so a single
    shuffle by junction finds all neighbours.
    """
    _check_odd_k(k)
    oriented = (
        nodes.withColumn("mirror", reverse_complement_kmer("kmer", k))
        .selectExpr(
            "kmer", "depth", "stack(2, kmer, mirror, mirror, kmer) AS (node, other)"
        )
        .selectExpr(
            "*",
            "shiftright(node, 2) AS own",
            f"other & {low_digits_mask(k - 1)} AS opposite",
        )
        .selectExpr(
            "kmer",
            "depth",
            "node",
            "least(own, opposite) AS junction",
            "if(own <= opposite, 0, 4) AS own_side",
            "if(own < opposite, 4, 0) AS far_side",
        )
    )
    base_mask = F.expr("bit_or(shiftleft(1, own_side + int(node & 3)))")
    return oriented.withColumn(
        "met", base_mask.over(Window.partitionBy("junction"))
    ).selectExpr(
        "kmer",
        "depth",
        "node",
        "shiftright(met, own_side) & 15 AS alongside",
        "shiftright(met, far_side) & 15 AS facing",
    )


def neighbour_letters(nodes: DataFrame, k: int = CANONICAL_K) -> DataFrame:
    """Return each k-mer with the bases that extend it, as ``next_bases`` and ``prev_bases``."""
    return (
        oriented_nodes(nodes, k)
        .groupBy("kmer", "depth")
        .agg(
            F.expr("max(if(node = kmer, 0, facing)) AS ahead"),
            F.expr("max(if(node = kmer, facing, 0)) AS behind"),
        )
        .select(
            decode_kmer("kmer", k).alias("kmer"),
            "depth",
            _mask_to_letters("ahead", BASES).alias("next_bases"),
            F.reverse(_mask_to_letters("behind", BASES[::-1])).alias("prev_bases"),
        )
    )


def variant_sites(nodes: DataFrame, k: int = CANONICAL_K) -> DataFrame:
    """Return alleles and depths for each group of k-mers that differ only in their middle base."""
    _check_odd_k(k)
    middle_bit = k - 1
    allele_depths = (
        F.expr(f"max(if(base = {code}, depth, NULL))") for code in range(len(BASES))
    )
    return (
        nodes.withColumn("base", F.expr(f"int(shiftright(kmer, {middle_bit}) & 3)"))
        .groupBy(F.expr(f"kmer & ~{3 << middle_bit}L AS flanks"))
        .agg(
            F.expr("bit_or(shiftleft(1, base)) AS seen"),
            F.array(*allele_depths).alias("depths"),
            F.expr("1 - max(depth) / sum(depth) AS minor_share"),
        )
        .where("bit_count(seen) > 1")
        .select(
            F.overlay(decode_kmer("flanks", k), F.lit("N"), k // 2 + 1).alias(
                "context"
            ),
            _mask_to_letters("seen", BASES).alias("alleles"),
            F.array_compact("depths").alias("depths"),
            "minor_share",
        )
    )


def _check_odd_k(k: int) -> None:
    if k < 3 or k % 2 == 0:
        raise ValueError(f"k must be odd and at least 3, not {k}")


def _mask_to_letters(mask: str, alphabet: str) -> Column:
    """Concatenate the letters of ``alphabet`` whose bits are set in ``mask``."""
    exprs = (
        f"if(getbit({mask}, {bit}) = 1, '{char}', '')"
        for bit, char in enumerate(alphabet)
    )
    return F.concat(*map(F.expr, exprs))
