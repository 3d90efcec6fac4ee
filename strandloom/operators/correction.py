"""Correct isolated miscalled or uncalled bases using k-mers supported by other reads.

A window is solid if its k-mer occurs often enough across all reads. A position not covered by any
solid window is suspect, and is corrected if exactly one base makes all covering windows solid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.kmers import reverse_complement_kmer, pack_bases
from strandloom.functions.packing import low_digits_mask
from strandloom.functions.scalars import prevent_inlining, collect_sorted_list
from strandloom.functions.sequences import (
    BASES,
    is_all_bases,
    apply_edits,
    split_into_runs,
)
from strandloom.operators.counts import kmer_depths
from strandloom.operators.joins import lookup, materialize_for_lookup
from strandloom.operators.kmers import canonical_windows
from strandloom.operators.skew import Expansion
from strandloom.settings import CANONICAL_K, DEFAULT_BOUNDS
from strandloom.sources.scratch import Stored, materialize


def correct_errors(
    reads: DataFrame, k: int = CANONICAL_K, min_depth: int = DEFAULT_BOUNDS.solid
) -> DataFrame:
    """Return ``(read_id, corrected_seq, n_corrected)`` for each read. Read ids must be unique."""
    solid = materialize(
        kmer_depths(reads, k).where(F.col("depth") >= min_depth).select("kmer")
    )
    is_unique = (
        "NOT (fix.pos <=> get(fixes, i - 1).pos OR fix.pos <=> get(fixes, i + 1).pos)"
    )
    edit = f"struct(fix.pos AS start, 1 AS size, substr('{BASES}', fix.base + 1, 1) AS text)"
    edits = (
        _find_base_corrections(_find_suspect_positions(reads, solid, k), solid, k)
        .groupBy("read_id")
        .agg(collect_sorted_list(F.struct("pos", "base")).alias("fixes"))
        .selectExpr(
            "read_id",
            f"transform(filter(fixes, (fix, i) -> {is_unique}), fix -> {edit}) AS edits",
        )
    )
    return reads.join(edits.hint("merge"), "read_id", "left").select(
        "read_id",
        apply_edits("seq", "edits").alias("corrected_seq"),
        F.expr("bigint(zeroifnull(array_size(edits))) AS n_corrected"),
    )


def _find_suspect_positions(reads: DataFrame, solid: Stored, k: int) -> DataFrame:
    """Return suspect positions with packed ``before`` and ``after`` flanks of up to k - 1 bases.

    Positions with a non-ACGT character in either flank cannot be corrected and are excluded.
    """
    windows = Expansion(
        reads.select("read_id", "seq"),
        lambda df: canonical_windows(df, k, keep_all=True),
    )
    weak_windows = (
        lookup(windows, solid, "kmer", "left_anti")
        .groupBy("read_id")
        .agg(collect_sorted_list("pos").alias("starts"))
    )
    # Solid windows adjacent to a run of weak windows leave only the run's middle bases uncovered.
    uncovered = (
        reads.join(weak_windows.hint("merge"), "read_id")
        .select("read_id", "seq", F.inline(split_into_runs("starts")))
        .selectExpr(
            "read_id",
            "seq",
            f"if(first = 0, 0, first + {k - 1}) AS first",
            f"if(last = length(seq) - {k}, last + {k - 1}, last) AS last",
        )
        .where("first <= last")
        .selectExpr("read_id", "seq", "explode(sequence(first, last)) AS pos")
    )
    flanks = uncovered.selectExpr(
        "read_id",
        "pos",
        f"substr(seq, greatest(pos - {k - 2}, 1), least(pos, {k - 1})) AS before",
        f"substr(seq, pos + 2, {k - 1}) AS after",
    )
    return flanks.where(is_all_bases("concat(before, after)")).select(
        "read_id",
        "pos",
        F.length("before").alias("n_before"),
        F.length("after").alias("n_after"),
        pack_bases("before").alias("before"),
        pack_bases("after").alias("after"),
    )


def _find_base_corrections(suspects: DataFrame, solid: Stored, k: int) -> DataFrame:
    """Return the ``(read_id, pos, base)`` substitutions that make all covering windows solid.

    All four bases are tested on one window first. Only those that pass are tested on the rest.
    """
    all_bases = F.expr(f"explode(sequence(0, {len(BASES) - 1}))")
    candidates = materialize_for_lookup(suspects, solid).withColumn("base", all_bases)
    first_windows = _with_substituted_kmer(
        candidates.withColumn("lead", F.col("n_before")), k
    )
    prefiltered = lookup(first_windows, solid, "kmer", "left_semi").select(
        candidates.columns
    )
    offsets = F.expr(f"explode(sequence({k - 1} - n_after, n_before))")
    all_windows = _with_substituted_kmer(
        materialize_for_lookup(prefiltered, solid).withColumn("lead", offsets), k
    )
    return (
        lookup(all_windows, solid, "kmer", "left_semi")
        .groupBy("read_id", "pos", "base", "n_before", "n_after")
        .count()
        .where(f"count = n_before + n_after + 2 - {k}")
    )


def _with_substituted_kmer(candidates: DataFrame, k: int) -> DataFrame:
    """Add the canonical ``kmer`` of the window with the candidate base at offset ``lead``."""
    suffix_len = f"({k - 1} - lead)"
    prefix = f"shiftleft(shiftleft(before, 2) | base, 2 * {suffix_len})"
    suffix = f"shiftright(after, 2 * (n_after - {suffix_len}))"
    return (
        candidates.withColumn(
            "patched",
            prevent_inlining(F.expr(f"({prefix} | {suffix}) & {low_digits_mask(k)}")),
        )
        .withColumn("kmer", F.least("patched", reverse_complement_kmer("patched", k)))
        .drop("patched")
    )
