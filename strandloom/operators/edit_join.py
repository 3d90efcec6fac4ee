"""Exact similarity self-join of sequences by edit distance.

If a sequence is split into ``max_edits + 1`` segments, any sequence within ``max_edits`` edits
contains one of them unchanged at a nearby position (Li et al., "Pass-Join", VLDB 2011). Candidates
are therefore found by bucketing on segments. Adapters and poly-A runs produce heavily skewed
buckets, which are not joined directly. Removing the shared segment keeps matching sequences within
the threshold, so the remainders are split again until every bucket is small.

An entry is a sequence on one side of the join: either it is split into segments (``is_cut``), or it
is probed for the segments of sequences that are ``extra`` characters shorter. ``rest`` is the
remainder after earlier levels have removed their segments.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.scalars import prevent_inlining
from strandloom.operators.joins import lookup, tiled_join
from strandloom.sources.scratch import materialize, tidy
from strandloom.sources.tables import repartition_if_small

_ENTRY_COLUMNS = ("seq", "is_cut", "extra", "bucket", "rest")


@tidy
def close_pairs(sequences: DataFrame, max_edits: int = 2, crowd: int = 64) -> DataFrame:
    """Return ``(seq_a, seq_b, cost)`` for pairs of distinct ``seq`` values within ``max_edits``.

    A bucket is split further if joining it would produce more than ``crowd`` candidates per entry.
    This threshold shifts work between levels and does not affect the result.
    """
    distinct_seqs = materialize(
        sequences.where("seq IS NOT NULL").select("seq").distinct()
    )
    entries = _build_initial_entries(repartition_if_small(distinct_seqs.df), max_edits)
    leaf_entries = []
    while True:
        entries = _bucket_by_segment(entries, max_edits)
        buckets = materialize(
            _find_candidate_buckets(entries, max_edits, crowd),
            crowded=F.count_if("crowded"),
        )
        matched = materialize(lookup(entries, buckets, "bucket")).df
        leaf_entries.append(matched.where("NOT crowded"))
        if not buckets.metrics["crowded"]:
            return _verified_pairs(
                reduce(DataFrame.unionByName, leaf_entries), max_edits
            )
        entries = (
            repartition_if_small(matched.where("crowded"), "seq")
            .select(*_ENTRY_COLUMNS)
            .distinct()
        )


def _build_initial_entries(sequences: DataFrame, max_edits: int) -> DataFrame:
    """Build the initial entries, bucketed by the length of the sequence being split."""
    roles = [
        "struct(true, 0)",
        *(f"struct(false, {extra})" for extra in range(max_edits + 1)),
    ]
    return (
        sequences.selectExpr(
            "seq", f"inline(array({', '.join(roles)})) AS (is_cut, extra)"
        )
        .where("length(seq) >= extra")
        .selectExpr("*", "bigint(length(seq) - extra) AS bucket", "seq AS rest")
    )


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-bucket per segment, removing that segment from ``rest``.

    Segment i can shift by at most i positions relative to the start of the sequence, and by at most
    ``max_edits - i`` relative to the end.
    """
    n_segments = max_edits + 1
    min_shift = f"greatest(-part, extra - {max_edits} + part)"
    max_shift = f"least(part, extra + {max_edits} - part)"
    return (
        entries.withColumn("size", F.length("rest").cast("long"))
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS part")
        .selectExpr(
            "*",
            f"int((size - extra) * part DIV {n_segments}) AS start",
            f"int((size - extra) * (part + 1) DIV {n_segments}) AS stop",
            f"explode(if(is_cut, array(0), sequence({min_shift}, {max_shift}))) AS move",
        )
        .where("start + move >= 0 AND stop + move <= size")
        .selectExpr(
            "seq",
            "is_cut",
            "extra",
            "xxhash64(bucket, part, substr(rest, start + move + 1, stop - start)) AS bucket",
            "concat(left(rest, start + move), substr(rest, stop + move + 1)) AS rest",
        )
    )


def _find_candidate_buckets(
    entries: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    """Return buckets that contain candidate pairs, flagging oversized ones as ``crowded``.

    A bucket with at most ``max_edits`` characters remaining is never flagged, because its sequences
    are already similar.
    """
    sizes = entries.groupBy("bucket").agg(
        F.expr("count_if(is_cut) AS n_cut"),
        F.expr("count_if(NOT is_cut) AS n_searched"),
        F.expr("max(length(rest) - extra) AS remaining"),
    )
    oversized = f"double(n_cut) * n_searched > {crowd} * (n_cut + n_searched)"
    # Every split sequence also probes its own bucket, so a single probe entry is only a self-match.
    return sizes.where("n_cut > 0 AND n_searched > 1").selectExpr(
        "bucket",
        "n_searched AS group_size",
        f"{oversized} AND remaining > {max_edits} AS crowded",
    )


def _verified_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Join entries within each small bucket and keep the pairs within ``max_edits`` edits.

    A matching pair also has matching remainders in at least one of its buckets. The short
    remainders are compared first, so that full sequences are compared only once per pair.
    """

    def select_side(condition: str, end: str) -> DataFrame:
        return entries.where(condition).selectExpr(
            "bucket",
            "group_size",
            f"seq AS {end}",
            f"rest AS {end}_rest",
            f"extra AS {end}_extra",
        )

    return (
        tiled_join(
            select_side("is_cut", "src"), select_side("NOT is_cut", "dst"), ["bucket"]
        )
        .where("dst_extra > 0 OR src < dst")
        .where(F.levenshtein("src_rest", "dst_rest", max_edits) >= 0)
        .selectExpr("least(src, dst) AS seq_a", "greatest(src, dst) AS seq_b")
        .distinct()
        .withColumn(
            "cost",
            prevent_inlining(F.levenshtein("seq_a", "seq_b", max_edits).cast("long")),
        )
        .where("cost > 0")
    )
