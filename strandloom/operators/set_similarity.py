"""Find pairs of long reads with similar k-mer sets using bottom-k MinHash sketches.

Candidate pairs share a sketch hash; their similarity is then computed exactly. Reads with identical
sets are deduplicated before comparison and expanded again at the end. Each set is stored and
shuffled as its source sequence, which is much smaller.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.kmer_sets import count_shared_kmers
from strandloom.functions.kmers import kmer_array
from strandloom.functions.scalars import prevent_inlining
from strandloom.operators.joins import lookup, tiled_join
from strandloom.settings import CANONICAL_K
from strandloom.sources.scratch import Stored, materialize, tidy

_PAIRS_PER_TASK = 50_000

# Standard deviations by which a sketch may underestimate an overlap before the pair is missed.
_SAFETY_FACTOR = 3


@tidy
def similar_reads(
    reads: DataFrame,
    k: int = CANONICAL_K,
    min_jaccard: float = 0.2,
    sketch_size: int = 128,
) -> DataFrame:
    """Return ``(src, dst, jaccard)`` for read pairs with similarity of at least ``min_jaccard``.

    Candidate generation is approximate and may miss a few pairs. ``reads`` must have one row per
    ``long_id``.
    """
    kmers = F.array_distinct(kmer_array("seq", k, "canonical"))
    hashes = F.sort_array(F.transform(kmers, lambda kmer: F.xxhash64(kmer)))
    set_id = F.expr(
        "struct(xxhash64(hashes) AS high, xxhash64(size(hashes), hashes) AS low)"
    )
    hashed = reads.select("long_id", "seq", hashes.alias("hashes")).withColumn(
        "set_id", set_id
    )
    set_cols = (
        "seq",
        "size(hashes) AS size",
        f"slice(hashes, 1, {sketch_size}) AS sketch",
    )
    members = materialize(hashed.selectExpr("long_id", "set_id", *set_cols)).df
    set_aggs = (F.first(name).alias(name) for name in ("seq", "size", "sketch"))
    sets = materialize(
        members.where("size > 0")
        .groupBy("set_id")
        .agg(*set_aggs, F.count("*").alias("copies"))
    )
    scored_pairs = _compute_jaccard(
        _find_candidate_pairs(sets, min_jaccard, sketch_size), sets, k
    )
    identical_pairs = sets.df.where("copies > 1").selectExpr(
        "set_id AS src_set",
        "set_id AS dst_set",
        "copies AS group_size",
        "1D AS jaccard",
    )
    set_pairs = scored_pairs.where(F.col("jaccard") >= min_jaccard).unionByName(
        identical_pairs
    )
    return _expand_to_read_pairs(materialize(set_pairs), members)


def _find_candidate_pairs(
    sets: Stored, min_jaccard: float, sketch_size: int
) -> DataFrame:
    """Return pairs of sets, smaller set first, that share one of their rarer sketch hashes.

    Similar sets share enough hashes that each set's most frequent ones can be skipped (prefix
    filtering; Xiao et al., WWW 2008). Adapters and repeats therefore generate no candidates.
    """
    tokens = sets.df.selectExpr("set_id", "size", "explode(sketch) AS token")
    shared_tokens = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("group_size"), F.desc("token")
    )
    relative_rank = F.row_number().over(frequency_window) / F.least(
        "size", F.lit(sketch_size)
    )
    ranked = lookup(tokens, shared_tokens, "token").withColumn(
        "standing", relative_rank
    )

    # Equal-sized sketches have different hash cutoffs, so the smaller read's sketch cannot be
    # expected to share more hashes than the larger read's.
    rank_cutoff = min_jaccard - _SAFETY_FACTOR * math.sqrt(
        min_jaccard * (1 - min_jaccard) / sketch_size
    )

    def select_prefix_tokens(side: str) -> DataFrame:
        return ranked.where(F.col("standing") >= rank_cutoff).selectExpr(
            "token", "group_size", f"set_id AS {side}", f"size AS {side}_size"
        )

    return (
        tiled_join(select_prefix_tokens("src"), select_prefix_tokens("dst"), ["token"])
        .where("src_size < dst_size OR (src_size = dst_size AND src < dst)")
        .where(F.col("src_size") / F.col("dst_size") >= min_jaccard)
        .select("src", "dst")
        .distinct()
    )


def _compute_jaccard(candidates: DataFrame, sets: Stored, k: int) -> DataFrame:
    """Return ``(src_set, dst_set, group_size, jaccard)`` with each pair's exact similarity.

    ``group_size`` is the larger of the two sets' ``copies``.
    """
    stored_candidates = materialize(candidates)
    pairs = stored_candidates.dealt_out(_PAIRS_PER_TASK)
    for side in ("src", "dst"):
        side_cols = (f"{name} AS {side}_{name}" for name in ("seq", "size", "copies"))
        pairs = lookup(
            pairs,
            sets.select(f"set_id AS {side}", *side_cols),
            side,
            hot_in=stored_candidates.df,
        )
    intersection_size = prevent_inlining(count_shared_kmers("src_seq", "dst_seq", k))
    return pairs.withColumn("common", intersection_size).selectExpr(
        "src AS src_set",
        "dst AS dst_set",
        "greatest(src_copies, dst_copies) AS group_size",
        "common / (src_size + dst_size - common) AS jaccard",
    )


def _expand_to_read_pairs(set_pairs: Stored, members: DataFrame) -> DataFrame:
    """Expand set pairs into read pairs, all of which already meet the similarity threshold."""

    def join_member_reads(side: str) -> DataFrame:
        side_members = members.selectExpr(f"set_id AS {side}_set", f"long_id AS {side}")
        return lookup(side_members, set_pairs, f"{side}_set")

    return (
        tiled_join(
            join_member_reads("src"),
            join_member_reads("dst").drop("jaccard"),
            ["src_set", "dst_set"],
        )
        .where("src_set != dst_set OR src < dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst", "jaccard")
    )
