"""Compare samples and cohorts by their k-mers.

Reads are pre-aggregated by k-mer and sample, so the list collected for a k-mer is bounded by the
number of samples, regardless of how many reads contain it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.kmers import decode_kmer
from strandloom.functions.scalars import collect_sorted_list
from strandloom.operators.counts import kmer_depths
from strandloom.operators.joins import lookup
from strandloom.operators.kmers import read_keys
from strandloom.operators.links import list_pairs
from strandloom.settings import CANONICAL_K
from strandloom.sources.scratch import materialize
from strandloom.sources.tables import repartition_if_small

_MATRIX_COLUMNS_PER_TASK = 100


def sample_matrix(samples: DataFrame, value_col: str) -> DataFrame:
    """Return all sample pairs with ``sample_a < sample_b``, and their ``value_a`` and ``value_b``.

    ``samples`` must have one row per ``sample_id``. Only the ids go through the unpartitioned
    ranking window.
    """
    rank = F.row_number().over(Window.orderBy("sample_id"))
    ranked = materialize(
        samples.join(samples.select("sample_id", rank.alias("rank")), "sample_id")
    )
    samples_a = ranked.select(
        "rank", "sample_id AS sample_a", f"{value_col} AS value_a"
    )
    return (
        ranked.where("rank > 1")
        .dealt_out(_MATRIX_COLUMNS_PER_TASK)
        .selectExpr(
            "sample_id AS sample_b",
            f"{value_col} AS value_b",
            "explode(sequence(1, rank - 1)) AS rank",
        )
        .join(samples_a.join_side(), "rank")
        .select("sample_a", "sample_b", "value_a", "value_b")
    )


def sample_similarity(reads: DataFrame, k: int = CANONICAL_K) -> DataFrame:
    """Compute the shared k-mer count, Jaccard and depth-weighted Jaccard for each sample pair.

    K-mers with identical per-sample depths are aggregated first, so pairs are generated only once
    per depth profile.
    """
    kmer_profiles = (
        kmer_depths(reads.where("sample_id IS NOT NULL"), k, by=["sample_id"])
        .repartition("kmer")
        .groupBy("kmer")
        .agg(collect_sorted_list(F.struct("sample_id", "depth")).alias("holders"))
    )
    profile_counts = repartition_if_small(
        materialize(kmer_profiles.groupBy("holders").count()).df
    )
    sample_sizes = (
        profile_counts.select(F.inline("holders"), "count")
        .groupBy("sample_id")
        .agg(
            F.expr("struct(sum(count) AS kmers, sum(count * depth) AS windows) AS size")
        )
    )
    shared_counts = (
        list_pairs(profile_counts, "holders")
        .groupBy(
            F.expr("earlier.sample_id AS sample_a"),
            F.expr("later.sample_id AS sample_b"),
        )
        .agg(
            F.expr("sum(count) AS kmers"),
            F.expr("sum(count * least(earlier.depth, later.depth)) AS windows"),
        )
    )
    return (
        sample_matrix(sample_sizes, "size")
        .join(shared_counts, ["sample_a", "sample_b"], "left")
        .fillna(0, ["kmers", "windows"])
        .selectExpr(
            "sample_a",
            "sample_b",
            "kmers AS shared_kmers",
            "kmers / (value_a.kmers + value_b.kmers - kmers) AS jaccard",
            "windows / (value_a.windows + value_b.windows - windows) AS weighted_jaccard",
        )
    )


def cohort_specific_kmers(
    reads: DataFrame, samples: DataFrame, k: int = CANONICAL_K, min_samples: int = 2
) -> DataFrame:
    """Return k-mers found in at least ``min_samples`` samples of one cohort and no other cohort."""
    sample_cohorts = materialize(
        samples.where("cohort IS NOT NULL").select("sample_id", "cohort")
    )
    cohort_reads = lookup(
        reads.select("sample_id", "seq"), sample_cohorts, "sample_id", "left_semi"
    )
    per_sample_counts = (
        read_keys(cohort_reads, k, "canonical").groupBy("kmer", "sample_id").count()
    )
    return (
        lookup(per_sample_counts, sample_cohorts, "sample_id")
        .repartition("kmer")
        .groupBy("kmer")
        .agg(
            F.min("cohort").alias("cohort"),
            F.max("cohort").alias("last_cohort"),
            collect_sorted_list("sample_id").alias("sample_ids"),
            F.sum("count").alias("n_reads"),
        )
        .where(f"cohort = last_cohort AND size(sample_ids) >= {min_samples}")
        .select(decode_kmer("kmer", k).alias("kmer"), "cohort", "sample_ids", "n_reads")
    )
