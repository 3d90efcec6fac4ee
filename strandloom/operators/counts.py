"""K-mer counts and index size statistics. Hot keys are pre-aggregated before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.kmers import Mode, kmer_array, decode_kmer
from strandloom.functions.sequences import low_quality_mask
from strandloom.operators.gathering import Gathering
from strandloom.operators.joins import lookup
from strandloom.operators.kmers import canonical_windows, read_keys
from strandloom.operators.runs import FrequencyLimit
from strandloom.operators.skew import Expansion
from strandloom.settings import (
    CANONICAL_K,
    DEFAULT_BOUNDS,
    INDEX_K,
    REPEAT_FACTOR,
    CoverageBounds,
)
from strandloom.sources.tables import collect_settings

# Pre-aggregating a k-mer's rows splits their runs, so it is only worthwhile above this row count.
_UNCOMBINED_ROWS = 16


def posting_list_sizes(
    reads: DataFrame, k: int = INDEX_K, mode: Mode = "rolling"
) -> DataFrame:
    """Return ``(kmer, n_reads)``, the number of rows with each key (its posting list size)."""
    return _posting_list_sizes(Gathering.plan(reads.select("seq")), k, mode)


def kmer_depths(
    reads: DataFrame, k: int = CANONICAL_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(kmer, depth)``, the occurrence count of each canonical k-mer per ``by`` group."""
    plan = Gathering.plan(reads.select(*by, "seq"))
    windows = canonical_windows(plan.reads, k).select(*by, "kmer", "forward")
    shuffled = plan.gather(
        windows, k, "canonical", FrequencyLimit(_UNCOMBINED_ROWS, by), apart=by
    )
    depths = shuffled.groupBy(plan.by("kmer", *by)).agg(F.sum("copies").alias("depth"))
    return depths.drop("bucket")


def occurrence_counts(
    reads: DataFrame, k: int = INDEX_K, mode: Mode = "rolling"
) -> DataFrame:
    """Count each key's occurrences (``n_occurrences``) and the rows containing it (``n_reads``)."""
    return _sum_by_kmer(_partial_counts(reads, k, mode))


def key_counts(reads: DataFrame, k: int = INDEX_K, mode: Mode = "rolling") -> DataFrame:
    """Return ``occurrence_counts`` plus ``n_ids``, the number of distinct read ids per key.

    A distinct count would shuffle every (key, id) pair. Since ``n_ids`` differs from ``n_reads``
    only through duplicate ids, only their pairs are shuffled, and the overcount is subtracted.
    """
    duplicate_ids = (
        reads.groupBy("read_id").count().where("count > 1").select("read_id")
    )
    duplicate_reads = lookup(
        reads.select("read_id", "seq"), duplicate_ids, "read_id", "left_semi"
    )
    corrections = (
        read_keys(duplicate_reads, k, mode)
        .groupBy("kmer", "read_id")
        .count()
        .where("count > 1")
        .selectExpr("kmer", "0 AS n_occurrences", "0 AS n_reads", "1 - count AS n_ids")
    )
    counts = _partial_counts(reads, k, mode).withColumn("n_ids", F.col("n_reads"))
    return _sum_by_kmer(counts.unionByName(corrections))


def strand_counts(
    reads: DataFrame,
    k: int = CANONICAL_K,
    min_occurrences: int = 2,
    min_quality: int = 20,
) -> DataFrame:
    """Count the total, forward-strand and trusted occurrences of each canonical k-mer.

    A window is trusted if all of its bases meet ``min_quality``. A row has no trusted windows if
    its ``quals`` is null or differs in length from its sequence.
    """
    has_quals = F.length("quals") == F.length("seq")
    quality_mask = F.when(has_quals, low_quality_mask("quals", min_quality))
    flagged_reads = reads.select("seq", "quals", has_quals.alias("has_quals"))
    return (
        canonical_windows(flagged_reads, k, quality_mask)
        .groupBy("kmer")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_if("forward").alias("n_forward"),
            F.count_if(F.col("has_quals") & ~F.col("marked")).alias("n_trusted"),
        )
        .where(F.col("n_occurrences") >= min_occurrences)
        .withColumn("kmer", decode_kmer("kmer", k))
    )


def top_kmers_by_read_count(
    reads: DataFrame, k: int = CANONICAL_K, top: int = 100
) -> DataFrame:
    """Return the ``top`` canonical k-mers by row count, with their rank and sample count.

    Samples are counted in a second pass for the top k-mers only, which avoids shuffling all k-mers
    by sample.
    """
    order = (F.desc("n_reads"), F.asc("kmer"))
    top_kmers = posting_list_sizes(reads, k, "canonical").orderBy(*order).limit(top)
    ranked = top_kmers.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    windows = Expansion(
        reads.select("sample_id", "seq"), lambda df: canonical_windows(df, k)
    )
    return (
        lookup(windows, ranked, "kmer")
        .groupBy("kmer", "place", "n_reads")
        .agg(F.count_distinct("sample_id").alias("n_samples"))
        .withColumn("kmer", decode_kmer("kmer", k))
    )


def band_totals(
    reads: DataFrame, k: int = INDEX_K, bounds: CoverageBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Summarize the ``rare``, ``kept`` and ``repeat`` frequency bands.

    Each row holds a band's key, entry and read pair counts and its largest posting list size.
    """
    size = F.col("n_reads")
    bands = {
        "rare": size < bounds.solid,
        "kept": bounds.keeps(size),
        "repeat": size >= max(bounds.repeat, bounds.solid),
    }
    # n(n - 1) / 2, with the even factor halved first to avoid intermediate overflow.
    n_pairs = F.expr("(n_reads DIV 2) * (n_reads - 1 + n_reads % 2)")
    totals = [
        F.struct(
            F.lit(band).alias("band"),
            F.count_if(in_band).alias("n_keys"),
            F.zeroifnull(F.sum(F.when(in_band, size))).alias("n_entries"),
            F.zeroifnull(F.sum(F.when(in_band, n_pairs))).alias("n_pairs"),
            F.zeroifnull(F.max(F.when(in_band, size))).alias("max_size"),
        )
        for band, in_band in bands.items()
    ]
    return (
        posting_list_sizes(reads, k)
        .agg(F.array(*totals).alias("bands"))
        .select(F.inline("bands"))
    )


def parameter_sweep(reads: DataFrame, settings: DataFrame) -> DataFrame:
    """Count total keys, kept keys and kept entries for each setting with a valid ``kmer_size``.

    K-mers are counted once per distinct k. All settings with that k are then evaluated against the
    histogram of posting list sizes.
    """
    valid_settings = settings.where("kmer_size >= 1")
    plan = Gathering.plan(reads.select("seq"))
    histograms = [
        _posting_list_sizes(plan, k)
        .groupBy("n_reads")
        .count()
        .withColumn("kmer_size", F.lit(k))
        for (k,) in collect_settings(valid_settings.select("kmer_size"), "k-mer sizes")
    ]
    zero_counts = valid_settings.selectExpr(
        "kmer_size", "0L AS n_reads", "0L AS count"
    ).distinct()
    in_bounds = f"n_reads > min_list_size AND n_reads < {REPEAT_FACTOR}L * est_coverage"
    return (
        reduce(DataFrame.unionByName, histograms, zero_counts)
        .join(valid_settings, "kmer_size")
        .groupBy("param_id")
        .agg(
            F.expr("sum(count) AS n_keys"),
            F.expr(f"sum(if({in_bounds}, count, 0)) AS n_kept"),
            F.expr(f"sum(if({in_bounds}, count * n_reads, 0)) AS kept_entries"),
        )
    )


def _posting_list_sizes(plan: Gathering, k: int, mode: Mode = "rolling") -> DataFrame:
    keys = plan.gather(
        read_keys(plan.reads, k, mode), k, mode, FrequencyLimit(_UNCOMBINED_ROWS)
    )
    return (
        keys.groupBy(plan.by("kmer"))
        .agg(F.sum("copies").alias("n_reads"))
        .drop("bucket")
    )


def _partial_counts(reads: DataFrame, k: int, mode: Mode) -> DataFrame:
    """Return each row's contribution to the counts of its keys.

    Most rows have no duplicate keys and emit each key once for both counts. Other rows emit their
    distinct keys, which count as reads, followed by all of their keys, which count as occurrences.
    """
    return (
        reads.select(kmer_array("seq", k, mode).alias("every"))
        .withColumn("once", F.array_distinct("every"))
        .selectExpr(
            "size(once) AS n_distinct",
            "if(size(once) = size(every), 0, size(once)) AS first_occurrence",
            "if(size(once) = size(every), once, concat(once, every)) AS keys",
        )
        .selectExpr(
            "n_distinct", "first_occurrence", "posexplode_outer(keys) AS (place, kmer)"
        )
        .where("kmer IS NOT NULL")
        .selectExpr(
            "kmer",
            "int(place >= first_occurrence) AS n_occurrences",
            "int(place < n_distinct) AS n_reads",
        )
    )


def _sum_by_kmer(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in counts.columns if name != "kmer"]
    return counts.groupBy("kmer").agg(*sums)
