"""K-mer statistics computed from sketches and histograms.

Every read is processed, but the summaries stay small regardless of input size.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.kmers import kmer_array
from strandloom.functions.scalars import unit_hash
from strandloom.operators.kmers import canonical_windows, key_occurrences, read_keys
from strandloom.operators.samples import sample_matrix
from strandloom.settings import CANONICAL_K, DEFAULT_BOUNDS, INDEX_K


def distinct_key_sketches(
    reads: DataFrame, k: int = INDEX_K, log_size: int = 14
) -> DataFrame:
    """Return ``(sample_id, sketch)`` with a HyperLogLog sketch of each sample's keys.

    By default, a sketch takes 8 kB and has a relative error of 0.8%.
    """
    keys = key_occurrences(reads.select("sample_id", "seq"), k)
    return keys.groupBy("sample_id").agg(
        F.hll_sketch_agg("kmer", log_size).alias("sketch")
    )


def distinct_key_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct key counts as ``(scope, sample_id, n_keys)``.

    Returns one row per sample, plus a row with scope ``all`` for the merged sketches.
    """
    per_sample = sketches.selectExpr(
        "'sample' AS scope", "sample_id", "hll_sketch_estimate(sketch) AS n_keys"
    )
    merged = sketches.selectExpr(
        "'all' AS scope", "hll_sketch_estimate(hll_union_agg(sketch)) AS n_keys"
    )
    return per_sample.unionByName(merged, allowMissingColumns=True)


def similarity_sketches(
    reads: DataFrame, k: int = CANONICAL_K, log_size: int = 13
) -> DataFrame:
    """Return ``(sample_id, sketch)`` with a theta sketch of each sample's k-mers.

    By default, a sketch takes less than 128 kB.
    """
    windows = canonical_windows(
        reads.where("sample_id IS NOT NULL").select("sample_id", "seq"), k
    )
    return windows.groupBy("sample_id").agg(
        F.theta_sketch_agg("kmer", log_size).alias("sketch")
    )


def similarity_estimates(sketches: DataFrame, log_size: int = 13) -> DataFrame:
    """Estimate pairwise Jaccard similarity as ``(sample_a, sample_b, jaccard)``.

    The estimate is the fraction of the union sketch that is present in both samples.
    """
    intersection = "theta_intersection(theta_intersection(either, value_a), value_b)"
    jaccard = f"theta_sketch_estimate({intersection}) / theta_sketch_estimate(either)"
    return (
        sample_matrix(sketches, "sketch")
        .selectExpr("*", f"theta_union(value_a, value_b, {log_size}) AS either")
        .selectExpr("sample_a", "sample_b", f"{jaccard} AS jaccard")
    )


def heavy_keys(
    reads: DataFrame, k: int = INDEX_K, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return ``(kmer, n_reads)`` for the heavy hitters.

    Includes every key found in at least a ``support`` fraction of the rows, and none below
    ``support - error``.

    Each Arrow batch emits only the keys in more than an ``error`` fraction of its rows. Memory is
    bounded by one batch, the shuffle is minimal, and a key is undercounted by at most ``error``
    times the total row count. Spark's built-in frequent-item sketches bound their error by the
    number of keys rather than rows.
    """

    def count_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(
                batch["keys"].flatten().to_numpy(), return_counts=True
            )
            is_frequent = counts > error * batch.num_rows
            yield pa.record_batch(
                {"kmer": keys[is_frequent], "n_reads": counts[is_frequent]}
            )

    valid_reads = reads.where("seq IS NOT NULL")
    min_count = math.ceil(round((support - error) * valid_reads.count(), 6))
    return (
        valid_reads.select(
            F.array_distinct(kmer_array("seq", k, "rolling")).alias("keys")
        )
        .mapInArrow(count_frequent_keys, "kmer BIGINT, n_reads BIGINT")
        .groupBy("kmer")
        .agg(F.sum("n_reads").alias("n_reads"))
        .where(F.col("n_reads") >= min_count)
    )


def list_size_quantiles(
    reads: DataFrame,
    k: int = INDEX_K,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Return ``(sample_id, pct, list_size)`` from the histogram of all keys' posting list sizes."""
    sample_window = Window.partitionBy("sample_id")
    return (
        _size_histogram(read_keys(reads.select("sample_id", "seq"), k), "sample_id")
        .withColumn("reached", F.sum("n_keys").over(sample_window.orderBy("size")))
        .withColumn("total", F.sum("n_keys").over(sample_window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .where("100 * reached >= pct * total")
        .groupBy("sample_id", "pct")
        .agg(F.min("size").alias("list_size"))
    )


def estimate_spectra(
    reads: DataFrame,
    kmer_sizes: Sequence[int] = (15, 21, 31),
    max_depth: int = DEFAULT_BOUNDS.repeat,
    sketch_size: int = 100_000,
) -> DataFrame:
    """Estimate k-mer spectra as ``(kmer_size, depth, n_kmers)`` for depths up to ``max_depth``.

    The last bin includes all greater depths. About ``sketch_size`` k-mers per size are sampled by
    hash, counted exactly and scaled up (Mohamadi et al., Bioinformatics 2017).
    """

    def extract_windows(reads_by_size: dict[int, DataFrame]) -> DataFrame:
        window_dfs = (canonical_windows(df, k) for k, df in reads_by_size.items())
        return reduce(DataFrame.unionByName, window_dfs)

    reads_with_size = {
        k: reads.select("seq", F.lit(k).alias("kmer_size")) for k in kmer_sizes
    }
    rates = dict(
        _sketch_sampling_rates(
            extract_windows(reads_with_size), "kmer_size", sketch_size
        ).take(len(kmer_sizes))
    )
    reads_with_rate = {
        k: df.withColumn("rate", F.lit(rates.get(k, 1.0)))
        for k, df in reads_with_size.items()
    }
    sampled_windows = extract_windows(reads_with_rate).where(
        unit_hash("kmer") < F.col("rate")
    )
    observed_bins = _size_histogram(sampled_windows, "kmer_size", "rate").selectExpr(
        "kmer_size",
        f"int(least(size, {max_depth})) AS depth",
        "n_keys / rate AS estimate",
    )
    empty_bins = reads.sparkSession.range(1, max_depth + 1, numPartitions=1).select(
        F.explode(F.lit(list(kmer_sizes))), F.col("id").cast("int"), F.lit(0.0)
    )
    grouped_bins = observed_bins.union(empty_bins).groupBy("kmer_size", "depth")
    return grouped_bins.agg(F.expr("bigint(round(sum(estimate))) AS n_kmers"))


def _sketch_sampling_rates(keys: DataFrame, by: str, sketch_size: int) -> DataFrame:
    """Return the fraction (``rate``) of distinct keys needed to fill a sketch per ``by`` group."""
    n_distinct = F.hll_sketch_estimate(F.hll_sketch_agg("kmer"))
    # Round to a power of two so the merge order of partial counts rarely affects the result.
    exponent = F.greatest(F.floor(F.log2(n_distinct / sketch_size)), F.lit(0))
    return keys.groupBy(by).agg(F.pow(0.5, exponent).alias("rate"))


def _size_histogram(keys: DataFrame, *by: str) -> DataFrame:
    """Count the keys (``n_keys``) with each row count (``size``) per ``by`` group."""
    sizes = keys.groupBy("kmer", *by).agg(F.count("*").alias("size"))
    return sizes.groupBy(*by, "size").agg(F.count("*").alias("n_keys"))
