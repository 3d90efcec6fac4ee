"""Bin long reads by k-mer composition using k-means clustering."""

from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.operators.kmers import canonical_windows
from strandloom.sources.scratch import materialize

_MAX_SEEDS = 50

# Relative frequencies are small, so the default tolerance would stop k-means before convergence.
_CONVERGENCE_PARAMS = {"tol": 1e-9, "maxIter": 300}


def composition_profiles(
    reads: DataFrame, k: int = 4, min_windows: int = 200
) -> DataFrame:
    """Return ``(long_id, n_windows, profile)`` for reads with at least ``min_windows`` windows.

    ``profile`` holds the relative frequency of each canonical k-mer, indexed by its packed value.
    """
    freqs = f"transform(sequence(0L, {4**k - 1}L), kmer -> zeroifnull(counts[kmer]) / n_windows)"
    return (
        canonical_windows(reads.select("long_id", "seq"), k)
        .groupBy("long_id", "kmer")
        .count()
        .groupBy("long_id")
        .agg(
            F.sum("count").alias("n_windows"),
            F.map_from_entries(F.collect_list(F.struct("kmer", "count"))).alias(
                "counts"
            ),
        )
        .where(F.col("n_windows") >= min_windows)
        .selectExpr("long_id", "n_windows", f"{freqs} AS profile")
    )


def bin_profiles(profiles: DataFrame, bins: int = 5, n_init: int = 2) -> DataFrame:
    """Replace ``profile`` with ``bin_id`` and the Euclidean ``distance`` to the bin's centroid.

    The best of ``n_init`` k-means runs is used. The number of bins is capped at the number of
    distinct profiles.
    """
    points = materialize(profiles).df.withColumn("features", array_to_vector("profile"))
    effective_bins = points.select("profile").distinct().limit(bins).count()
    if effective_bins > 1:
        points = _fit_best_model(points, effective_bins, n_init).transform(points)
    else:
        points = points.withColumn("bin_id", F.lit(0))
    binned = materialize(points.drop("features")).df
    mean = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    # Safe to broadcast: there are at most ``bins`` centroids, regardless of the number of reads.
    centroids = binned.groupBy("bin_id").agg(mean.alias("centre"))
    squared_diffs = "zip_with(profile, centre, (x, y) -> (x - y) * (x - y))"
    return binned.join(F.broadcast(centroids), "bin_id").selectExpr(
        *profiles.drop("profile").columns,
        "bin_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def _fit_best_model(points: DataFrame, bins: int, n_init: int) -> KMeansModel:
    """Return the lowest-cost model among the first ``n_init`` that have no empty clusters."""
    estimator = KMeans(
        k=bins, initSteps=3, predictionCol="bin_id", **_CONVERGENCE_PARAMS
    )
    models = (estimator.setSeed(seed).fit(points) for seed in range(_MAX_SEEDS))
    valid_models = list(
        islice((m for m in models if all(m.summary.clusterSizes)), n_init)
    )
    if not valid_models:
        raise RuntimeError(f"k-means left a bin empty from each of {_MAX_SEEDS} starts")
    return min(valid_models, key=lambda m: m.summary.trainingCost)
