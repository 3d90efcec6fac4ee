"""Naive Bayes taxonomic classification of reads using short canonical k-mers.

The model is a ``(kmer, taxon, weight)`` table: training is an aggregation and scoring is a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.scalars import collect_sorted_list
from strandloom.functions.sequences import NON_BASE_PATTERN
from strandloom.operators.joins import lookup
from strandloom.operators.kmers import canonical_windows
from strandloom.operators.skew import Expansion
from strandloom.sources.scratch import materialize

MODEL_K = 6

# Sentinel feature ids: the prior counts once per read, and the unseen baseline once per window.
_PRIOR, _UNSEEN = -1, -2

# Log probabilities are stored as integer multiples of this so sums do not depend on row order.
_WEIGHT_UNIT = 1e-6


def train(reads: DataFrame, labels: DataFrame, k: int = MODEL_K) -> DataFrame:
    """Train a model on the reads that have a ``taxon`` in ``labels``.

    Both inputs must have one row per ``read_id``.
    """
    labelled_reads = reads.join(labels.where("taxon IS NOT NULL"), "read_id").select(
        "taxon", "seq"
    )
    counts = (
        _extract_features(labelled_reads, k)
        .groupBy("kmer", "taxon")
        .agg(F.sum("times").alias("count"))
    )
    # Laplace smoothing: unseen k-mers get a count of 1, and observed weights are relative to that.
    log_weight = f"if(kmer = {_UNSEEN}, -ln(count + {4**k // 2}), ln(count + 1))"
    return counts.selectExpr(
        "kmer", "taxon", f"bigint(round({log_weight} / {_WEIGHT_UNIT})) AS weight"
    )


def classify(reads: DataFrame, model: DataFrame, k: int = MODEL_K) -> DataFrame:
    """Return ``(read_id, taxon, confidence)`` per read; ``taxon`` is null if the model is empty."""
    weights = materialize(model)
    if not weights.rows:
        return reads.selectExpr("read_id", "string(NULL) AS taxon", "0D AS confidence")
    features = Expansion(
        reads.select("read_id", "seq"), lambda df: _extract_features(df, k)
    )
    # Divide by k: overlapping windows count each base k times, which would overstate the evidence.
    odds = f"exp((ranking[0].cost - rival.cost) * {_WEIGHT_UNIT / k})"
    return (
        lookup(features, weights, "kmer")
        .groupBy("read_id", "taxon")
        .agg(F.expr("-sum(weight * times) AS cost"))
        .groupBy("read_id")
        .agg(collect_sorted_list(F.struct("cost", "taxon")).alias("ranking"))
        .selectExpr(
            "read_id",
            "ranking[0].taxon AS taxon",
            f"1 / aggregate(ranking, 0D, (total, rival) -> total + {odds}) AS confidence",
        )
    )


def accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the labelled read count (``n_tested``) and prediction ``accuracy``."""
    ground_truth = labels.where("taxon IS NOT NULL").selectExpr(
        "read_id", "taxon AS truth"
    )
    return predictions.join(ground_truth, "read_id").selectExpr(
        "count(*) AS n_tested", "avg(int(taxon <=> truth)) AS accuracy"
    )


def _extract_features(reads: DataFrame, k: int) -> DataFrame:
    """Expand ``seq`` into feature ids (``kmer``) and counts (``times``), keeping other columns."""
    segments = f"split(seq, '{NON_BASE_PATTERN}')"
    n_windows = (
        f"aggregate({segments}, 0L, (n, run) -> n + greatest(length(run) - {k - 1}, 0))"
    )
    sentinel_sql = f"stack(2, {_PRIOR}L, 1L, {_UNSEEN}L, {n_windows}) AS (kmer, times)"
    sentinel_features = reads.selectExpr("*", sentinel_sql).drop("seq")
    kmer_features = canonical_windows(reads, k).withColumn("times", F.lit(1))
    return kmer_features.select(sentinel_features.columns).union(sentinel_features)
