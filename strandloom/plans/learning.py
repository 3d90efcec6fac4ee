"""Train and apply machine learning models on reads and sequence pairs."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.jobs import training
from strandloom.operators.binning import bin_profiles, composition_profiles
from strandloom.plans.inputs import long_reads_by_id, pairs_by_id, reads_by_id
from strandloom.sources.scratch import scratch_path
from strandloom.sources.tables import load_table


def read_taxon_classifier(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train a taxon classifier on labelled reads and classify all reads."""
    reads = reads_by_id(spark, data_dir)
    labels = load_table(spark, data_dir, "read_labels")
    return training.classify_taxa(
        reads, labels, path or scratch_path(spark, "taxon-model")
    )


def overlap_classifier(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train a classifier to distinguish true from spurious overlaps and score every pair."""
    pairs = pairs_by_id(spark, data_dir)
    return training.classify_overlaps(
        pairs, path or scratch_path(spark, "overlap-model")
    )


def composition_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster long reads into five bins by 4-mer composition (unsupervised)."""
    return bin_profiles(composition_profiles(long_reads_by_id(spark, data_dir)))
