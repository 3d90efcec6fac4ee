"""Approximate analyses based on compact sketches."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import screening, sketches
from strandloom.operators.set_similarity import similar_reads
from strandloom.plans.inputs import contigs, long_reads_by_id, read_rows, reads_by_id
from strandloom.sources.scratch import scratch_path
from strandloom.sources.tables import replace_table


def approx_distinct_kmers(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Estimate distinct keys per sample and overall from stored sketches, for index sizing."""
    sketch_df = sketches.distinct_key_sketches(read_rows(spark, data_dir))
    stored_df = replace_table(sketch_df, path or scratch_path(spark, "key-sketches"))
    return sketches.distinct_key_estimates(stored_df)


def approx_heavy_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (keys in at least 0.5% of reads) using bounded memory."""
    return sketches.heavy_keys(read_rows(spark, data_dir))


def approx_posting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting list size quantiles per sample, to evaluate coverage thresholds."""
    return sketches.list_size_quantiles(read_rows(spark, data_dir))


def approx_kmer_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spectra for k = 15, 21 and 31 without storing every k-mer, to help choose k."""
    return sketches.estimate_spectra(read_rows(spark, data_dir))


def approx_sample_similarity(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Estimate pairwise sample similarity from one stored sketch per sample."""
    sketch_df = sketches.similarity_sketches(read_rows(spark, data_dir))
    stored_df = replace_table(sketch_df, path or scratch_path(spark, "kmer-sketches"))
    return sketches.similarity_estimates(stored_df)


def approx_long_read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly overlapping long reads without joining on every shared k-mer."""
    return similar_reads(long_reads_by_id(spark, data_dir))


def approx_genome_screen(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Screen reads against a stored Bloom filter of the draft genomes, with no false negatives."""
    shards = screening.build_filter(contigs(spark, data_dir))
    stored_df = replace_table(shards, path or scratch_path(spark, "genome-filter"))
    return screening.screen_reads(reads_by_id(spark, data_dir), stored_df)
