"""Extract and count k-mers from reads."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.kmers import decode_kmer
from strandloom.operators import counts
from strandloom.operators.kmers import key_occurrences, read_keys
from strandloom.operators.reads import base_profile
from strandloom.plans.inputs import read_rows
from strandloom.settings import INDEX_K
from strandloom.sources.tables import load_table


def base_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count base codes per read position to reveal bias and characters that distort keys."""
    return base_profile(read_rows(spark, data_dir))


def kmer_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each read's keys and their positions, for use as alignment seeds."""
    return key_occurrences(read_rows(spark, data_dir).select("read_id", "seq"))


def wide_read_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each read's distinct keys for k = 21, where keys use all 64 bits and wrap around."""
    return read_keys(read_rows(spark, data_dir).select("read_id", "seq"), k=21)


def kmer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, rows and distinct read IDs per key."""
    return counts.key_counts(read_rows(spark, data_dir))


def kmer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate index statistics by coverage filter band (rare, kept or repeat)."""
    return counts.band_totals(read_rows(spark, data_dir))


def index_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare index sizes across settings of k, coverage and minimum posting list size."""
    param_sets = load_table(spark, data_dir, "param_sets")
    return counts.parameter_sweep(read_rows(spark, data_dir), param_sets)


def exact_kmer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact, strand-specific 15-mers over every sliding window of bases."""
    counts_df = counts.occurrence_counts(read_rows(spark, data_dir), INDEX_K, "exact")
    bases = decode_kmer("kmer", INDEX_K).alias("bases")
    return counts_df.select("kmer", bases, "n_occurrences", "n_reads")


def canonical_kmer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count canonical 21-mers that occur at least twice, with strand balance and quality."""
    return counts.strand_counts(read_rows(spark, data_dir))


def top_repeat_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 21-mers by read count, to identify adapters and repeats."""
    return counts.top_kmers_by_read_count(read_rows(spark, data_dir))
