"""Plans that backfill a streaming job from a stored table and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.sources.scratch import scratch_path
from strandloom.sources.tables import load_table
from strandloom.streaming import (
    kmer_index,
    probe_alerts,
    read_ingest,
    read_links,
    sample_yield,
    saturation,
)
from strandloom.streaming.arrivals import backfill_lines, backfill_reads


def stream_kmer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the filtered k-mer index as read files arrive."""
    path = scratch_path(spark, "stream-index")
    kmer_index.start(_stream_lines(spark, data_dir), path).awaitTermination()
    return kmer_index.table(spark, path).read()


def stream_read_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream by read id, handling redelivered, re-basecalled and late reads."""
    path = scratch_path(spark, "stream-reads")
    read_ingest.start(_stream_reads(spark, data_dir), path).awaitTermination()
    return read_ingest.table(spark, path).read()


def stream_read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update read links, retracting those based on keys that become repeats."""
    path = scratch_path(spark, "stream-links")
    read_links.start(_stream_reads(spark, data_dir), path).awaitTermination()
    return read_links.table(spark, path).read()


def stream_kmer_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track sequencing saturation as daily counts of new k-mer keys and index growth."""
    path = scratch_path(spark, "stream-saturation")
    saturation.start(_stream_reads(spark, data_dir), path).awaitTermination()
    return saturation.table(spark, path).read()


def stream_sample_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sample's hourly yield of reads and bases, without counting redeliveries."""
    path = scratch_path(spark, "stream-yield")
    sample_yield.start(_stream_reads(spark, data_dir), path).awaitTermination()
    return sample_yield.table(spark, path).read()


def stream_probe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming reads that share 21-mers with known adapters or lab vectors."""
    path = scratch_path(spark, "stream-alerts")
    probes = load_table(spark, data_dir, "probe_seqs")
    probe_alerts.start(_stream_reads(spark, data_dir), probes, path).awaitTermination()
    return probe_alerts.read_alerts(spark, path)


def _stream_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    reads = load_table(spark, data_dir, "dna_reads")
    return backfill_reads(reads, scratch_path(spark, "arrivals"))


def _stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_table(spark, data_dir, "read_lines")
    return backfill_lines(lines, scratch_path(spark, "arrivals"))
