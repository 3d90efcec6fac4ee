"""Load and prepare the input tables used by the plans."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators.reads import deduplicate_reads
from strandloom.sources.read_files import write_lines
from strandloom.sources.scratch import materialize, scratch_path
from strandloom.sources.tables import is_small, load_table, repartition_if_small


def read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ``dna_reads`` rows with a non-null sequence, including duplicates."""
    return repartition_if_small(load_table(spark, data_dir, "dna_reads")).where(
        "seq IS NOT NULL"
    )


def reads_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(read_id, seq)`` from ``dna_reads``, with one row per ID that has a sequence."""
    return _deduplicate_by_id(load_table(spark, data_dir, "dna_reads"), "read_id")


def long_reads_by_id(
    spark: SparkSession, data_dir: str, store: bool = False
) -> DataFrame:
    """Load ``(long_id, seq)`` from ``long_reads``, with one row per ID that has a sequence.

    If ``store`` is set, even a small table is materialized, so later passes skip the shuffle.
    """
    return _deduplicate_by_id(
        load_table(spark, data_dir, "long_reads"), "long_id", store
    )


def pairs_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate ``seq_pairs``, assuming rows with the same ID are identical."""
    return repartition_if_small(
        load_table(spark, data_dir, "seq_pairs"), "pair_id"
    ).distinct()


def contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the draft genomes from ``ref_contigs``."""
    return repartition_if_small(load_table(spark, data_dir, "ref_contigs"), "contig_id")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidate links from ``read_edges``."""
    return load_table(spark, data_dir, "read_edges")


def read_files(spark: SparkSession, data_dir: str) -> str:
    """Write ``read_lines`` as text files for file-based jobs and return the directory."""
    output_dir = scratch_path(spark, "read-files")
    write_lines(load_table(spark, data_dir, "read_lines"), output_dir)
    return output_dir


def _deduplicate_by_id(
    scan: DataFrame, id_column: str, store: bool = False
) -> DataFrame:
    """Deduplicate reads by ID, materializing the result if the input is large or ``store`` is set.

    Most plans scan the reads several times, so materializing avoids repeating the deduplication.
    """
    deduplicated = deduplicate_reads(repartition_if_small(scan, id_column), id_column)
    return (
        deduplicated if is_small(scan) and not store else materialize(deduplicated).df
    )
