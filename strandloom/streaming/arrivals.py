"""Streaming sources for reads: a landing directory or a backfill from a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.sources.files import describe_files
from strandloom.sources.read_files import stream_lines, write_lines
from strandloom.sources.tables import SCHEMAS, scan_bytes

BACKFILL_BATCHES = 3

_TARGET_FILE_BYTES = 32 << 20


def stream_reads(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream reads from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(SCHEMAS["dna_reads"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def backfill_reads(
    reads: DataFrame, path: str, n_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay a table of reads in micro-batches, staging files in the new directory ``path``."""
    files_per_batch = _files_per_batch(reads, n_batches)
    _partition_by_arrival(reads, files_per_batch * n_batches).write.parquet(path)
    return stream_reads(reads.sparkSession, path, files_per_batch)


def backfill_lines(
    lines: DataFrame, path: str, n_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Like ``backfill_reads``, but stage a table of lines as text files."""
    spark = lines.sparkSession
    write_lines(
        _partition_by_arrival(lines, _files_per_batch(lines, n_batches) * n_batches),
        path,
    )
    n_files, _ = describe_files(spark, path)
    return stream_lines(spark, path, max(math.ceil(n_files / n_batches), 1))


def _partition_by_arrival(df: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition evenly by ``received_at``, breaking ties by scan position."""
    indexed_df = df.withColumn("place", F.monotonically_increasing_id())
    return indexed_df.repartitionByRange(n_partitions, "received_at", "place").drop(
        "place"
    )


def _files_per_batch(df: DataFrame, n_batches: int) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(scan_bytes(df) / n_batches / _TARGET_FILE_BYTES))
