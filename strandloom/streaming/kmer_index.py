"""Incrementally update the filtered k-mer index as read files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strandloom.settings import DEFAULT_BOUNDS, INDEX_K, CoverageBounds
from strandloom.sources.keyed_table import KeyedTable
from strandloom.sources.read_files import malformed_lines, valid_reads
from strandloom.streaming.key_state import update_key_state, passes_coverage_filter
from strandloom.streaming.runner import append_batch, start_merging


def table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ``(kmer, read_ids)`` index table."""
    return KeyedTable(
        spark, f"{path}/index", "kmer BIGINT, read_ids ARRAY<BIGINT>", ("kmer",)
    )


def start(
    lines: DataFrame,
    path: str,
    k: int = INDEX_K,
    bounds: CoverageBounds = DEFAULT_BOUNDS,
    every: str | None = None,
) -> StreamingQuery:
    """Index a stream of lines, deleting keys once they reach the repeat threshold.

    Malformed lines are appended to the ``malformed`` table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(malformed_lines(batch_df), f"{path}/malformed", batch_id)
        changes = (
            update_key_state(
                valid_reads(batch_df), k, "read_id", bounds, path, batch_id
            )
            .where(
                passes_coverage_filter("before", bounds)
                | passes_coverage_filter("after", bounds)
            )
            .withColumnRenamed("after", "read_ids")
        )
        index = table(batch_df.sparkSession, path)
        index.commit(
            batch_id, changes, deleted=~passes_coverage_filter("read_ids", bounds)
        )

    return start_merging(lines, process_batch, path, every)
