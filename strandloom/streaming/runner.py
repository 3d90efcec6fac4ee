"""Helpers for starting streaming jobs and for reading and writing their append-only tables.

Every job commits batch n as version n of its tables, computed from version n - 1. When Spark
replays a batch after a restart, each table is therefore either fully updated or not updated at all.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strandloom.sources.files import exists
from strandloom.sources.scratch import short_lived_tables
from strandloom.sources.tables import empty_table


def start_merging(
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, int], None],
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``merge_batch`` on each micro-batch, checkpointing under ``path``.

    If ``every`` is a trigger interval such as "1 minute", the query runs until it is stopped.
    Otherwise it processes the available files and terminates.
    """

    def merge_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            merge_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{path}/progress")
        .foreachBatch(merge_with_cleanup)
        .trigger(**trigger)
        .start()
    )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to a table idempotently: a replayed batch overwrites its own partition."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows written by ``append_batch``; the result is empty before the first batch."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).drop("batch")
