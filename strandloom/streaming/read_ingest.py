"""Deduplicate a stream by read id, handling redelivered, re-basecalled and late reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandloom.sources.keyed_table import KeyedTable
from strandloom.streaming.runner import append_batch, start_merging

_SCHEMA = (
    "read_id BIGINT, seq STRING, sample_id BIGINT, sequenced_at TIMESTAMP, "
    "first_received_at TIMESTAMP, n_deliveries BIGINT"
)

# Structs compare field by field with nulls first, so the maximum is the latest base call, with
# ties broken by seq and then sample_id.
_BASE_CALL_COLUMNS = ("sequenced_at", "seq", "sample_id")


def table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each read id's latest base call, first arrival and delivery count."""
    return KeyedTable(spark, f"{path}/reads", _SCHEMA, ("read_id",))


def start(reads: DataFrame, path: str, every: str | None = None) -> StreamingQuery:
    """Upsert a stream of reads; rows with a null or empty sequence go to ``quarantine``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            batch_df.where("seq IS NULL OR seq = ''"), f"{path}/quarantine", batch_id
        )
        updates = (
            batch_df.where("seq != ''")
            .groupBy("read_id")
            .agg(
                F.max(F.struct(*_BASE_CALL_COLUMNS)).alias("call"),
                F.min("received_at").alias("earliest"),
                F.count("*").alias("arrivals"),
            )
        )
        target_table = table(batch_df.sparkSession, path)
        joined = target_table.attach(
            updates,
            batch_id - 1,
            *_BASE_CALL_COLUMNS,
            "first_received_at",
            "n_deliveries",
        )
        merged = joined.select(
            "read_id",
            F.greatest("call", F.struct(*_BASE_CALL_COLUMNS)).alias("winner"),
            F.least("earliest", "first_received_at").alias("first_received_at"),
            (F.col("arrivals") + F.zeroifnull("n_deliveries")).alias("n_deliveries"),
        )
        target_table.commit(batch_id, merged.select("*", "winner.*"))

    return start_merging(reads, process_batch, path, every)
