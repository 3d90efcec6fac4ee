"""Incrementally maintain the links between reads from a stream of reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandloom.operators.links import weighted_links
from strandloom.settings import DEFAULT_BOUNDS, INDEX_K, CoverageBounds
from strandloom.sources.keyed_table import KeyedTable
from strandloom.streaming.key_state import update_key_state, passes_coverage_filter
from strandloom.streaming.runner import start_merging

_SCHEMA = "src BIGINT, dst BIGINT, shared_kmers BIGINT"


def table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the links table, with columns ``(src, dst, shared_kmers)``."""
    return KeyedTable(spark, f"{path}/links", _SCHEMA, ("src", "dst"))


def start(
    reads: DataFrame,
    path: str,
    k: int = INDEX_K,
    bounds: CoverageBounds = DEFAULT_BOUNDS,
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that updates the links table.

    For each key in a micro-batch, retract the pairs from its old posting list and add those from
    the new one. A key that has become a repeat only produces retractions, and a link with no shared
    keys left is deleted.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        signed_postings = (
            update_key_state(batch_df, k, "read_id", bounds, path, batch_id)
            .selectExpr("stack(2, before, -1, after, 1) AS (read_ids, weight)")
            .where(passes_coverage_filter("read_ids", bounds))
        )
        deltas = weighted_links(signed_postings).withColumnRenamed(
            "shared_kmers", "shift"
        )
        links_table = table(batch_df.sparkSession, path)
        updated_links = links_table.attach(
            deltas.where("shift != 0"), batch_id - 1, "shared_kmers"
        ).selectExpr("src", "dst", "zeroifnull(shared_kmers) + shift AS shared_kmers")
        links_table.commit(batch_id, updated_links, deleted=F.col("shared_kmers") == 0)

    return start_merging(reads.select("read_id", "seq"), merge_batch, path, every)
