"""Report each sample's hourly yield during sequencing, deduplicating redelivered reads."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandloom.functions.scalars import utc_hour
from strandloom.settings import INDEX_K
from strandloom.sources.keyed_table import KeyedTable
from strandloom.streaming.runner import start_merging

_SCHEMA = "sample_id BIGINT, hour_start TIMESTAMP, n_reads BIGINT, n_bases BIGINT, n_too_short BIGINT"
_GROUP_KEYS = ("sample_id", "hour_start")
_SUM_COLUMNS = ("n_reads", "n_bases", "n_too_short")

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table(spark: SparkSession, path: str) -> KeyedTable:
    """Return counts of reads, bases and reads too short to index, per sample and UTC hour."""
    return KeyedTable(spark, f"{path}/hours", _SCHEMA, _GROUP_KEYS)


def start(
    reads: DataFrame, path: str, k: int = INDEX_K, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates the hourly yield table.

    There is no watermark, because a read counts toward its sequencing hour however late it arrives.
    The state is one small row per read, stored on disk in RocksDB unless the session configures
    another state store provider.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.where("is_new").selectExpr(
            *_GROUP_KEYS,
            "is_new",
            "1 AS n_reads",
            "size AS n_bases",
            f"int(size <= {k}) AS n_too_short",
        )
        report_table = table(batch_df.sparkSession, path)
        changed_hours = (
            increments.unionByName(
                report_table.read(batch_id - 1), allowMissingColumns=True
            )
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.bool_or("is_new").alias("grew"),
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            )
            .where("grew")
        )
        # Rewrite a replayed batch, because the state store only advances if it is fully consumed.
        report_table.commit(batch_id, changed_hours, amend=True)

    with _with_default_settings(reads.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_merging(_deduplicate_deliveries(reads), merge_batch, path, every)


def _deduplicate_deliveries(reads: DataFrame) -> DataFrame:
    """Deduplicate each micro-batch, setting ``is_new`` on reads not seen in an earlier batch.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. The current
    timestamp is constant within a batch, so a read is new if its min and max batch times are equal.
    """
    dedup_key = "to_json(struct(read_id, seq, sample_id, unix_micros(sequenced_at)))"
    return (
        reads.where("seq IS NOT NULL AND sequenced_at IS NOT NULL")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            F.expr(f"unhex(md5({dedup_key})) AS digest"),
            "sample_id",
            utc_hour("sequenced_at").alias("hour_start"),
            F.length("seq").alias("size"),
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; a query started in the block keeps a copy."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
