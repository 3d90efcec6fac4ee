"""Flag incoming reads that share k-mers with known adapters or lab vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandloom.operators.joins import lookup
from strandloom.operators.kmers import canonical_windows, read_keys
from strandloom.operators.skew import Expansion
from strandloom.settings import CANONICAL_K
from strandloom.sources.scratch import Stored, materialize
from strandloom.streaming.runner import append_batch, read_batches, start_merging

ALERT_PROBE_KINDS = ("adapter", "vector")

_READ_COLUMNS = ("read_id", "sample_id", "received_at")
_SCHEMA = (
    "read_id BIGINT, sample_id BIGINT, received_at TIMESTAMP, "
    "probe_ids ARRAY<BIGINT>, n_hits BIGINT"
)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per flagged read, with its matching probe ids and shared k-mer count."""
    return read_batches(spark, f"{path}/alerts", _SCHEMA)


def start(
    reads: DataFrame,
    probes: DataFrame,
    path: str,
    k: int = CANONICAL_K,
    kinds: Sequence[str] = ALERT_PROBE_KINDS,
    every: str | None = None,
) -> StreamingQuery:
    """Screen a stream of reads against probes of the given ``kinds``."""
    selected_probes = probes.where(F.col("kind").isin(*kinds)).select("probe_id", "seq")
    probe_kmers = materialize(read_keys(selected_probes, k, "canonical"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            _build_alerts(batch_df, probe_kmers, k), f"{path}/alerts", batch_id
        )

    return start_merging(
        reads.select(*_READ_COLUMNS, "seq"), process_batch, path, every
    )


def _build_alerts(reads: DataFrame, probe_kmers: Stored, k: int) -> DataFrame:
    """Build one alert for each input row that matches a probe.

    Rows have no unique id, so hits from duplicate rows are aggregated and the alert is emitted once
    per duplicate. Grouping by input partition bounds the number of copies a single task handles.
    """
    tagged_reads = reads.withColumns(
        {"call": F.xxhash64("seq"), "origin": F.spark_partition_id()}
    )
    return (
        lookup(
            Expansion(tagged_reads, lambda df: canonical_windows(df, k)),
            probe_kmers,
            "kmer",
        )
        .groupBy(*_READ_COLUMNS, "call", "origin")
        .agg(
            F.expr("count(*) DIV size(collect_set(struct(pos, probe_id))) AS copies"),
            F.expr("sort_array(collect_set(probe_id)) AS probe_ids"),
            F.expr("bigint(size(collect_set(kmer))) AS n_hits"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(*_READ_COLUMNS, "probe_ids", "n_hits")
    )
