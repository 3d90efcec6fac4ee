"""Parquet directories bucketed by join key to avoid shuffles.

Spark only tracks bucketing metadata in its catalog. Each directory is registered as an external
table just long enough to plan a read or complete a write. Dropping the table preserves the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strandloom.sources.files import hadoop_path

_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
    sort_cols: Sequence[str] = (),
) -> None:
    """Write one file per bucket, overwriting any partial output from an earlier write.

    Each file is sorted by ``sort_cols``, which defaults to the bucket keys.
    """
    spark = df.sparkSession
    writer = df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
    writer = writer.sortBy(*(sort_cols or keys))
    with _temp_table_name(spark) as name:
        writer.saveAsTable(
            name, "parquet", "overwrite", path=_qualify_path(spark, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed``. The keys and bucket count must match the write."""
    location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS"
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def joins_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow shuffle-free joins of tables co-partitioned on a subset of join keys."""
    previous_value = spark.conf.get(_ALL_KEYS_SETTING)
    spark.conf.set(_ALL_KEYS_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_ALL_KEYS_SETTING, previous_value)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"strandloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so the catalog does not resolve it against the warehouse directory."""
    return hadoop_path(spark, path)[1].toString()
