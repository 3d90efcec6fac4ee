"""Explicit schemas and I/O helpers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandloom.settings import MAX_PLAN_SETTINGS, SMALL_INPUT_BYTES

SCHEMAS = {
    "dna_reads": (
        "read_id BIGINT, seq STRING, quals STRING, sample_id BIGINT, "
        "sequenced_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "read_lines": "file_name STRING, line_no BIGINT, line_text STRING, received_at TIMESTAMP",
    "long_reads": "long_id BIGINT, seq STRING",
    "read_updates": "update_id BIGINT, read_id BIGINT, op STRING, seq STRING, changed_at TIMESTAMP",
    "read_edges": "src BIGINT, dst BIGINT, attr STRING",
    "seq_pairs": "pair_id BIGINT, seq_a STRING, seq_b STRING, same_locus BOOLEAN, fold STRING",
    "read_labels": "read_id BIGINT, taxon STRING, fold STRING",
    "ref_contigs": "contig_id BIGINT, seq STRING, taxon STRING",
    "dna_samples": "sample_id BIGINT, sample_name STRING, cohort STRING, est_coverage INT",
    "probe_seqs": "probe_id BIGINT, seq STRING, kind STRING",
    "param_sets": (
        "param_id BIGINT, kmer_size INT, est_coverage INT, min_list_size INT, "
        "gap_open INT, gap_ext INT, match_cost INT, mismatch_cost INT"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema)
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(null_cols).limit(0)


def scan_bytes(df: DataFrame) -> int:
    """Return the on-disk size of a file scan's input, using Spark's existing file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether a file scan is small enough to be read by a single task."""
    return scan_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small file scan across all cores. Large scans already have enough splits.

    Each read expands to about a hundred k-mers, so even files too small to split benefit from
    parallelism. Partitioning by ``partition_cols`` avoids a later shuffle when grouping by them.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *partition_cols) if is_small(df) else df


def collect_settings(settings: DataFrame, description: str) -> list[Row]:
    """Collect the sorted, distinct rows of a small settings table to inline as plan literals."""
    limit = MAX_PLAN_SETTINGS.get(settings.sparkSession)
    rows = settings.distinct().take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"more than {limit} different {description}; raise {MAX_PLAN_SETTINGS.name}"
        )
    return sorted(rows)
