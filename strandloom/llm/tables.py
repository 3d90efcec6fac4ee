"""Read the Parquet tables in a corpus directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.sources.tables import repartition_if_small, table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "documents"))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan if it is small and has too few files to use half of the cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return repartition_if_small(scan) if 2 * len(scan.inputFiles()) < cores else scan
