"""Helpers for marker files and directory listings on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = location.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(location)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, location = hadoop_path(spark, path)
    file_system.createNewFile(location)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or directory. Use only on paths the library created in the current run."""
    file_system, location = hadoop_path(spark, path)
    file_system.delete(location, True)


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the names of subdirectories of ``parent`` that contain a file named ``marker``."""
    file_system, pattern = hadoop_path(spark, f"{parent}/*/{marker}")
    statuses = file_system.globStatus(pattern) or []
    return [status.getPath().getParent().getName() for status in statuses]


def describe_files(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """Return the number of files under ``path`` and a digest of their paths, sizes and mtimes."""
    listing = spark.read.format("binaryFile").load(path)
    digest = "bit_xor(xxhash64(path, length, modificationTime))"
    return tuple(listing.selectExpr("count(*)", digest).first())


def validate_output_path(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if overwriting the output directory would delete the input."""
    source, target = (
        hadoop_path(spark, path)[1].toString() for path in (input_path, output_path)
    )
    if f"{source}/".startswith(f"{target.rstrip('/')}/"):
        raise ValueError(
            f"the output folder {output_path} holds the input {input_path}"
        )
