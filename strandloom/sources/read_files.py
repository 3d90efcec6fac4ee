"""Tab-separated read files: one ``id<TAB>sequence[<TAB>ignored...]`` record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.settings import STRICT
from strandloom.sources.tables import repartition_if_small

_FILE_LINE_COLUMNS = ("_metadata.file_path AS file_name", "value AS line_text")
_MAX_FOLDER_NAME_LENGTH = 200


class MalformedLineError(ValueError):
    """Raised in strict mode when a line is not a valid read record."""


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line_text)`` rows from a text file, directory or glob."""
    return spark.read.text(path).selectExpr(*_FILE_LINE_COLUMNS)


def scan_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``scan_lines``, but add ``(split_start, split_row)`` to order lines within a file."""
    return spark.read.text(path).selectExpr(
        *_FILE_LINE_COLUMNS,
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS split_row",
    )


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream ``(file_name, line_text)`` rows from text files as they arrive in a directory."""
    reader = spark.readStream.schema("value STRING").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.text(path).selectExpr(*_FILE_LINE_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``read_id``, ``seq`` and ``reason`` columns.

    ``reason`` is null for a valid line. Otherwise it is ``no_line`` (empty or contains a line
    break), ``bad_id`` (not a signed 64-bit decimal) or ``no_sequence`` (only empty fields follow
    the id). Whitespace is not trimmed, and quotes are treated as literal characters.
    """
    text = F.col("line_text")
    read_id = F.regexp_extract(text, r"\A([+-]?[0-9]+)(\t|\z)", 1).try_cast("bigint")
    reason = (
        F.when((text == "") | text.contains("\n") | text.contains("\r"), "no_line")
        .when(read_id.isNull(), "bad_id")
        .when(~text.rlike(r"\t[^\t]"), "no_sequence")
    )
    seq = F.split_part(text, F.lit("\t"), F.lit(2))
    return lines.withColumns({"read_id": read_id, "seq": seq, "reason": reason})


def valid_reads(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with ``line_text`` replaced by ``read_id`` and ``seq``."""
    return parse_lines(lines).where("reason IS NULL").drop("line_text", "reason")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their rejection ``reason``."""
    return parse_lines(lines).where("reason IS NOT NULL").drop("read_id", "seq")


def scan_reads(spark: SparkSession, path: str, strict: bool | None = None) -> DataFrame:
    """Read ``(read_id, seq)`` rows from the valid lines under ``path``.

    If ``strict`` is enabled (it defaults to the session setting), any malformed line raises
    ``MalformedLineError`` before processing starts.
    """
    lines = scan_lines(spark, path)
    raise_on_malformed(lines, strict)
    return repartition_if_small(valid_reads(lines).select("read_id", "seq"))


def raise_on_malformed(lines: DataFrame, strict: bool | None = None) -> None:
    """In strict mode, raise ``MalformedLineError`` if any line is malformed.

    ``strict`` defaults to the session setting.
    """
    if strict or (strict is None and STRICT.get(lines.sparkSession)):
        for line in malformed_lines(lines).take(1):
            raise MalformedLineError(
                f"{line.reason} in {line.file_name}: {line.line_text!r}"
            )


def quarantine_malformed_lines(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Write the malformed lines under ``input_path`` to Parquet, with file name and reason."""
    malformed_lines(scan_lines(spark, input_path)).write.mode("overwrite").parquet(
        output_path
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line_text`` column as text files, partitioned by ``file_name``.

    This keeps quarantined lines traceable to their source file. The partition value is a suffix
    of the file name, with path-unsafe characters replaced by underscores.

    Records with a line break or a leading byte order mark do not round-trip through text files,
    and could be read back as valid reads. These lines are already malformed, so they are written
    as URL-encoded comments to ensure they still fail validation.
    """
    text = F.col("line_text")
    encoded_comment = F.concat(F.lit("#"), F.url_encode(text))
    escaped_text = F.when(text.rlike(r"\A\x{FEFF}|[\r\n]"), encoded_comment).otherwise(
        text
    )
    origin = F.right(
        F.regexp_replace("file_name", r"[^\w.-]", "_"), F.lit(_MAX_FOLDER_NAME_LENGTH)
    )
    writer = lines.select(escaped_text, origin.alias("origin")).write.partitionBy(
        "origin"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(path)
