"""Validate and number the lines of read files, given as ``(file_name, line_no, line_text)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.sequences import UNCODED_LETTER_PATTERN
from strandloom.operators.joins import lookup
from strandloom.settings import INDEX_K
from strandloom.sources.read_files import parse_lines
from strandloom.sources.scratch import materialize


def validate_lines(lines: DataFrame, k: int = INDEX_K) -> DataFrame:
    """Add a ``verdict`` column with the first validation status that applies to each line.

    In order: the rejection reason from ``parse_lines``; ``id_conflict`` if another valid line has
    the same id but a different sequence; ``too_short`` if the sequence is too short to yield a key;
    ``odd_letter`` if it has a letter outside ACGTN; otherwise ``ok``.
    """
    parsed = parse_lines(lines)
    conflicting_ids = (
        parsed.where("reason IS NULL")
        .groupBy("read_id")
        .agg((F.min("seq") != F.max("seq")).alias("clash"))
        .where("clash")
    )
    status = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("clash"), "id_conflict")
        .when(F.length("seq") <= k, "too_short")
        .when(F.col("seq").rlike(UNCODED_LETTER_PATTERN), "odd_letter")
        .otherwise("ok")
    )
    flagged = lookup(parsed, conflicting_ids, "read_id", "left")
    return flagged.select(*lines.columns, status.alias("verdict"))


def validation_report(lines: DataFrame, k: int = INDEX_K) -> DataFrame:
    """Return the line count and first line number per file and ``verdict``."""
    return (
        validate_lines(lines, k)
        .groupBy("file_name", "verdict")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Assign consecutive row numbers from 1, without moving all rows to a single partition.

    The rows are sorted and materialized with their partition id and position. Only one count per
    partition goes through the running sum, and the resulting offsets are broadcast back.
    """
    indexed = df.orderBy(*order_by).withColumns(
        {
            "sort_part": F.spark_partition_id(),
            "sort_place": F.monotonically_increasing_id(),
        }
    )
    materialized = materialize(indexed).df
    offset = F.sum(F.count("*")).over(Window.orderBy("sort_part")) - F.max("sort_place")
    offsets = materialized.groupBy("sort_part").agg(offset.alias("sort_shift"))
    numbered = materialized.join(F.broadcast(offsets), "sort_part")
    return numbered.select(
        F.expr("sort_place + sort_shift").alias(output_column), *df.columns
    )


def number_lines(ordered_lines: DataFrame) -> DataFrame:
    """Convert the output of ``scan_ordered_lines`` to ``(file_name, line_no, line_text)``."""
    numbered = number_rows(
        ordered_lines, ["file_name", "split_start", "split_row"], "place"
    )
    file_starts = numbered.groupBy("file_name").agg(F.min("place").alias("file_start"))
    return lookup(numbered, file_starts, "file_name").selectExpr(
        "file_name", "place - file_start + 1 AS line_no", "line_text"
    )


def renumber_lines(lines: DataFrame) -> DataFrame:
    """Assign consecutive ids, by file and line, to lines whose second field starts like a sequence.

    Returns ``new_id``, the source file and line number, the first field as ``old_name``, and the
    rewritten line as ``value``.
    """
    text = F.col("line_text")
    fields = F.split(text, "\t", 3)
    valid = lines.where(
        text.rlike(r"\A[^\t]*\t[ACGTNacgtn]") & ~text.rlike(r"[\r\n]")
    ).select(
        "file_name", "line_no", fields[0].alias("old_name"), fields[1].alias("seq")
    )
    numbered = number_rows(valid, ["file_name", "line_no"], "new_id")
    return numbered.withColumn("value", F.concat_ws("\t", "new_id", "seq")).drop("seq")
