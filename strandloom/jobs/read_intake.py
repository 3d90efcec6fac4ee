"""Prepare read files for indexing: load them into a table, report their faults or renumber them."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandloom.jobs.command import Arguments, run_command
from strandloom.operators.lines import number_lines, renumber_lines, validation_report
from strandloom.sources.files import validate_output_path
from strandloom.sources.read_files import (
    malformed_lines,
    scan_ordered_lines,
    valid_reads,
)
from strandloom.sources.tables import replace_table

READS_SCHEMA = "file_name STRING, line_no BIGINT, read_id BIGINT, seq STRING"
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, reason STRING, line_text STRING"


def ingest(lines: DataFrame, output_path: str) -> DataFrame:
    """Split numbered lines into the ``reads`` and ``quarantine`` tables, and return ``reads``."""
    reads = valid_reads(lines).to(StructType.fromDDL(READS_SCHEMA))
    malformed = malformed_lines(lines).to(StructType.fromDDL(QUARANTINE_SCHEMA))
    replace_table(malformed, f"{output_path}/quarantine")
    return replace_table(reads, f"{output_path}/reads")


def validate(lines: DataFrame, output_path: str) -> DataFrame:
    """Write and return the ``report`` table of line validation results for each file."""
    return replace_table(validation_report(lines), f"{output_path}/report")


def renumber(lines: DataFrame, output_path: str) -> DataFrame:
    """Write read files with consecutive ids to ``lines``, and their source mapping to ``id_map``.

    Returns the mapping rows, each with its renumbered line.
    """
    renumbered = renumber_lines(lines)
    renumbered.select("value").write.mode("overwrite").text(f"{output_path}/lines")
    replace_table(renumbered.drop("value"), f"{output_path}/id_map")
    return renumbered


_STEPS = {"ingest": ingest, "validate": validate, "renumber": renumber}


def take_in_files(
    spark: SparkSession, step: str, input_path: str, output_path: str
) -> DataFrame:
    """Run the ``ingest``, ``validate`` or ``renumber`` step on text files."""
    validate_output_path(spark, input_path, output_path)
    return _STEPS[step](
        number_lines(scan_ordered_lines(spark, input_path)), output_path
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = Arguments(prog="read_intake", description=__doc__)
    parser.add_argument("step", choices=_STEPS)
    parser.add_argument(
        "input_path", help="a tab-separated read file, or a folder of them"
    )
    parser.add_argument("output_path", help="the folder for the step's tables")
    return run_command(take_in_files, parser, argv)


if __name__ == "__main__":
    sys.exit(main())
