"""Index read files: a text folder of k-mer keys with their read ids, filtered by coverage."""

import logging
import sys
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strandloom.jobs.command import build_index_parser, run_command
from strandloom.operators.postings import filtered_postings
from strandloom.settings import DEFAULT_BOUNDS, INDEX_K, CoverageBounds
from strandloom.sources.files import validate_output_path
from strandloom.sources.index_text import read_index_text, write_index_text
from strandloom.sources.read_files import scan_reads, quarantine_malformed_lines

# Index readers skip directories whose names start with an underscore.
MALFORMED_FOLDER = "_rejected/malformed"

_log = logging.getLogger(__name__)


def build_text_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = INDEX_K,
    coverage: int = DEFAULT_BOUNDS.coverage,
    strict: bool | None = None,
) -> DataFrame:
    """Overwrite ``output_path`` with the index, then read back and return its lines.

    Malformed lines are quarantined in ``MALFORMED_FOLDER`` under ``output_path``. With ``strict``
    they fail the job instead, before any existing output is modified.
    """
    start_time = time.monotonic()
    validate_output_path(spark, input_path, output_path)
    reads = scan_reads(spark, input_path, strict)
    write_index_text(filtered_postings(reads, k, CoverageBounds(coverage)), output_path)
    quarantine_malformed_lines(spark, input_path, f"{output_path}/{MALFORMED_FOLDER}")
    _log.info("indexed %s in %.1f seconds", input_path, time.monotonic() - start_time)
    return read_index_text(spark, output_path)


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(
        build_text_index, build_index_parser("kmer_index", __doc__), argv
    )


if __name__ == "__main__":
    sys.exit(main())
