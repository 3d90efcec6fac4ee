"""Index read files, link the reads and align the strongly linked pairs; resumable after a stop."""

import hashlib
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.functions.alignment import DEFAULT_COSTS, Costs
from strandloom.jobs.command import build_index_parser, run_command
from strandloom.operators.alignment import align_links
from strandloom.operators.links import link_reads
from strandloom.operators.postings import filtered_postings
from strandloom.settings import DEFAULT_BOUNDS, INDEX_K, CoverageBounds
from strandloom.sources import files
from strandloom.sources.read_files import parse_lines, raise_on_malformed, scan_lines
from strandloom.sources.tables import replace_table, repartition_if_small

_log = logging.getLogger(__name__)


class _CheckpointedStages:
    """Sequential stages with completion markers keyed by input files and cumulative arguments."""

    def __init__(self, spark: SparkSession, input_path: str, output_path: str) -> None:
        self._spark = spark
        self._output_path = output_path
        self._arguments: list = [files.describe_files(spark, input_path)]

    def table(
        self, name: str, build: Callable[[], DataFrame], *arguments: object
    ) -> DataFrame:
        self._arguments += arguments
        table_path = f"{self._output_path}/{name}"
        digest = hashlib.sha256(repr(self._arguments).encode()).hexdigest()
        marker_path = f"{table_path}/_COMPLETE_{digest}"
        if files.exists(self._spark, marker_path):
            _log.info("reusing %s", table_path)
            return self._spark.read.parquet(table_path)
        output_df = replace_table(build(), table_path)
        files.touch(self._spark, marker_path)
        return output_df


def align_read_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = INDEX_K,
    coverage: int = DEFAULT_BOUNDS.coverage,
    min_shared: int = 50,
    mismatch_cost: int = DEFAULT_COSTS.mismatch,
    gap_cost: int = DEFAULT_COSTS.gap,
    strict: bool | None = None,
) -> DataFrame:
    """Write ``lines``, ``malformed``, ``index``, ``links`` and ``alignments``; return the last.

    The input is parsed once, into ``lines``. A table is reused if a previous run completed it with
    the same input files and the same arguments for that stage and its upstream stages. An
    interrupted run therefore resumes, and changing the costs recomputes only the alignments.
    """
    files.validate_output_path(spark, input_path, output_path)
    bounds = CoverageBounds(coverage)
    costs = Costs(mismatch_cost, gap_cost)
    meets_min_shared = F.col("shared_kmers") >= min_shared
    lines = scan_lines(spark, input_path)
    raise_on_malformed(lines, strict)
    stages = _CheckpointedStages(spark, input_path, output_path)
    malformed_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    parsed = stages.table(
        "lines", lambda: parse_lines(lines).withColumn("line_text", malformed_text)
    )
    stages.table(
        "malformed", lambda: parsed.where("reason IS NOT NULL").drop("read_id", "seq")
    )
    reads = repartition_if_small(
        parsed.where("reason IS NULL").select("read_id", "seq")
    )
    index = stages.table(
        "index", lambda: filtered_postings(reads, k, bounds), k, bounds
    )
    links = stages.table(
        "links", lambda: link_reads(index).where(meets_min_shared), min_shared
    )
    return stages.table("alignments", lambda: align_links(links, reads, costs), costs)


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_index_parser("read_alignment", __doc__)
    parser.add_argument(
        "min_shared", type=int, help="the fewest shared keys of a pair to align"
    )
    parser.add_argument(
        "mismatch_cost", type=int, help="the cost of two unequal characters"
    )
    parser.add_argument(
        "gap_cost", type=int, help="the cost of a character against a gap"
    )
    return run_command(align_read_files, parser, argv)


if __name__ == "__main__":
    sys.exit(main())
