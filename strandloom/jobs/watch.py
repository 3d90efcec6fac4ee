"""Run a streaming job on the files that arrive in a folder. A rerun resumes from its checkpoint."""

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from strandloom.jobs.command import Arguments, run_command
from strandloom.sources.read_files import stream_lines
from strandloom.sources.tables import SCHEMAS
from strandloom.streaming import (
    kmer_index,
    probe_alerts,
    read_ingest,
    read_links,
    sample_yield,
    saturation,
)
from strandloom.streaming.arrivals import stream_reads

FILES_PER_BATCH = 1_000

# Maps each job name to its stream reader and the function that starts its query.
_JOBS = {
    "kmer_index": (stream_lines, kmer_index.start),
    "read_ingest": (stream_reads, read_ingest.start),
    "read_links": (stream_reads, read_links.start),
    "saturation": (stream_reads, saturation.start),
    "sample_yield": (stream_reads, sample_yield.start),
    "probe_alerts": (stream_reads, probe_alerts.start),
}


def watch(
    spark: SparkSession,
    job: str,
    input_path: str,
    output_path: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    probes: str | None = None,
) -> None:
    """Process the available files and stop, or keep running with trigger interval ``every``."""
    if (job == "probe_alerts") != (probes is not None):
        raise ValueError(
            "probe_alerts needs a table of probes, and no other job takes one"
        )
    read_stream, start_query = _JOBS[job]
    static_inputs = (
        {"probes": spark.read.schema(SCHEMAS["probe_seqs"]).parquet(probes)}
        if probes
        else {}
    )
    stream = read_stream(spark, input_path, files_per_batch)
    start_query(
        stream, path=output_path, every=every, **static_inputs
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    parser = Arguments(prog="watch", description=__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument(
        "input_path", help="text read files for kmer_index, else Parquet reads"
    )
    parser.add_argument(
        "output_path", help="the folder for the job's tables and its progress"
    )
    parser.add_argument(
        "--every", help='keep running, with a batch every "5 minutes" or so'
    )
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    parser.add_argument(
        "--probes", help="the Parquet table of probes, for probe_alerts"
    )
    return run_command(watch, parser, argv)


if __name__ == "__main__":
    sys.exit(main())
