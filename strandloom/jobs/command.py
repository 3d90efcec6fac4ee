"""Shared CLI utilities: argument parsing, SparkSession lifecycle and job status reporting."""

import argparse
import logging
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NoReturn

from pyspark.sql import SparkSession

from strandloom.sources.scratch import clear_scratch


class Arguments(argparse.ArgumentParser):
    """An argument parser that exits with status 1 on usage errors."""

    def error(self, message: str) -> NoReturn:
        self.exit(1, f"{self.format_usage()}{self.prog}: {message}\n")


def build_index_parser(name: str, description: str) -> Arguments:
    """Build a parser with the four arguments shared by jobs that start by indexing read files."""
    parser = Arguments(prog=name, description=description)
    parser.add_argument(
        "input_path", help="a tab-separated read file, or a folder of them"
    )
    parser.add_argument(
        "output_path", help="the folder to write; earlier output is replaced"
    )
    parser.add_argument("k", type=int, help="the k-mer size")
    parser.add_argument("coverage", type=int, help="the expected sequencing depth")
    return parser


def run_command(
    job: Callable[..., object], parser: Arguments, argv: Sequence[str] | None
) -> int:
    """Call ``job(spark, **arguments)``, print the elapsed seconds and return the exit status."""
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strandloom").setLevel(logging.INFO)
    with _spark_session(parser.prog) as spark:
        start_time = time.monotonic()
        try:
            job(spark, **arguments)
        except ValueError as exc:
            print(f"{parser.prog}: {exc}", file=sys.stderr)
            return 1
        print(f"{parser.prog}: finished in {time.monotonic() - start_time:.1f} seconds")
    return 0


@contextmanager
def _spark_session(name: str) -> Iterator[SparkSession]:
    """Reuse the active session, or create one and clear its scratch data and stop it on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    builder = SparkSession.builder.appName(f"strandloom {name}").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark:
        try:
            yield spark
        finally:
            clear_scratch(spark)
