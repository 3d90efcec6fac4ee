"""Run a ready-made plan over a folder of tables, and write its result as Parquet."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from strandloom.jobs.command import Arguments, run_command
from strandloom.plans.catalog import PLANS
from strandloom.sources.files import validate_output_path
from strandloom.sources.tables import SCHEMAS, replace_table, table_path


def run_plan(spark: SparkSession, plan: str, data_dir: str, output_path: str) -> None:
    """Run a plan and overwrite ``output_path``, which must not contain any input table."""
    for name in SCHEMAS:
        validate_output_path(spark, table_path(data_dir, name), output_path)
    replace_table(PLANS[plan](spark, data_dir), output_path)


def main(argv: Sequence[str] | None = None) -> int:
    plans_help = "\n".join(f"  {name}: {plan.__doc__}" for name, plan in PLANS.items())
    parser = Arguments(
        prog="strandloom",
        description=__doc__,
        epilog=f"plans:\n{plans_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of the plans below"
    )
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument(
        "output_path", help="the folder to write; earlier output is replaced"
    )
    return run_command(run_plan, parser, argv)


if __name__ == "__main__":
    sys.exit(main())
