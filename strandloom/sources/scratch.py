"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, so losing an executor only reruns its active tasks.
It also collects size statistics, which joins and iterative algorithms use to plan their next step.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from strandloom.settings import BROADCAST_BYTES
from strandloom.sources.files import remove

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"strandloom-{uuid.uuid4().hex}"
_FIELD_BYTES = 8

# A broadcast is collected, hashed and serialized on the driver heap, which it shares with the
# plan's other broadcasts.
_HEAP_PER_BROADCAST_BYTE = 64

Arguments = ParamSpec("Arguments")

_temp_tables: ContextVar[list["Stored"] | None] = ContextVar(
    "short_lived_tables", default=None
)


@dataclass(frozen=True)
class Stored:
    """A materialized intermediate table with size statistics collected at write time.

    Use ``select`` and ``where`` only to narrow the table, so the statistics remain upper bounds.
    """

    df: DataFrame
    rows: int
    bytes: int
    metrics: dict
    _path: str

    def select(self, *expressions: str) -> "Stored":
        return replace(self, df=self.df.selectExpr(*expressions))

    def where(self, condition: Column | str) -> "Stored":
        return replace(self, df=self.df.where(condition))

    @property
    def name(self) -> str:
        return self._path.rpartition("/")[2]

    @property
    def fits_broadcast(self) -> bool:
        spark = self.df.sparkSession
        heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        return self.bytes <= min(
            BROADCAST_BYTES.get(spark), heap_bytes // _HEAP_PER_BROADCAST_BYTE
        )

    def join_side(self) -> DataFrame:
        """Hint a broadcast join if the table fits, otherwise sort-merge. Assumes no hot keys."""
        return self.df.hint("broadcast" if self.fits_broadcast else "merge")

    def task_count(self, rows_per_task: int) -> int:
        return task_count(self.df, self.rows, rows_per_task)

    def dealt_out(self, rows_per_task: int) -> DataFrame:
        """Repartition evenly for a step that is expensive relative to its input size."""
        return self.df.repartition(self.task_count(rows_per_task))

    def discard(self) -> None:
        """Delete the files written by ``materialize``. The table must not be read afterwards."""
        remove(self.df.sparkSession, self._path)


def materialize(df: DataFrame, **metrics: Column) -> Stored:
    """Write ``df`` to scratch space, computing the named aggregates in the same pass."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    row_bytes = sum(
        (
            _value_bytes(_quoted_column(field.name), field.dataType)
            for field in df.schema
        ),
        _FIELD_BYTES,
    )
    aggregates = {"rows": F.count("*"), "bytes": F.sum(F.lit(row_bytes)), **metrics}
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    observed_df.write.parquet(path)
    stats = observation.get
    materialized_df = spark.read.schema(df.schema).parquet(path)
    table = Stored(materialized_df, stats["rows"], stats["bytes"] or 0, stats, path)
    if (tracked_tables := _temp_tables.get()) is not None:
        tracked_tables.append(table)
    return table


def task_count(df: DataFrame, n_rows: int, rows_per_task: int) -> int:
    """Return a task count with at most ``rows_per_task`` rows each and at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // rows_per_task)
    )


def discard(*tables: Stored) -> None:
    for table in tables:
        table.discard()


@contextmanager
def short_lived_tables() -> Iterator[list[Stored]]:
    """Track the tables materialized in this context and delete them on exit.

    Remove a table from the yielded list to retain it.
    """
    tables: list[Stored] = []
    token = _temp_tables.set(tables)
    try:
        yield tables
    finally:
        _temp_tables.reset(token)
        discard(*tables)


def tidy(operator: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to delete any of its scratch tables that its result does not read."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with short_lived_tables() as tables:
            result = operator(*args, **kwargs)
            retained_names = {file.split("/")[-2] for file in result.inputFiles()}
            # Retain empty tables: they may be referenced but have no files in inputFiles().
            retained_names |= {table.name for table in tables if not table.rows}
            retained_tables = [
                table for table in tables if table.name in retained_names
            ]
            tables[:] = [table for table in tables if table.name not in retained_names]
        if (outer_scope_tables := _temp_tables.get()) is not None:
            outer_scope_tables += retained_tables
        return result

    return wrapper


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch directory."""
    if not _get_checkpoint_dir(spark):
        _ensure_local_checkpoint_dir(spark)
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames returned earlier may become unreadable."""
    if _get_checkpoint_dir(spark):
        remove(spark, _get_run_folder(spark))


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _ensure_local_checkpoint_dir(spark: SparkSession) -> None:
    """Fall back to a temporary checkpoint directory. Only supported in local mode."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="strandloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)


def _get_run_folder(spark: SparkSession) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{_RUN_FOLDER}"


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference so dots in the name are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes, returning an ``int`` for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)).cast("long") + 2 * _FIELD_BYTES
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            2 * _FIELD_BYTES,
        )
    if isinstance(data_type, ArrayType):
        return (
            F.zeroifnull(_array_elements_bytes(value, data_type.elementType))
            + 3 * _FIELD_BYTES
        )
    if isinstance(data_type, AtomicType):
        return _FIELD_BYTES
    raise TypeError(f"cannot measure values of type {data_type.simpleString()}")


def _array_elements_bytes(array: Column, element_type: DataType) -> Column:
    element_bytes = _value_bytes(array[0], element_type)
    if isinstance(element_bytes, int):
        return F.array_size(array).cast("long") * element_bytes
    return F.aggregate(
        array, F.lit(0).cast("long"), lambda acc, x: acc + _value_bytes(x, element_type)
    )
