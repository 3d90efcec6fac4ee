"""Collect bounded lists per key from skewed data.

``collect_list`` alone would shuffle all rows of a hot key into one task, so the rows are ranked
first. Spark applies a limit on the rank both before and after the shuffle, so each task sends a
bounded number of rows per key and the result is still exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.scalars import collect_sorted_list
from strandloom.settings import CoverageBounds

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Collecting over a window avoids re-sorting the ranked rows, but gives every row a copy of its
# key's list. That is worthwhile for scalar values, up to about this list size.
_SHORT_LIST_THRESHOLD = 64


def collect_bounded_lists(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], bounds: CoverageBounds
) -> DataFrame:
    """Collect sorted ``entries`` for exactly those keys whose row count is within ``bounds``.

    Returned lists are never truncated: any key that reaches ``bounds.repeat`` rows is excluded.
    """
    lists = smallest_per_key(df, keys, columns, bounds.repeat, at_least=bounds.solid)
    return lists.where(F.size("entries") < bounds.repeat)


def smallest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    n: int,
    at_least: int = 1,
) -> DataFrame:
    """Collect the ``n`` smallest ``entries``, ascending, per key with ``at_least`` rows or more.

    An entry is the value of a single column, or a struct of several.
    """
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        # Spark does not push down a limit this high, so apply it per input partition first.
        tagged = df.withColumn("origin", F.spark_partition_id())
        df = _top_n_per_key(tagged, [*keys, "origin"], columns, n).drop("origin")
    entry = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
    if len(columns) > 1 or n > _SHORT_LIST_THRESHOLD:
        by_key = _top_n_per_key(df, keys, columns, n).groupBy(*keys)
        return by_key.agg(collect_sorted_list(entry).alias("entries")).where(
            F.size("entries") >= at_least
        )
    # The list is cumulative, so each key's last row holds the complete list.
    return (
        _top_n_per_key(df, keys, columns, n, so_far=F.collect_list(entry))
        .where(F.col("rank") >= at_least)
        .groupBy(*keys)
        .agg(F.max_by("so_far", "rank").alias("entries"))
    )


def _top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    n: int,
    **running_aggs: Column
) -> DataFrame:
    """Return the first ``n`` rows per key, with their ``rank`` and the given running aggregates."""
    ordered_window = Window.partitionBy(*keys).orderBy(*columns)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    exprs = {"rank": F.row_number(), **running_aggs}
    ranked = df.withColumns(
        {name: expr.over(running_window) for name, expr in exprs.items()}
    )
    return ranked.where(F.col("rank") <= n)
