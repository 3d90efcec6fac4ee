"""Ranks and running totals within groups that are too large for one task.

Each group is range-partitioned into shards. A window sums within each shard, and the totals of the
preceding shards are added as an offset. Only those totals, one row per shard, go to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strandloom.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a column per entry in ``amounts`` with its sum over the group's preceding rows.

    An amount of 1 gives the 0-based rank. ``df`` is read twice, so it should be materialized. The
    ``group_by`` columns must not be null; wrap nullable columns in a struct.
    """
    partitioned = df.withColumn("shard", F.spark_partition_id()).repartitionByRange(
        *group_by, *order_by, "shard"
    )
    sharded = materialize(partitioned.withColumn("shard", F.spark_partition_id())).df
    keys = [*group_by, "shard"]
    shard_window = Window.partitionBy(*group_by).orderBy("shard")
    row_window = Window.partitionBy(*keys).orderBy(*order_by)
    shard_offsets = (
        sharded.groupBy(*keys)
        .agg(*(F.sum(col).alias(name) for name, col in amounts.items()))
        .select(
            *keys,
            *(_sum_preceding(F.col(name), shard_window).alias(name) for name in amounts)
        )
    )
    totals = {
        name: F.col(name) + _sum_preceding(col, row_window)
        for name, col in amounts.items()
    }
    return sharded.join(shard_offsets, keys).withColumns(totals).drop("shard")


def _sum_preceding(amount: Column, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
