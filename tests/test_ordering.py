"""Test that running totals match a window sum without moving a whole group to one partition."""

from pyspark.sql import functions as F

from strandloom.operators.ordering import with_running_totals
from tests.compare import assert_rows, collect_rows


def test_running_totals_accumulate_across_partitions_of_skewed_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(3_000).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS key", "hash(id) AS at", "id"
    )
    totals_df = with_running_totals(df, ["key"], ["at"], before=F.col("id"))
    window_expr = "sum(id) OVER (PARTITION BY key ORDER BY at) - id"
    assert_rows(
        totals_df.select("id", "before"), collect_rows(df.selectExpr("id", window_expr))
    )
    assert len(totals_df.inputFiles()) == 8


def test_tied_rows_get_distinct_ranks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    tied_df = spark.range(600, numPartitions=6).selectExpr("id * 0 AS at")
    ranked_df = with_running_totals(tied_df, [], ["at"], rank=F.lit(1))
    assert_rows(ranked_df.select("rank"), [(rank,) for rank in range(600)])
    assert len(ranked_df.inputFiles()) > 3
