"""Test that joins and list aggregations stay correct and distributed under data skew.

A single hot key holds a third of the rows.
"""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strandloom.operators.grouping import collect_bounded_lists, smallest_per_key
from strandloom.operators.joins import lookup, tiled_join
from strandloom.operators.skew import Expansion, Salting
from strandloom.settings import BROADCAST_BYTES, CoverageBounds
from strandloom.sources.scratch import materialize
from tests.compare import assert_rows, physical_plan, collect_rows

HOT_KEY = 0


@pytest.fixture(scope="module")
def rows(spark):
    key_expr = f"CASE WHEN id % 3 = 0 THEN {HOT_KEY} WHEN id % 50 != 1 THEN bigint(sqrt(id)) END"
    return spark.range(6_000, numPartitions=6).selectExpr(
        f"{key_expr} AS key", "id DIV 2 AS value"
    )


@pytest.fixture(scope="module")
def values_by_key(rows):
    values = defaultdict(list)
    for key, value in collect_rows(rows.orderBy("value")):
        values[key].append(value)
    return values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, rows, how, as_if_large):
    lookup_df = spark.range(60).selectExpr("id DIV 2 * 2 AS key", "id AS found")
    joined_df = lookup(rows, lookup_df, "key", how)
    assert "salt" in physical_plan(joined_df)
    assert_rows(joined_df, collect_rows(rows.join(lookup_df, "key", how)))


def test_lookup_broadcasts_only_within_size_threshold(spark, rows, configure):
    table = materialize(
        spark.range(50).selectExpr("id AS key", "repeat('A', 1000) AS seq")
    )
    configure({BROADCAST_BYTES.name: table.bytes})
    assert "BroadcastHashJoin" in physical_plan(lookup(rows, table, "key"))
    configure({BROADCAST_BYTES.name: table.bytes - 1})
    assert "BroadcastHashJoin" not in physical_plan(lookup(rows, table, "key"))


def test_salting_splits_hot_key_evenly(rows, as_if_large):
    salted_df = Salting.plan(Expansion(rows), ["key"]).split(rows)
    salt_counts = (
        salted_df.where(F.col("key") == HOT_KEY).groupBy("salt").count().collect()
    )
    assert len(salt_counts) == 6 and max(row["count"] for row in salt_counts) <= 334


def test_tiled_join_emits_each_pair_once(spark):
    members_df = spark.range(1_203).selectExpr(
        "id", "id < 3 AS key", "if(key, 3, 1200) AS group_size"
    )
    left_df, right_df = (
        members_df.withColumnRenamed("id", name) for name in ("src", "dst")
    )
    counts_df = tiled_join(left_df, right_df, ["key"]).selectExpr(
        "count(*)", "count(DISTINCT src, dst)"
    )
    assert_rows(counts_df, [(3**2 + 1_200**2,) * 2])


@pytest.mark.parametrize("coverage", [-1, 0, 1, 2, 10, 30, 400, 700])
def test_bounded_lists_are_complete_at_any_coverage(rows, values_by_key, coverage):
    expected = [
        item for item in values_by_key.items() if 2 < len(item[1]) < 3 * coverage
    ]
    assert_rows(
        collect_bounded_lists(rows, ["key"], ["value"], CoverageBounds(coverage)),
        expected,
    )


def test_smallest_per_key_is_exact_for_hot_key(rows, values_by_key):
    expected = [(key, values[:5]) for key, values in values_by_key.items()]
    assert_rows(smallest_per_key(rows, ["key"], ["value"], 5), expected)
