"""Test the built-in reports against their reference SQL, and check that JVM-only reports run no Python."""

import duckdb
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from strandloom.llm import queries, queries_sql
from tests.compare import assert_rows, physical_plan


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
    ],
    ids=["repeated_passages", "exact_copies"],
)
def test_reports_match_reference_sql(spark, sample_tables, query, statement):
    result_df = query(spark, sample_tables)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_tables}/documents.parquet").create_view("documents")
        expected = conn.sql(statement)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("query", [queries.exact_copies, queries.source_mix])
def test_query_runs_entirely_in_jvm(spark, sample_tables, query, monkeypatch):
    def parquet_spy(writer, *args, original_parquet=DataFrameWriter.parquet, **kwargs):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(physical_plan(query(spark, sample_tables)))
    banned_operators = (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert len(plans) > 1 and not any(
        operator in plan for plan in plans for operator in banned_operators
    )
