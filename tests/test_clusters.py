"""Test that dense link graphs are sparsified before contraction without changing the clusters."""

import random

from strandloom.operators import components
from strandloom.sources.scratch import materialize
from tests.compare import assert_rows


def test_dense_links_are_not_materialized(spark, configure, monkeypatch):
    def materialize_spy(df):
        tables.append(materialize(df))
        return tables[-1]

    # Synthetic data: two molecules in which each read overlaps the next twelve.
    tables = []
    ids = random.Random(4).sample(range(400), 400)
    molecules = [ids[:250], ids[250:399], ids[399:]]
    pairs = [
        (a, b)
        for reads in molecules
        for i, a in enumerate(reads)
        for b in reads[i + 1 : i + 13]
    ]
    edge_cases = [
        (ids[399], ids[399]),
        (ids[399], None),
        (None, ids[0]),
        pairs[0],
        pairs[1][::-1],
    ]
    links_df = spark.createDataFrame(pairs + edge_cases, "src BIGINT, dst BIGINT")
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    monkeypatch.setattr(components, "materialize", materialize_spy)

    clusters_df = components.cluster_reads(spark.range(400).toDF("read_id"), links_df)

    assert_rows(
        clusters_df,
        [(read_id, min(reads), len(reads)) for reads in molecules for read_id in reads],
    )
    assert max(table.rows for table in tables) < len(pairs) / 3
