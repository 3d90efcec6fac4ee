"""Test on held-out labels that resampling keeps clean documents and drops low-quality ones."""

import random

from pyspark.sql import functions as F

from strandloom.llm.importance import (
    ResamplingConfig,
    keep_quality,
    resample_by_quality,
)
from strandloom.llm.tables import load_table
from tests.compare import assert_rows, collect_rows
from tests.llm import made_up

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def test_generalizes_to_held_out_labels_in_sample_tables(spark, test_data):
    docs, labels = (
        load_table(spark, f"{test_data}/sf0.01", name)
        for name in ("documents", "labels")
    )
    selection_df = resample_by_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out_df = selection_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        collect_rows(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[1] == 1 and keep_rates[0] < 0.05


def test_drops_unlabeled_low_quality_docs_when_underrepresented_in_labels(
    spark, as_if_large
):
    rng = random.Random(7)
    clean_rows = [
        (n, made_up.random_text(rng, rng.choice([1, 3, 40, 400]))) for n in range(200)
    ]
    low_quality_rows = [
        (n, made_up.low_quality_text(rng, rng.randint(100, 400)))
        for n in range(200, 280)
    ]
    edge_case_labels = [(None, 1, 0), (5, None, None), (200, 1, None), (9_999, 0, 0)]
    labels = [
        (n, int(n < 200), 0) for n in [*range(120), *range(200, 215)]
    ] + edge_case_labels
    docs = made_up.table(
        spark,
        [
            *clean_rows,
            *low_quality_rows,
            (None, None),
            clean_rows[0],
            low_quality_rows[0],
        ],
    )

    filtered_df = keep_quality(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ResamplingConfig(max_labels=120),
    )

    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df, collect_rows(docs.where("doc_id IS NULL OR doc_id < 200")))


def test_keep_share_selects_highest_sampling_keys(spark):
    text_expr = "if(id % 2 = 0, 'aa', 'bb') || space(int(id % 97)) AS text"
    docs = spark.range(4_000).selectExpr("id AS doc_id", text_expr)
    labels = docs.where("doc_id % 2 = 0 OR doc_id % 6 = 1").selectExpr(
        "doc_id", "1 AS quality", "0 AS toxic"
    )
    rows = resample_by_quality(docs, labels, ResamplingConfig(keep_share=0.1)).collect()
    selected_rows = [row for row in rows if row.kept]
    assert set(selected_rows) == set(
        sorted(rows, key=lambda row: row.sampling_key)[-400:]
    )
    # In the target, "aa" is 3x as frequent as "bb" as both unigram and bigram, so the odds are 9:1.
    assert 25 < sum(row.doc_id % 2 for row in selected_rows) < 65


def test_keeps_all_edge_case_rows_without_labels(spark, odd_docs, odd_rows):
    selection_df = resample_by_quality(
        odd_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert_rows(
        selection_df.drop("sampling_key"), [(row[0], 0.0, True) for row in odd_rows]
    )


def test_empty_input(spark, no_docs):
    assert_rows(
        resample_by_quality(no_docs, spark.createDataFrame([(1, 1, 0)], LABELS_SCHEMA)),
        [],
    )
