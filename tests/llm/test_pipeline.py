"""Test each corpus pipeline stage end to end, including edge-case rows and empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from strandloom.llm.tables import SCHEMAS
from strandloom.sources.scratch import materialize
from tests.compare import assert_rows
from tests.llm import made_up

JUNK = range(1_100, 1_120)
COPY = 1_200
NEAR_COPY = 1_201


def write(spark, data_dir, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
        f"{data_dir}/{name}.parquet"
    )


@pytest.fixture(scope="module")
def outputs(spark, odd_rows, tmp_path_factory):
    """Return the rows at each stage for a corpus of clean, low-quality, duplicate and edge-case documents."""
    rng = random.Random(14)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    clean = [
        (n, made_up.random_text(rng, 400), "ab"[n % 2]) for n in range(1_000, 1_060)
    ]
    low_quality = [(n, made_up.low_quality_text(rng, 400), "a") for n in JUNK]
    duplicates = [
        (COPY, clean[0][1], "a"),
        (NEAR_COPY, made_up.with_random_edits(rng, clean[1][1], 3), "b"),
    ]
    write(
        spark,
        data_dir,
        "labels",
        [(n, int(n not in JUNK), 0) for n, *_ in clean[::2] + low_quality[:12]],
    )
    docs_df = made_up.table(spark, [*clean, *low_quality, *duplicates, *odd_rows])
    rows_by_stage = {"documents": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir)).df
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def planted(rows):
    return {row.doc_id for row in rows} & set(range(1_000, 2_000))


def test_each_filter_removes_only_targeted_documents(outputs):
    input_ids, filtered_ids, exact_deduped_ids, near_deduped_ids, *_ = map(
        planted, outputs.values()
    )
    assert input_ids - filtered_ids == set(JUNK)
    assert filtered_ids - exact_deduped_ids == {COPY}
    assert exact_deduped_ids - near_deduped_ids == {NEAR_COPY}


def test_rows_are_unmodified_before_packing(outputs):
    documents, filtered, exact_deduped, near_deduped, mixed, _ = outputs.values()
    assert (
        set(mixed)
        <= set(near_deduped)
        < set(exact_deduped)
        < set(filtered)
        < set(documents)
    )
    assert max(Counter(mixed).values()) == 2


def test_all_source_mixing_rows_are_packed(outputs, library_ids):
    expected, actual = Counter(), Counter()
    for row in outputs["source_mixing"]:
        expected[row.doc_id] += len(library_ids(row.text)) + 1
    for row in outputs["best_fit_packing"]:
        actual[row.doc_id] += row.length
    assert actual == expected


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        write(spark, tmp_path, name, [])
    assert corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"]) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/sequences"), [])
