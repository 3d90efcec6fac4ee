"""Test sort-based exact deduplication against a dict-based reference, including skewed input."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strandloom.llm import exact_dedup
from strandloom.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.compare import assert_rows, collect_rows
from tests.llm import made_up


def expected_dedup_rows(rows, select_id):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    for digest, ids in ids_by_digest.items():
        canonical_id = select_id(set(ids) - {None}, default=None)
        for pos, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), pos == ids.index(canonical_id), digest


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_edge_cases_match_reference(odd_docs, odd_rows, keep, best):
    assert_rows(find_duplicates(odd_docs, keep), expected_dedup_rows(odd_rows, best))


def test_drop_duplicates_keeps_one_full_row_per_text(odd_docs, odd_rows):
    deduped_df = drop_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(
        collect_rows(deduped_df)
    ) <= set(collect_rows(odd_docs))
    assert_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in expected_dedup_rows(odd_rows, min) if row[3]],
    )


def test_compares_full_text_on_prefix_and_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("long") % 2
    )
    rows = [(n, f"{'same start ' * 9}{n % 12}") for n in range(40)]
    assert_rows(
        find_duplicates(made_up.table(spark, rows)), expected_dedup_rows(rows, min)
    )


def test_hot_key_is_sorted_across_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id", "binary(string(id % 2 * id)) AS content"
    )
    sorted_df = exact_dedup._sort_and_mark_runs(
        exact_dedup._with_sort_keys(docs), "smallest"
    )
    partition_counts = sorted_df.groupBy(F.spark_partition_id()).count()
    assert max(n_rows for _, n_rows in collect_rows(partition_counts)) < 1_000


def test_deduplicates_on_normalized_text(spark):
    docs = made_up.table(spark, [(1, "Same"), (2, " same "), (3, "other")])
    deduped_df = drop_duplicates(docs, "largest", lambda text: F.lower(F.trim(text)))
    assert_rows(deduped_df.select("doc_id", "text"), [(2, " same "), (3, "other")])


def test_empty_input(no_docs):
    assert_rows(find_duplicates(no_docs), [])
