"""Test that token counts match the tokenizer library and cached texts are not re-encoded."""

import os
from pathlib import Path

from strandloom.llm import token_counts
from strandloom.llm.token_counts import count_tokens
from strandloom.llm.tokenizing import TokenizerFile
from tests.compare import assert_rows, physical_plan
from tests.llm import made_up


def test_counts_edge_case_rows(
    spark, odd_docs, odd_rows, tokenizer, library_ids, tmp_path, as_if_large
):
    expected = [
        (n, len((text or "").encode()), len(library_ids(text)), False)
        for n, text, _ in odd_rows
    ]
    assert_rows(count_tokens(odd_docs, tokenizer, str(tmp_path)), expected)
    assert spark.read.parquet(str(tmp_path)).count() == len(
        {text or "" for _, text, _ in odd_rows}
    )


def test_only_cache_misses_are_encoded_and_appended(
    spark, tokenizer, tmp_path, monkeypatch
):
    def get_counts(*texts, file=tokenizer):
        counts_df = count_tokens(
            made_up.table(spark, list(enumerate(texts))), file, str(tmp_path)
        )
        return counts_df.select("doc_id", "n_tokens", "cached")

    other_tokenizer = TokenizerFile.load(
        str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    assert_rows(get_counts("one", "one two"), [(0, 1, False), (1, 2, False)])
    assert_rows(
        get_counts("one two", "a b c", "a b c"),
        [(0, 2, True), (1, 3, False), (2, 3, False)],
    )
    assert_rows(get_counts("one", file=other_tokenizer), [(0, 1, False)])
    monkeypatch.delattr(token_counts, "_encoded")
    assert_rows(get_counts("a b c", "one"), [(0, 3, True), (1, 1, True)])
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_cache_misses_are_shuffled_once(
    spark, tokenizer, tmp_path, monkeypatch, as_if_large
):
    def encode_spy(texts_df, file, original_encode=token_counts._encoded):
        plans.append(physical_plan(texts_df))
        return original_encode(texts_df, file)

    plans = []
    monkeypatch.setattr(token_counts, "_encoded", encode_spy)
    count_tokens(made_up.table(spark, [(1, "one")]), tokenizer, str(tmp_path))
    post_join_plan, _ = plans[0].split("SortMergeJoin")
    assert "Exchange" not in post_join_plan


def test_empty_input(no_docs, tokenizer, tmp_path):
    assert_rows(count_tokens(no_docs, tokenizer, str(tmp_path)), [])
