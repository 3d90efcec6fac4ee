"""Test the executor-side array kernels against pure Python and the tokenizer libraries."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strandloom.llm import tokenizing, words
from strandloom.llm.shingles import shingle_sets
from strandloom.llm.tokenizing import Encoder, TokenizerFile
from tests.llm import brute_force

_TEXT_FRAGMENTS = [
    *"aAZ[@'s1.é日\0\x1c \t\n\r\v\u0085\u00a0\u1680\u2003\u2028\u3000\U0001f9ec",
    *("  ", "\n\n", "'ll", "longer-than-eight", "<|endoftext|>"),
]
columns = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


def make_sliced_array(texts, arrow_type=pa.string()):
    return pa.array(["before ", *texts, "after"], arrow_type).slice(1, len(texts))


def split_by_text(values, bounds):
    return [values[start:end].tolist() for start, end in pairwise(bounds)]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.library, tokenizer.content)


@settings(deadline=None)
@given(columns, st.booleans(), st.sampled_from([pa.string(), pa.large_string()]))
def test_word_spans_match_reference_and_hash_without_collisions(
    texts, lower, arrow_type
):
    spans = words.WordSpans(make_sliced_array(texts, arrow_type), lower)
    expected = [brute_force.words(text, lower) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert spans.counts.tolist() == list(map(len, expected))
    assert spans.spaced()[0].tobytes().decode() == "".join(
        f"{word} " for word in all_words
    )
    hashes = spans.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(all_words))
        == len(set(zip(all_words, hashes, strict=True)))
    )


@settings(deadline=None)
@given(columns, st.integers(1, 5))
def test_shingle_intersection_sizes_match_reference(texts, width):
    hashed = [
        set(hashes.tolist()) for hashes in shingle_sets(make_sliced_array(texts), width)
    ]
    reference = [brute_force.shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    )
    assert actual == expected


def test_iter_blocks_yields_each_row_once_without_splitting_it():
    texts = ["", "a" * 50, "b", "", "c" * 7, "d" * 7, "e"]
    blocks = list(words.iter_blocks([pa.record_batch({"text": texts})], size=10))
    assert len(blocks) > 2
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts


@settings(deadline=None, max_examples=400)
@given(texts=columns)
def test_fragment_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert split_by_text(*encoder.encode(make_sliced_array(texts))) == list(
        map(library_ids, texts)
    )


def test_full_memo_cache_does_not_change_token_ids(
    tokenizer, library_ids, odd_rows, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMO_SLOTS", 8)
    monkeypatch.setattr(tokenizing, "_MEMO_IDS", 900)
    small_cache_encoder = Encoder(tokenizer.library, tokenizer.content)
    for text in (text for _, text, _ in odd_rows if text and len(text) < 9_000):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == library_ids(
            text
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_match_full_text_encoding(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    texts = ["", "Two  words\n here é", " x"]
    if name.endswith(".json"):
        encodings = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
        expected = [encoding.ids for encoding in encodings]
    else:
        expected = SentencePieceProcessor(model_file=path).encode(texts)
    file = TokenizerFile.load(path)
    assert (
        split_by_text(*Encoder(file.library, file.content).encode(pa.array(texts)))
        == expected
    )


def test_empty_segments_sum_to_zero():
    sums = words.segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 0, 4, 0]
