"""Test that fingerprints match a reference Order MinHash and reflect edits, order and repeats."""

import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strandloom.llm.fingerprints import (
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.compare import assert_rows, physical_plan
from tests.llm import brute_force, made_up


def spark_hash(values):
    """Reproduce Spark's xxhash64, which seeds each hash with the previous one, starting from 42."""
    seed = 42
    for value in values:
        encoded = value.encode() if isinstance(value, str) else struct.pack("<Q", value)
        seed = xxh64_intdigest(encoded, seed)
    return seed


def order_minhash(text, scheme):
    words = brute_force.words(text)
    occurrences = Counter()
    kmer_hashes = []
    for start in range(max(len(words) - scheme.k + 1, 1)):
        kmer = spark_hash(words[start : start + scheme.k]) >> 32 << 32
        kmer_hashes.append((start, spark_hash([kmer + occurrences[kmer]]) >> 32))
        occurrences[kmer] += 1
    slots = []
    for slot in range(scheme.n_slots):
        offset = 2**31 + slot * 2**32 // scheme.n_slots
        rotated = sorted(
            ((value - offset) % 2**32, start, value) for start, value in kmer_hashes
        )
        in_text_order = sorted(entry[1:] for entry in rotated[: scheme.tuple_size])
        slots.append(f"{spark_hash(value for _, value in in_text_order) % 2**32:08x}")
    return "".join(slots)


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(n_slots=8), OrderMinHash(1, 4, 3)], ids=str
)
def test_edge_cases_match_reference_without_shuffle(odd_docs, odd_rows, scheme):
    fingerprints = fingerprint_documents(odd_docs, scheme)
    assert_rows(
        fingerprints,
        [(doc_id, order_minhash(text, scheme)) for doc_id, text, _ in odd_rows],
    )
    assert "Exchange" not in physical_plan(fingerprints)


def compute_similarities(spark, pairs, scheme):
    df = spark.createDataFrame(pairs, "tokens STRING, kmers STRING")
    for name in df.columns:
        df = with_fingerprint(df, name, name, scheme)
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(F.col("tokens"), F.col("kmers"))
        ).collect()
    ]


def test_similarity_decreases_with_edit_distance(spark):
    rng = random.Random(12)
    text = made_up.random_text(rng, 3_000)
    other_texts = [
        made_up.with_random_edits(rng, text, n_edits) for n_edits in (0, 30, 150, 500)
    ]
    other_texts.append(made_up.random_text(rng, 3_000))
    scores = compute_similarities(
        spark, [(text, other) for other in other_texts], OrderMinHash(n_slots=256)
    )
    assert 1 == scores[0] > scores[1] > 0.8 > scores[2] > scores[3] > 0.05 > scores[4]


def test_order_and_repeats_affect_similarity_of_equal_kmer_sets(spark):
    words = [f"w{n}" for n in range(2_000)]
    text = " ".join(words)
    pairs = [
        (text, " ".join(other)) for other in (words[1_000:] + words[:1_000], words * 3)
    ]
    swapped_score, tripled_score = compute_similarities(
        spark, pairs, OrderMinHash(k=1, n_slots=256)
    )
    assert 0.35 < swapped_score < 0.65 and 0.03 < tripled_score < 0.2


def test_supports_character_tokens(spark):
    text = "".join(random.Random(13).choices("日本語の文字列です", k=800))
    (score,) = compute_similarities(
        spark, [(text, text[:-8])], OrderMinHash(k=5, token="(?s).")
    )
    assert score > 0.85


def test_empty_input(no_docs):
    assert_rows(fingerprint_documents(no_docs), [])
