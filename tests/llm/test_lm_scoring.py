"""Test attention model causality, normalisation and training, and exact unigram baseline scores."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandloom.llm.attention import AttentionModel, Trainer
from strandloom.llm.documents import select_keyed_texts
from strandloom.llm.lm_scoring import TrainingConfig, score_documents
from strandloom.llm.unigrams import unigram_scores
from strandloom.llm.words import lengths_to_bounds
from tests.compare import assert_rows
from tests.llm import brute_force, made_up

VOCAB_SIZE = 11


@pytest.fixture(scope="module")
def model():
    """Return a model with random weights, in double precision so small differences are measurable."""
    rng = np.random.default_rng(8)
    untrained = AttentionModel.untrained(
        rng.integers(0, 99, VOCAB_SIZE + 1), 4, 3, 4, seed=0
    )
    return replace(
        untrained,
        weights={k: rng.normal(size=v.shape) for k, v in untrained.weights.items()},
    )


def build_windows(model, *texts):
    return model.windows(
        np.concatenate(texts).astype(int), lengths_to_bounds(list(map(len, texts)))
    )


def token_log_probs(model, *texts):
    windows = build_windows(model, *texts)
    return model.log_probabilities(windows)[windows.targets >= 0]


@pytest.mark.parametrize("size", [0, 2, 3, 10])
def test_next_token_probabilities_sum_to_one(model, size):
    prefix = list(range(size))
    log_probs = [
        token_log_probs(model, [*prefix, token])[size] for token in range(VOCAB_SIZE)
    ]
    assert np.exp(
        [*log_probs, token_log_probs(model, prefix)[size]]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_each_token_is_scored_once_with_causal_context_from_same_text(model):
    text = [n * n % VOCAB_SIZE for n in range(20)]
    log_probs = token_log_probs(model, text)
    perturbed = token_log_probs(model, [*text[:8], 2, *text[9:]])
    assert len(log_probs) == len(text) + 1
    # Token 8 is an input to the windows that predict tokens 9 to 11 and 12 to 14.
    assert np.flatnonzero(abs(log_probs - perturbed) > 1e-6).tolist() == list(
        range(8, 15)
    )
    assert token_log_probs(model, [5, 6], text, [])[3:-1] == pytest.approx(log_probs)


def test_gradients_match_finite_differences(model):
    windows = build_windows(
        model, [n * n % VOCAB_SIZE for n in range(14)], [], list(range(VOCAB_SIZE))
    )
    gradients = model.gradients(windows)
    assert sorted(name for name, *_ in gradients) == sorted(model.weights)
    for name, rows, gradient in gradients:
        step = np.random.default_rng(9).normal(size=model.weights[name].shape) * 1e-3
        perturbed = (
            model.weights | {name: model.weights[name] + x} for x in (step, -step)
        )
        plus, minus = (
            replace(model, weights=x).log_probabilities(windows).sum()
            for x in perturbed
        )
        assert (gradient * step[rows]).sum() == pytest.approx(
            (minus - plus) / 2, rel=0.01
        )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(10)
    texts = [np.tile(rng.integers(0, 4, 3), 20) for _ in range(1_500)]
    trainer = Trainer(
        AttentionModel.untrained(np.ones(5), 8, 4, 5, seed=0), 0.3, 32, seed=0
    )
    trainer.learn(build_windows(trainer.model, *texts[100:]))
    assert token_log_probs(trainer.model, *texts[:100]).mean() > math.log(1 / 4) / 2


def is_held_out(doc_id):
    return doc_id is not None and doc_id % 4 == 0


def test_scores_edge_case_rows(odd_docs, odd_rows, tokenizer, library_ids):
    scored_df = score_documents(odd_docs, tokenizer, F.col("doc_id") % 4 == 0)
    expected_baseline = brute_force.unigram_scores(odd_rows, is_held_out)
    assert_rows(scored_df.drop("score", "n_subwords"), expected_baseline)
    lowercased = (
        (n, (text or "").encode().lower().decode()) for n, text, _ in odd_rows
    )
    expected = [
        (doc_id, len(library_ids(text)) + 1, True) for doc_id, text in lowercased
    ]
    assert_rows(
        scored_df.selectExpr("doc_id", "n_subwords", "score BETWEEN -1e7 AND -1e-3"),
        expected,
    )


def test_words_outside_head_vocabulary_are_scored_via_join(
    odd_docs, odd_rows, as_if_large
):
    texts_df = select_keyed_texts(odd_docs, F.expr("doc_id % 4 <=> 0 AS held_out"))
    scores_df = (
        unigram_scores(texts_df, head_words=20).select("doc.doc_id", "*").drop("doc")
    )
    assert_rows(scores_df, brute_force.unigram_scores(odd_rows, is_held_out))


def test_held_out_text_scores_higher_than_shuffled_copy(spark, tokenizer):
    rng = random.Random(11)
    phrases = [
        "the cat sat down",
        "a dog ran off",
        "we like warm tea",
        "you sing old songs",
    ]
    rows = [(n, " ".join(rng.choices(phrases, k=40))) for n in range(1, 400)]
    shuffled_text = " ".join(rng.sample(rows[0][1].split(), 160))
    docs_df = made_up.table(spark, [(0, shuffled_text), *rows])

    scored_df = score_documents(docs_df, tokenizer, F.col("doc_id") < 2).where(
        "held_out"
    )

    shuffled, original = scored_df.orderBy("doc_id").collect()
    assert shuffled.base_score == pytest.approx(original.base_score)
    assert shuffled.score < original.base_score < 2 * original.score


def test_held_out_rows_are_excluded_from_training(spark, tokenizer):
    docs_df = made_up.table(spark, [(1, "one two one two")])
    (row,) = score_documents(
        docs_df, tokenizer, F.lit(True), TrainingConfig(phases=1)
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert row.score == pytest.approx(-5 * math.log10(50_258))


def test_empty_input(no_docs, tokenizer):
    assert_rows(
        score_documents(no_docs, tokenizer, F.lit(False), TrainingConfig(phases=1)), []
    )


@pytest.mark.parametrize("width, n_classes", [(3, 1), (5, 2), (4, VOCAB_SIZE)])
def test_gradients_with_varying_widths_and_unused_classes(width, n_classes):
    rng = np.random.default_rng(12)
    untrained = AttentionModel.untrained(
        rng.integers(0, 99, VOCAB_SIZE + 1), width, 3, n_classes, seed=0
    )
    model = replace(
        untrained,
        weights={k: rng.normal(size=v.shape) for k, v in untrained.weights.items()},
    )
    windows = build_windows(model, [1, 4, 4, 9, 1, 4, 2], [])
    for name, rows, gradient in model.gradients(windows):
        step = rng.normal(size=model.weights[name].shape) * 1e-3
        perturbed = (
            model.weights | {name: model.weights[name] + x} for x in (step, -step)
        )
        plus, minus = (
            replace(model, weights=x).log_probabilities(windows).sum()
            for x in perturbed
        )
        assert (gradient * step[rows]).sum() == pytest.approx(
            (minus - plus) / 2, rel=0.01, abs=2e-6
        )


def test_scoring_calls_log_per_level_not_per_class(model, monkeypatch):
    def log_spy(values, original_log=np.log):
        calls.append(len(values))
        return original_log(values)

    calls = []
    monkeypatch.setattr(np, "log", log_spy)
    token_log_probs(model, list(range(VOCAB_SIZE)))
    assert len(model.class_starts) > 2 and len(calls) <= 4
