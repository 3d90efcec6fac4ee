"""Word unigram model with add-one smoothing, used as a baseline for other language models."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.llm import words
from strandloom.llm.documents import DOC_FIELD
from strandloom.operators.joins import lookup
from strandloom.sources.scratch import Stored, materialize

# The most frequent words are broadcast, at 16 bytes each; the rest are looked up with a join.
HEAD_WORDS = 1 << 20

_COUNT_BLOCK_BYTES = 1 << 24

_PARTIAL_SCHEMA = (
    f"{DOC_FIELD}, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, "
    "rare ARRAY<BIGINT>"
)


def unigram_scores(texts: DataFrame, head_words: int = HEAD_WORDS) -> DataFrame:
    """Return ``(doc, held_out, n_tokens, n_known, train_tokens, base_score)`` per keyed text row.

    A text's tokens are its ASCII-lowercased words plus one end-of-text token. The score is the sum
    of log10((c + 1) / (N + V + 1)) over its tokens, where c is the token's count, N the total count
    and V the vocabulary size, all computed from the rows that are not ``held_out``. Words are
    identified by 64-bit hashes.
    """
    counts = materialize(_count_tokens(texts.where("NOT held_out")), total=F.sum("n"))
    total = counts.metrics["total"] or 0
    frequent_scores = _score_frequent_tokens(
        texts, _collect_frequent_tokens(counts, head_words)
    )
    partial_scores = materialize(
        frequent_scores.withColumn("row_id", F.monotonically_increasing_id())
    ).df
    rare_scores = (
        lookup(
            partial_scores.select("row_id", F.explode("rare").alias("token")),
            counts,
            "token",
        )
        .groupBy("row_id")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    return partial_scores.join(rare_scores, "row_id", "left").select(
        "doc",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(total + counts.rows + 1)).alias(
            "base_score"
        ),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, with 0 as the end-of-text token, and the offsets of each text."""
    spans = words.WordSpans(texts, lower=True)
    tokens = np.insert(spans.hashes().view(np.int64), spans.bounds[1:], 0)
    return tokens, words.lengths_to_bounds(spans.counts + 1)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.iter_blocks(batches, size=_COUNT_BLOCK_BYTES):
            tokens = np.concatenate(
                [_tokens(block[0])[0] for block in words.iter_blocks([chunk])]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "n"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token BIGINT, n BIGINT"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _collect_frequent_tokens(counts: Stored, head_words: int) -> pa.Table:
    """Collect the most frequent tokens to the driver.

    The count threshold is the smallest power of two that selects at most ``head_words`` tokens.
    """
    log2_histogram = dict(counts.df.groupBy(F.length(F.bin("n")) - 1).count().collect())
    min_exponent = min(
        exponent
        for exponent in range(63)
        if sum(size for bucket, size in log2_histogram.items() if bucket >= exponent)
        <= head_words
    )
    return counts.df.where(F.col("n") >= 1 << min_exponent).toArrow()


def _score_frequent_tokens(texts: DataFrame, frequent_tokens: pa.Table) -> DataFrame:
    """Score the frequent tokens of each text, and list the rest in ``rare``."""
    # Workers reuse a broadcast value across tasks, so each builds the index's hash table only once.
    arrays = (
        pd.Index(frequent_tokens["token"].to_numpy()),
        np.append(np.log10(frequent_tokens["n"].to_numpy() + 1), 0),
    )
    broadcast = texts.sparkSession.sparkContext.broadcast(arrays)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_index, log_counts = broadcast.value
        for block in words.iter_blocks(batches):
            tokens, bounds = _tokens(block["text"])
            positions = token_index.get_indexer(tokens)
            n_rare = words.segment_sums(positions < 0, bounds)
            yield pa.record_batch(
                {
                    "doc": block["doc"],
                    "held_out": block["held_out"],
                    "n_tokens": np.diff(bounds),
                    "n_known": np.diff(bounds) - n_rare,
                    "log_counts": words.segment_sums(log_counts[positions], bounds),
                    "rare": pa.ListArray.from_arrays(
                        words.lengths_to_bounds(n_rare), tokens[positions < 0]
                    ),
                }
            )

    return texts.mapInArrow(score_partition, _PARTIAL_SCHEMA)
