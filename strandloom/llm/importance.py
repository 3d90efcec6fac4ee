"""Select documents that resemble known high-quality ones, using importance resampling.

Based on Xie et al., "Data selection for language models via importance resampling" (2023). Two
hashed bag-of-n-grams models are fitted, one to the target documents and one to the whole corpus. A
document's weight is its likelihood ratio under the two. Taking the top k log weights after adding
Gumbel noise gives a weighted sample without replacement.

Documents are assigned to folds, and each is scored using only target documents from other folds.
This prevents label leakage, so a threshold calibrated on labelled documents also suits the rest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.scalars import unit_hash
from strandloom.llm import words
from strandloom.llm.documents import (
    DOC_FIELD,
    doc_key,
    select_keyed_texts,
    row_struct,
    text_or_empty,
)
from strandloom.llm.draws import gumbel
from strandloom.operators.joins import lookup
from strandloom.operators.ordering import with_running_totals
from strandloom.sources.scratch import Stored, materialize, tidy

# Pseudo-count added to both sides of a bucket's ratio, which keeps rare n-grams near a ratio of 1.
_PRIOR_COUNT = 5.0

_N_FOLDS = 4
_REPEAT_WORDS = 3

# Byte classes for word shapes: lowercase, uppercase, digit, non-ASCII. Others map to themselves.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_CLASS[_first : _last + 1] = _first


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for document weighting and sample size.

    ``keep_share`` is the fraction of rows to sample. By default, the sample size is the number of
    rows above the weight threshold that best separates the labels. At most ``max_labels`` labelled
    ids are used, sampled by hash. Log weights of texts longer than ``unit_words`` are normalised to
    that length to avoid length bias.
    """

    keep_share: float | None = None
    max_labels: int = 200_000
    n_buckets: int = 1 << 16
    unit_words: int = 128
    seed: int = 0


DEFAULT_RESAMPLING = ResamplingConfig()


@tidy
def resample_by_quality(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig = DEFAULT_RESAMPLING
) -> DataFrame:
    """Return ``(doc_id, log_weight, sampling_key, kept)`` for every row.

    ``labels`` has columns ``(doc_id, quality, toxic)``. The target set is the non-toxic documents
    of quality 1. A null quality is treated as unlabelled, and the worst label is used if an id has
    several. Unless ``keep_share`` is set, all rows are kept when the labelled documents do not
    cover both quality classes. A text without words has a log weight of 0. Rows tied at the cutoff
    are all kept. See ``documents`` for other edge cases.
    """
    selection = _score_and_select(docs, labels, settings)
    return selection.select("doc.doc_id", "log_weight", "sampling_key", "kept")


@tidy
def keep_quality(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig = DEFAULT_RESAMPLING
) -> DataFrame:
    """Return the rows that ``resample_by_quality`` marks as kept, with all their columns."""
    rejected = (
        _score_and_select(docs, labels, settings)
        .where("NOT kept")
        .select("doc")
        .distinct()
    )
    return lookup(
        docs.select(doc_key(), row_struct()), rejected, "doc", "left_anti"
    ).select("row.*")


def _score_and_select(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig
) -> DataFrame:
    sampled_labels = F.broadcast(_sample_labels(labels, settings.max_labels))
    fold = F.pmod(F.xxhash64(text_or_empty()), F.lit(_N_FOLDS)).alias("fold")
    texts = select_keyed_texts(docs, F.col("doc_id"), fold).join(
        sampled_labels, "doc_id", "left"
    )
    weighted = _compute_importance_weights(
        texts, _log_ratios(texts, settings.n_buckets), settings.unit_words
    )
    sampling_key = F.col("log_weight") + gumbel("doc", "resample", settings.seed)
    good_stddev = F.expr("stddev_pop(if(good, log_weight, NULL))")
    scored = materialize(
        weighted.withColumn("sampling_key", sampling_key), spread=good_stddev
    )
    fraction = settings.keep_share
    k = (
        _calibrate_sample_size(scored)
        if fraction is None
        else round(fraction * scored.rows)
    )
    negated = scored.df.select((-F.col("sampling_key")).alias("negated"))
    top_k = with_running_totals(negated, [], ["negated"], rank=F.lit(1)).where(
        F.col("rank") < k
    )
    cutoff = top_k.agg(F.coalesce(-F.max("negated"), F.lit(float("inf")))).first()[0]
    return scored.df.withColumn("kept", F.col("sampling_key") >= cutoff)


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Return ``(doc_id, good, target)`` for at most ``max_labels`` ids."""
    doc_labels = materialize(
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.expr("every(quality > 0) AS good"),
            F.expr("every(quality > 0 AND coalesce(toxic, 0) = 0) AS target"),
        )
    )
    if doc_labels.rows <= max_labels:
        return doc_labels.df
    id_hash = unit_hash("doc_id")
    return (
        doc_labels.df.where(id_hash < max_labels / doc_labels.rows)
        .orderBy(id_hash)
        .limit(max_labels)
    )


def _log_ratios(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Compute the target-to-corpus log probability ratio for each fold and bucket."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_N_FOLDS + 1) * n_buckets, np.int64)
        for block in words.iter_blocks(batches):
            spans = words.WordSpans(block["text"])
            offsets = np.repeat(block["kind"].to_numpy() * n_buckets, spans.counts)
            np.add.at(counts, (_ngram_buckets(spans, n_buckets) + offsets).ravel(), 1)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    tagged = texts.selectExpr("text", f"if(target, fold, {_N_FOLDS}) AS kind")
    totals = (
        tagged.mapInArrow(count_ngrams, "cell BIGINT, n BIGINT")
        .groupBy("cell")
        .sum("n")
    )
    cells, cell_counts = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.bincount(cells, cell_counts, (_N_FOLDS + 1) * n_buckets).reshape(
        -1, n_buckets
    )
    corpus = counts.sum(axis=0)
    target = counts[:_N_FOLDS].sum(axis=0) - counts[:_N_FOLDS]
    expected = np.outer(target.sum(axis=1) / max(corpus.sum(), 1), corpus)
    return np.log((target + _PRIOR_COUNT) / (expected + _PRIOR_COUNT))


def _compute_importance_weights(
    texts: DataFrame, log_ratios: np.ndarray, unit_words: int
) -> DataFrame:
    ratios_bc = texts.sparkSession.sparkContext.broadcast(log_ratios)
    n_buckets = log_ratios.shape[1]

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.iter_blocks(batches):
            spans = words.WordSpans(block["text"])
            offsets = np.repeat(block["fold"].to_numpy() * n_buckets, spans.counts)
            per_word = ratios_bc.value.take(
                _ngram_buckets(spans, n_buckets) + offsets
            ).sum(axis=0)
            length_norm = np.maximum(spans.counts / unit_words, 1)
            log_weights = words.segment_sums(per_word, spans.bounds) / length_norm
            yield block.select(["doc", "good"]).append_column(
                "log_weight", pa.array(log_weights)
            )

    schema = f"{DOC_FIELD}, good BOOLEAN, log_weight DOUBLE"
    return texts.select("doc", "good", "fold", "text").mapInArrow(score_batches, schema)


def _ngram_buckets(spans: words.WordSpans, n_buckets: int) -> np.ndarray:
    """Return three hash buckets per word: its unigram, its bigram and its word-shape bigram.

    Low-quality text is sparse across word buckets but concentrated in a few shapes. A shape encodes
    the class of a word's first, second and last byte, and which of the last few words it repeats.
    """
    doc_starts = spans.bounds[:-1][spans.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[doc_starts] = 0
        return shifted

    hashes = lagged_hashes = spans.hashes()
    shapes = np.zeros_like(hashes)
    for _ in range(_REPEAT_WORDS):
        lagged_hashes = lag(lagged_hashes)
        shapes = shapes << np.uint64(1) | (hashes == lagged_hashes)
    for offsets in (
        spans.starts,
        np.minimum(spans.starts + 1, spans.ends - 1),
        spans.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _BYTE_CLASS[spans.data[offsets]]
    bigrams = (
        words.mix_bits(lag(x) * words.GOLDEN_RATIO_64 + x) for x in (hashes, shapes)
    )
    high_bits = np.stack([hashes, *bigrams]) >> np.uint64(32)
    return (high_bits * np.uint64(n_buckets) >> np.uint64(32)).view(np.int64)


def _calibrate_sample_size(scored: Stored) -> int:
    """Count the rows above the log weight threshold that misclassifies the fewest labelled rows.

    Log weights of good documents are lowered by one standard deviation, leaving a margin so that
    the threshold, and the sampling noise around it, stays below them.
    """
    margin = F.when(F.col("good"), scored.metrics["spread"] or 0.0).otherwise(0.0)
    binned = scored.df.where("good IS NOT NULL").groupBy(
        F.floor(F.col("log_weight") - margin)
    )
    histogram = sorted(
        binned.agg(F.count_if("good"), F.count_if(~F.col("good"))).collect()
    )
    bins, good_counts, bad_counts = np.array(histogram, np.int64).reshape(-1, 3).T
    errors = words.lengths_to_bounds(good_counts - bad_counts)[:-1]
    if (
        not (good_counts.any() and bad_counts.any())
        or (best_index := errors.argmin()) == 0
    ):
        return scored.rows
    threshold = float(bins[best_index - 1] + 1 + bins[best_index]) / 2
    return scored.df.where(F.col("log_weight") >= threshold).count()
