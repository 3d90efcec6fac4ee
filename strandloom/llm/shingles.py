"""Build word shingle sets and the compact profiles used to partition them in a similarity join."""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.llm import words
from strandloom.llm.count_tree import count_vector
from strandloom.llm.documents import DOC_FIELD

_PROFILE_SCHEMA = (
    f"{DOC_FIELD}, digest BINARY, size BIGINT, counts BINARY, prefix ARRAY<BIGINT>"
)

_SKETCH_CELLS = 1 << 20
_SKETCH_BLOCK_BYTES = 1 << 22

# A prefix is extended by one shingle per this many shingles of overlap required for a match.
_OVERLAP_PER_MARGIN = 50


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def margin(self) -> Fraction:
        """The strict lower bound on a match's prefix overlap, as a fraction of the smaller set."""
        return self.ratio / _OVERLAP_PER_MARGIN


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, ignoring ASCII case.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    spans = words.WordSpans(texts, lower=True)
    padded_hashes = np.insert(spans.hashes(), np.repeat(spans.bounds[1:], width - 1), 0)
    ngram_hashes = words.gram_hashes(padded_hashes, width)
    starts = spans.bounds[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(spans.counts - width + 1, spans.counts > 0)
    sorted_hashes = (
        np.sort(ngram_hashes[start:end])
        for start, end in zip(starts, ends, strict=True)
    )
    return [hashes[words.find_run_starts(hashes)] for hashes in sorted_hashes]


def build_shingle_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(doc, digest, size, counts, prefix)`` for each text's shingle set.

    The prefix holds the set's rarest shingles under a global ordering. It is long enough that the
    prefixes of two matching sets always share more than ``similarity.margin`` of the smaller set.
    """
    width = similarity.width
    ratio = similarity.ratio
    margin = similarity.margin
    frequency_sketch = texts.sparkSession.sparkContext.broadcast(
        _commonness(texts, width)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        order = np.argsort(
            frequency_sketch.value[_sketch_cells(shingles)], kind="stable"
        )
        size = len(shingles)
        prefix_length = size - math.ceil(ratio * size) + 1 + math.floor(margin * size)
        return shingles[order[:prefix_length]].view(np.int64)

    def build_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.iter_blocks(batches):
            sets = shingle_sets(block["text"], width)
            yield pa.record_batch(
                {
                    "doc": block["doc"],
                    "digest": [hashlib.sha256(shingles).digest() for shingles in sets],
                    "size": [len(shingles) for shingles in sets],
                    "counts": [count_vector(shingles) for shingles in sets],
                    "prefix": pa.array(map(select_prefix, sets), pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(build_profiles, _PROFILE_SCHEMA)


def _commonness(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size sketch that ranks shingles by how often they repeat within corpus blocks.

    Any ordering produces the same matches. This one keeps boilerplate out of the prefixes.
    """

    def count_repeated_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sketch_block in words.iter_blocks(batches, size=_SKETCH_BLOCK_BYTES):
            sets = [
                x
                for block in words.iter_blocks([sketch_block])
                for x in shingle_sets(block[0], width)
            ]
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            is_repeated = counts > 1
            yield pa.record_batch(
                {"cell": _sketch_cells(shingles[is_repeated]), "n": counts[is_repeated]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "cell BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("cell").sum("n")
    cells, counts = (column.to_numpy() for column in totals.toArrow().columns)
    sketch = np.zeros(_SKETCH_CELLS, np.uint8)
    sketch[cells] = 4 * np.log2(counts)
    return sketch


def _sketch_cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.int64) >> 8) & (_SKETCH_CELLS - 1)
