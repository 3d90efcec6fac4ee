"""Remove passages that occurred earlier in the corpus, by compacting its De Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1, and each document is a walk. A junction is a node where walks merge, diverge, start or end.
The path between two junctions has no branches, so any walk over one of its edges covers all of it.
Joining the walks with the junctions therefore compacts the graph in one step, regardless of path
length (Minkin et al., "TwoPaCo", 2017). Each path is then read back from the text by position, and
is a duplicate only if the SHA-256 digest of its words matches that of an earlier path.

To reduce shuffle volume, consecutive nodes with the same minimizer (their lowest-hashed word
n-gram) are shuffled as a single run. If all runs of a minimizer are identical they contain no
junction, so unique text and the interior of long repeats need no per-node check.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.llm import words
from strandloom.llm.documents import DOC_FIELD, select_keyed_texts
from strandloom.operators.joins import lookup
from strandloom.sources.scratch import Stored, discard, materialize, tidy

_MINIMIZER_WORDS = 8

_VISIT_SCHEMA = f"{DOC_FIELD}, start INT, length INT, key BIGINT, context BIGINT"
_PATH_SCHEMA = f"{DOC_FIELD}, digest BINARY, length INT, starts ARRAY<INT>"
_RESULT_SCHEMA = f"{DOC_FIELD}, n_words BIGINT, n_removed BIGINT, text STRING"


@tidy
def remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Remove repeated passages and return ``(doc_id, n_words, n_removed, text)`` for each row.

    A word is removed if a window covering it also occurs earlier, either in a document with a
    smaller id or in the same document. Windows are compared against the original input. ``text``
    holds the remaining words joined by spaces. Texts shorter than a window keep all their words,
    and duplicate rows are not deduplicated against each other. See ``documents`` for other edge
    cases.
    """
    texts = select_keyed_texts(docs)
    marked = texts.join(
        _collect_marks(_find_repeated_paths(texts, window)).df, "doc", "left"
    )
    cleaned = _map_blocks(marked, _remove_marked_spans, _RESULT_SCHEMA)
    return cleaned.select("doc.doc_id", "n_words", "n_removed", "text")


def find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, start, length, source_id, source_start)`` for each repeated span.

    Positions are zero-based, and both positions and lengths are in words. A span is one path of
    the compacted graph, and its source is the path's first occurrence. Consecutive spans overlap
    by ``window - 1`` words.
    """
    return _find_repeated_paths(select_keyed_texts(docs), window).selectExpr(
        "doc.doc_id",
        "start",
        "length",
        "source.doc.doc_id AS source_id",
        "source.start AS source_start",
    )


def _find_repeated_paths(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(doc, start, length, source)`` for each occurrence of a path after its first."""
    if window < 2:
        raise ValueError("a window must have at least two words")
    candidate_runs = _mark_branching_visits(
        _map_blocks(texts, _extract_minimizer_runs, _VISIT_SCHEMA, window)
    )
    nodes = _map_blocks(
        texts.join(candidate_runs.df, "doc"),
        _extract_marked_nodes,
        _VISIT_SCHEMA,
        window,
    )
    junctions = _mark_branching_visits(nodes)
    with_junctions = texts.join(junctions.df, "doc", "left")
    walks = materialize(
        _map_blocks(with_junctions, _extract_paths, _PATH_SCHEMA, window)
    ).df
    discard(candidate_runs, junctions)
    repeated = (
        walks.groupBy("digest")
        .agg(
            F.expr("min(struct(doc, starts[0] AS start)) AS source"),
            F.expr("sum(size(starts)) AS n_walks"),
        )
        .where("n_walks > 1")
    )
    return (
        lookup(walks, repeated.drop("n_walks"), "digest")
        .select("doc", F.explode("starts").alias("start"), "length", "source")
        .where("struct(doc, start) != source")
    )


def _mark_branching_visits(visits: DataFrame) -> Stored:
    """Mark each document's visits to keys that occur in more than one context."""
    stored_visits = materialize(visits)
    contexts = stored_visits.df.groupBy("key").agg(
        F.expr("min(context) != max(context) AS branches")
    )
    branching_keys = materialize(contexts.where("branches").select("key"))
    marks = _collect_marks(
        lookup(stored_visits.df.drop("context"), branching_keys, "key", "left_semi")
    )
    discard(stored_visits, branching_keys)
    return marks


def _collect_marks(spans: DataFrame) -> Stored:
    """Aggregate spans into ``(doc, marks)``. A document has at most one distinct mark per word."""
    marks = F.collect_set(F.struct("start", "length")).alias("marks")
    return materialize(spans.groupBy("doc").agg(marks))


def _map_blocks(
    texts: DataFrame, block_fn: Callable[..., dict], schema: str, *args: int
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.iter_blocks(batches):
            yield pa.record_batch(
                block_fn(block, words.WordSpans(block["text"]), *args)
            )

    return texts.mapInArrow(map_partition, schema)


def _extract_minimizer_runs(
    block: pa.RecordBatch, found: words.WordSpans, window: int
) -> dict:
    """Extract runs of nodes keyed by their shared minimizer, with a context hash of the full run."""
    hashes = found.hashes()
    n_nodes = np.where(found.counts >= window, found.counts - window + 2, 0)
    row = words.segment_ids(n_nodes)
    start = words.concat_ranges(0, n_nodes)
    node, context = _visit_hashes(found, hashes, row, start, window)
    width = min(_MINIMIZER_WORDS, window - 1)
    ngram_hashes = words.gram_hashes(hashes, width)
    minimizer_idx = _sliding_argmin(ngram_hashes, window - width)[
        found.bounds[row] + start
    ]
    run_starts = words.find_run_starts(minimizer_idx)
    bounds = np.append(run_starts, len(minimizer_idx))
    run_hashes = words.segment_sums(words.mix_bits(node + context), bounds)
    return _build_visit_columns(
        block,
        row[run_starts],
        start[run_starts],
        np.diff(bounds),
        ngram_hashes[minimizer_idx[run_starts]],
        run_hashes,
    )


def _extract_marked_nodes(
    block: pa.RecordBatch, found: words.WordSpans, window: int
) -> dict:
    """Expand the marked minimizer runs into individual nodes."""
    row, start, length = _read_marks(block)
    row = np.repeat(row, length)
    start = words.concat_ranges(start, length)
    node, context = _visit_hashes(found, found.hashes(), row, start, window)
    return _build_visit_columns(block, row, start, np.ones_like(start), node, context)


def _extract_paths(block: pa.RecordBatch, found: words.WordSpans, window: int) -> dict:
    """Split each walk at its marked nodes and return the distinct paths with their digests."""
    spaced, offsets = found.spaced()
    rows, nodes, _ = _read_marks(block)
    junctions = np.split(nodes, np.searchsorted(rows, np.arange(1, block.num_rows)))
    paths = defaultdict(list)
    for row in np.flatnonzero(found.counts >= window).tolist():
        row_offsets = offsets[found.bounds[row] :]
        split_points = sorted(
            {0, *junctions[row].tolist(), int(found.counts[row]) - window + 1}
        )
        for start, stop in pairwise(split_points):
            length = stop - start + window - 1
            digest = hashlib.sha256(
                spaced[row_offsets[start] : row_offsets[start + length]]
            ).digest()
            paths[row, digest, length].append(start)
    row, digest, length = zip(*paths, strict=True) if paths else ((), (), ())
    return {
        "doc": block["doc"].take(pa.array(row, pa.int64())),
        "digest": pa.array(digest, pa.binary()),
        "length": pa.array(length, pa.int32()),
        "starts": pa.array(paths.values(), pa.list_(pa.int32())),
    }


def _remove_marked_spans(block: pa.RecordBatch, found: words.WordSpans) -> dict:
    row, start, length = _read_marks(block)
    span_starts = found.bounds[row] + start
    size = found.bounds[-1] + 1
    coverage_deltas = np.bincount(span_starts, minlength=size) - np.bincount(
        span_starts + length, minlength=size
    )
    keep_word = np.cumsum(coverage_deltas[:-1]) == 0
    n_kept = words.segment_sums(keep_word, found.bounds)
    spaced, offsets = found.spaced()
    keep_byte = np.repeat(keep_word, np.diff(offsets))
    last_word_idx = np.flatnonzero(keep_word)[np.cumsum(n_kept)[n_kept > 0] - 1]
    keep_byte[offsets[last_word_idx + 1] - 1] = False
    n_bytes = words.segment_sums(np.diff(offsets) * keep_word, found.bounds) - (
        n_kept > 0
    )
    return {
        "doc": block["doc"],
        "n_words": found.counts,
        "n_removed": found.counts - n_kept,
        "text": words.from_bytes(
            spaced[keep_byte], words.lengths_to_bounds(n_bytes), pa.string()
        ),
    }


def _visit_hashes(
    found: words.WordSpans,
    hashes: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the nodes at the given positions and their contexts (incoming and outgoing edges)."""
    word_idx = found.bounds[row] + start
    prev_hashes = hashes[word_idx - 1] * (start > 0)
    next_hashes = hashes.take(word_idx + window - 1, mode="clip") * (
        start + window <= found.counts[row]
    )
    context = words.mix_bits(prev_hashes * words.GOLDEN_RATIO_64 + next_hashes)
    return words.gram_hashes(hashes, window - 1)[word_idx], context


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window, comparing only the high 32 bits."""
    index_mask = np.uint64((1 << 32) - 1)
    minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        shift = min(covered, window_size - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return (minima & index_mask).view(np.int64)


def _build_visit_columns(
    block: pa.RecordBatch, row: np.ndarray, *columns: np.ndarray
) -> dict:
    start, length, key, context = columns
    return {
        "doc": block["doc"].take(row),
        "start": start.astype(np.int32),
        "length": length.astype(np.int32),
        "key": key.view(np.int64),
        "context": context.view(np.int64),
    }


def _read_marks(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of every mark."""
    start, length = (field.to_numpy() for field in block["marks"].flatten().flatten())
    return (
        words.segment_ids(block["marks"].value_lengths().fill_null(0).to_numpy()),
        start,
        length,
    )
