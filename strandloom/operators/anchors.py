"""Find the k-mers shared by pairs of long reads, grouped into runs of consecutive positions.

Reads are shuffled as k-mer runs and anchors as anchor runs. Individual k-mers exist only in
task-local arrays, so Spark never shuffles or sorts one row per k-mer.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.operators.gathering import Gathering
from strandloom.operators.kmers import canonical_windows
from strandloom.operators.runs import (
    FrequencyLimit,
    canonical_rows,
    pack_runs,
    run_sizes,
)

# Per-task block sizes for unpacking runs, sorting windows and generating anchors.
_BLOCK_RUNS = 1 << 14
_BLOCK_WINDOWS = 3 << 20
_BLOCK_ANCHORS = 1 << 18

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_anchor_runs(partitioning: Gathering, k: int, repeat: int) -> DataFrame:
    """Return ``(src, dst, along, p, q, n)`` for each run of ``n`` consecutive anchors.

    An anchor is a k-mer that occurs exactly once in each of the two reads, and in fewer than
    ``repeat`` reads overall. A run starts at ``p`` in ``src``, the read with the smaller id, and at
    ``q`` in ``dst``. ``along`` is true if the reads have the same orientation; otherwise ``q`` is
    measured from the opposite end of ``dst``.
    """

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := list(filter(len, batches))):
            return
        sort_keys = [("long_id", "ascending"), ("pos", "ascending")]
        runs = pa.concat_batches(non_empty_batches).sort_by(
            sort_keys, null_placement="at_start"
        )
        # A frequent minimizer can skew a partition, so process k-mers in shards to limit memory.
        n_shards = -(-int(run_sizes(runs).sum()) // _BLOCK_WINDOWS)
        for shard in range(n_shards):
            windows = zip(*_iter_shard_windows(runs, k, shard, n_shards), strict=True)
            yield from _iter_anchor_runs(runs, *map(np.concatenate, windows), repeat)

    windows = canonical_windows(partitioning.reads, k)
    runs = partitioning.place(
        pack_runs(windows, k, "canonical", FrequencyLimit(repeat, holder="long_id"))
    )
    id_type = dict(windows.dtypes)["long_id"]
    schema = f"src {id_type}, dst {id_type}, along BOOLEAN, p INT, q INT, n INT"
    return runs.drop("bucket", "copies").mapInArrow(match_partition, schema)


def _iter_shard_windows(
    runs: pa.RecordBatch, k: int, share: int, n_shards: int
) -> Iterator[tuple]:
    """Yield blocks of ``canonical_rows`` for the k-mers that hash to shard index ``share``."""
    for start in range(0, len(runs), _BLOCK_RUNS):
        run, step, kmers, forward = canonical_rows(runs.slice(start, _BLOCK_RUNS), k)
        in_shard = (kmers * _HASH_MULTIPLIER >> 32) % n_shards == share
        yield start + run[in_shard], step[in_shard], kmers[in_shard], forward[in_shard]


def _iter_anchor_runs(
    runs: pa.RecordBatch,
    run: np.ndarray,
    step: np.ndarray,
    kmers: np.ndarray,
    forward: np.ndarray,
    repeat: int,
) -> Iterator[pa.RecordBatch]:
    ids = runs["long_id"]
    last_pos = runs["last_pos"].to_numpy()
    read_idx = ids.dictionary_encode("encode").indices.to_numpy()[run]
    pos = runs["pos"].to_numpy()[run] + step
    for src, dst in _iter_anchors(kmers, read_idx, repeat):
        order = np.argsort(
            2 * read_idx[dst] + (forward[src] == forward[dst]), kind="stable"
        )
        src, dst = src[order], dst[order]
        same_strand = forward[src] == forward[dst]
        row = np.arange(len(src), dtype=np.int32)
        p = pos[src]
        q = np.where(same_strand, pos[dst], last_pos[run[dst]] - pos[dst])
        starts, sizes = _groups(
            read_idx[src], read_idx[dst], same_strand, p - row, q - row
        )
        pair_columns = {
            "src": ids.take(run[src[starts]]),
            "dst": ids.take(run[dst[starts]]),
        }
        run_columns = {
            "along": same_strand[starts],
            "p": p[starts],
            "q": q[starts],
            "n": sizes,
        }
        yield pa.record_batch(pair_columns | run_columns)


def _iter_anchors(
    kmers: np.ndarray, read_idx: np.ndarray, repeat: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the source and destination window indices of the anchors, ordered by source.

    The input windows must be sorted by ``read_idx``.
    """
    order = np.argsort(kmers, kind="stable")
    starts, n_occurrences = _groups(kmers[order], read_idx[order])
    first_occurrences = order[starts]
    n_reads = _groups(kmers[first_occurrences])[1]
    # A read with multiple copies of a k-mer counts towards the repeat limit but yields no anchor.
    candidates = first_occurrences[
        (n_occurrences == 1) & np.repeat(n_reads < repeat, n_reads)
    ]
    starts, sizes = _groups(kmers[candidates])
    n_pairs = np.repeat(starts + sizes, sizes) - np.arange(len(candidates)) - 1
    src_idx = np.flatnonzero(n_pairs)
    src_idx = src_idx[np.argsort(candidates[src_idx])]
    block_starts = _groups(np.cumsum(n_pairs[src_idx]) // _BLOCK_ANCHORS)[0]
    for src_block in np.split(src_idx, block_starts)[1:]:
        counts = n_pairs[src_block]
        dst_idx = np.repeat(
            src_block + 1 + counts - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        yield np.repeat(candidates[src_block], counts), candidates[dst_idx]


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each group of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start)).astype(np.int32)
