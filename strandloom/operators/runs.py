"""Pack k-mer rows into runs (super-k-mers) to shuffle one row per run instead of one per k-mer.

Consecutive k-mers of a read are offset by one base and usually share a minimizer: the substring
that ranks first in a fixed hash order (Deorowicz et al., Bioinformatics 2015). A run is encoded as
its first k-mer plus one base per subsequent k-mer. The minimizer depends only on the k-mer, so
partitioning runs by minimizer co-locates all rows of a k-mer.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.kmers import Mode, reverse_complement_kmer
from strandloom.functions.packing import WORD_BITS, WORD_DIGITS, low_digits_mask

_BLOCK_ROWS = 1 << 18

# The low bits of ``rest`` store the number of bases packed into its remaining bits.
_COUNT_BITS = 5
_MAX_RUN_LENGTH = 30

_MIN_MINIMIZER_LENGTH = 11
_MINIMIZER_POSITIONS = 17
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class FrequencyLimit:
    """Per-block cap on the rows kept for each k-mer and ``by`` group.

    ``rows`` is the count that establishes a k-mer as frequent. Rows with the same value in the
    ``holder`` column count as one. Excess rows are dropped and added to the ``copies`` of a
    retained row. With ``scatter`` they are also kept, but with ``copies`` set to 0 and a partition
    key other than their minimizer.
    """

    rows: int
    by: Sequence[str] = ()
    holder: str | None = None
    scatter: bool = False


def pack_runs(
    df: DataFrame, k: int, mode: Mode, limit: FrequencyLimit | None = None
) -> DataFrame:
    """Pack consecutive k-mer rows into one row per run: ``minimizer``, ``first`` and ``rest``.

    Within a run, ``pos`` increments by one, ``forward`` gives the strand of a canonical ``kmer``,
    and all other columns are constant. Unordered rows are packed correctly, but less compactly.
    """
    width = _window_width(k, mode)
    passthrough_df = df.drop("kmer", "forward")
    passthrough_cols = passthrough_df.columns

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches):
            copies = (
                _row_multiplicities(block, limit)
                if limit
                else np.ones(len(block), np.int32)
            )
            if limit and not limit.scatter:
                block, copies = block.filter(copies > 0), copies[copies > 0]
            kmers = block["kmer"].to_numpy().view(np.uint64)
            revcomps = None
            if mode == "canonical":
                kmers, revcomps = _orient_kmers(block, kmers, width)
            minimizers = _minimizers(kmers, revcomps, width)
            extends_run = _is_successor(kmers[:-1], kmers[1:], width)
            extends_run &= (np.diff(minimizers) == 0) & (np.diff(copies) == 0)
            for name in passthrough_cols:
                prev, curr = block[name][:-1], block[name][1:]
                matches = pc.equal(pc.add(prev, 1) if name == "pos" else prev, curr)
                extends_run &= np.asarray(
                    matches.fill_null(pc.and_(prev.is_null(), curr.is_null()))
                )
            starts, rest = _split_runs(kmers, extends_run)
            partition_keys = np.where(
                copies[starts] > 0, minimizers[starts], starts
            ).astype(np.int64)
            run_data = {
                "minimizer": partition_keys,
                "first": kmers[starts].view(np.int64),
                "rest": rest,
            }
            passthrough_data = {
                name: block[name].take(starts) for name in passthrough_cols
            }
            yield pa.record_batch(
                {**passthrough_data, **run_data, "copies": copies[starts]}
            )

    run_fields = ("minimizer BIGINT", "first BIGINT", "rest BIGINT", "copies INT")
    passthrough_fields = (f"`{name}` {dtype}" for name, dtype in passthrough_df.dtypes)
    return df.mapInArrow(pack_batches, ", ".join([*passthrough_fields, *run_fields]))


def unpack_runs(runs: DataFrame, k: int, mode: Mode) -> DataFrame:
    """Expand the output of ``pack_runs`` back into k-mer rows, each with its ``copies``."""
    last_step = f"int(rest & {2**_COUNT_BITS - 1})"
    bases = (
        f"shiftrightunsigned(rest, {_COUNT_BITS} + shiftleft({last_step} - step, 1))"
    )
    shifted_kmer = f"(shiftleft(first, shiftleft(step, 1)) | {bases}) & {low_digits_mask(_window_width(k, mode))}"
    df = runs.selectExpr("*", f"explode(sequence(0, {last_step})) AS step")
    df = df.withColumn("kmer", F.expr(f"if(step = 0, first, {shifted_kmer})"))
    if "pos" in runs.columns:
        df = df.withColumn("pos", F.col("pos") + F.col("step"))
    if mode == "canonical":
        canonical_cols = {
            "forward": F.expr("kmer <= mirror"),
            "kmer": F.least("kmer", "mirror"),
        }
        df = df.withColumn("mirror", reverse_complement_kmer("kmer", k)).withColumns(
            canonical_cols
        )
    return df.drop("first", "rest", "step", "mirror")


def run_sizes(runs: pa.RecordBatch) -> np.ndarray:
    """Return the number of k-mer rows in each run."""
    return (runs["rest"].to_numpy() & 2**_COUNT_BITS - 1) + 1


def canonical_rows(runs: pa.RecordBatch, k: int) -> tuple[np.ndarray, ...]:
    """Unpack a batch of runs within a task, as the NumPy counterpart of ``unpack_runs``.

    Returns each row's run index, offset within the run, canonical k-mer and ``forward`` flag.
    """
    sizes = run_sizes(runs)
    run_indices = np.repeat(np.arange(len(runs)), sizes)
    remaining = np.cumsum(sizes)[run_indices] - np.arange(len(run_indices)) - 1
    offsets = sizes[run_indices] - remaining - 1
    first, rest = (
        runs[name].to_numpy().view(np.uint64)[run_indices] for name in ("first", "rest")
    )
    bases = rest >> (_COUNT_BITS + 2 * remaining).view(np.uint64)
    kmers = (first << (2 * offsets).view(np.uint64) | bases) & (4**k - 1)
    revcomps = _reverse_complements(kmers, k)
    return (
        run_indices,
        offsets.astype(np.int32),
        np.minimum(kmers, revcomps),
        kmers <= revcomps,
    )


def _window_width(k: int, mode: Mode) -> int:
    return min(2 * k - 1, WORD_DIGITS) if mode == "rolling" else k


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _row_multiplicities(block: pa.RecordBatch, limit: FrequencyLimit) -> np.ndarray:
    """Return the number of input rows that each row represents, or 0 for rows over the limit."""
    max_rows = max(limit.rows, 1)
    copies = np.ones(len(block), np.int32)
    sorted_kmers = np.sort(block["kmer"].to_numpy())
    frequent_kmers = sorted_kmers[max_rows:][
        sorted_kmers[max_rows:] == sorted_kmers[:-max_rows]
    ]
    indices = np.flatnonzero(pc.is_in(block["kmer"], pa.array(frequent_kmers)))
    if not len(indices):
        return copies

    def encode_column(name: str) -> np.ndarray:
        return block[name].take(indices).dictionary_encode("encode").indices.to_numpy()

    holder_ids = encode_column(limit.holder) if limit.holder else indices
    keys = np.stack([holder_ids, *map(encode_column, ["kmer", *limit.by])])
    order = np.lexsort(keys)
    indices, key_changed = indices[order], np.diff(keys[:, order], prepend=-1) != 0
    starts = np.flatnonzero(key_changed[1:].any(axis=0))
    ranks = np.cumsum(key_changed.any(axis=0))
    is_excess = (
        ranks - np.repeat(ranks[starts], np.diff(starts, append=len(indices)))
        >= max_rows
    )
    copies[indices[is_excess]] = 0
    copies[indices[starts]] += np.add.reduceat(is_excess, starts, dtype=np.int32)
    return copies


def _orient_kmers(
    block: pa.RecordBatch, kmers: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return canonical k-mers oriented so consecutive ones overlap, and their reverse complements."""
    revcomps = _reverse_complements(kmers, width)
    if "forward" in block.schema.names:
        is_reverse = ~np.asarray(block["forward"])
    else:
        same_strand, opposite_strand = (
            _is_successor(strand[:-1], revcomps[1:], width)
            for strand in (revcomps, kmers)
        )
        is_reverse = np.append(False, same_strand | opposite_strand)
    return np.where(is_reverse, revcomps, kmers), np.where(is_reverse, kmers, revcomps)


def _reverse_complements(kmers: np.ndarray, width: int) -> np.ndarray:
    revcomps = ~kmers.byteswap()
    for shift, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333)):
        revcomps = (revcomps & mask) << shift | (revcomps >> shift) & mask
    return revcomps >> WORD_BITS - 2 * width


def _is_successor(prev: np.ndarray, curr: np.ndarray, width: int) -> np.ndarray:
    return curr == (prev << 2 | curr & 3) & (4**width - 1)


def _minimizers(
    kmers: np.ndarray, revcomps: np.ndarray | None, width: int
) -> np.ndarray:
    """Return each k-mer's minimizer hash, using descending order so poly-A (hash 0) ranks last."""
    n_positions = min(max(width - _MIN_MINIMIZER_LENGTH + 1, 1), _MINIMIZER_POSITIONS)

    def extract_substring(packed: np.ndarray, offset: int) -> np.ndarray:
        return (packed >> 2 * offset).astype(np.uint32) & (
            4 ** (width - n_positions + 1) - 1
        )

    max_hashes = np.zeros(len(kmers), np.uint32)
    for offset in range(n_positions):
        candidates = extract_substring(kmers, offset)
        if revcomps is not None:
            np.minimum(
                candidates,
                extract_substring(revcomps, n_positions - 1 - offset),
                out=candidates,
            )
        candidates *= _HASH_MULTIPLIER
        np.maximum(max_hashes, candidates, out=max_hashes)
    return max_hashes


def _split_runs(
    kmers: np.ndarray, extends_run: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start index and ``rest``: its other k-mers' last bases and their count."""
    indices = np.arange(len(kmers), dtype=np.int32)
    offsets = indices - np.maximum.accumulate(
        np.where(np.append(False, extends_run), 0, indices)
    )
    starts = np.flatnonzero(offsets % _MAX_RUN_LENGTH == 0)
    sizes = np.diff(starts, append=len(kmers))
    bases = (kmers & 3).view(np.int64)
    bases[starts] = 0
    bases <<= 2 * (np.repeat(starts + sizes - 1, sizes) - indices)
    return starts, np.bitwise_or.reduceat(bases, starts) << _COUNT_BITS | (sizes - 1)
