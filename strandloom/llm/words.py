"""Vectorized word splitting and hashing on the raw bytes of an Arrow column, within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# A block's working memory is tens of times its size, and is fastest when it fits in the CPU cache.
BLOCK_BYTES = 1 << 19

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class WordSpans:
    """The words in a text column, stored as byte ranges of ``data`` from ``starts`` to ``ends``.

    Text ``i`` has ``counts[i]`` words, at indices ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, offsets = raw_bytes(texts, lower)
        self._filled = ~is_space(self.data)
        is_start = self._filled.copy()
        is_end = self._filled.copy()
        is_start[1:] &= ~self._filled[:-1]
        is_end[:-1] &= ~self._filled[1:]
        text_starts = offsets[(offsets > 0) & (offsets < len(self.data))]
        is_start[text_starts], is_end[text_starts - 1] = (
            self._filled[text_starts],
            self._filled[text_starts - 1],
        )
        self.starts = np.flatnonzero(is_start)
        self.ends = np.flatnonzero(is_end) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets."""
        bounds = lengths_to_bounds(self.ends - self.starts + 1)
        in_word = np.ones(bounds[-1], bool)
        in_word[bounds[1:] - 1] = False
        spaced = np.full(bounds[-1], ord(" "), np.uint8)
        spaced[in_word] = self.data[self._filled]
        return spaced, bounds


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes of ``column``, never splitting a value."""
    for batch in batches:
        if batch.num_rows:
            offsets = raw_bytes(batch[column])[1]
            block_starts = find_run_starts(offsets[:-1] // size).tolist()
            for start, end in zip(
                block_starts, [*block_starts[1:], batch.num_rows], strict=True
            ):
                yield batch.slice(start, end - start)


def raw_bytes(values: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary column."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data_buffer = values.buffers()
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large_type else np.int32, count
    )[values.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    if lower:
        data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
    return data, offsets.astype(np.int64) - offsets[0]


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary column from the segments of ``data`` delimited by ``bounds``."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    sizes = ends - starts
    hashes = mix_bits(chunks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    chunk_idx = concat_ranges(1, n_extra_chunks)
    offsets = np.repeat(starts[long_spans], n_extra_chunks) + 8 * chunk_idx
    extra_chunks = chunks[offsets] & _LOW_BYTE_MASKS.take(
        np.repeat(ends[long_spans], n_extra_chunks) - offsets, mode="clip"
    )
    chunk_hashes = mix_bits(mix_bits(extra_chunks) + chunk_idx.view(np.uint64))
    hashes[long_spans] += segment_sums(chunk_hashes, lengths_to_bounds(n_extra_chunks))
    return hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete n-gram of ``n`` consecutive values."""
    ngrams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for shift in range(n):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[shift : shift + len(ngrams)]
    return mix_bits(ngrams)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31), strict=True):
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. ``bounds`` must cover all of ``values``."""
    non_empty = np.diff(bounds) > 0
    non_empty_sums = np.add.reduceat(values, bounds[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums
