"""Pack documents into training sequences by best fit, splitting only those that are too long.

Best-fit decreasing treats pieces of equal length as interchangeable, so packing can be planned from
a histogram of lengths (Krell et al., "Efficient sequence packing without cross-contamination",
2021). The size of the plan depends on the sequence capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.scalars import collect_sorted_list
from strandloom.llm import words
from strandloom.llm.documents import text_or_empty
from strandloom.llm.tokenizing import TokenizerFile
from strandloom.operators.joins import lookup
from strandloom.sources.scratch import materialize, tidy

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


class Slots(NamedTuple):
    """Sequence positions for the pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences hold ``per_sequence`` pieces each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. All pieces but the first have exactly
    ``capacity`` tokens. ``ids`` holds them as little-endian unsigned 32-bit integers. A null or
    empty text yields only ``end_id``. Duplicate rows are chunked once per occurrence, as a
    multi-epoch mix requires. See ``documents`` for other edge cases.
    """
    get_encoder = tokenizer.shipped(docs.sparkSession)

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.iter_blocks(batches):
            ids, offsets = get_encoder().encode(block["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row_index = words.segment_ids(n_pieces)
            piece_index = words.concat_ranges(0, n_pieces)
            ends = (
                doc_lengths[row_index]
                - (n_pieces[row_index] - 1 - piece_index) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": words.from_bytes(
                        terminated_ids, words.lengths_to_bounds(lengths), pa.binary()
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(chunk_partition, _PIECE_SCHEMA)


@tidy
def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces returned by ``chunk_documents``.

    Each piece is assigned a planned slot by its rank among pieces of the same length. These are
    interchangeable, so each partition is sorted by length locally, and the rank is the position in
    that order plus a shift. This avoids shuffling all pieces of a frequent length to one task.
    """
    indexed_pieces = pieces.sortWithinPartitions("length").withColumns(
        {"shard": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    stored_pieces = materialize(indexed_pieces).df
    by_run = stored_pieces.groupBy("length", "shard")
    runs = materialize(
        by_run.agg(F.count("*").alias("size"), F.min("place").alias("first"))
    ).df
    cumulative_size = F.sum("size").over(Window.partitionBy("length").orderBy("shard"))
    rank_shift = (cumulative_size - F.col("size") - F.col("first")).alias("shift")
    plan = plan_best_fit(
        dict(runs.groupBy("length").sum("size").take(capacity + 1)), capacity
    )
    schema = pa.schema((name, pa.int64()) for name in Slots._fields)
    slots = pa.Table.from_pylist([entry._asdict() for entry in plan], schema)
    slot_index_sql = "(rank - first_rank)"
    return (
        lookup(
            stored_pieces,
            runs.select("length", "shard", rank_shift),
            ["length", "shard"],
        )
        .withColumn("rank", F.col("place") + F.col("shift"))
        .join(F.broadcast(pieces.sparkSession.createDataFrame(slots)), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .select(
            *pieces.columns,
            F.expr(f"first_sequence + {slot_index_sql} DIV per_sequence").alias(
                "sequence_id"
            ),
            F.expr(f"first_offset + {slot_index_sql} % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into training sequences of ``(sequence_id, doc_ids, lengths, ids)``."""
    parts = collect_sorted_list(F.struct("offset", "doc_id", "length", "ids")).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan best-fit decreasing bin packing for ``histogram[length]`` pieces of each length."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    # Runs of equally filled sequences, as (free capacity, first sequence, number of sequences).
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_capacity, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_capacity // length, count - n_placed)
            n_filled = min(n_sequences, (count - n_placed) // per_sequence)
            plan.append(
                Slots(
                    length,
                    n_placed,
                    n_placed + per_sequence * n_filled,
                    first_sequence,
                    per_sequence,
                    capacity - free_capacity,
                )
            )
            n_placed += per_sequence * n_filled
            insort(
                runs, (free_capacity - per_sequence * length, first_sequence, n_filled)
            )
            if n_filled < n_sequences:
                insort(
                    runs,
                    (free_capacity, first_sequence + n_filled, n_sequences - n_filled),
                )
    return plan
