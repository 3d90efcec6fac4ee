"""Build unitigs: the maximal non-branching paths and cycles of the de Bruijn graph.

Consecutive k-mers usually share a minimizer, so a single shuffle by minimizer compacts them into
fragments (Chikhi et al., Bioinformatics 2016). Chain layout then runs only on the fragments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.functions.kmers import kmer_array, decode_kmer
from strandloom.functions.scalars import collect_sorted_list
from strandloom.functions.sequences import reverse_complement
from strandloom.operators.chains import lay_out
from strandloom.operators.de_bruijn import oriented_nodes
from strandloom.settings import CANONICAL_K
from strandloom.sources.scratch import Stored, materialize, tidy

_KMERS_PER_TASK = 1_000_000
_BUCKETS_PER_TASK = 4

# Number of candidate minimizer positions in a k-mer, which also caps the nodes per fragment.
_MINIMIZER_WINDOW = 11

_NO_NODE = -1
_FRAGMENT_COLUMNS = ("id", "previous", "first", "letters", "weight", "depths")


@tidy
def unitigs(nodes: DataFrame, k: int = CANONICAL_K) -> DataFrame:
    """Build ``(unitig, n_kmers, mean_depth, is_ring)`` from packed canonical ``(kmer, depth)``.

    Only the lexicographically smaller of a unitig and its reverse complement is returned.
    Circular unitigs start at their smallest k-mer.
    """
    fragments = _build_fragments(materialize(nodes), k).df
    links = fragments.selectExpr(
        "id", f"nullif(previous, {_NO_NODE}) AS previous", "weight"
    )
    prefix = F.when(
        F.col("id") == F.col("chain_id"), decode_kmer("shiftright(first, 2)", k - 1)
    )
    seq = F.concat_ws("", prefix, decode_kmer("letters", "int(weight)")).alias("text")
    return (
        lay_out(links)
        .join(fragments, "id")
        .groupBy("chain_id", "is_ring")
        .agg(
            F.array_join(collect_sorted_list(F.struct("reach", seq))["text"], "").alias(
                "unitig"
            ),
            F.sum("weight").alias("n_kmers"),
            F.expr("sum(depths) / sum(weight) AS mean_depth"),
        )
        .withColumn("mirror", reverse_complement("unitig"))
        .withColumns(
            {name: _rotate_if_circular(name, k) for name in ("unitig", "mirror")}
        )
        .where("unitig <= mirror")
        .select("unitig", "n_kmers", "mean_depth", "is_ring")
    )


def _build_fragments(nodes: Stored, k: int) -> Stored:
    """Compact non-branching paths that share a minimizer into fragments keyed by last node."""
    is_unbranched = "bit_count(facing) = 1 AND bit_count(alongside) = 1"
    prev_base = "(3L - bit_count(facing - 1))"
    prev_node = f"shiftleft({prev_base}, {2 * (k - 1)}) | shiftright(node, 2)"
    n_tasks = nodes.task_count(_KMERS_PER_TASK)
    buckets = (
        oriented_nodes(nodes.df, k)
        .withColumn("minimizer", _minimizer("node", k))
        .selectExpr(
            "node",
            "depth",
            f"if({is_unbranched}, {prev_node}, {_NO_NODE}) AS previous",
            "minimizer & 15 AS place",
            f"pmod(hash(shiftright(minimizer, 4)), {_BUCKETS_PER_TASK * n_tasks}) AS bucket",
        )
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
    )
    schema = ", ".join(f"{name} BIGINT" for name in _FRAGMENT_COLUMNS)
    return materialize(buckets.applyInArrow(_compact_nodes, schema))


def _minimizer(node_column: str, k: int) -> Column:
    """Return a node's minimum substring hash, with its offset from the end in the low 4 bits."""
    window_size = min(_MINIMIZER_WINDOW, k - 1)
    mask = 4 ** (k - window_size + 1) - 1
    hashes = (
        f"(xxhash64(shiftright({node_column}, {2 * offset}) & {mask}L) & -16L) | {offset}"
        for offset in range(window_size)
    )
    return F.expr(f"least({', '.join(hashes)})")


def _compact_nodes(bucket: pa.Table) -> pa.Table:
    """Merge a bucket's adjacent nodes into fragments while the minimizer offset increases by one.

    Offsets strictly increase, so a fragment cannot form a cycle. ``letters`` packs the last base
    of each node in the fragment, and ``weight`` is the node count.
    """
    sorted_nodes = bucket.sort_by("node").select(["node", "previous", "place", "depth"])
    node, previous, offset, depth = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    prev_idx = np.minimum(np.searchsorted(node, previous), len(node) - 1)
    can_merge = (node[prev_idx] == previous) & (offset[prev_idx] == offset - 1)
    next_idx = np.full(len(node), _NO_NODE)
    next_idx[prev_idx[can_merge]] = np.flatnonzero(can_merge)

    first = np.flatnonzero(~can_merge)
    last = first.copy()
    letters = node[first] & 3
    weight = np.ones_like(first)
    depths = depth[first]
    while (active := np.flatnonzero(next_idx[last] != _NO_NODE)).size:
        last[active] = added = next_idx[last[active]]
        letters[active] = letters[active] << 2 | node[added] & 3
        weight[active] += 1
        depths[active] += depth[added]
    columns = [node[last], previous[first], node[first], letters, weight, depths]
    return pa.table(columns, names=_FRAGMENT_COLUMNS)


def _rotate_if_circular(seq_column: str, k: int) -> Column:
    """Rotate circular sequences to start at their smallest k-mer; leave linear ones unchanged."""
    seq = F.col(seq_column)
    kmers = kmer_array(seq_column, k, "exact")
    start = F.array_position(kmers, F.array_min(kmers)).cast("int")
    suffix = F.substr(seq, start, F.length(seq) - start - (k - 2))
    rotated = F.concat(suffix, F.left(seq, start + (k - 2)))
    return F.when(F.col("is_ring"), rotated).otherwise(seq)
