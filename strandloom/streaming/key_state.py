"""Per-k-mer streaming state used to apply the coverage filter.

State is kept in a table instead of a state store because streaming aggregations cannot cap a list's
size, and custom state would require a Python call for each of the many keys. The table is bucketed
by minimizer, so each batch is shuffled only once, as runs of keys, and is then aggregated, joined
and written within the same partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.operators.gathering import Gathering
from strandloom.operators.grouping import smallest_per_key
from strandloom.operators.kmers import read_keys
from strandloom.operators.runs import FrequencyLimit, pack_runs, unpack_runs
from strandloom.settings import CoverageBounds
from strandloom.sources.buckets import joins_within_buckets
from strandloom.sources.keyed_table import KeyedTable


def update_key_state(
    reads: DataFrame,
    k: int,
    value_col: str,
    bounds: CoverageBounds,
    path: str,
    batch_id: int,
) -> DataFrame:
    """Merge each read's ``value_col`` into the state of its keys; return ``(kmer, before, after)``.

    Each key retains only its ``bounds.repeat`` smallest values, which bounds state size even for
    hot keys. Below that limit the list is complete; at the limit the key is permanently a repeat.
    """
    reads = reads.select(value_col, "seq")
    n_tasks = Gathering.plan(reads).tasks
    array_type = f"ARRAY<{reads.schema[value_col].dataType.simpleString()}>"
    schema = f"minimizer BIGINT, kmer BIGINT, before {array_type}, after {array_type}"
    spark = reads.sparkSession
    keys = ("minimizer", "kmer")
    state = KeyedTable(
        spark,
        f"{path}/keys",
        schema,
        keys,
        ("before",),
        placed_by=keys[:1],
        min_buckets=n_tasks,
    )
    # FrequencyLimit keeps a hot key's first rows, so sort to put its smallest values first.
    sorted_reads = (
        reads.repartition(n_tasks) if n_tasks else reads
    ).sortWithinPartitions(value_col)
    runs = pack_runs(
        read_keys(sorted_reads, k), k, "rolling", FrequencyLimit(bounds.repeat)
    )
    entries = unpack_runs(state.place(runs.drop("copies")), k, "rolling")
    updates = smallest_per_key(entries, keys, [value_col], bounds.repeat)
    merged_values = F.slice(
        F.sort_array(F.concat("after", "entries")), 1, bounds.repeat
    )
    updated_state = state.attach(
        updates, batch_id - 1, "after", narrow=not n_tasks
    ).select(
        *keys,
        F.coalesce("after", F.array()).alias("before"),
        F.coalesce(merged_values, "entries").alias("after"),
    )
    with joins_within_buckets(spark):
        state.commit(batch_id, updated_state)
    return state.changes(batch_id).drop("minimizer", "deleted")


def passes_coverage_filter(array_col: str, bounds: CoverageBounds) -> Column:
    """Check whether the size of the ``before`` or ``after`` array is within the coverage bounds."""
    return bounds.keeps(F.size(array_col))
