"""A Bloom filter of a genome's k-mers, stored as a table of shards so it scales to any size.

All bits of a k-mer fall in one 64-bit word (Putze et al., WEA 2007), so building the filter is an
aggregation and probing it is a join. K-mers are sharded by minimizer, so the join processes one
row per run of k-mers. Each shard is sized for the number of k-mers it contains.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.scalars import collect_sorted_list
from strandloom.operators.gathering import Gathering
from strandloom.operators.joins import lookup
from strandloom.operators.kmers import canonical_windows, read_keys
from strandloom.operators.runs import FrequencyLimit, pack_runs, unpack_runs
from strandloom.operators.skew import Expansion
from strandloom.settings import CANONICAL_K
from strandloom.sources.scratch import task_count

_WORD_BITS = 64
_MEAN_SHARD_BITS = 1024 * _WORD_BITS
_BITS_SET_PER_KMER = 7


def build_filter(
    sequences: DataFrame, k: int = CANONICAL_K, bits_per_kmer: int = 22
) -> DataFrame:
    """Build a Bloom filter of the canonical k-mers as ``(shard, words)`` rows.

    The default false positive rate is 0.15%.
    """
    gathering = Gathering.plan(sequences.select("seq"))
    windows = canonical_windows(gathering.reads, k).select("kmer", "forward")
    n_kmers = windows.agg(F.approx_count_distinct("kmer")).first()[0]
    n_shards = max(math.ceil(n_kmers * bits_per_kmer / _MEAN_SHARD_BITS), 1)
    runs = _pack_sharded_runs(windows, k, n_shards, FrequencyLimit(1))
    n_bits = F.count("*").over(Window.partitionBy("shard")) * bits_per_kmer
    zero_padding = "array_repeat(0L, int(each.word_no - coalesce(get(used, i - 1).word_no + 1, 0)))"
    dense_words = f"""concat(
        flatten(transform(used, (each, i) -> concat({zero_padding}, array(each.word)))),
        array_repeat(0L, int(n_words - 1 - element_at(used, -1).word_no)))"""
    populated_shards = (
        unpack_runs(
            runs.repartition(task_count(runs, gathering.tasks, 1), "shard"),
            k,
            "canonical",
        )
        .select("shard", "kmer")
        .distinct()
        .withColumn("n_words", F.ceil(n_bits / _WORD_BITS))
        .groupBy("shard", "n_words", _word_index(F.col("n_words")).alias("word_no"))
        .agg(F.bit_or(_kmer_bitmask()).alias("word"))
        .groupBy("shard", "n_words")
        .agg(collect_sorted_list(F.struct("word_no", "word")).alias("used"))
        .selectExpr("shard", f"{dense_words} AS words")
    )
    all_shards = sequences.sparkSession.range(n_shards).toDF("shard")
    return all_shards.join(populated_shards.hint("merge"), "shard", "left").selectExpr(
        "shard", "coalesce(words, array(0L)) AS words"
    )


def screen_reads(
    reads: DataFrame, shards: DataFrame, k: int = CANONICAL_K
) -> DataFrame:
    """Return ``(read_id, n_kmers, n_found)``: each read's distinct k-mer and filter hit counts.

    ``reads`` must have one row per id, and ``k`` must match the value used to build the filter.
    """
    n_shards = shards.count()
    runs = Expansion(
        Gathering.plan(reads.select("read_id", "seq")).reads,
        lambda df: _pack_sharded_runs(read_keys(df, k, "canonical"), k, n_shards),
    )
    unset_bits = F.bitwise_not(F.get("words", _word_index(F.size("words"))))
    counts = (
        unpack_runs(lookup(runs, shards, "shard"), k, "canonical")
        .groupBy("read_id")
        .agg(
            F.count("*").alias("n_kmers"),
            F.count_if(_kmer_bitmask().bitwiseAND(unset_bits) == 0).alias("n_found"),
        )
    )
    all_reads = reads.select("read_id").join(counts.hint("merge"), "read_id", "left")
    return all_reads.fillna(0, ["n_kmers", "n_found"])


def _pack_sharded_runs(
    kmers: DataFrame, k: int, n_shards: int, limit: FrequencyLimit | None = None
) -> DataFrame:
    shard = F.expr(f"pmod(xxhash64(minimizer), {n_shards}L)")
    return pack_runs(kmers, k, "canonical", limit).withColumn("shard", shard)


def _word_index(n_words: Column) -> Column:
    return F.pmod(F.xxhash64("kmer"), n_words).cast("int")


def _kmer_bitmask() -> Column:
    """Return the k-mer's bitmask within its word, using six bits of a second hash per position."""
    bit_positions = (
        f"int(shiftright(xxhash64('bits', kmer), {6 * bit}) & 63)"
        for bit in range(_BITS_SET_PER_KMER)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
