"""Deduplicate reads, join their sequences to links, and profile base composition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.sequences import base_code, characters
from strandloom.operators.joins import lookup
from strandloom.sources.scratch import Stored, materialize, task_count

# Sized so that a task comparing short-read pairs takes a few seconds.
_PAIRS_PER_TASK = 200_000


def deduplicate_reads(reads: DataFrame, id_column: str = "read_id") -> DataFrame:
    """Drop null sequences and keep the bytewise greatest ``seq`` for each id."""
    return (
        reads.where("seq IS NOT NULL").groupBy(id_column).agg(F.max("seq").alias("seq"))
    )


def with_sequences(
    links: DataFrame, reads: DataFrame | Stored, id_column: str = "read_id"
) -> DataFrame:
    """Add the sequences of ``src`` and ``dst`` as ``seq_a`` and ``seq_b``; null if unmatched.

    ``reads`` has one row per id. Either endpoint column may contain hot keys.
    """
    table = reads if isinstance(reads, Stored) else materialize(reads)
    joined = links
    for join_key, seq_column in (("src", "seq_a"), ("dst", "seq_b")):
        sequences = table.select(f"{id_column} AS {join_key}", f"seq AS {seq_column}")
        joined = lookup(joined, sequences, join_key, "left", hot_in=links)
    return joined


def linked_pairs(
    links: DataFrame, reads: DataFrame, n_links: int | None = None
) -> DataFrame:
    """Like ``with_sequences``, but with partitions sized for pairwise sequence comparison.

    If ``links`` is already materialized, pass its row count as ``n_links`` to avoid rewriting it.
    """
    if n_links is None:
        table = materialize(links)
        links, n_links = table.df, table.rows
    return with_sequences(
        links.repartition(task_count(links, n_links, _PAIRS_PER_TASK)), reads
    )


def base_profile(reads: DataFrame) -> DataFrame:
    """Return the count and relative frequency of each base code at each 1-based position."""
    return (
        reads.select(F.posexplode(characters("seq")).alias("place", "letter"))
        .groupBy((F.col("place") + 1).alias("pos"), base_code("letter").alias("code"))
        .agg(F.count("*").alias("n_bases"))
        .withColumn(
            "share", F.col("n_bases") / F.sum("n_bases").over(Window.partitionBy("pos"))
        )
    )
